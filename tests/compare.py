"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["companies", "users", "employees", "payments", "payment_changes", "api_requests",
          "fx_rate_payloads", "app_settings"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _midnight(text):
    return text[:-9] if text.endswith("T00:00:00") else text


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return _midnight(v.isoformat())
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return _midnight(v.isoformat())
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, (bool,)):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def spark_rows(df):
    cols = df.columns
    return cols, rows([r.asDict() for r in df.collect()], cols)


def duck_rows(folder, sql, cols):
    pdf = duck(folder, sql)
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return rows(pdf.to_dict("records"), cols)


def assert_same(df, folder, sql):
    cols, got = spark_rows(df)
    want = duck_rows(folder, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows vs oracle {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
