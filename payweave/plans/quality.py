"""Ledger quality jobs: migration, duplicate-salary audit and repair, constraint,
key and reference checks, ingestion of the raw export and the change merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from payweave.operators import quality as ops
from payweave.plans.defaults import NOW
from payweave.schemas import LEDGER_COLUMNS
from payweave.session import new_output_dir
from payweave.sources.ledger_table import (apply_to_table, create_table, last_commit,
                                           read_ledger_table)
from payweave.sources.tables import changes, ledger, read_table, write_table

_TABLES = ["companies", "users", "employees", "payments", "app_settings"]


def with_month_keys(spark: SparkSession, source: str) -> DataFrame:
    """Each payment's month key, and its salary month key for salaries."""
    return ops.with_month_keys(ledger(spark, source, ["id", "date", "type"])) \
        .select("id", "payment_month", "salary_month")


WITH_MONTH_KEYS_SQL = """
SELECT DISTINCT id, strftime(date, '%Y-%m') AS payment_month,
       CASE WHEN coalesce(type, 'salary') = 'salary' THEN strftime(date, '%Y-%m') END AS salary_month
FROM payments
"""


def migrate_payments(spark: SparkSession, source: str) -> DataFrame:
    """Backfilled types and month keys of the ledger."""
    return ops.migrate_payments(ledger(spark, source, ["id", "date", "type"])) \
        .select("id", "type", "payment_month", "salary_month")


MIGRATE_PAYMENTS_SQL = """
SELECT DISTINCT id, coalesce(type, 'salary') AS type, strftime(date, '%Y-%m') AS payment_month,
       CASE WHEN coalesce(type, 'salary') = 'salary' THEN strftime(date, '%Y-%m') END AS salary_month
FROM payments
"""

_SALARY_GROUPS_SQL = """
SELECT employee_id, strftime(date, '%Y-%m') AS month, CAST(count(DISTINCT id) AS BIGINT) AS count
FROM payments WHERE coalesce(type, 'salary') = 'salary'
GROUP BY 1, 2 HAVING count(DISTINCT id) > 1
"""


def duplicate_salaries(spark: SparkSession, source: str) -> DataFrame:
    """Employee and month pairs holding more than one salary."""
    return ops.duplicate_salaries(ledger(spark, source, ["id", "employee_id", "date", "type"]))


DUPLICATE_SALARIES_SQL = _SALARY_GROUPS_SQL


def duplicate_salary_count(spark: SparkSession, source: str) -> DataFrame:
    """Number of duplicate salary groups and of the salaries inside them."""
    return ops.duplicate_salary_count(ledger(spark, source, ["id", "employee_id", "date", "type"]))


DUPLICATE_SALARY_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS groups, CAST(coalesce(sum(count), 0) AS BIGINT) AS rows_in_groups
FROM ({_SALARY_GROUPS_SQL}) g
"""

_REPAIR_COLS = ["id", "employee_id", "date", "type", "created_at"]


def repair_salaries_latest(spark: SparkSession, source: str) -> DataFrame:
    """Duplicate salaries demoted to custom, keeping the latest created (then highest id)."""
    return ops.repair_salaries_latest(ledger(spark, source, _REPAIR_COLS)) \
        .select("id", "type", "salary_month", "demoted")


def _repair_sql(keeper_order: str, type_expr: str = "type") -> str:
    return f"""
WITH p AS (SELECT DISTINCT id, employee_id, date, {type_expr} AS type, created_at FROM payments),
s AS (SELECT *, strftime(date, '%Y-%m') AS m FROM p WHERE coalesce(type, 'salary') = 'salary'),
g AS (SELECT employee_id, m FROM s GROUP BY 1, 2 HAVING count(*) > 1),
k AS (SELECT employee_id, m, id AS keeper FROM (
        SELECT s.*, row_number() OVER (PARTITION BY employee_id, m ORDER BY {keeper_order}) AS rn
        FROM s {{keeper_filter}}) WHERE rn = 1),
d AS (SELECT s.id FROM s JOIN g USING (employee_id, m) LEFT JOIN k USING (employee_id, m)
      WHERE k.keeper IS NULL OR s.id <> k.keeper)
SELECT p.id, p.employee_id, p.date,
       CASE WHEN d.id IS NOT NULL THEN 'custom' ELSE p.type END AS type,
       strftime(p.date, '%Y-%m') AS payment_month,
       CASE WHEN d.id IS NULL AND coalesce(p.type, 'salary') = 'salary'
            THEN strftime(p.date, '%Y-%m') END AS salary_month,
       d.id IS NOT NULL AS demoted
FROM p LEFT JOIN d ON d.id = p.id
"""


_LATEST = _repair_sql("created_at DESC, id DESC").replace(
    "{keeper_filter}", "WHERE created_at IS NOT NULL")
_MAX_ID = _repair_sql("id DESC").replace("{keeper_filter}", "")

REPAIR_SALARIES_LATEST_SQL = f"SELECT id, type, salary_month, demoted FROM ({_LATEST})"


def repair_salaries_max_id(spark: SparkSession, source: str) -> DataFrame:
    """Duplicate salaries demoted to custom, keeping only the highest id."""
    return ops.repair_salaries_max_id(ledger(spark, source, _REPAIR_COLS)) \
        .select("id", "type", "salary_month", "demoted")


REPAIR_SALARIES_MAX_ID_SQL = f"SELECT id, type, salary_month, demoted FROM ({_MAX_ID})"


def migrate_and_repair_ledger(spark: SparkSession, source: str) -> DataFrame:
    """The repaired ledger: backfilled, duplicates demoted keeping the latest created."""
    migrated = ops.migrate_payments(ledger(spark, source, _REPAIR_COLS))
    return ops.repair_salaries_latest(migrated).select(
        "id", "employee_id", "date", "type", "payment_month", "salary_month", "demoted")


MIGRATE_AND_REPAIR_LEDGER_SQL = _repair_sql("created_at DESC, id DESC",
                                            "coalesce(type, 'salary')").replace(
    "{keeper_filter}", "WHERE created_at IS NOT NULL")


def run_migration(spark: SparkSession, source: str, target: str) -> dict:
    """Migrate and repair the ledger, write it to ``target`` and report the
    duplicate groups before and after."""
    raw = ledger(spark, source)
    migrated = ops.migrate_payments(raw)
    before = ops.duplicate_salary_count(migrated).first()["groups"]
    repaired = ops.repair_salaries_latest(migrated)
    write_table(repaired.select(*LEDGER_COLUMNS, "demoted"), target,
                partition_by=["payment_month"])
    written = spark.read.parquet(target)
    after = ops.duplicate_salary_count(written).first()["groups"]
    return {"groups_before": before, "groups_after": after,
            "demoted": written.where("demoted").count()}


def max_references(spark: SparkSession, source: str) -> DataFrame:
    """Highest numeric reference counter per year prefix."""
    return ops.max_references(read_table(spark, source, "payments").select("reference"))


MAX_REFERENCES_SQL = """
SELECT split_part(reference, '-', 2) AS year,
       CAST(coalesce(max(CASE WHEN len(string_split(reference, '-')) = 3
                              AND regexp_full_match(split_part(reference, '-', 3), '[0-9]+')
                         THEN CAST(split_part(reference, '-', 3) AS DECIMAL(38,0)) END), 0) AS BIGINT) AS max_n
FROM payments WHERE reference LIKE 'PAY-%' AND len(string_split(reference, '-')) >= 2
GROUP BY 1
"""


def payments_before_hire(spark: SparkSession, source: str) -> DataFrame:
    """Payments dated before their employee's hire moment."""
    return ops.payments_before_hire(ledger(spark, source, ["id", "employee_id", "date"]),
                                    read_table(spark, source, "employees"))


PAYMENTS_BEFORE_HIRE_SQL = """
SELECT DISTINCT p.id, p.employee_id, p.date,
       coalesce(CAST(e.start_date AS TIMESTAMP), CAST(timezone('UTC', e.created_at) AS TIMESTAMP)) AS hire_at
FROM payments p JOIN employees e ON e.id = p.employee_id
WHERE CAST(p.date AS TIMESTAMP) < coalesce(CAST(e.start_date AS TIMESTAMP), CAST(timezone('UTC', e.created_at) AS TIMESTAMP))
"""


def _tables(spark, source):
    return {t: read_table(spark, source, t) for t in _TABLES}


def check_table_constraints(spark: SparkSession, source: str) -> DataFrame:
    """Stored rows breaking not-null, enum and length rules, in every payroll table."""
    return ops.check_table_constraints(_tables(spark, source))


def _constraint_sql() -> str:
    parts = []
    for table in _TABLES:
        key = ops.ROW_KEY.get(table, "id")
        for c in ops.NOT_NULL.get(table, []):
            parts.append(f"SELECT '{table}', CAST({key} AS VARCHAR), 'not_null:{c}' FROM {table} WHERE {c} IS NULL")
        for c, (allowed, _) in ops.ENUMS.get(table, {}).items():
            vals = ", ".join(f"'{v}'" for v in allowed)
            parts.append(f"SELECT '{table}', CAST({key} AS VARCHAR), 'enum:{c}' FROM {table} "
                         f"WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})")
        for c, limit in ops.MAX_LENGTH.get(table, {}).items():
            parts.append(f"SELECT '{table}', CAST({key} AS VARCHAR), 'length:{c}' FROM {table} "
                         f"WHERE length({c}) > {limit}")
    body = "\nUNION\n".join(parts)
    return f"SELECT col0 AS table_name, col1 AS row_id, col2 AS rule FROM ({body}) t(col0, col1, col2)"


CHECK_TABLE_CONSTRAINTS_SQL = _constraint_sql()


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Primary and unique key values held by more than one distinct row."""
    return ops.check_unique_keys(_tables(spark, source))


CHECK_UNIQUE_KEYS_SQL = """
WITH c AS (SELECT DISTINCT * FROM companies), u AS (SELECT DISTINCT * FROM users),
e AS (SELECT DISTINCT * FROM employees), p AS (SELECT DISTINCT * FROM payments),
s AS (SELECT DISTINCT * FROM app_settings),
k AS (
  SELECT 'companies' AS t, 'id' AS n, CAST(id AS VARCHAR) AS v FROM c WHERE id IS NOT NULL
  UNION ALL SELECT 'users', 'id', CAST(id AS VARCHAR) FROM u WHERE id IS NOT NULL
  UNION ALL SELECT 'employees', 'id', CAST(id AS VARCHAR) FROM e WHERE id IS NOT NULL
  UNION ALL SELECT 'payments', 'id', CAST(id AS VARCHAR) FROM p WHERE id IS NOT NULL
  UNION ALL SELECT 'users', 'email', email FROM u WHERE email IS NOT NULL
  UNION ALL SELECT 'payments', 'reference', reference FROM p WHERE reference IS NOT NULL
  UNION ALL SELECT 'payments', 'employee_id|month', CAST(employee_id AS VARCHAR) || '|' || strftime(date, '%Y-%m')
            FROM p WHERE coalesce(type, 'salary') = 'salary' AND employee_id IS NOT NULL AND date IS NOT NULL
  UNION ALL SELECT 'app_settings', 'key', key FROM s WHERE key IS NOT NULL)
SELECT t AS table_name, n AS key_name, v AS key_value, CAST(count(*) AS BIGINT) AS count
FROM k GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Company and employee references that point nowhere."""
    t = _tables(spark, source)
    return ops.check_foreign_keys(t["companies"], t["users"], t["employees"], t["payments"])


CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT 'users' AS child_table, 'company_id' AS "column", id AS row_id, company_id AS value
FROM users WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT id FROM companies WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'employees', 'company_id', id, company_id
FROM employees WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT id FROM companies WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'payments', 'employee_id', id, employee_id
FROM payments WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL)
"""


def ingest_ledger(spark: SparkSession, source: str) -> DataFrame:
    """The clean ledger of the raw export: copies once, types and months backfilled,
    rows breaking a rule left out (they go to the quarantine in ``run_ingest``)."""
    clean, _ = ops.clean_ledger(read_table(spark, source, "payments"))
    return clean


INGEST_LEDGER_SQL = """
WITH r AS (SELECT DISTINCT * FROM payments),
b AS (SELECT id, employee_id, amount_cfa, amount_usd, date, status, reference,
             coalesce(type, 'salary') AS type, strftime(date, '%Y-%m') AS payment_month,
             CASE WHEN coalesce(type, 'salary') = 'salary' THEN strftime(date, '%Y-%m') END AS salary_month,
             created_at, updated_at FROM r),
n AS (SELECT id, count(*) AS c FROM r GROUP BY id)
SELECT b.* FROM b JOIN n USING (id)
WHERE n.c = 1 AND amount_cfa IS NOT NULL AND amount_usd IS NOT NULL
  AND status IN ('paid', 'pending', 'processing') AND type IN ('salary', 'bonus', 'overtime', 'custom')
  AND coalesce(length(reference) <= 50, true)
"""


def run_ingest(spark: SparkSession, source: str, target: str) -> dict:
    """Ingest the raw export: write the clean ledger partitioned by month under
    ``target/ledger`` and the quarantine under ``target/quarantine``; report counts."""
    raw = read_table(spark, source, "payments")
    read_rows = F.count(F.lit(1))
    clean, quarantine = ops.clean_ledger(raw)
    write_table(clean, f"{target}/ledger", partition_by=["payment_month"])
    write_table(quarantine.select("id", "failed_rules", *[c for c in LEDGER_COLUMNS if c != "id"]),
                f"{target}/quarantine")
    return {"read": raw.agg(read_rows).first()[0],
            "kept": spark.read.parquet(f"{target}/ledger").count(),
            "quarantined": spark.read.parquet(f"{target}/quarantine").count()}


def read_table_payments(spark: SparkSession, source: str) -> DataFrame:
    """Every stored ledger row with its declared types, copies included."""
    return read_table(spark, source, "payments")


READ_TABLE_SQL = "SELECT * FROM payments"


def load_table(spark: SparkSession, source: str, now=NOW) -> DataFrame:
    """Inserted payments of the change log in ledger form with defaults filled."""
    return ops.load_inserts(changes(spark, source), now)


LOAD_TABLE_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM payment_changes WHERE op = 'insert'),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_id DESC) = 1)
SELECT payment_id AS id, employee_id, amount_cfa, amount_usd, date, coalesce(status, 'paid') AS status,
       reference, coalesce(type, 'salary') AS type, strftime(date, '%Y-%m') AS payment_month,
       CASE WHEN coalesce(type, 'salary') = 'salary' THEN strftime(date, '%Y-%m') END AS salary_month,
       TIMESTAMP '{NOW}' AS created_at, TIMESTAMP '{NOW}' AS updated_at
FROM l
"""


def run_payment_changes(spark: SparkSession, source: str, table: str) -> dict:
    """Apply to the ledger table ``table`` all logged changes after the last one applied to it.

    The first run creates the table from the ledger snapshot. A run that was stopped is
    simply repeated.
    """
    version, applied = last_commit(spark, table)
    if version < 0:
        create_table(ledger(spark, source, ops.MERGED_COLUMNS), table, changes(spark, source))
    else:
        apply_to_table(changes(spark, source).where(F.col("change_id") > applied), table, version + 1)
    version, last = last_commit(spark, table)
    return {"version": version, "applied_before": applied, "last_change": last}


def apply_payment_changes(spark: SparkSession, source: str) -> DataFrame:
    """The written ledger table after the change log, last change per payment winning."""
    table = new_output_dir(spark, "merged-ledger")
    run_payment_changes(spark, source, table)
    return ops.with_month_keys(read_ledger_table(spark, table))


APPLY_PAYMENT_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT id, employee_id, amount_cfa, amount_usd, date, status, reference, type FROM payments),
l AS (SELECT * FROM (SELECT DISTINCT * FROM payment_changes)
      QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_id DESC) = 1),
m AS (
  SELECT s.id, s.employee_id, s.amount_cfa, s.amount_usd, s.date, s.status, s.reference, s.type
  FROM s WHERE s.id NOT IN (SELECT payment_id FROM l)
  UNION ALL
  SELECT payment_id, employee_id, amount_cfa, amount_usd, date, status, reference, type
  FROM l WHERE op <> 'delete')
SELECT id, employee_id, amount_cfa, amount_usd, date, status, reference,
       coalesce(type, 'salary') AS type, strftime(date, '%Y-%m') AS payment_month,
       CASE WHEN coalesce(type, 'salary') = 'salary' THEN strftime(date, '%Y-%m') END AS salary_month
FROM m
"""


def run_write_table(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> dict:
    """Write the ledger in parts by month to ``target``; gives the rows written per month.

    Rows are counted as they pass to the files, which are not read again. ``fmt`` may be
    ``json`` for an export.
    """
    rows = ops.with_month_keys(ledger(spark, source))
    first, last = rows.agg(F.min("date"), F.max("date")).first()
    months = [] if first is None else [
        f"{n // 12}-{n % 12 + 1:02d}" for n in range(first.year * 12 + first.month - 1,
                                                    last.year * 12 + last.month)]
    written = Observation()
    counts = [F.count_if(F.col("payment_month") == m).alias(m) for m in months]
    write_table(rows.observe(written, F.count("*").alias("rows"), *counts), target,
                partition_by=["payment_month"], fmt=fmt)
    return {month: n for month, n in written.get.items() if n and month != "rows"}


def write_table_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Write the ledger by month to a new folder; one row per month with the rows written."""
    counts = run_write_table(spark, source, new_output_dir(spark, "ledger"))
    return spark.createDataFrame(list(counts.items()), "payment_month string, rows bigint")


WRITE_TABLE_SQL = """
SELECT strftime(date, '%Y-%m') AS payment_month, CAST(count(DISTINCT id) AS BIGINT) AS rows
FROM payments GROUP BY 1
"""
