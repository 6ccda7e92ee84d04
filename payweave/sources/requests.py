"""The request log as typed request rows.

Each logged call has a method, a path, an optional JSON query object and an
optional JSON body. ``routed`` adds the route template (numeric path
segments become ``{id}``, a settings key becomes ``{key}``), the path target
and the parsed body and query as structs of text fields. A field holds the
value exactly as sent: strings as they are, numbers as their decimal text,
lists and objects as JSON text; absent and JSON null both give null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweave.functions import js_number_text

# camelCase body fields the service reads, and the snake_case columns they feed.
BODY_FIELDS = {
    "employeeId": "employee_id",
    "employeeIds": "employee_ids",
    "amountCFA": "amount_cfa",
    "amountUSD": "amount_usd",
    "date": "date",
    "status": "status",
    "type": "type",
    "name": "name",
    "email": "email",
    "phone": "phone",
    "position": "position",
    "contract": "contract",
    "startDate": "start_date",
    "salaryCFA": "salary_cfa",
    "salaryUSD": "salary_usd",
    "address": "address",
    "firstName": "first_name",
    "lastName": "last_name",
    "companyName": "company_name",
    "companyAddress": "company_address",
    "value": "value",
}

# Query-string parameters, as the log stores them (a JSON object of strings).
QUERY_FIELDS = ["from", "to", "amount", "base", "symbols", "search", "employeeId",
                "months", "days"]

_BODY_SCHEMA = ", ".join(f"`{k}` string" for k in BODY_FIELDS)
_QUERY_SCHEMA = ", ".join(f"`{k}` string" for k in QUERY_FIELDS)

SETTINGS_PREFIX = "/api/settings/"


def is_json_object(c: Column) -> Column:
    """True when the text is one JSON object with nothing after it."""
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.json_object_keys(c).isNotNull() & F.coalesce(alone, F.lit(False))


def route_of(method: Column, path: Column) -> tuple[Column, Column]:
    """(route, target): the route template and the text of the templated segment."""
    settings_key = F.when(
        path.startswith(SETTINGS_PREFIX) & (path != F.lit(SETTINGS_PREFIX + "exchange-rate"))
        & (F.length(path) > len(SETTINGS_PREFIX)),
        F.substring(path, F.lit(len(SETTINGS_PREFIX) + 1), F.length(path)))
    segments = F.split(path, "/")
    templated = F.array_join(
        F.transform(segments, lambda s: F.when(s.rlike(r"^[0-9]+\z"), F.lit("{id}")).otherwise(s)),
        "/")
    numeric = F.filter(segments, lambda s: s.rlike(r"^[0-9]+\z"))
    route = F.concat_ws(" ", method, F.when(settings_key.isNotNull(),
                                            F.lit(SETTINGS_PREFIX + "{key}")).otherwise(templated))
    target = F.coalesce(settings_key, F.element_at(numeric, -1))
    return route, F.when(settings_key.isNotNull() | (F.size(numeric) > 0), target)


def routed(api_requests: DataFrame) -> DataFrame:
    """Requests with ``route``, ``target``, ``body_ok``, ``query_ok``, ``b`` and ``q``."""
    route, target = route_of(F.col("method"), F.col("path"))
    return (api_requests
            .withColumn("route", route)
            .withColumn("target", target)
            .withColumn("body_ok", F.col("body").isNull() | is_json_object(F.col("body")))
            .withColumn("query_ok", F.col("query").isNull() | is_json_object(F.col("query")))
            .withColumn("b", F.from_json("body", _BODY_SCHEMA))
            .withColumn("q", F.from_json("query", _QUERY_SCHEMA)))


def of_route(api_requests: DataFrame, *routes: str) -> DataFrame:
    """Routed requests of the given routes, e.g. ``'POST /api/payments'``.

    Method and the fixed part of the path are compared as stored, so that the scan can
    skip other requests before anything is parsed.
    """
    wanted = F.lit(False)
    for route in routes:
        method, path = route.split(" ", 1)
        fixed = path.split("{")[0]
        matches = F.col("path") == path if fixed == path else F.col("path").startswith(fixed)
        wanted = wanted | ((F.col("method") == method) & matches)
    return routed(api_requests.where(wanted)).where(F.col("route").isin(list(routes)))


def body(field: str) -> Column:
    """A body field by its camelCase name."""
    return F.col("b").getField(field)


def sent_text(field: str) -> Column:
    """The text of a body field: strings as sent, numbers in shortest decimal form."""
    value = F.try_variant_get(F.try_parse_json(F.col("body")), f"$.{field}", "variant")
    kind = F.schema_of_variant(value)
    is_number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "DOUBLE", "FLOAT",
                                                       "SMALLINT", "TINYINT")
    return F.when(is_number, js_number_text(body(field))).otherwise(body(field))


def query(field: str) -> Column:
    return F.col("q").getField(field)


def parse_requests(api_requests: DataFrame) -> DataFrame:
    """Typed request columns for every logged request (one row per request).

    ``parsed`` is false when a present body or query is not a JSON object; the
    body fields are null then.
    """
    df = routed(api_requests)
    cols = ["employeeId", "amountCFA", "amountUSD", "date", "status", "type", "name",
            "email", "phone", "position", "contract"]
    return df.select(
        "seq", "route", "target",
        (F.col("body_ok") & F.col("query_ok")).alias("parsed"),
        *[F.when(F.col("body_ok"), sent_text(c)).alias(BODY_FIELDS[c]) for c in cols])


def split_parsed(api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed requests, rejected requests): rejects keep the raw row."""
    df = routed(api_requests)
    ok = F.col("body_ok") & F.col("query_ok")
    parsed = parse_requests(api_requests)
    rejects = df.where(~ok).select(*api_requests.columns)
    return parsed, rejects
