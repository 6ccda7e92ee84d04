"""Admission jobs: validate, decide and number payment creation requests and
batches from the request log, and append the accepted payments to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.operators import admission as ops
from payweave.plans.defaults import AS_OF, NOW
from payweave.schemas import LEDGER_COLUMNS
from payweave.sources.tables import ledger, read_table, requests, write_table

_LEDGER_COLS = ["id", "employee_id", "date", "type", "reference"]


def validate_payment_requests(spark: SparkSession, source: str) -> DataFrame:
    """Input rules broken by each payment creation request."""
    return ops.validate_payment_requests(requests(spark, source))


def with_status(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Stored status of each dated payment creation request."""
    return ops.with_status(requests(spark, source), as_of)


def check_ownership(spark: SparkSession, source: str) -> DataFrame:
    """Whether each payment request's employee belongs to the caller's company."""
    return ops.check_ownership(requests(spark, source), read_table(spark, source, "employees"))


def salary_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Salary requests colliding with a ledger salary of the same employee and month."""
    return ops.salary_conflicts(requests(spark, source), ledger(spark, source, _LEDGER_COLS))


def assign_references(spark: SparkSession, source: str) -> DataFrame:
    """References for dated payment requests, all taken as accepted."""
    r = ops.payment_requests(requests(spark, source)).where(F.col("date").isNotNull())
    out = ops.assign_references(r, ledger(spark, source, _LEDGER_COLS), ["seq"])
    return out.select("seq", F.col("year").cast("int").alias("year"), "reference")


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    """New payment ids for all payment creation requests, in arrival order."""
    r = ops.payment_requests(requests(spark, source)).select("seq")
    return ops.assign_ids(r, read_table(spark, source, "payments").select("id"), ["seq"]) \
        .select("seq", "id")


ASSIGN_IDS_SQL = """
SELECT seq, (SELECT max(id) FROM payments) + row_number() OVER (ORDER BY seq) AS id
FROM (SELECT DISTINCT seq FROM api_requests WHERE method = 'POST' AND path = '/api/payments')
"""


def admit_payment_requests(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Outcome of every payment creation request, in arrival order."""
    out = ops.admit_payment_requests(requests(spark, source), ledger(spark, source, _LEDGER_COLS),
                                     read_table(spark, source, "employees"), as_of)
    return out.select("seq", "reason", "employee_id", "status", "type",
                      F.col("month").alias("payment_month"), "reference")


def admit_payment_batches(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Outcome of every batch item, in (seq, position) order."""
    out = ops.admit_payment_batches(requests(spark, source), ledger(spark, source, _LEDGER_COLS),
                                    read_table(spark, source, "employees"), as_of)
    return out.select("seq", "position", "employee_id", "reason", "status", "reference")


def batch_summary(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Per batch request: items, created, failed, success."""
    reqs = requests(spark, source)
    out = ops.admit_payment_batches(reqs, ledger(spark, source, _LEDGER_COLS),
                                    read_table(spark, source, "employees"), as_of)
    return ops.batch_summary(reqs, out)


def run_admission(spark: SparkSession, source: str, target: str, as_of=AS_OF,
                  now=NOW) -> dict:
    """Admit the logged payment requests and batches in arrival order and write under
    ``target``: ``admissions`` (all decided rows), ``outcomes`` (one row per single
    request), ``batch_outcomes``, ``batch_summary`` and ``ledger`` (the old ledger
    plus the accepted payments, partitioned by month)."""
    reqs, book = requests(spark, source), ledger(spark, source)
    write_table(ops.admit_in_order(reqs, book, read_table(spark, source, "employees"), as_of),
                f"{target}/admissions")
    decided = spark.read.parquet(f"{target}/admissions")
    single, listed = (decided.where(c) for c in ("position IS NULL", "position IS NOT NULL"))
    write_table(single.select("seq", "reason", "employee_id", "status", "type",
                              F.col("month").alias("payment_month"), "reference"),
                f"{target}/outcomes")
    write_table(listed.select("seq", "position", "employee_id", "reason", "status", "reference"),
                f"{target}/batch_outcomes")
    write_table(ops.batch_summary(reqs, listed), f"{target}/batch_summary")
    accepted = ops.assign_ids(decided.where("reason IS NULL"), book, ["seq", "position"])
    write_table(book.select(*LEDGER_COLUMNS).unionByName(
        ops.new_payment_rows(accepted, now).select(*LEDGER_COLUMNS)),
        f"{target}/ledger", partition_by=["payment_month"])
    return {"requests": single.count(), "accepted": single.where("reason IS NULL").count(),
            "batch_items": listed.count(),
            "batch_accepted": listed.where("reason IS NULL").count()}
