"""Jobs changing existing payments: patches, deletions, settlement runs and the
replay of logged settlement triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.operators import ledger_updates as ops
from payweave.operators import patches
from payweave.plans.defaults import AS_OF, NOW
from payweave.sources.tables import ledger, read_table, requests, write_table


def apply_payment_patches(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Merged values of each logged payment patch, or the reason it was refused."""
    return patches.apply_payment_patches(requests(spark, source), read_table(spark, source, "payments"),
                                         read_table(spark, source, "employees"), as_of)


def run_patches(spark: SparkSession, source: str, target: str, as_of=AS_OF, now=NOW) -> dict:
    """Apply the logged patches; write outcomes and the updated ledger under ``target``."""
    book = ledger(spark, source)
    write_table(patches.apply_payment_patches(requests(spark, source), book,
                                              read_table(spark, source, "employees"), as_of),
                f"{target}/outcomes")
    outcomes = spark.read.parquet(f"{target}/outcomes")
    write_table(patches.patched_ledger(book, outcomes, now), f"{target}/ledger",
                partition_by=["payment_month"])
    return {"patches": outcomes.count(), "applied": outcomes.where("reason IS NULL").count()}


def apply_payment_deletions(spark: SparkSession, source: str) -> DataFrame:
    """Outcome of each logged payment deletion."""
    return ops.apply_payment_deletions(requests(spark, source),
                                       ledger(spark, source, ["id", "employee_id"]),
                                       read_table(spark, source, "employees"))


APPLY_PAYMENT_DELETIONS_SQL = """
WITH r AS (SELECT DISTINCT seq, company_id, path FROM api_requests
           WHERE method = 'DELETE' AND regexp_full_match(path, '/api/payments/[0-9]+')),
q AS (SELECT seq, company_id, TRY_CAST(split_part(path, '/', 4) AS BIGINT) AS payment_id FROM r),
o AS (SELECT q.*, e.company_id IS NOT NULL AND e.company_id = q.company_id AS owned
      FROM q LEFT JOIN (SELECT DISTINCT id, employee_id FROM payments) p ON p.id = q.payment_id
      LEFT JOIN employees e ON e.id = p.employee_id),
f AS (SELECT payment_id, min(seq) AS first FROM o WHERE owned GROUP BY 1)
SELECT o.seq, o.payment_id, coalesce(o.owned AND o.seq = f.first, false) AS deleted,
       CASE WHEN coalesce(o.owned AND o.seq = f.first, false) THEN NULL ELSE 'payment_not_found' END AS reason
FROM o LEFT JOIN f USING (payment_id)
"""


def run_deletions(spark: SparkSession, source: str, target: str) -> dict:
    """Delete the logged payments; write outcomes and the remaining ledger."""
    book = ledger(spark, source)
    out = ops.apply_payment_deletions(requests(spark, source), book,
                                      read_table(spark, source, "employees"))
    write_table(out, f"{target}/outcomes")
    gone = spark.read.parquet(f"{target}/outcomes").where("deleted") \
        .select(F.col("payment_id").alias("id"))
    write_table(book.join(gone, "id", "left_anti"), f"{target}/ledger",
                partition_by=["payment_month"])
    return {"deleted": gone.count()}


def settle_due_payments(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """What an hourly sweep at ``as_of`` settles, with employee names."""
    book = ledger(spark, source, ["id", "employee_id", "status", "date", "reference", "amount_cfa"],
                  ops.due(as_of))
    return ops.settle_due_payments(book, read_table(spark, source, "employees"), as_of)


SETTLE_DUE_PAYMENTS_SQL = f"""
SELECT p.id, p.reference, p.employee_id, e.name AS employee_name, e.company_id, p.date,
       p.amount_cfa, 'paid' AS outcome
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN employees e ON e.id = p.employee_id
WHERE p.status = 'pending' AND p.date <= DATE '{AS_OF}'
"""


def run_settlement(spark: SparkSession, source: str, target: str, as_of=AS_OF,
                   now=NOW) -> dict:
    """One settlement run: write the settled ledger and the details; report counts."""
    book = ledger(spark, source)
    details = ops.settle_due_payments(book, read_table(spark, source, "employees"), as_of)
    write_table(details, f"{target}/settled")
    write_table(ops.settled_ledger(book, as_of, now), f"{target}/ledger",
                partition_by=["payment_month"])
    summary = ops.settlement_summary(spark.read.parquet(f"{target}/settled")
                                     .withColumn("status", F.lit("pending")), as_of).first()
    return summary.asDict()


def settlement_summary(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Counts of one settlement run at ``as_of``."""
    return ops.settlement_summary(ledger(spark, source, ["id", "status", "date"], ops.due(as_of)),
                                  as_of)


SETTLEMENT_SUMMARY_SQL = f"""
SELECT CAST(count(DISTINCT id) AS BIGINT) AS processed, CAST(0 AS BIGINT) AS failed, true AS success
FROM payments WHERE status = 'pending' AND date <= DATE '{AS_OF}'
"""


def replay_settlement_triggers(spark: SparkSession, source: str) -> DataFrame:
    """Which logged manual trigger settled each pending payment."""
    return ops.replay_settlement_triggers(
        requests(spark, source),
        ledger(spark, source, ["id", "status", "date"], F.col("status") == "pending"))


REPLAY_SETTLEMENT_TRIGGERS_SQL = """
WITH t AS (SELECT DISTINCT seq, CAST(timezone('UTC', received_at) AS DATE) AS day FROM api_requests
           WHERE method = 'POST' AND path = '/api/scheduler/check-payments'),
p AS (SELECT DISTINCT id, date FROM payments WHERE status = 'pending')
SELECT p.id, p.date, min(t.seq) AS settled_by FROM p JOIN t ON t.day >= p.date GROUP BY 1, 2
"""


def settlement_trigger_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per logged manual trigger the payments it settled, none included."""
    return ops.settlement_trigger_counts(requests(spark, source),
                                         replay_settlement_triggers(spark, source))


SETTLEMENT_TRIGGER_COUNTS_SQL = f"""
WITH settled AS ({REPLAY_SETTLEMENT_TRIGGERS_SQL})
SELECT t.seq, CAST(count(s.id) AS BIGINT) AS processed, CAST(0 AS BIGINT) AS failed, true AS success
FROM (SELECT DISTINCT seq FROM api_requests
      WHERE method = 'POST' AND path = '/api/scheduler/check-payments') t
LEFT JOIN settled s ON s.settled_by = t.seq GROUP BY 1
"""
