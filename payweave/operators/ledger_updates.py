"""Changes to existing payments: partial updates, deletions and settlement.

Partial updates are applied in arrival order, each to the ledger as earlier ones left it
(see ``operators.patches``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payweave.functions import strict_int
from payweave.sources.requests import of_route

DELETE_ROUTE = "DELETE /api/payments/{id}"
TRIGGER_ROUTE = "POST /api/scheduler/check-payments"


def _first_per_target(df: DataFrame, eligible: Column | None = None) -> DataFrame:
    """Add ``_first``: the lowest seq per payment_id among eligible rows."""
    src = df if eligible is None else df.where(eligible)
    firsts = src.groupBy("payment_id").agg(F.min("seq").alias("_first"))
    return df.join(firsts, "payment_id", "left")


def apply_payment_deletions(api_requests: DataFrame, ledger: DataFrame,
                            employees: DataFrame) -> DataFrame:
    """Outcome of each payment DELETE: deleted when the payment is the caller
    company's and no earlier request deleted it."""
    r = of_route(api_requests, DELETE_ROUTE).select(
        "seq", "company_id", strict_int(F.col("target")).alias("payment_id"))
    # Only the requested payments meet the employees.
    owners = ledger.select(F.col("id").alias("payment_id"), "employee_id") \
        .join(r.select("payment_id").distinct(), "payment_id", "left_semi") \
        .join(employees.select(F.col("id").alias("employee_id"), F.col("company_id").alias("_owner")),
              "employee_id").drop("employee_id")
    df = r.join(owners, "payment_id", "left")
    owned = F.coalesce(F.col("_owner") == F.col("company_id"), F.lit(False))
    df = _first_per_target(df.withColumn("_owned", owned), F.col("_owned"))
    deleted = F.coalesce(F.col("_owned") & (F.col("seq") == F.col("_first")), F.lit(False))
    return df.select("seq", "payment_id", deleted.alias("deleted"),
                     F.when(~deleted, F.lit("payment_not_found")).alias("reason"))


def due(as_of) -> Column:
    """Pending and dated on or before ``as_of``."""
    return (F.col("status") == "pending") & (F.col("date") <= F.lit(as_of))


def settle_due_payments(ledger: DataFrame, employees: DataFrame, as_of) -> DataFrame:
    """Pending payments dated on or before ``as_of``, with employee name and company."""
    emp = employees.select(F.col("id").alias("employee_id"),
                           F.col("name").alias("employee_name"), "company_id")
    return (ledger.where(due(as_of)).join(emp, "employee_id", "left")
            .select("id", "reference", "employee_id", "employee_name", "company_id", "date",
                    "amount_cfa", F.lit("paid").alias("outcome")))


def settled_ledger(ledger: DataFrame, as_of, now) -> DataFrame:
    """The ledger after settlement: due payments paid, their ``updated_at`` set.

    A projection of the ledger, so it needs no shuffle."""
    hit = due(as_of)
    return (ledger.withColumn("updated_at", F.when(hit, F.lit(now).cast("timestamp"))
                              .otherwise(F.col("updated_at")))
            .withColumn("status", F.when(hit, F.lit("paid")).otherwise(F.col("status"))))


def settlement_summary(ledger: DataFrame, as_of) -> DataFrame:
    """One row: processed, failed (0: one snapshot is read) and success."""
    return (ledger.where(due(as_of))
            .agg(F.count_distinct("id").alias("processed"))
            .select("processed", F.lit(0).cast("bigint").alias("failed"),
                    F.lit(True).alias("success")))


def replay_settlement_triggers(api_requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Which logged manual trigger settled each pending payment.

    A trigger settles every pending payment dated on or before its received
    date; so a payment of date D is settled by the lowest-seq trigger whose
    received date is on or after D. Triggers are reduced to one row per day,
    a running minimum over those days (latest first) gives, for each day,
    the first trigger reaching it, and the ledger joins that day table on
    its date.
    """
    triggers = (of_route(api_requests, TRIGGER_ROUTE)
                .groupBy(F.to_date("received_at").alias("day"))
                .agg(F.min("seq").alias("_seq")))
    pending = ledger.where(F.col("status") == "pending").select("id", "date")
    days = (pending.select(F.col("date").alias("d"), F.lit(True).alias("_p"))
            .unionByName(triggers.select(F.col("day").alias("d"), F.lit(False).alias("_p"))))
    span = (days.agg(F.min(F.when(F.col("_p"), F.col("d"))).alias("lo"),
                     F.max(F.when(~F.col("_p"), F.col("d"))).alias("hi"))
            .where(F.col("lo") <= F.col("hi")))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    later_first = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    reach = (calendar.join(triggers, "day", "left")
             .withColumn("settled_by", F.min("_seq").over(later_first))
             .where(F.col("settled_by").isNotNull())
             .select(F.col("day").alias("date"), "settled_by"))
    return pending.join(reach, "date", "inner").select("id", "date", "settled_by")


def settlement_trigger_counts(api_requests: DataFrame, settled: DataFrame) -> DataFrame:
    """Per logged manual trigger its counts, from the payments that ``replay_settlement_triggers``
    gives; failed is 0, since all triggers read one ledger."""
    counts = settled.groupBy(F.col("settled_by").alias("seq")).agg(F.count("*").alias("processed"))
    return of_route(api_requests, TRIGGER_ROUTE).select("seq").join(counts, "seq", "left").select(
        "seq", F.coalesce("processed", F.lit(0).cast("bigint")).alias("processed"),
        F.lit(0).cast("bigint").alias("failed"), F.lit(True).alias("success"))
