"""Partial updates of payments, in arrival order.

An update changes what later ones find: their payment's values, and the months in which
its employee already has a salary. Everything that does not depend on earlier updates is
decided with column expressions. The rest is replayed by tasks that read the updates in
order and keep only the payments and salary months that they name: payments that are or
may become salaries meet by employee, all others stand alone, so that an employee with
very many other payments is no single group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweave.functions import (exact_amount, month_key, number_or_null, reason_chain, strict_date,
                                strict_int)
from payweave.operators.admission import decide_status
from payweave.operators.quality import hire_moment, is_salary
from payweave.schemas import PAYMENT_STATUSES, PAYMENT_TYPES, USD
from payweave.session import stored
from payweave.sources.requests import body, of_route

PATCH_ROUTE = "PUT /api/payments/{id}"
VALUES = ["amount_cfa", "amount_usd", "date", "status", "type"]
_OUTCOME = "seq bigint, payment_id bigint, reason string, amount_cfa bigint, " \
           "amount_usd decimal(12,2), date date, status string, type string, reference string"
_ARROW = pa.schema([
    ("seq", pa.int64()), ("payment_id", pa.int64()), ("reason", pa.string()), ("amount_cfa", pa.int64()),
    ("amount_usd", pa.decimal128(12, 2)), ("date", pa.date32()), ("status", pa.string()),
    ("type", pa.string()), ("reference", pa.string())])


def _sent(text: Column) -> Column:
    return text.isNotNull() & (text != "")


def payment_patches(api_requests: DataFrame, as_of: Column) -> DataFrame:
    """Update requests with the new value of each field; null means that the old one stays.

    ``bad_value`` marks amounts, dates, types and statuses that the ledger can't hold.
    """
    r = of_route(api_requests, PATCH_ROUTE)
    cfa, usd, date, kind = (body(f) for f in ("amountCFA", "amountUSD", "date", "type"))
    new_date = strict_date(date)
    # An empty status counts as sent unless a date comes with it.
    status = F.when(_sent(date), decide_status(new_date, body("status"), as_of)).otherwise(body("status"))
    bad, amounts = ~F.coalesce(status.isin(PAYMENT_STATUSES), F.lit(True)), []
    for text, stored_as in ((cfa, "bigint"), (usd, USD)):
        changes = _sent(text) & F.coalesce(number_or_null(text) != 0, F.lit(True))
        amounts.append(F.when(changes, exact_amount(text, stored_as)))
        bad = bad | (changes & exact_amount(text, stored_as).isNull())
    bad = bad | (_sent(date) & new_date.isNull()) | (_sent(kind) & ~kind.isin(PAYMENT_TYPES))
    return r.select(
        "seq", "company_id", strict_int(F.col("target")).alias("payment_id"), "body_ok",
        amounts[0].alias("new_amount_cfa"), amounts[1].alias("new_amount_usd"),
        new_date.alias("new_date"), F.coalesce(_sent(date), F.lit(False)).alias("date_sent"),
        status.alias("new_status"), F.when(_sent(kind), kind).alias("new_type"),
        F.coalesce(bad, F.lit(False)).alias("bad_value"))


def apply_payment_patches(api_requests: DataFrame, ledger: DataFrame, employees: DataFrame,
                          as_of) -> DataFrame:
    """The payment's values after each update, or nulls with the reason why it was refused.

    Absent, null, empty and zero fields keep the old value; negative amounts are stored. A
    sent date decides the status anew. The reference never changes. Copies of a payment in the
    ledger count once.
    """
    r = payment_patches(api_requests, as_of if isinstance(as_of, Column) else F.lit(as_of))
    emp = employees.select(F.col("id").alias("employee_id"), F.col("company_id").alias("_owner"),
                           hire_moment(employees).alias("_hire_at"))
    # The search starts from the named payments: few of a large ledger. Copies go after it, so
    # that the ledger is moved once.
    book = (ledger.select(F.col("id").alias("payment_id"), "employee_id", "reference", *VALUES)
            .join(r.select("payment_id").distinct(), "payment_id", "left_semi").distinct()
            .join(emp, "employee_id", "left").withColumn("type", F.coalesce("type", F.lit("salary"))))
    found = F.coalesce(F.col("_owner") == F.col("company_id"), F.lit(False))
    early = F.coalesce(F.col("new_date").cast("timestamp") < F.col("_hire_at"), F.lit(False))
    r = r.join(book, "payment_id", "left").withColumn("reason", reason_chain(
        (~F.col("body_ok"), "invalid_input"), (~found, "payment_not_found"), (early, "before_hire_date")))
    # Several steps read the updates with their payments; each would search the ledger again.
    r = stored(r.drop("company_id", "body_ok", "_owner", "_hire_at"), "payment-patches")
    refused = r.where("reason is not null").select("seq", "payment_id", "reason")
    return _replayed(r.where("reason is null"), ledger) \
        .unionByName(refused, allowMissingColumns=True)


def _replayed(patches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Outcomes of updates that depend on earlier ones."""
    salary = F.coalesce(F.col("new_type") == "salary", F.lit(False)) | (F.col("type") == "salary")
    maybe = patches.groupBy("payment_id").agg(F.max(salary).alias("may_be_salary"))
    patches = patches.join(maybe, "payment_id").withColumn(
        "by_employee", F.when(F.col("may_be_salary"), F.col("employee_id"))) \
        .withColumn("by_payment", F.when(~F.col("may_be_salary"), F.col("payment_id")))
    months = patches.where("may_be_salary").select(
        "employee_id", F.explode(F.array("date", "new_date")).alias("date")) \
        .select("employee_id", month_key(F.col("date")).alias("month")).dropna().distinct()
    held = (ledger.where(is_salary(F.col("type")))
            .select("id", "employee_id", month_key(F.col("date")).alias("month"))
            .join(months, ["employee_id", "month"], "left_semi").distinct()
            .groupBy("employee_id", "month").agg(F.count("*").alias("salaries")))
    held = held.withColumnRenamed("employee_id", "by_employee")
    columns = ["by_employee", "by_payment", "seq", "payment_id", "reference", "bad_value", "date_sent",
               *VALUES, *[f"new_{c}" for c in VALUES]]
    # Months have no seq and therefore come first in their group.
    return patches.select(*columns).unionByName(held, allowMissingColumns=True) \
        .repartition("by_employee", "by_payment") \
        .sortWithinPartitions("by_employee", "by_payment", "seq").mapInArrow(_replay, _OUTCOME)


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, payments, salaries = None, {}, {}
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if group != (row["by_employee"], row["by_payment"]):
                group, payments, salaries = (row["by_employee"], row["by_payment"]), {}, {}
            if row["seq"] is None:
                salaries[row["month"]] = row["salaries"]
                continue
            old = payments.get(row["payment_id"]) or {c: row[c] for c in VALUES}
            new = {c: old[c] if row[f"new_{c}"] is None else row[f"new_{c}"] for c in VALUES}
            if row["date_sent"]:
                new["date"] = row["new_date"]
            before, after = _salary_month(old), _salary_month(new)
            outcome = {"seq": row["seq"], "payment_id": row["payment_id"]}
            if after and salaries.get(after, 0) > (before == after):
                out.append(outcome | {"reason": "duplicate_salary"})
            elif row["bad_value"] or new["status"] not in PAYMENT_STATUSES \
                    or new["type"] not in PAYMENT_TYPES:
                out.append(outcome | {"reason": "constraint_violation"})
            else:
                for month, change in ((before, -1), (after, 1)):
                    if month:
                        salaries[month] = salaries.get(month, 0) + change
                payments[row["payment_id"]] = new
                out.append(outcome | new | {"reference": row["reference"]})
        yield pa.RecordBatch.from_pylist(out, _ARROW)


def _salary_month(payment: dict) -> str | None:
    return f"{payment['date']:%Y-%m}" if payment["type"] == "salary" and payment["date"] else None


def patched_ledger(ledger: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """The ledger after all accepted updates, with ``updated_at`` set on the changed payments."""
    last = outcomes.where("reason is null").groupBy(F.col("payment_id").alias("id")) \
        .agg(F.max_by(F.struct(*VALUES), "seq").alias("new"))
    hit = F.col("new").isNotNull()
    df = ledger.join(last, "id", "left").withColumns(
        {c: F.when(hit, F.col("new").getField(c)).otherwise(F.col(c)) for c in VALUES}
        | {"updated_at": F.when(hit, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at"))})
    month = month_key(F.col("date"))
    return df.withColumn("payment_month", month) \
        .withColumn("salary_month", F.when(is_salary(F.col("type")), month)).select(*ledger.columns)
