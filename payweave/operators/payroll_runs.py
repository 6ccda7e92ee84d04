"""Payroll over time: version histories, months without a salary, and a month's payroll."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payweave.functions import month_key, number_or_null, reason_chain
from payweave.operators.admission import assign_references
from payweave.operators.currency import snapshots
from payweave.operators.quality import hire_moment, is_salary

VERSION_VALUES = ["employee_id", "amount_cfa", "amount_usd", "date", "status", "reference", "type"]
PAID_VALUES = ["amount_cfa", "amount_usd", "status", "reference"]


def payment_history(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every payment: its ledger row, then what each insert or update made of it.

    A version lasts from ``from_change`` (null: the ledger row) to ``to_change``, the
    payment's next change of any kind; a delete ends a version and makes none.
    """
    rows = ledger.select(F.col("id").alias("payment_id"), F.lit(None).cast("bigint").alias("from_change"),
                         F.lit(True).alias("_made"), *VERSION_VALUES)
    logged = changes.select("payment_id", F.col("change_id").alias("from_change"),
                            (F.col("op") != "delete").alias("_made"), *VERSION_VALUES)
    order = Window.partitionBy("payment_id").orderBy(F.asc_nulls_first("from_change"))
    return (rows.unionByName(logged)
            .withColumn("to_change", F.lead("from_change").over(order))
            .withColumn("version", F.count_if("_made").over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .where("_made").withColumn("type", F.coalesce("type", F.lit("salary")))
            .select("payment_id", "version", "from_change", "to_change", *VERSION_VALUES))


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _month_text(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def unpaid_salary_months(employees: DataFrame, ledger: DataFrame, until: str) -> DataFrame:
    """Unbroken runs of months from an employee's hire to ``until`` in which no salary is dated.

    Runs are the gaps between an employee's distinct paid months, with the month before the
    hire and the one after ``until`` as borders, so no calendar is laid out per employee.
    """
    last = _month_number(F.lit(first_of_month(until)))
    hired = _month_number(F.to_date(hire_moment(employees)))
    staff = employees.select(F.col("id").alias("employee_id"), "company_id", hired.alias("_hired")) \
        .where(F.col("_hired") <= last)
    paid = ledger.where(is_salary(F.col("type"))) \
        .select("employee_id", _month_number(F.col("date")).alias("_month")).distinct()
    paid = paid.join(staff, "employee_id").where(F.col("_month").between(F.col("_hired"), last))
    borders = staff.withColumn("_month", F.explode(F.array(F.col("_hired") - 1, last + 1)))
    next_one = F.lead("_month").over(Window.partitionBy("employee_id").orderBy("_month"))
    months = F.col("_next") - F.col("_month") - 1
    return (paid.unionByName(borders).withColumn("_next", next_one).where(months > 0)
            .select("employee_id", "company_id", _month_text(F.col("_month") + 1).alias("first_month"),
                    _month_text(F.col("_next") - 1).alias("last_month"),
                    months.cast("bigint").alias("months")))


def first_of_month(month: str) -> dt.date:
    """The first day of a month written ``yyyy-MM``."""
    return dt.datetime.strptime(month, "%Y-%m").date()


def pay_monthly_salaries(employees: DataFrame, ledger: DataFrame, month: str, as_of) -> DataFrame:
    """Stored salaries of all employees with a company, due on the month's last day.

    Refused rows (no valid salary, hired later, month already paid) have a ``reason`` and no
    values. Paid ones continue the year's reference numbers in order of employee id.
    """
    start = F.lit(first_of_month(month))
    pay_date = F.last_day(start)
    held = (ledger.where(is_salary(F.col("type")) & F.col("date").between(start, pay_date))
            .select("employee_id", F.lit(True).alias("_paid")).distinct())
    no_salary = ~F.coalesce((F.col("salary_cfa") > 0) & (F.col("salary_usd") > 0), F.lit(False))
    rows = (employees.where("company_id is not null")
            .select(F.col("id").alias("employee_id"), "company_id", "salary_cfa", "salary_usd",
                    hire_moment(employees).alias("_hire_at"), pay_date.alias("date"))
            .join(held, "employee_id", "left")
            .withColumn("reason", reason_chain(
                (no_salary, "invalid_input"),
                (F.coalesce(F.col("date").cast("timestamp") < F.col("_hire_at"), F.lit(False)),
                 "before_hire_date"),
                (F.coalesce("_paid", F.lit(False)), "duplicate_salary"))))
    paid = F.col("reason").isNull()
    rows = assign_references(rows, ledger, ["employee_id"], paid)
    status = F.when(F.col("date") > F.lit(as_of), "pending").otherwise("paid")
    return rows.select("employee_id", "company_id", "reason",
                       F.when(paid, F.col("salary_cfa")).alias("amount_cfa"),
                       F.when(paid, F.col("salary_usd")).alias("amount_usd"),
                       F.when(paid, status).alias("status"), "reference")


def monthly_salary_payments(outcomes: DataFrame, month: str, now) -> DataFrame:
    """Ledger rows, still without ids, of the salaries that a month's payroll pays."""
    stamp, paid_month = F.lit(now).cast("timestamp"), F.lit(month)
    return outcomes.where("reason is null").select(
        "employee_id", *PAID_VALUES, F.last_day(F.lit(first_of_month(month))).alias("date"),
        F.lit("salary").alias("type"), paid_month.alias("payment_month"),
        paid_month.alias("salary_month"), stamp.alias("created_at"), stamp.alias("updated_at"))


def compare_payment_amounts(ledger: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each payment's francs per dollar beside the market rate of its day.

    The snapshot is the last one fetched before the day ended. Snapshots are first reduced
    to one per day, so the running search for earlier ones covers days, not payments.
    """
    rate = number_or_null(F.from_json("payload", "data map<string,string>").getField("data")["XOF"])
    by_day = (snapshots(payloads.where(F.col("base") == "USD"))
              .select("fetched_at", F.when((rate > 0) & (rate < float("inf")), rate).alias("rate"))
              .groupBy(F.to_date("fetched_at").alias("date"))
              .agg(F.max(F.struct("fetched_at", "rate")).alias("_snapshot")))
    days = ledger.select("date").distinct().join(by_day, "date", "full")
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = days.select("date", F.last("_snapshot", ignorenulls=True).over(so_far).alias("_snapshot"))
    implied = F.col("amount_cfa").cast("double") / F.when(F.col("amount_usd") != 0,
                                                          F.col("amount_usd").cast("double"))
    return (ledger.join(current, "date", "left")
            .select("id", "date", implied.alias("implied_rate"),
                    F.col("_snapshot.fetched_at").alias("fetched_at"),
                    F.col("_snapshot.rate").alias("market_rate"))
            .withColumn("ratio", F.col("implied_rate") / F.col("market_rate")))
