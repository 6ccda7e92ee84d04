"""Month-end work: closing a month, payslips, changes in the salary bill, and the audit of changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payweave.functions import month_key
from payweave.operators.payroll_runs import first_of_month
from payweave.operators.quality import hire_moment, is_salary
from payweave.schemas import PAYMENT_TYPES, USD_SUM

#: Changes of one key whose running count one task takes, at most.
AUDIT_BLOCK = 1 << 16


def audit_payment_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """The rules that logged changes break: (change_id, payment_id, rule).

    Each change meets the ledger as the earlier ones left it, faulty ones included. What a change
    does to its own payment follows from that payment's previous row. Whether another payment holds
    its reference, or is a salary of its employee and month, is a running count of holders per key.
    """
    values = ["employee_id", "reference", "date", "type"]
    ledger = ledger.select(F.lit(None).cast("bigint").alias("change_id"), F.col("id").alias("payment_id"),
                           F.lit("ledger").alias("op"), *values)
    changes = changes.select("change_id", "payment_id", "op", *values)
    changed = ledger.join(changes.select("payment_id"), "payment_id", "left_semi").distinct()
    order = Window.partitionBy("payment_id").orderBy(F.asc_nulls_first("change_id"))
    rows = changed.unionByName(changes) \
        .withColumn("before", F.lag(F.struct("op", "employee_id", "reference")).over(order)) \
        .withColumn("ended_by", F.lead("change_id").over(order))
    return _own_faults(rows).unionByName(_collisions(ledger, changes, rows))


def _own_faults(rows):
    op, before = F.col("op"), F.col("before")
    exists = F.coalesce(before["op"] != "delete", F.lit(False))
    update = exists & (op == "update")
    rules = [F.when(exists & (op == "insert"), "payment_exists"),
             F.when(~exists & op.isin("update", "delete"), "payment_missing"),
             F.when(update & ~before["employee_id"].eqNullSafe(F.col("employee_id")), "employee_changed"),
             F.when(update & ~before["reference"].eqNullSafe(F.col("reference")), "reference_changed")]
    return rows.where("change_id is not null").select(
        "change_id", "payment_id", F.explode(F.array_compact(F.array(*rules))).alias("rule"))


def _held_keys() -> Column:
    """The keys that a payment holds: its reference, and a salary's employee and month."""
    month = month_key(F.col("date"))
    return F.array_compact(F.array(
        F.when(F.col("reference").isNotNull(),
               F.struct(F.lit("reference_taken").alias("rule"), F.col("reference").alias("key"))),
        F.when(is_salary(F.col("type")) & F.col("employee_id").isNotNull() & month.isNotNull(),
               F.struct(F.lit("duplicate_salary").alias("rule"),
                        F.concat_ws(" ", F.col("employee_id"), month).alias("key")))))


def _collisions(ledger, changes, rows):
    """Changes that give a payment a key which another payment holds at that moment.

    A version of a payment holds its keys from its own change to the payment's next one. Of the
    ledger only the holders of keys that changes name are counted; the named keys are looked up
    by hash, so that the ledger is not sorted for it. The changes of a key are counted in
    blocks, and a running sum over the blocks joins them up.
    """
    key = ["rule", "key"]
    none = F.lit(None).cast("bigint")
    named = changes.where("op != 'delete'").select(F.explode(_held_keys()).alias("held")).select("held.*")
    at_first = ledger.select(F.explode(_held_keys()).alias("held"), "payment_id").select("held.*", "payment_id") \
        .join(named.hint("shuffle_hash"), key, "left_semi").distinct() \
        .select(*key, none.alias("at"), F.lit(1).alias("step"), none.alias("payment_id"))
    start = F.when(F.col("change_id").isNotNull(),
                   F.struct(F.col("change_id").alias("at"), F.lit(1).alias("step"), "payment_id"))
    end = F.when(F.col("ended_by").isNotNull(),
                 F.struct(F.col("ended_by").alias("at"), F.lit(-1).alias("step"), none.alias("payment_id")))
    steps = rows.where("op != 'delete'") \
        .select(F.explode(_held_keys()).alias("held"), F.array_compact(F.array(start, end)).alias("steps")) \
        .select("held.*", F.inline("steps")).unionByName(at_first) \
        .groupBy(*key, "at").agg(F.sum("step").alias("step"), F.max("payment_id").alias("payment_id")) \
        .withColumn("block", F.coalesce(F.floor(F.col("at") / AUDIT_BLOCK), F.lit(-1)))
    so_far = Window.partitionBy(*key).orderBy("block")
    blocks = steps.groupBy(*key, "block").agg(F.sum("step").alias("total"),
                                              F.max("payment_id").alias("changed")) \
        .withColumn("held_before", F.sum("total").over(so_far) - F.col("total")) \
        .where("changed is not null").select(*key, "block", "held_before")
    within = Window.partitionBy(*key, "block").orderBy("at")
    return steps.join(blocks, [*key, "block"]) \
        .withColumn("holders", F.col("held_before") + F.sum("step").over(within)) \
        .where("payment_id is not null and holders > 1") \
        .select(F.col("at").alias("change_id"), "payment_id", "rule")


def close_ledger(ledger: DataFrame, month: str) -> DataFrame:
    """The ledger with every payment paid that was pending and due by the month's last day.

    ``settled`` marks the payments that this changed.
    """
    due = (F.col("status") == "pending") & (F.col("date") <= F.last_day(F.lit(first_of_month(month))))
    return ledger.withColumn("settled", F.coalesce(due, F.lit(False))) \
        .withColumn("status", F.when(F.col("settled"), "paid").otherwise(F.col("status")))


def month_report(closed: DataFrame, employees: DataFrame, companies: DataFrame, month: str) -> DataFrame:
    """What a closed month paid and left open, per company.

    Every company has a row, and so has the null company of employees who are unknown or whose
    company doesn't exist. Payments are first summed per employee, then joined.
    """
    start = F.lit(first_of_month(month))
    inside = F.col("date").between(start, F.last_day(start))
    paid = inside & F.coalesce(F.col("status") == "paid", F.lit(False))
    per_employee = closed.groupBy("employee_id").agg(
        F.count_if("settled").alias("settled"), F.count_if(paid).alias("paid"),
        F.sum(F.when(paid, F.col("amount_cfa"))).alias("total_cfa"),
        F.sum(F.when(paid, F.col("amount_usd"))).alias("total_usd"),
        F.count_if(inside & ~paid).alias("open"),
        F.count_if(inside & is_salary(F.col("type"))).alias("salaries"))
    hired = F.to_date(hire_moment(employees)) <= F.last_day(start)
    staff = employees.select(F.col("id").alias("employee_id"), "company_id",
                             F.coalesce(hired, F.lit(False)).alias("hired")) \
        .join(companies.select(F.col("id").alias("company_id"), F.lit(True).alias("exists")),
              "company_id", "left") \
        .select("employee_id", "hired", F.when(F.col("exists"), F.col("company_id")).alias("company_id"))
    salaries = F.coalesce("salaries", F.lit(0))
    sums = ["settled", "paid", "total_cfa", "total_usd", "open"]
    rows = per_employee.join(staff, "employee_id", "full").select(
        "company_id", *sums,
        ((salaries > 1) & F.col("employee_id").isNotNull()).cast("bigint").alias("duplicate_salaries"),
        (F.coalesce("hired", F.lit(False)) & (salaries == 0)).cast("bigint").alias("unpaid_employees"))
    nobody = closed.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("company_id"))
    every = companies.select(F.col("id").alias("company_id")).unionByName(nobody)
    sums += ["duplicate_salaries", "unpaid_employees"]
    return rows.unionByName(every, allowMissingColumns=True).groupBy("company_id").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast(USD_SUM if c == "total_usd" else "bigint").alias(c)
        for c in sums])


def explain_payroll_changes(ledger: DataFrame, employees: DataFrame) -> DataFrame:
    """Per company and month, how joiners, leavers and changed pay lead from one salary bill to the next.

    Each salary counts as new pay in its month and as old pay in the month after, so one
    aggregation sets an employee's two months side by side.
    """
    salaries = ledger.where(is_salary(F.col("type")) & F.col("date").isNotNull()) \
        .select("employee_id", F.trunc("date", "month").alias("month"), "amount_cfa")
    none = F.lit(None).cast("bigint")
    sides = F.array(F.struct("month", F.col("amount_cfa").alias("new"), none.alias("old")),
                    F.struct(F.add_months("month", 1).alias("month"), none.alias("new"),
                             F.col("amount_cfa").alias("old")))
    pay = salaries.select("employee_id", F.explode(sides).alias("s")) \
        .groupBy("employee_id", "s.month").agg(F.sum("s.new").alias("new"), F.sum("s.old").alias("old"))
    last = salaries.agg(F.max("month")).scalar()
    staff = employees.select(F.col("id").alias("employee_id"), "company_id")
    joined, left = F.col("old").isNull(), F.col("new").isNull()
    changed = F.col("old") != F.col("new")

    def total(amount, where=None):
        return F.coalesce(F.sum(amount if where is None else F.when(where, amount)), F.lit(0))

    return pay.where(F.col("month") <= last).join(staff, "employee_id", "left") \
        .groupBy("company_id", month_key(F.col("month")).alias("month")).agg(
            total(F.col("old")).alias("opening_cfa"),
            F.count_if(joined).alias("joiners"), total(F.col("new"), joined).alias("joined_cfa"),
            F.count_if(left).alias("leavers"), total(F.col("old"), left).alias("left_cfa"),
            F.count_if(changed).alias("changed"),
            total(F.col("new") - F.col("old"), changed).alias("changed_cfa"),
            total(F.col("new")).alias("closing_cfa"))


def payslips(ledger: DataFrame, employees: DataFrame) -> DataFrame:
    """What each employee was paid per month, by type, with running totals of the year.

    Unknown employees get payslips without company and name.
    """
    kind = F.coalesce("type", F.lit("salary"))
    months = ledger.where("status = 'paid'") \
        .groupBy("employee_id", month_key(F.col("date")).alias("month")).agg(
            *[F.coalesce(F.sum(F.when(kind == t, F.col("amount_cfa"))), F.lit(0)).alias(f"{t}_cfa")
              for t in PAYMENT_TYPES],
            F.sum("amount_cfa").alias("total_cfa"), F.sum("amount_usd").cast(USD_SUM).alias("total_usd"))
    # At most twelve rows make up an employee's year.
    year = Window.partitionBy("employee_id", F.substring("month", 1, 4)).orderBy("month")
    staff = employees.select(F.col("id").alias("employee_id"), "company_id", "name")
    return months.withColumn("year_cfa", F.sum("total_cfa").over(year)) \
        .withColumn("year_usd", F.sum("total_usd").over(year).cast(USD_SUM)) \
        .join(staff, "employee_id", "left") \
        .select("employee_id", "month", "company_id", "name", *[f"{t}_cfa" for t in PAYMENT_TYPES],
                "total_cfa", "total_usd", "year_cfa", "year_usd")
