"""Admission of payment requests: input checks, ownership, hire date, status,
one salary per employee and month, references and ids.

The service admits requests one at a time; here a whole log is admitted at
once with the same outcome. Per (employee, month) the *winner* is the first
salary request, in arrival order, that passes every other rule; a salary
request that passes the input, ownership and hire-date checks is a
duplicate when the ledger already holds that month or it comes after the
winner. A rejected request therefore never takes a month or a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweave.functions import (exact_amount, month_key, number_or_null, reason_chain, strict_date,
                                strict_int)
from payweave.operators.numbering import number_in_order
from payweave.operators.quality import hire_moment, is_salary, max_references
from payweave.schemas import PAYMENT_STATUSES, PAYMENT_TYPES, USD
from payweave.session import stored
from payweave.sources.requests import body, of_route

CREATE_ROUTE = "POST /api/payments"
BATCH_ROUTE = "POST /api/payments/batch"


def _amount_ok(c: Column) -> Column:
    n = number_or_null(c)
    return F.coalesce(n > 0, F.lit(False))


def typed_payment_fields(with_employee: bool = True) -> list[Column]:
    """Typed payment fields of a parsed body (null when the body did not parse)."""
    ok = F.col("body_ok")
    employee = [F.when(ok, strict_int(body("employeeId"))).alias("employee_id")]
    return (employee if with_employee else []) + [
        F.when(ok, _amount_ok(body("amountCFA"))).alias("_cfa_ok"),
        F.when(ok, _amount_ok(body("amountUSD"))).alias("_usd_ok"),
        F.when(ok, exact_amount(body("amountCFA"), "bigint")).alias("_cfa"),
        F.when(ok, exact_amount(body("amountUSD"), USD)).alias("_usd"),
        F.when(ok, strict_date(body("date"))).alias("date"),
        F.when(ok, body("status")).alias("status_sent"),
        F.when(ok, body("type")).alias("type_sent"),
    ]


def payment_requests(api_requests: DataFrame) -> DataFrame:
    """POST /api/payments requests with typed fields, one row per request."""
    return of_route(api_requests, CREATE_ROUTE).select(
        "seq", "received_at", "user_id", "company_id", "body_ok", *typed_payment_fields())


def validate_payment_requests(api_requests: DataFrame) -> DataFrame:
    """Every input rule each payment creation request breaks, in a fixed order."""
    r = payment_requests(api_requests)
    errors = F.when(~F.col("body_ok"), F.array(F.lit("invalid_json"))).otherwise(
        F.array_compact(F.array(
            F.when(F.col("employee_id").isNull() | (F.col("employee_id") == 0),
                   F.lit("employee_id_required")),
            F.when(~F.col("_cfa_ok"), F.lit("amount_cfa_invalid")),
            F.when(~F.col("_usd_ok"), F.lit("amount_usd_invalid")),
            F.when(F.col("date").isNull(), F.lit("date_invalid")))))
    return r.select("seq", errors.alias("errors"), (F.size(errors) == 0).alias("valid"))


def input_invalid() -> Column:
    return (~F.col("body_ok") | F.col("employee_id").isNull() | (F.col("employee_id") == 0)
            | ~F.col("_cfa_ok") | ~F.col("_usd_ok") | F.col("date").isNull())


def decide_status(date: Column, sent: Column, as_of: Column) -> Column:
    """Pending for a future date; otherwise the sent status, absent or empty meaning paid."""
    return F.when(date > as_of, F.lit("pending")).when(
        sent.isNull() | (sent == ""), F.lit("paid")).otherwise(sent)


def with_status(api_requests: DataFrame, as_of) -> DataFrame:
    """The status each parseable, dated payment request would be stored with."""
    r = payment_requests(api_requests).where(F.col("body_ok") & F.col("date").isNotNull())
    return r.select("seq", "date",
                    decide_status(F.col("date"), F.col("status_sent"), F.lit(as_of)).alias("status"))


def _employees_for_check(employees: DataFrame) -> DataFrame:
    return employees.select(F.col("id").alias("employee_id"),
                            F.col("company_id").alias("_emp_company"),
                            hire_moment(employees).alias("_hire_at"))


def check_ownership(api_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Whether each payment request's employee belongs to the caller's company."""
    r = payment_requests(api_requests).where(
        F.col("body_ok") & F.col("employee_id").isNotNull() & (F.col("employee_id") != 0))
    emp = employees.select(F.col("id").alias("employee_id"), F.col("company_id").alias("_ec"))
    return (r.join(emp, "employee_id", "left")
            .select("seq", "employee_id",
                    F.coalesce(F.col("_ec") == F.col("company_id"), F.lit(False)).alias("owned")))


def ledger_salary_keys(ledger: DataFrame) -> DataFrame:
    """Distinct (employee_id, month) holding a salary in the ledger, null types included."""
    return (ledger.where(is_salary(F.col("type")))
            .select("employee_id", month_key(F.col("date")).alias("month")).distinct())


def condensed_ledger(ledger: DataFrame) -> DataFrame:
    """A few rows (id, employee_id, date, type, reference) that admit requests as ``ledger`` does.

    They hold each employee's salary months, each year's highest reference and the highest id.
    """
    months = ledger_salary_keys(ledger).select(
        "employee_id", F.to_date(F.concat("month", F.lit("-01"))).alias("date"),
        F.lit("salary").alias("type"))
    numbers = max_references(ledger).select(
        F.concat_ws("-", F.lit("PAY"), "year", F.col("max_n").cast("string")).alias("reference"),
        F.lit("custom").alias("type"))
    top = ledger.agg(F.max("id").alias("id")).withColumn("type", F.lit("custom"))
    return top.unionByName(months, allowMissingColumns=True) \
        .unionByName(numbers, allowMissingColumns=True) \
        .select("id", "employee_id", "date", "type", "reference")


def requested_months(api_requests: DataFrame) -> DataFrame:
    """The distinct months for which requests and batches want to create payments."""
    return of_route(api_requests, CREATE_ROUTE, BATCH_ROUTE) \
        .select(month_key(strict_date(body("date"))).alias("month")).dropna().distinct()


def salary_conflicts(api_requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Salary requests whose employee already has a ledger salary in that month."""
    r = payment_requests(api_requests).where(
        F.col("body_ok") & F.col("employee_id").isNotNull() & F.col("date").isNotNull()
        & (F.col("type_sent").isNull() | (F.col("type_sent") == "salary")))
    r = r.select("seq", "employee_id", month_key(F.col("date")).alias("month"))
    existing = (ledger.where(is_salary(F.col("type")))
                .groupBy("employee_id", month_key(F.col("date")).alias("month"))
                .agg(F.min("id").alias("existing_id"),
                     F.count(F.lit(1)).alias("existing_count")))
    return r.join(existing, ["employee_id", "month"], "inner") \
        .select("seq", "employee_id", "month", "existing_id", "existing_count")


def admit(items: DataFrame, ledger: DataFrame, employees: DataFrame, as_of: Column,
          order: list[str], extra_reasons: list[tuple[Column, str]] | None = None) -> DataFrame:
    """Decide the outcome of typed payment items in the given order.

    ``items`` holds the typed fields, the caller's ``company_id`` and the
    ``order`` columns; ``extra_reasons`` come first (e.g. a rejected batch).
    Adds ``reason`` (null when accepted), ``status``, ``type`` and ``month``.
    """
    extra_reasons = extra_reasons or []
    emp = _employees_for_check(employees)
    eff_type = F.when(F.col("type_sent").isNull() | (F.col("type_sent") == ""),
                      F.lit("salary")).otherwise(F.col("type_sent"))
    df = (items.join(emp, "employee_id", "left")
          .withColumn("type", eff_type)
          .withColumn("status", decide_status(F.col("date"), F.col("status_sent"), as_of))
          .withColumn("month", month_key(F.col("date"))))
    held = ledger_salary_keys(ledger).withColumn("_in_ledger", F.lit(True))
    df = df.join(held, ["employee_id", "month"], "left")
    earlier = F.lit(False)
    for cond, _ in extra_reasons:
        earlier = earlier | F.coalesce(cond, F.lit(False))
    invalid = input_invalid()
    not_found = F.coalesce(F.col("_emp_company") != F.col("company_id"), F.lit(True))
    before_hire = F.coalesce(F.col("date").cast("timestamp") < F.col("_hire_at"), F.lit(False))
    salary = F.col("type") == "salary"
    in_ledger = F.coalesce(F.col("_in_ledger"), F.lit(False))
    refused = ~F.col("type").isin(PAYMENT_TYPES) | ~F.col("status").isin(PAYMENT_STATUSES) \
        | F.col("_cfa").isNull() | F.col("_usd").isNull()  # too large to be stored
    passes_rows = ~earlier & ~invalid & ~not_found & ~before_hire
    # Winners and numbers are both found from these rows, which are therefore decided once.
    df = stored(df.withColumn("_candidate", passes_rows & salary & ~in_ledger & ~refused),
                "payment-requests")
    order_struct = F.struct(*[F.col(c) for c in order])
    winners = (df.where("_candidate").groupBy("employee_id", "month")
               .agg(F.min(order_struct).alias("_winner")))
    df = df.join(winners, ["employee_id", "month"], "left")
    after_winner = F.coalesce(order_struct > F.col("_winner"), F.lit(False))
    reason = reason_chain(
        *extra_reasons,
        (invalid, "invalid_input"),
        (not_found, "employee_not_found"),
        (before_hire, "before_hire_date"),
        (salary & (in_ledger | after_winner), "duplicate_salary"),
        (refused, "constraint_violation"))
    return df.withColumn("reason", reason).drop(
        "_emp_company", "_hire_at", "_in_ledger", "_candidate", "_winner")


def assign_references(rows: DataFrame, ledger: DataFrame, order: list[str],
                      eligible: Column | None = None) -> DataFrame:
    """``PAY-<year>-<n>`` for eligible rows (default: all): per year of date,
    consecutive in order, continuing the ledger's highest numeric counter of
    that year. Other rows get a null reference and take no number."""
    base = max_references(ledger).select(F.col("year").alias("_year_text"),
                                         F.col("max_n").alias("_base"))
    ok = F.lit(True) if eligible is None else F.coalesce(eligible, F.lit(False))
    df = rows.withColumn("_ok", ok).withColumn("year", F.year("date"))
    df = number_in_order(df, ["_ok", "year"], order[0], order[1:], out="_n")
    df = df.join(base, F.col("year").cast("string") == F.col("_year_text"), "left")
    ref = F.format_string("PAY-%d-%03d", F.col("year"),
                          F.coalesce(F.col("_base"), F.lit(0)) + F.col("_n"))
    return (df.withColumn("reference", F.when(F.col("_ok"), ref))
            .drop("_year_text", "_base", "_n", "_ok"))


def assign_ids(accepted: DataFrame, table: DataFrame, order: list[str]) -> DataFrame:
    """New ids above the table's highest id, increasing in the given order."""
    top = table.agg(F.max("id")).first()[0] or 0
    df = number_in_order(accepted, [], order[0], order[1:], out="_n")
    return df.withColumn("id", F.lit(top) + F.col("_n")).drop("_n")


def new_payment_rows(accepted: DataFrame, now, keep: list[str] | None = None) -> DataFrame:
    """Ledger rows of accepted requests (with ``id`` and ``reference`` assigned).

    ``now`` (a timestamp or a Column) fills ``created_at`` and ``updated_at``;
    ``keep`` names request columns carried along."""
    ts = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    return accepted.select(
        *(keep or []), "id", "employee_id",
        F.col("_cfa").alias("amount_cfa"), F.col("_usd").alias("amount_usd"),
        "date", "status", "reference", "type",
        F.col("month").alias("payment_month"),
        F.when(F.col("type") == "salary", F.col("month")).alias("salary_month"),
        ts.alias("created_at"), ts.alias("updated_at"))


def admit_in_order(api_requests: DataFrame, ledger: DataFrame, employees: DataFrame,
                   as_of) -> DataFrame:
    """Outcome of every payment creation request and every batch item, with references.

    Both kinds are admitted in one arrival order and compete for salary months and
    reference numbers. ``position`` is an item's place in its batch, null for a single
    request. ``as_of`` is a date, or a Column (e.g. the date of ``received_at``).
    Rejected rows keep no status, type or month.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    single = payment_requests(api_requests).select(
        "*", F.lit(None).cast("int").alias("position"), F.lit(False).alias("batch_rejected"))
    listed = batch_items(api_requests, employees).where(F.col("position").isNotNull())
    order = ["seq", "position"]
    decided = admit(single.unionByName(listed), ledger, employees, as_of_col, order,
                    [(F.col("batch_rejected"), "batch_rejected")])
    ok = F.col("reason").isNull()
    out = assign_references(decided, ledger, order, ok).drop("year")
    for c in ("status", "type", "month"):
        out = out.withColumn(c, F.when(ok, F.col(c)))
    return out


def admit_payment_requests(api_requests: DataFrame, ledger: DataFrame, employees: DataFrame,
                           as_of) -> DataFrame:
    """The outcomes of ``admit_in_order`` that belong to single requests."""
    return admit_in_order(api_requests, ledger, employees, as_of) \
        .where(F.col("position").isNull())


def batch_items(api_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per listed employee of each batch request, with the batch-level
    rejection decided: unparseable body, empty list, bad shared fields or
    any listed id that is not an employee of the caller's company."""
    fields = typed_payment_fields(with_employee=False)
    r = of_route(api_requests, BATCH_ROUTE).select(
        "seq", "received_at", "user_id", "company_id", "body_ok",
        F.when(F.col("body_ok"), F.from_json(body("employeeIds"), "array<string>"))
        .alias("_ids"), *fields)
    shared_bad = (~F.col("body_ok") | F.coalesce(F.size("_ids") <= 0, F.lit(True))
                  | ~F.col("_cfa_ok") | ~F.col("_usd_ok") | F.col("date").isNull())
    r = r.withColumn("_shared_bad", F.coalesce(shared_bad, F.lit(True)))
    items = r.select("*", F.posexplode_outer("_ids").alias("position", "_item")).drop("_ids")
    items = items.withColumn("employee_id", strict_int(F.col("_item")))
    emp = employees.select(F.col("id").alias("employee_id"), F.col("company_id").alias("_ec"))
    owned = (items.join(emp, "employee_id", "left")
             .select("seq", F.coalesce(F.col("_ec") == F.col("company_id"), F.lit(False))
                     .alias("_owned")))
    batch_ok = owned.groupBy("seq").agg(F.bool_and("_owned").alias("_all_owned"))
    return (items.join(batch_ok, "seq", "left")
            .withColumn("batch_rejected",
                        F.col("_shared_bad") | ~F.coalesce(F.col("_all_owned"), F.lit(False)))
            .withColumn("position", F.col("position").cast("int"))
            .drop("_item", "_all_owned", "_shared_bad"))


def admit_payment_batches(api_requests: DataFrame, ledger: DataFrame, employees: DataFrame,
                          as_of) -> DataFrame:
    """The outcomes of ``admit_in_order`` that belong to batch items."""
    return admit_in_order(api_requests, ledger, employees, as_of) \
        .where(F.col("position").isNotNull())


def batch_summary(api_requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per batch request: items, created, failed and whether any was created."""
    per = outcomes.groupBy("seq").agg(F.count(F.lit(1)).alias("_total"),
                                      F.count_if(F.col("reason").isNull()).alias("created"))
    batches = of_route(api_requests, BATCH_ROUTE).select("seq")
    return (batches.join(per, "seq", "left")
            .select("seq", F.coalesce("_total", F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce("created", F.lit(0)).cast("bigint").alias("created"))
            .withColumn("failed", F.col("total") - F.col("created"))
            .withColumn("success", F.col("created") > 0))
