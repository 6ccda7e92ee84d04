"""Ledger search and reports.

A company's payments are those whose employee has that ``company_id``; the
ledger itself carries no tenant. Scoped reports therefore join the ledger to
the (filtered) employees; unscoped ones skip the join entirely.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweave.functions import ALL_COMPANIES, company_scope, like_contains, month_key
from payweave.schemas import USD_SUM

EMPLOYEE_DETAILS = {
    "name": "employee_name",
    "position": "employee_position",
    "email": "employee_email",
    "phone": "employee_phone",
}


def enrich_payments(payments: DataFrame, employees: DataFrame) -> DataFrame:
    """Every payment with its employee's details and tenant (left join)."""
    emp = employees.select(F.col("id").alias("employee_id"), "company_id",
                           *[F.col(k).alias(v) for k, v in EMPLOYEE_DETAILS.items()])
    return payments.join(emp, "employee_id", "left")


def scoped_payments(payments: DataFrame, employees: DataFrame, company_id) -> DataFrame:
    """The payments of one company (or all of them with ALL_COMPANIES).

    A company scope is a semi join against that company's employee ids, so
    only the small filtered id set moves when it is broadcast.
    """
    if company_id == ALL_COMPANIES:
        return payments
    ids = employees.where(company_scope(F.col("company_id"), company_id)) \
        .select(F.col("id").alias("employee_id"))
    return payments.join(ids, "employee_id", "left_semi")


def payment_status_report(payments: DataFrame, employees: DataFrame, company_id) -> DataFrame:
    """Number of payments and totals per status present; absent statuses give no row."""
    return (scoped_payments(payments, employees, company_id)
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("amount_cfa").cast("bigint").alias("total_cfa"),
                 F.sum("amount_usd").cast(USD_SUM).alias("total_usd")))


def payment_status_by_month(payments: DataFrame, employees: DataFrame) -> DataFrame:
    """Number of payments and totals per company, month of date and status.

    The ledger is first added up per employee, which leaves little to join; payments
    whose employee is missing or has no company count under a null company.
    """
    sums = payments.groupBy("employee_id", month_key(F.col("date")).alias("month"), "status").agg(
        F.count("*").alias("count"), F.sum("amount_cfa").alias("total_cfa"),
        F.sum("amount_usd").alias("total_usd"))
    companies = employees.select(F.col("id").alias("employee_id"), "company_id")
    return sums.join(companies, "employee_id", "left").groupBy("company_id", "month", "status").agg(
        F.sum("count").alias("count"), F.sum("total_cfa").cast("bigint").alias("total_cfa"),
        F.sum("total_usd").cast(USD_SUM).alias("total_usd"))


def payment_totals(payments: DataFrame, employees: DataFrame, company_id) -> DataFrame:
    """One row: count and sums; sums are null when nothing matches."""
    return (scoped_payments(payments, employees, company_id)
            .agg(F.count(F.lit(1)).alias("total_count"),
                 F.sum("amount_cfa").cast("bigint").alias("total_cfa"),
                 F.sum("amount_usd").cast(USD_SUM).alias("total_usd")))


PENDING_COLUMNS = ["id", "employee_id", "employee_name", "company_id", "date", "amount_cfa",
                   "amount_usd", "reference", "type"]


def _pending_with_employee(payments, employees, date_filter, company_id):
    pending = payments.where((F.col("status") == "pending") & date_filter)
    emp = employees.select(F.col("id").alias("employee_id"), "company_id",
                           F.col("name").alias("employee_name"))
    if company_id != ALL_COMPANIES:
        emp = emp.where(company_scope(F.col("company_id"), company_id))
        joined = pending.join(emp, "employee_id", "inner")
    else:
        joined = pending.join(emp, "employee_id", "left")
    return joined.select(*PENDING_COLUMNS)


def due_payments(payments: DataFrame, employees: DataFrame, as_of: dt.date) -> DataFrame:
    """Pending payments dated on or before ``as_of``, all companies."""
    return _pending_with_employee(payments, employees, F.col("date") <= F.lit(as_of),
                                  ALL_COMPANIES)


def overdue_payments(payments: DataFrame, employees: DataFrame, as_of: dt.date,
                     company_id=ALL_COMPANIES) -> DataFrame:
    """Pending payments dated strictly before ``as_of``."""
    return _pending_with_employee(payments, employees, F.col("date") < F.lit(as_of), company_id)


def upcoming_days(days) -> int:
    """The look-ahead window: 0, absent or non-numeric means 30; else 1 to 365."""
    if days is None:
        return 30
    text = str(days).strip()
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        try:
            float(text)
        except ValueError:
            return 30
        raise ValueError(f"days must be an integer from 1 to 365, got {days!r}")
    value = int(text)
    if value == 0:
        return 30
    if not 1 <= value <= 365:
        raise ValueError(f"days must be an integer from 1 to 365, got {days!r}")
    return value


def upcoming_window(as_of: dt.date, days=30):
    """``as_of < date <= as_of + days``."""
    end = as_of + dt.timedelta(days=upcoming_days(days))
    return (F.col("date") > F.lit(as_of)) & (F.col("date") <= F.lit(end))


def upcoming_payments(payments: DataFrame, employees: DataFrame, as_of: dt.date,
                      company_id=ALL_COMPANIES, days=30) -> DataFrame:
    """Pending payments with ``as_of < date <= as_of + days``."""
    return _pending_with_employee(payments, employees, upcoming_window(as_of, days), company_id)


def parse_months(months) -> list[str]:
    """A comma list of ``yyyy-MM`` months; items trimmed, blanks dropped.

    A malformed item raises ValueError; an empty list means no filter.
    """
    if months is None:
        return []
    items = months if isinstance(months, (list, tuple)) else str(months).split(",")
    out = [str(m).strip() for m in items if str(m).strip()]
    for m in out:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}", m):
            raise ValueError(f"month {m!r} is not of the form yyyy-MM")
    return out


def months_condition(months):
    """Row condition of a month list (None: no filter), with date bounds that
    reach the Parquet scan; see ``filter_months``."""
    wanted = parse_months(months)
    if not wanted:
        return None
    real = []
    for m in wanted:
        year, month = int(m[:4]), int(m[5:])
        if 1 <= month <= 12 and year >= 1:
            real.append(m)
    if not real:
        return F.lit(False)
    lo = min(dt.date(int(m[:4]), int(m[5:]), 1) for m in real)
    hi_m = max(real)
    y, mo = int(hi_m[:4]), int(hi_m[5:])
    cond = (F.col("date") >= F.lit(lo)) & month_key(F.col("date")).isin(real)
    if hi_m == "9999-12":  # no date follows it
        return cond
    return cond & (F.col("date") < F.lit(dt.date(y + (mo == 12), mo % 12 + 1, 1)))


def filter_months(payments: DataFrame, months) -> DataFrame:
    """Payments whose ``yyyy-MM`` of date is in the list (no list: all).

    Month bounds on ``date`` are added to the exact month test so that the
    filter reaches the Parquet scan and skips row groups.
    """
    cond = months_condition(months)
    return payments if cond is None else payments.where(cond)


def search_payments(enriched: DataFrame, term: str | None) -> DataFrame:
    """Payments whose employee name, email, phone or reference contains the term.

    ``%`` matches any run and ``_`` one character; the match is case-sensitive.
    """
    if term is None or term == "":
        return enriched
    cond = (like_contains(F.col("employee_name"), term)
            | like_contains(F.col("employee_email"), term)
            | like_contains(F.col("employee_phone"), term)
            | like_contains(F.col("reference"), term))
    return enriched.where(F.coalesce(cond, F.lit(False)))


LEDGER_VIEW = ["id", "employee_id", "date", "amount_cfa", "amount_usd", "status", "type",
               "reference", "employee_name", "employee_position", "employee_email",
               "employee_phone"]


def search_ledger(payments: DataFrame, employees: DataFrame, company_id, *,
                  employee_id: int | None = None, months=None,
                  term: str | None = None) -> DataFrame:
    """A company's ledger with employee details, filtered by employee, months and term."""
    wanted = parse_months(months)
    p = payments
    if employee_id is not None:
        p = p.where(F.col("employee_id") == F.lit(int(employee_id)))
    p = filter_months(p, wanted)
    emp = employees.where(company_scope(F.col("company_id"), company_id)).select(
        F.col("id").alias("employee_id"),
        *[F.col(k).alias(v) for k, v in EMPLOYEE_DETAILS.items()])
    joined = p.join(emp, "employee_id", "inner")
    joined = search_payments(joined, term)
    return joined.select(*LEDGER_VIEW).withColumn("type", F.coalesce("type", F.lit("salary")))


def list_employees(employees: DataFrame, company_id) -> DataFrame:
    """A company's employees, as stored; a None company matches nothing."""
    if company_id == ALL_COMPANIES:
        raise ValueError("list_employees needs one company")
    return employees.where(company_scope(F.col("company_id"), company_id)).select(
        "id", "company_id", "name", "email", "phone", "position", "contract", "salary_cfa",
        "salary_usd", "start_date", "created_at")


def payroll_by_company_month(payments: DataFrame, employees: DataFrame) -> DataFrame:
    """Per (company, month, type): payments, distinct employees paid and totals.

    The ledger is first reduced per (employee, month, type), which is where
    the rows are; only that reduced table is joined to the employees for
    their company, and the final grouping adds the employees' partial sums.
    """
    per_employee = (payments
                    .withColumn("month", month_key(F.col("date")))
                    .withColumn("type", F.coalesce("type", F.lit("salary")))
                    .groupBy("employee_id", "month", "type")
                    .agg(F.count(F.lit(1)).alias("payments"),
                         F.sum("amount_cfa").alias("total_cfa"),
                         F.sum("amount_usd").alias("total_usd")))
    emp = employees.select(F.col("id").alias("employee_id"), "company_id")
    return (per_employee.join(emp, "employee_id", "left")
            .groupBy("company_id", "month", "type")
            .agg(F.sum("payments").cast("bigint").alias("payments"),
                 F.count(F.lit(1)).alias("employees_paid"),
                 F.sum("total_cfa").cast("bigint").alias("total_cfa"),
                 F.sum("total_usd").cast(USD_SUM).alias("total_usd")))
