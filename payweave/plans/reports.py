"""Report jobs over the ledger: status totals, due/overdue/upcoming, search, payroll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.functions import ALL_COMPANIES
from payweave.operators import reports as ops
from payweave.plans.defaults import AS_OF, COMPANY_ID
from payweave.sources.tables import ledger, read_table


def _employees(spark, source, *cols):
    df = read_table(spark, source, "employees")
    return df.select(*cols) if cols else df


def payment_status_report(spark: SparkSession, source: str, company_id=COMPANY_ID) -> DataFrame:
    """Count and totals per status for one company (or ALL)."""
    payments = ledger(spark, source, ["id", "employee_id", "status", "amount_cfa", "amount_usd"])
    return ops.payment_status_report(payments, _employees(spark, source, "id", "company_id"),
                                     company_id)


PAYMENT_STATUS_REPORT_SQL = f"""
SELECT p.status, CAST(count(*) AS BIGINT) AS count, CAST(sum(p.amount_cfa) AS BIGINT) AS total_cfa,
       CAST(sum(p.amount_usd) AS DECIMAL(22,2)) AS total_usd
FROM (SELECT DISTINCT * FROM payments) p
WHERE p.employee_id IN (SELECT id FROM employees WHERE company_id = {COMPANY_ID})
GROUP BY p.status
"""


def payment_status_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Count and totals per company, month and status over the whole ledger."""
    payments = ledger(spark, source, ["id", "employee_id", "date", "status", "amount_cfa",
                                      "amount_usd"])
    return ops.payment_status_by_month(payments, _employees(spark, source, "id", "company_id"))


PAYMENT_STATUS_BY_MONTH_SQL = """
SELECT e.company_id, strftime(p.date, '%Y-%m') AS month, p.status,
       CAST(count(*) AS BIGINT) AS count, CAST(sum(p.amount_cfa) AS BIGINT) AS total_cfa,
       CAST(sum(p.amount_usd) AS DECIMAL(22,2)) AS total_usd
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN employees e ON e.id = p.employee_id
GROUP BY ALL
"""


def payment_totals(spark: SparkSession, source: str, company_id=COMPANY_ID) -> DataFrame:
    """One row of count and totals for one company (or ALL)."""
    payments = ledger(spark, source, ["id", "employee_id", "amount_cfa", "amount_usd"])
    return ops.payment_totals(payments, _employees(spark, source, "id", "company_id"), company_id)


PAYMENT_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_count, CAST(sum(p.amount_cfa) AS BIGINT) AS total_cfa,
       CAST(sum(p.amount_usd) AS DECIMAL(22,2)) AS total_usd
FROM (SELECT DISTINCT * FROM payments) p
WHERE p.employee_id IN (SELECT id FROM employees WHERE company_id = {COMPANY_ID})
"""

_PENDING_COLS = ["id", "employee_id", "status", "date", "amount_cfa", "amount_usd",
                 "reference", "type"]


def due_payments(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Pending payments due by ``as_of`` across every company."""
    pending = (F.col("status") == "pending") & (F.col("date") <= F.lit(as_of))
    return ops.due_payments(ledger(spark, source, _PENDING_COLS, pending),
                            _employees(spark, source, "id", "company_id", "name"), as_of)


_PENDING_SELECT = """SELECT p.id, p.employee_id, e.name AS employee_name, e.company_id, p.date,
       p.amount_cfa, p.amount_usd, p.reference, p.type
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN employees e ON e.id = p.employee_id
WHERE p.status = 'pending'"""

DUE_PAYMENTS_SQL = f"{_PENDING_SELECT} AND p.date <= DATE '{AS_OF}'"


def overdue_payments(spark: SparkSession, source: str, as_of=AS_OF,
                     company_id=ALL_COMPANIES) -> DataFrame:
    """Pending payments whose date has passed, for one company or ALL."""
    pending = (F.col("status") == "pending") & (F.col("date") < F.lit(as_of))
    return ops.overdue_payments(ledger(spark, source, _PENDING_COLS, pending),
                                _employees(spark, source, "id", "company_id", "name"),
                                as_of, company_id)


OVERDUE_PAYMENTS_SQL = f"{_PENDING_SELECT} AND p.date < DATE '{AS_OF}'"


def upcoming_payments(spark: SparkSession, source: str, as_of=AS_OF,
                      company_id=ALL_COMPANIES, days=30) -> DataFrame:
    """Pending payments due within the next ``days`` after ``as_of``."""
    pending = (F.col("status") == "pending") & ops.upcoming_window(as_of, days)
    return ops.upcoming_payments(ledger(spark, source, _PENDING_COLS, pending),
                                 _employees(spark, source, "id", "company_id", "name"),
                                 as_of, company_id, days)


UPCOMING_PAYMENTS_SQL = (f"{_PENDING_SELECT} AND p.date > DATE '{AS_OF}' "
                         f"AND p.date <= DATE '{AS_OF}' + INTERVAL 30 DAY")

# Default filters of the ledger search: one company, two months and a term
# with a wildcard.
SEARCH_MONTHS = "2025-01, 2025-02,,2025-13"
SEARCH_TERM = "PAY-2025-0_"


def search_ledger(spark: SparkSession, source: str, company_id=COMPANY_ID, employee_id=None,
                  months=SEARCH_MONTHS, term=SEARCH_TERM) -> DataFrame:
    """A company's ledger with employee details, filtered by employee, months and term."""
    payments = ledger(spark, source, ["id", "employee_id", "date", "amount_cfa", "amount_usd",
                                      "status", "type", "reference"], ops.months_condition(months))
    return ops.search_ledger(payments, _employees(spark, source), company_id,
                             employee_id=employee_id, months=months, term=term)


SEARCH_LEDGER_SQL = f"""
SELECT p.id, p.employee_id, p.date, p.amount_cfa, p.amount_usd, p.status,
       coalesce(p.type, 'salary') AS type, p.reference, e.name AS employee_name,
       e.position AS employee_position, e.email AS employee_email, e.phone AS employee_phone
FROM (SELECT DISTINCT * FROM payments) p JOIN employees e ON e.id = p.employee_id
WHERE e.company_id = {COMPANY_ID}
  AND strftime(p.date, '%Y-%m') IN ('2025-01', '2025-02', '2025-13')
  AND (e.name LIKE '%{SEARCH_TERM}%' ESCAPE '\\' OR e.email LIKE '%{SEARCH_TERM}%' ESCAPE '\\'
       OR e.phone LIKE '%{SEARCH_TERM}%' ESCAPE '\\' OR p.reference LIKE '%{SEARCH_TERM}%' ESCAPE '\\')
"""


def enrich_payments(spark: SparkSession, source: str) -> DataFrame:
    """Every payment with its employee's details and tenant."""
    return ops.enrich_payments(ledger(spark, source, ["id", "employee_id"]),
                               _employees(spark, source)).select(
        "id", "employee_id", "employee_name", "employee_position", "employee_email",
        "employee_phone", "company_id")


ENRICH_PAYMENTS_SQL = """
SELECT p.id, p.employee_id, e.name AS employee_name, e.position AS employee_position,
       e.email AS employee_email, e.phone AS employee_phone, e.company_id
FROM (SELECT DISTINCT id, employee_id FROM payments) p LEFT JOIN employees e ON e.id = p.employee_id
"""

FILTER_MONTHS = "2024-01, 2024-02 ,, 2025-13"


def filter_months(spark: SparkSession, source: str, months=FILTER_MONTHS) -> DataFrame:
    """Ledger payments whose month is in a list of months."""
    from payweave.functions import month_key
    return ops.filter_months(ledger(spark, source, ["id", "date"],
                                    ops.months_condition(months)), months) \
        .select("id", "date", month_key(F.col("date")).alias("payment_month"))


FILTER_MONTHS_SQL = """
SELECT DISTINCT id, date, strftime(date, '%Y-%m') AS payment_month FROM payments
WHERE strftime(date, '%Y-%m') IN ('2024-01', '2024-02', '2025-13')
"""

SEARCH_PAYMENTS_TERM = "a_i%e"


def search_payments(spark: SparkSession, source: str, term=SEARCH_PAYMENTS_TERM) -> DataFrame:
    """Payments whose employee name, email, phone or reference contains the term."""
    enriched = ops.enrich_payments(ledger(spark, source, ["id", "employee_id", "reference"]),
                                   _employees(spark, source))
    return ops.search_payments(enriched, term).select("id", "employee_id", "reference")


SEARCH_PAYMENTS_SQL = f"""
SELECT p.id, p.employee_id, p.reference
FROM (SELECT DISTINCT id, employee_id, reference FROM payments) p
LEFT JOIN employees e ON e.id = p.employee_id
WHERE coalesce(e.name LIKE '%{SEARCH_PAYMENTS_TERM}%' ESCAPE '\\', false)
   OR coalesce(e.email LIKE '%{SEARCH_PAYMENTS_TERM}%' ESCAPE '\\', false)
   OR coalesce(e.phone LIKE '%{SEARCH_PAYMENTS_TERM}%' ESCAPE '\\', false)
   OR coalesce(p.reference LIKE '%{SEARCH_PAYMENTS_TERM}%' ESCAPE '\\', false)
"""


def list_employees(spark: SparkSession, source: str, company_id=COMPANY_ID) -> DataFrame:
    """A company's employees, all columns as stored."""
    return ops.list_employees(_employees(spark, source), company_id)


LIST_EMPLOYEES_SQL = f"""
SELECT id, company_id, name, email, phone, position, contract, salary_cfa, salary_usd,
       start_date, created_at
FROM employees WHERE company_id = {COMPANY_ID}
"""


def payroll_by_company_month(spark: SparkSession, source: str) -> DataFrame:
    """Monthly payroll per company and type: payments, employees paid, totals."""
    payments = ledger(spark, source, ["id", "employee_id", "date", "type", "amount_cfa",
                                      "amount_usd"])
    return ops.payroll_by_company_month(payments, _employees(spark, source, "id", "company_id"))


PAYROLL_BY_COMPANY_MONTH_SQL = """
SELECT e.company_id, strftime(p.date, '%Y-%m') AS month, coalesce(p.type, 'salary') AS type,
       CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT p.employee_id) AS BIGINT) AS employees_paid,
       CAST(sum(p.amount_cfa) AS BIGINT) AS total_cfa, CAST(sum(p.amount_usd) AS DECIMAL(22,2)) AS total_usd
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN employees e ON e.id = p.employee_id
GROUP BY ALL
"""
