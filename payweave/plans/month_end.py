"""Month-end jobs: closing a month, payslips, explained salary bills, and the audit of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.operators import month_end as ops
from payweave.operators.quality import apply_changes, with_month_keys
from payweave.plans.defaults import PAYROLL_MONTH
from payweave.session import new_output_dir, stored
from payweave.sources.tables import changes, ledger, read_table, write_table

TASKS_PER_CORE = 8
ROWS_PER_FILE = 500_000


def audit_payment_changes(spark: SparkSession, source: str) -> DataFrame:
    """Logged ledger changes that the payroll rules forbid, one row per broken rule."""
    return ops.audit_payment_changes(read_table(spark, source, "payments"), changes(spark, source))


AUDIT_PAYMENT_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM payment_changes),
e AS (
  SELECT id AS payment_id, -1 AS pos, 'ledger' AS op, employee_id, reference, date, type
  FROM (SELECT DISTINCT * FROM payments)
  UNION ALL SELECT payment_id, change_id, op, employee_id, reference, date, type FROM c),
v AS (
  SELECT *, lag(op) OVER w AS old_op, lag(employee_id) OVER w AS old_employee,
         lag(reference) OVER w AS old_reference, coalesce(lead(pos) OVER w, 9223372036854775807) AS until,
         CASE WHEN coalesce(type, 'salary') = 'salary' THEN strftime(date, '%Y-%m') END AS salary_month
  FROM e WINDOW w AS (PARTITION BY payment_id ORDER BY pos)),
n AS (SELECT *, coalesce(old_op <> 'delete', false) AS existed FROM v WHERE pos >= 0)
SELECT pos AS change_id, payment_id, 'payment_exists' AS rule FROM n WHERE op = 'insert' AND existed
UNION ALL SELECT pos, payment_id, 'payment_missing' FROM n WHERE op <> 'insert' AND NOT existed
UNION ALL SELECT pos, payment_id, 'employee_changed' FROM n
  WHERE op = 'update' AND existed AND employee_id IS DISTINCT FROM old_employee
UNION ALL SELECT pos, payment_id, 'reference_changed' FROM n
  WHERE op = 'update' AND existed AND reference IS DISTINCT FROM old_reference
UNION ALL SELECT DISTINCT n.pos, n.payment_id, 'reference_taken' FROM n JOIN v ON n.reference = v.reference
  WHERE n.op <> 'delete' AND v.op <> 'delete' AND v.payment_id <> n.payment_id AND v.pos < n.pos AND v.until > n.pos
UNION ALL SELECT DISTINCT n.pos, n.payment_id, 'duplicate_salary' FROM n
  JOIN v ON n.employee_id = v.employee_id AND n.salary_month = v.salary_month
  WHERE n.op <> 'delete' AND v.op <> 'delete' AND v.payment_id <> n.payment_id AND v.pos < n.pos AND v.until > n.pos
"""


def run_close_month(spark: SparkSession, source: str, target: str, month=PAYROLL_MONTH) -> DataFrame:
    """Close a month: write the ledger with all changes merged and due payments settled to
    ``target``, in parts by month; gives the report per company, read from there."""
    merged = apply_changes(ledger(spark, source), changes(spark, source))
    write_table(with_month_keys(ops.close_ledger(merged, month)), target, partition_by=["payment_month"])
    return ops.month_report(spark.read.parquet(target), read_table(spark, source, "employees"),
                            read_table(spark, source, "companies"), month)


def close_month(spark: SparkSession, source: str, month=PAYROLL_MONTH) -> DataFrame:
    """Per company what a closed month settled, paid and left open."""
    return run_close_month(spark, source, new_output_dir(spark, "closed-ledger"), month)


CLOSE_MONTH_SQL = f"""
WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM payment_changes)
           QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_id DESC) = 1),
m AS (
  SELECT DISTINCT id, employee_id, amount_cfa, amount_usd, date, status, type FROM payments
  WHERE id NOT IN (SELECT payment_id FROM l)
  UNION ALL
  SELECT payment_id, employee_id, amount_cfa, amount_usd, date, status, type FROM l WHERE op <> 'delete'),
s AS (
  SELECT *, coalesce(status = 'pending' AND date <= last_day(DATE '{PAYROLL_MONTH}-01'), false) AS settled,
         coalesce(strftime(date, '%Y-%m') = '{PAYROLL_MONTH}', false) AS inside FROM m),
staff AS (
  SELECT e.id, c.id AS company_id, coalesce(coalesce(e.start_date, CAST(timezone('UTC', e.created_at) AS DATE))
         <= last_day(DATE '{PAYROLL_MONTH}-01'), false) AS hired
  FROM employees e LEFT JOIN companies c ON e.company_id = c.id),
p AS (SELECT s.*, staff.company_id, inside AND coalesce(settled OR status = 'paid', false) AS paid,
             inside AND coalesce(type, 'salary') = 'salary' AS salary
      FROM s LEFT JOIN staff ON s.employee_id = staff.id),
k AS (SELECT id AS company_id FROM companies UNION ALL SELECT NULL)
SELECT k.company_id,
  (SELECT count(*) FROM p WHERE settled AND p.company_id IS NOT DISTINCT FROM k.company_id) AS settled,
  (SELECT count(*) FROM p WHERE paid AND p.company_id IS NOT DISTINCT FROM k.company_id) AS paid,
  (SELECT CAST(coalesce(sum(amount_cfa), 0) AS BIGINT) FROM p
   WHERE paid AND p.company_id IS NOT DISTINCT FROM k.company_id) AS total_cfa,
  (SELECT coalesce(sum(amount_usd), 0) FROM p
   WHERE paid AND p.company_id IS NOT DISTINCT FROM k.company_id) AS total_usd,
  (SELECT count(*) FROM p WHERE inside AND NOT paid AND p.company_id IS NOT DISTINCT FROM k.company_id) AS open,
  (SELECT count(*) FROM (SELECT company_id, employee_id FROM p WHERE salary AND employee_id IS NOT NULL
                         GROUP BY ALL HAVING count(*) > 1) d
   WHERE d.company_id IS NOT DISTINCT FROM k.company_id) AS duplicate_salaries,
  (SELECT count(*) FROM staff WHERE hired AND staff.company_id IS NOT DISTINCT FROM k.company_id
   AND staff.id NOT IN (SELECT employee_id FROM p WHERE salary AND employee_id IS NOT NULL)) AS unpaid_employees
FROM k
"""


def explain_payroll_changes(spark: SparkSession, source: str) -> DataFrame:
    """Why each company's salary bill differs from the month before."""
    return ops.explain_payroll_changes(ledger(spark, source, ["id", "employee_id", "date", "type", "amount_cfa"]),
                                       read_table(spark, source, "employees"))


EXPLAIN_PAYROLL_CHANGES_SQL = """
WITH s AS (
  SELECT employee_id, date_trunc('month', date) AS month, sum(amount_cfa) AS pay
  FROM (SELECT DISTINCT * FROM payments) WHERE coalesce(type, 'salary') = 'salary' GROUP BY ALL),
b AS (
  SELECT coalesce(n.employee_id, o.employee_id) AS employee_id,
         coalesce(n.month, CAST(o.month + INTERVAL 1 MONTH AS DATE)) AS month, n.pay AS new, o.pay AS old
  FROM s n FULL JOIN s o ON n.employee_id = o.employee_id AND n.month = o.month + INTERVAL 1 MONTH)
SELECT e.company_id, strftime(month, '%Y-%m') AS month, CAST(coalesce(sum(old), 0) AS BIGINT) AS opening_cfa,
       count(*) FILTER (old IS NULL) AS joiners,
       CAST(coalesce(sum(new) FILTER (old IS NULL), 0) AS BIGINT) AS joined_cfa,
       count(*) FILTER (new IS NULL) AS leavers,
       CAST(coalesce(sum(old) FILTER (new IS NULL), 0) AS BIGINT) AS left_cfa,
       count(*) FILTER (new <> old) AS changed,
       CAST(coalesce(sum(new - old), 0) AS BIGINT) AS changed_cfa,
       CAST(coalesce(sum(new), 0) AS BIGINT) AS closing_cfa
FROM b LEFT JOIN employees e ON b.employee_id = e.id
WHERE month <= (SELECT max(month) FROM s) GROUP BY 1, 2
"""


def by_company(slips: DataFrame, tasks: int) -> DataFrame:
    """``slips`` dealt to ``tasks`` tasks so that each writes about as many companies.

    A company stays together unless it has more than ROWS_PER_FILE payslips; then its employees
    are split into parts of about that size.
    """
    large = slips.groupBy(F.col("company_id").alias("large")).count().where(F.col("count") > ROWS_PER_FILE)
    part = F.pmod(F.hash("employee_id"), F.coalesce(F.ceil(F.col("count") / ROWS_PER_FILE), F.lit(1)))
    return slips.join(F.broadcast(large), F.col("company_id").eqNullSafe(F.col("large")), "left") \
        .withColumn("part", part).repartition(tasks, "company_id", "part").select(slips.columns)


def run_payslips(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write all payslips to ``target``, each company's in a folder of its own, and return them.

    Creating the folders takes longer than writing the rows, so they are dealt evenly to several
    tasks per core. The returned rows come from the table that the folders are made of: finding
    and opening every company's file again would take about as long as writing them.
    """
    slips = stored(ops.payslips(
        ledger(spark, source, ["id", "employee_id", "date", "status", "type", "amount_cfa", "amount_usd"]),
        read_table(spark, source, "employees")), "all-payslips")
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    write_table(by_company(slips, tasks), target, partition_by=["company_id"])
    return slips


def issue_payslips(spark: SparkSession, source: str) -> DataFrame:
    """The payslips of all companies, after they were written."""
    return run_payslips(spark, source, new_output_dir(spark, "payslips"))


ISSUE_PAYSLIPS_SQL = """
WITH m AS (
  SELECT employee_id, strftime(date, '%Y-%m') AS month,
         coalesce(sum(amount_cfa) FILTER (coalesce(type, 'salary') = 'salary'), 0) AS salary_cfa,
         coalesce(sum(amount_cfa) FILTER (type = 'bonus'), 0) AS bonus_cfa,
         coalesce(sum(amount_cfa) FILTER (type = 'overtime'), 0) AS overtime_cfa,
         coalesce(sum(amount_cfa) FILTER (type = 'custom'), 0) AS custom_cfa,
         sum(amount_cfa) AS total_cfa, sum(amount_usd) AS total_usd
  FROM (SELECT DISTINCT * FROM payments) WHERE status = 'paid' GROUP BY ALL)
SELECT m.employee_id, m.month, e.company_id, e.name, CAST(m.salary_cfa AS BIGINT) AS salary_cfa,
       CAST(m.bonus_cfa AS BIGINT) AS bonus_cfa, CAST(m.overtime_cfa AS BIGINT) AS overtime_cfa,
       CAST(m.custom_cfa AS BIGINT) AS custom_cfa, CAST(m.total_cfa AS BIGINT) AS total_cfa, m.total_usd,
       (SELECT CAST(sum(o.total_cfa) AS BIGINT) FROM m o WHERE o.employee_id = m.employee_id
        AND o.month <= m.month AND left(o.month, 4) = left(m.month, 4)) AS year_cfa,
       (SELECT sum(o.total_usd) FROM m o WHERE o.employee_id = m.employee_id
        AND o.month <= m.month AND left(o.month, 4) = left(m.month, 4)) AS year_usd
FROM m LEFT JOIN employees e ON m.employee_id = e.id
"""
