"""Jobs over payroll time: payment histories, unpaid months, monthly payroll, amount checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.operators import payroll_runs as ops
from payweave.operators.admission import assign_ids
from payweave.plans.defaults import AS_OF, NOW, PAYROLL_MONTH
from payweave.schemas import LEDGER_COLUMNS
from payweave.sources.tables import changes, ledger, read_table, write_table


def payment_history(spark: SparkSession, source: str) -> DataFrame:
    """All versions of all payments, from the ledger and its change log."""
    return ops.payment_history(ledger(spark, source, ["id", *ops.VERSION_VALUES]),
                               changes(spark, source))


PAYMENT_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM payment_changes),
v AS (
  SELECT id AS payment_id, CAST(NULL AS BIGINT) AS from_change, employee_id, amount_cfa, amount_usd,
         date, status, reference, type
  FROM (SELECT DISTINCT * FROM payments)
  UNION ALL
  SELECT payment_id, change_id, employee_id, amount_cfa, amount_usd, date, status, reference, type
  FROM c WHERE op <> 'delete')
SELECT v.payment_id, count(*) OVER (PARTITION BY v.payment_id ORDER BY coalesce(v.from_change, -1)) AS version,
       v.from_change,
       (SELECT min(c.change_id) FROM c
        WHERE c.payment_id = v.payment_id AND c.change_id > coalesce(v.from_change, -1)) AS to_change,
       v.employee_id, v.amount_cfa, v.amount_usd, v.date, v.status, v.reference,
       coalesce(v.type, 'salary') AS type
FROM v
"""


def run_payment_history(spark: SparkSession, source: str, target: str) -> dict:
    """Write the history under ``target``; report how many versions and how many still hold."""
    write_table(payment_history(spark, source), target)
    return spark.read.parquet(target).agg(
        F.count("*").alias("versions"), F.count_if(F.col("to_change").isNull()).alias("current")) \
        .first().asDict()


def unpaid_salary_months(spark: SparkSession, source: str, until=PAYROLL_MONTH) -> DataFrame:
    """Runs of months in which employees got no salary since they were hired."""
    return ops.unpaid_salary_months(read_table(spark, source, "employees"),
                                    ledger(spark, source, ["id", "employee_id", "date", "type"]), until)


UNPAID_SALARY_MONTHS_SQL = f"""
WITH staff AS (
  SELECT id, company_id, date_trunc('month', coalesce(start_date, CAST(timezone('UTC', created_at) AS DATE))) AS hired
  FROM employees),
due AS (
  SELECT id, company_id, CAST(unnest(generate_series(CAST(hired AS TIMESTAMP), TIMESTAMP '{PAYROLL_MONTH}-01',
                                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM staff WHERE hired IS NOT NULL),
unpaid AS (
  SELECT *, date_diff('month', DATE '1970-01-01', month)
            - row_number() OVER (PARTITION BY id ORDER BY month) AS run
  FROM due WHERE NOT EXISTS (
    SELECT 1 FROM payments p WHERE p.employee_id = due.id AND coalesce(p.type, 'salary') = 'salary'
    AND date_trunc('month', p.date) = due.month))
SELECT id AS employee_id, company_id, strftime(min(month), '%Y-%m') AS first_month,
       strftime(max(month), '%Y-%m') AS last_month, count(*) AS months
FROM unpaid GROUP BY id, company_id, run
"""


def pay_monthly_salaries(spark: SparkSession, source: str, month=PAYROLL_MONTH, as_of=AS_OF) -> DataFrame:
    """What a month's payroll pays each employee, or why it doesn't."""
    return ops.pay_monthly_salaries(
        read_table(spark, source, "employees"),
        ledger(spark, source, ["id", "employee_id", "date", "type", "reference"]), month, as_of)


PAY_MONTHLY_SALARIES_SQL = f"""
WITH e AS (
  SELECT *, last_day(DATE '{PAYROLL_MONTH}-01') AS pay_date FROM employees WHERE company_id IS NOT NULL),
r AS (
  SELECT id, company_id, salary_cfa, salary_usd, pay_date, CASE
    WHEN salary_cfa IS NULL OR salary_usd IS NULL OR salary_cfa <= 0 OR salary_usd <= 0 THEN 'invalid_input'
    WHEN coalesce(CAST(start_date AS TIMESTAMP), timezone('UTC', created_at)) > CAST(pay_date AS TIMESTAMP)
      THEN 'before_hire_date'
    WHEN id IN (SELECT employee_id FROM payments WHERE coalesce(type, 'salary') = 'salary'
                AND strftime(date, '%Y-%m') = '{PAYROLL_MONTH}') THEN 'duplicate_salary' END AS reason
  FROM e),
top AS (
  SELECT coalesce(max(TRY_CAST(split_part(reference, '-', 3) AS BIGINT)), 0) AS n FROM payments
  WHERE regexp_full_match(reference, 'PAY-{PAYROLL_MONTH[:4]}-[0-9]+'))
SELECT id AS employee_id, company_id, reason,
       CASE WHEN reason IS NULL THEN salary_cfa END AS amount_cfa,
       CASE WHEN reason IS NULL THEN salary_usd END AS amount_usd,
       CASE WHEN reason IS NULL THEN CASE WHEN pay_date > DATE '{AS_OF}' THEN 'pending' ELSE 'paid' END END AS status,
       CASE WHEN reason IS NULL THEN printf('PAY-{PAYROLL_MONTH[:4]}-%03d', (SELECT n FROM top)
         + row_number() OVER (PARTITION BY reason IS NULL ORDER BY id)) END AS reference
FROM r
"""


def run_monthly_salaries(spark: SparkSession, source: str, target: str, month=PAYROLL_MONTH,
                         as_of=AS_OF, now=NOW) -> dict:
    """Run a month's payroll: write ``outcomes`` and the ``ledger`` with the new salaries."""
    book = ledger(spark, source)
    write_table(pay_monthly_salaries(spark, source, month, as_of), f"{target}/outcomes")
    outcomes = spark.read.parquet(f"{target}/outcomes")
    paid = assign_ids(ops.monthly_salary_payments(outcomes, month, now), book, ["employee_id"])
    write_table(book.unionByName(paid.select(*LEDGER_COLUMNS)), f"{target}/ledger",
                partition_by=["payment_month"])
    return outcomes.agg(F.count("*").alias("employees"),
                        F.count_if(F.col("reason").isNull()).alias("paid")).first().asDict()


def compare_payment_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Each payment's implied exchange rate beside the market rate of its day."""
    return ops.compare_payment_amounts(
        ledger(spark, source, ["id", "date", "amount_cfa", "amount_usd"]),
        read_table(spark, source, "fx_rate_payloads"))


COMPARE_PAYMENT_AMOUNTS_SQL = """
WITH s AS (
  SELECT fetched_at, max(CASE WHEN TRY_CAST(payload AS JSON) IS NOT NULL THEN
                         TRY_CAST(json_extract_string(payload, '$.data.XOF') AS DOUBLE) END) AS rate
  FROM fx_rate_payloads WHERE base = 'USD' AND status_code = 200 GROUP BY 1),
p AS (SELECT DISTINCT id, date, amount_cfa, amount_usd FROM payments),
d AS (
  SELECT p.date, max(s.fetched_at) AS fetched_at FROM (SELECT DISTINCT date FROM payments) p
  JOIN s ON timezone('UTC', s.fetched_at) < CAST(p.date AS TIMESTAMP) + INTERVAL 1 DAY GROUP BY 1)
SELECT p.id, p.date, CAST(amount_cfa AS DOUBLE) / nullif(CAST(amount_usd AS DOUBLE), 0) AS implied_rate,
       d.fetched_at, CASE WHEN s.rate > 0 THEN s.rate END AS market_rate,
       CAST(amount_cfa AS DOUBLE) / nullif(CAST(amount_usd AS DOUBLE), 0)
         / CASE WHEN s.rate > 0 THEN s.rate END AS ratio
FROM p LEFT JOIN d USING (date) LEFT JOIN s USING (fetched_at)
"""
