import datetime as dt
import os

import pytest

from payweave.operators import payroll_runs as ops
from payweave.operators.quality import apply_changes
from payweave.plans import payroll_runs as jobs
from payweave.sources.tables import changes, ledger
from tests.compare import assert_same

CASES = [
    (jobs.payment_history, jobs.PAYMENT_HISTORY_SQL),
    (jobs.unpaid_salary_months, jobs.UNPAID_SALARY_MONTHS_SQL),
    (jobs.pay_monthly_salaries, jobs.PAY_MONTHLY_SALARIES_SQL),
    (jobs.compare_payment_amounts, jobs.COMPARE_PAYMENT_AMOUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, job, sql, folder):
    source = os.path.join(data_root, folder)
    assert_same(job(spark, source), source, sql)


def test_last_versions_are_the_merged_ledger(spark, sf, tmp_path):
    counts = jobs.run_payment_history(spark, sf, str(tmp_path / "history"))
    history = spark.read.parquet(str(tmp_path / "history"))
    columns = ["payment_id", *ops.VERSION_VALUES]
    merged = apply_changes(ledger(spark, sf), changes(spark, sf)).withColumnRenamed("id", "payment_id")
    current = history.where("to_change is null").select(*columns)
    assert current.exceptAll(merged.select(*columns)).count() == 0
    assert current.count() == merged.count() == counts["current"] < counts["versions"]


def test_deleted_and_inserted_again(spark):
    """A made-up payment that is deleted twice in a row and comes back."""
    book = spark.createDataFrame([(1, 5, 10, 1, dt.date(2025, 1, 1), "paid", "PAY-2025-001", None)],
                                 "id bigint, employee_id bigint, amount_cfa bigint, amount_usd int, "
                                 "date date, status string, reference string, type string")
    log = spark.createDataFrame([(7, 1, "delete"), (8, 1, "delete"), (9, 1, "insert"), (11, 1, "update")],
                                "change_id bigint, payment_id bigint, op string") \
        .join(book.drop("id", "type").selectExpr("*", "'bonus' AS type"), how="cross")
    rows = ops.payment_history(book, log).orderBy("version").collect()
    assert [(r["version"], r["from_change"], r["to_change"], r["type"]) for r in rows] == [
        (1, None, 7, "salary"), (2, 9, 11, "bonus"), (3, 11, None, "bonus")]


def test_second_payroll_pays_nobody(spark, tiny, tmp_path):
    first = jobs.run_monthly_salaries(spark, tiny, str(tmp_path / "a"))
    assert 0 < first["paid"] < first["employees"]
    # The written ledger beside the same employees is what the next run reads.
    book = spark.read.parquet(str(tmp_path / "a/ledger"))
    book.select(*ledger(spark, tiny).columns).write.parquet(str(tmp_path / "next/payments.parquet"))
    spark.read.parquet(f"{tiny}/employees.parquet").write.parquet(str(tmp_path / "next/employees.parquet"))
    second = jobs.run_monthly_salaries(spark, str(tmp_path / "next"), str(tmp_path / "b"))
    assert second == {"employees": first["employees"], "paid": 0}
    assert book.select("id").distinct().count() == book.count() == ledger(spark, tiny).count() + first["paid"]
