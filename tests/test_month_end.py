import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from payweave.operators import month_end as ops
from payweave.plans import month_end as jobs
from payweave.sources.tables import changes, ledger, read_table
from tests.compare import assert_same

CASES = [
    (jobs.audit_payment_changes, jobs.AUDIT_PAYMENT_CHANGES_SQL),
    (jobs.close_month, jobs.CLOSE_MONTH_SQL),
    (jobs.explain_payroll_changes, jobs.EXPLAIN_PAYROLL_CHANGES_SQL),
    (jobs.issue_payslips, jobs.ISSUE_PAYSLIPS_SQL),
]
KEYS = "payment_id bigint, employee_id bigint, reference string, date date, type string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, job, sql, folder):
    source = os.path.join(data_root, folder)
    assert_same(job(spark, source), source, sql)


def test_audit_of_each_rule(spark):
    """A made-up log in which payment 1 is the only one at first."""
    day, later = dt.date(2025, 3, 1), dt.date(2025, 3, 31)
    book = spark.createDataFrame([(1, 7, "A", day, None)], KEYS).withColumnRenamed("payment_id", "id")
    log = spark.createDataFrame([
        (1, "insert", 2, 7, "A", later, "salary"),     # both keys are payment 1's
        (2, "update", 2, 8, None, later, "salary"),    # leaves them, and changes hands
        (3, "insert", 1, 7, "A", day, "salary"),       # exists already, collides with nobody
        (4, "delete", 1, None, None, None, None),
        (5, "delete", 1, None, None, None, None),      # gone already
        (6, "update", 3, 7, "A", day, "salary"),       # never existed; its keys are free again
        (7, "update", 2, 8, None, later, "bonus"),     # lawful
    ], "change_id bigint, op string, " + KEYS)
    found = {tuple(r) for r in ops.audit_payment_changes(book, log).collect()}
    assert found == {(1, 2, "reference_taken"), (1, 2, "duplicate_salary"), (2, 2, "employee_changed"),
                     (2, 2, "reference_changed"), (3, 1, "payment_exists"), (5, 1, "payment_missing"),
                     (6, 3, "payment_missing")}


def test_audit_takes_copies_of_ledger_rows_as_one_payment(spark, sf):
    book, log = read_table(spark, sf, "payments"), changes(spark, sf)
    once, twice = ops.audit_payment_changes(book, log), ops.audit_payment_changes(book.union(book), log)
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0 < once.count()


def test_audit_counts_over_block_borders(spark, sf, monkeypatch):
    whole = ops.audit_payment_changes(ledger(spark, sf), changes(spark, sf))
    monkeypatch.setattr(ops, "AUDIT_BLOCK", 7)
    cut = ops.audit_payment_changes(ledger(spark, sf), changes(spark, sf))
    assert whole.exceptAll(cut).count() == cut.exceptAll(whole).count() == 0 < whole.count()


def test_closing_twice_settles_nothing(spark, sf, tmp_path):
    first = jobs.run_close_month(spark, sf, str(tmp_path / "closed")).cache()
    again = ops.close_ledger(spark.read.parquet(str(tmp_path / "closed")).drop("settled"), "2026-12")
    second = ops.month_report(again, read_table(spark, sf, "employees"),
                              read_table(spark, sf, "companies"), "2026-12")
    assert first.agg(F.sum("settled")).first()[0] > 0 == second.agg(F.sum("settled")).first()[0]
    assert first.drop("settled").exceptAll(second.drop("settled")).count() == 0


def test_salary_bills_add_up(spark, sf):
    rows = jobs.explain_payroll_changes(spark, sf)
    assert rows.where("opening_cfa + joined_cfa - left_cfa + changed_cfa != closing_cfa").count() == 0


def test_each_company_has_its_own_payslips(spark, sf, tmp_path):
    jobs.run_payslips(spark, sf, str(tmp_path / "slips"))
    folders = {f for f in os.listdir(tmp_path / "slips") if f.startswith("company_id=")}
    staff = read_table(spark, sf, "employees").join(
        ledger(spark, sf).where("status = 'paid'").selectExpr("employee_id AS id"), "id", "left_semi")
    known = {f"company_id={r[0]}" for r in staff.where("company_id is not null").select("company_id").distinct().collect()}
    assert known == folders - {"company_id=__HIVE_DEFAULT_PARTITION__"}


def test_payslips_are_returned_without_opening_every_company_folder(spark, sf, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_FILE", 300)
    slips = jobs.run_payslips(spark, sf, str(tmp_path / "slips"))
    written = spark.read.parquet(str(tmp_path / "slips")) \
        .withColumn("company_id", F.col("company_id").cast("bigint")).select(slips.columns)
    assert slips.exceptAll(written).count() == written.exceptAll(slips).count() == 0 < slips.count()
    sizes = {r[0]: r[1] for r in slips.groupBy("company_id").count().collect()}
    files = {r[0]: r[1] for r in written.select("company_id", F.input_file_name()).distinct()
             .groupBy("company_id").count().collect()}
    assert len(slips.inputFiles()) < len(sizes)
    assert all(files[c] == 1 for c, n in sizes.items() if n <= 300)
    assert max(files.values()) > 1  # a large company is written by several tasks
