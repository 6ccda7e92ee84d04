import pytest
from pyspark.sql import functions as F

from payweave.operators import quality as ops
from payweave.plans import quality as jobs
from payweave.sources.ledger_table import read_ledger_table
from tests.compare import assert_same

CASES = [
    (jobs.with_month_keys, jobs.WITH_MONTH_KEYS_SQL),
    (jobs.migrate_payments, jobs.MIGRATE_PAYMENTS_SQL),
    (jobs.duplicate_salaries, jobs.DUPLICATE_SALARIES_SQL),
    (jobs.duplicate_salary_count, jobs.DUPLICATE_SALARY_COUNT_SQL),
    (jobs.repair_salaries_latest, jobs.REPAIR_SALARIES_LATEST_SQL),
    (jobs.repair_salaries_max_id, jobs.REPAIR_SALARIES_MAX_ID_SQL),
    (jobs.migrate_and_repair_ledger, jobs.MIGRATE_AND_REPAIR_LEDGER_SQL),
    (jobs.max_references, jobs.MAX_REFERENCES_SQL),
    (jobs.payments_before_hire, jobs.PAYMENTS_BEFORE_HIRE_SQL),
    (jobs.check_table_constraints, jobs.CHECK_TABLE_CONSTRAINTS_SQL),
    (jobs.check_unique_keys, jobs.CHECK_UNIQUE_KEYS_SQL),
    (jobs.check_foreign_keys, jobs.CHECK_FOREIGN_KEYS_SQL),
    (jobs.ingest_ledger, jobs.INGEST_LEDGER_SQL),
    (jobs.read_table_payments, jobs.READ_TABLE_SQL),
    (jobs.load_table, jobs.LOAD_TABLE_SQL),
    (jobs.apply_payment_changes, jobs.APPLY_PAYMENT_CHANGES_SQL),
    (jobs.write_table_by_month, jobs.WRITE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_laws(spark, data_root, folder):
    """Repair keeps rows and totals, leaves no duplicate group and is idempotent."""
    import os
    from pyspark.sql import functions as F
    from payweave.operators import quality as ops
    from payweave.sources.tables import ledger
    src = os.path.join(data_root, folder)
    raw = ops.migrate_payments(ledger(spark, src))
    once = ops.repair_salaries_latest(raw).drop("demoted")
    twice = ops.repair_salaries_latest(once)
    agg = [F.count(F.lit(1)), F.sum("amount_cfa"), F.sum("amount_usd")]
    assert raw.agg(*agg).first() == once.agg(*agg).first()
    assert ops.duplicate_salaries(once).count() == 0
    assert twice.where("demoted").count() == 0
    assert sorted(once.collect()) == sorted(twice.drop("demoted").collect())


def test_merged_ledger_resumes_after_the_last_change(spark, sf, tmp_path):
    """The change log grows between two runs; a third run finds nothing new."""
    table, folder = str(tmp_path / "table"), str(tmp_path / "tables")
    log = spark.read.parquet(f"{sf}/payment_changes.parquet")
    middle = log.agg(F.percentile_approx("change_id", 0.5)).first()[0]
    spark.read.parquet(f"{sf}/payments.parquet").write.parquet(f"{folder}/payments.parquet")
    log.where(F.col("change_id") <= middle).write.parquet(f"{folder}/payment_changes.parquet")
    assert jobs.run_payment_changes(spark, folder, table)["last_change"] == middle
    log.where(F.col("change_id") > middle).write.mode("append").parquet(f"{folder}/payment_changes.parquet")
    second = jobs.run_payment_changes(spark, folder, table)
    assert second["applied_before"] == middle < second["last_change"]
    assert jobs.run_payment_changes(spark, folder, table) == second | {"applied_before": second["last_change"]}
    assert_same(ops.with_month_keys(read_ledger_table(spark, table)), sf, jobs.APPLY_PAYMENT_CHANGES_SQL)


def test_ledger_is_exported_as_json(spark, tiny, tmp_path):
    counts = jobs.run_write_table(spark, tiny, str(tmp_path / "out"), fmt="json")
    written = spark.read.json(str(tmp_path / "out")).groupBy("payment_month").count().collect()
    assert counts == {r[0]: r[1] for r in written}
