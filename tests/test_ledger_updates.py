import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from payweave.operators import ledger_updates as ops
from payweave.operators import patches
from payweave.plans import ledger_updates as jobs
from tests.compare import assert_same
from tests.sequential_model import load, patch_payments

CASES = [
    (jobs.apply_payment_deletions, jobs.APPLY_PAYMENT_DELETIONS_SQL),
    (jobs.settle_due_payments, jobs.SETTLE_DUE_PAYMENTS_SQL),
    (jobs.settlement_summary, jobs.SETTLEMENT_SUMMARY_SQL),
    (jobs.replay_settlement_triggers, jobs.REPLAY_SETTLEMENT_TRIGGERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


LEDGER = "id bigint, employee_id bigint, amount_cfa bigint, amount_usd decimal(12,2), date date, " \
         "status string, reference string, type string, payment_month string, " \
         "salary_month string, created_at timestamp, updated_at timestamp"
EMPLOYEES = "id bigint, company_id bigint, name string, start_date date, created_at timestamp"
REQUESTS = "seq bigint, received_at timestamp, user_id bigint, company_id bigint, method string, " \
           "path string, query string, body string"


def _seed(spark):
    """The four-payment seed ledger of one company (made up for the test)."""
    d = dt.date
    ledger = spark.createDataFrame([
        (1, 1, 620000, 1000, d(2025, 1, 15), "paid", "PAY-2025-001", "salary"),
        (2, 2, 465000, 750, d(2025, 1, 15), "paid", "PAY-2025-002", "salary"),
        (3, 3, 310000, 500, d(2025, 1, 16), "pending", "PAY-2025-003", "salary"),
        (4, 4, 775000, 1250, d(2025, 1, 14), "paid", "PAY-2025-004", "salary")],
        "id bigint, employee_id bigint, amount_cfa bigint, amount_usd int, date date, "
        "status string, reference string, type string")
    ledger = ledger.withColumn("amount_usd", F.col("amount_usd").cast("decimal(12,2)")) \
        .withColumn("payment_month", F.date_format("date", "yyyy-MM")) \
        .withColumn("salary_month", F.col("payment_month")) \
        .withColumn("created_at", F.lit(None).cast("timestamp")) \
        .withColumn("updated_at", F.lit(None).cast("timestamp"))
    employees = spark.createDataFrame([
        (1, 1, "A", d(2023, 1, 15), None), (2, 1, "B", d(2024, 3, 10), None),
        (3, 1, "C", d(2024, 11, 1), None), (4, 1, "D", d(2023, 6, 20), None)], EMPLOYEES)
    return ledger, employees


def _patch(spark, rows):
    ts = dt.datetime(2025, 1, 20, 10)
    return spark.createDataFrame(
        [(i + 1, ts, 1, 1, "PUT", f"/api/payments/{pid}", None, b) for i, (pid, b) in
         enumerate(rows)], REQUESTS)


BODIES = [
    '{"date": "2025-01-16"}', '{"amountCFA": 0}', '{"amountCFA": -5}', '{"date": "2026-03-01"}',
    '{"amountCFA": 9007199254740993, "amountUSD": "12.005"}', '{"amountUSD": 99999999999}',
    '{"amountCFA": "abc"}', '{"amountCFA": ""}', '{"date": "2025-02-31"}', '{"date": "2024-10-31"}',
    '{"status": ""}', '{"status": "", "date": "2025-01-05"}', '{"status": "late"}', '{"type": "bonus"}',
    '{"type": "salary"}', '{"type": "other"}', '{"type": "salary", "date": "2025-02-20"}',
    '{"date": "2025-02-10"}', '{"date": "2025-01-10", "status": "processing"}', '{"amount', None, "{}"]


def test_patches_equal_sequential_model(spark):
    """Made-up updates of few payments, so that most find what earlier ones changed."""
    ledger, employees = _seed(spark)
    more = [(5, 1, "bonus"), (6, 1, None), (7, 2, "salary"), (8, 3, "custom"), (9, 3, "overtime")]
    ledger = ledger.unionByName(ledger.where("id = 1").drop("id", "employee_id", "type", "date").join(
        spark.createDataFrame(more, "id bigint, employee_id bigint, type string"), how="cross")
        .withColumn("date", F.expr("date_add(DATE'2025-02-01', cast(id as int))")))
    rng = random.Random(8)
    reqs = _patch(spark, [(rng.choice([1, 2, 3, 5, 6, 7, 8, 9, 77]), rng.choice(BODIES))
                          for _ in range(600)])
    today = dt.date(2025, 2, 15)
    rows = [[r.asDict() for r in df.collect()] for df in (reqs, ledger, employees)]
    want, after = patch_payments(*rows, today)
    outcomes = patches.apply_payment_patches(reqs.union(reqs.limit(9)).distinct().repartition(5), ledger,
                                             employees, today).persist()
    got = {r["seq"]: (r["reason"], None if r["reason"] else tuple(r[3:])) for r in outcomes.collect()}
    assert got == want
    assert len({reason for reason, _ in want.values()}) == 6
    now = dt.datetime(2025, 3, 1)
    changed = {r["payment_id"] for r in outcomes.where("reason is null").collect()}
    for r in patches.patched_ledger(ledger, outcomes, now).collect():
        assert (r["amount_cfa"], r["date"], r["status"], r["type"] or "salary") == tuple(
            after[r["id"]][c] for c in ("amount_cfa", "date", "status", "type"))
        assert r["updated_at"] == (now if r["id"] in changed else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_logged_patches_equal_sequential_model(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    want, _ = patch_payments(*[load(source, t) for t in ("api_requests", "payments", "employees")],
                             dt.date(2026, 12, 31))
    got = {r["seq"]: (r["reason"], None if r["reason"] else tuple(r[3:]))
           for r in jobs.apply_payment_patches(spark, source).collect()}
    assert got == want


def test_run_patches_writes_outcomes_and_ledger(spark, tiny, tmp_path):
    counts = jobs.run_patches(spark, tiny, str(tmp_path / "out"))
    book = spark.read.parquet(str(tmp_path / "out/ledger"))
    assert 0 < counts["applied"] < counts["patches"]
    assert book.count() == spark.read.parquet(f"{tiny}/payments.parquet").distinct().count()


def test_settlement_is_idempotent(spark, sf):
    from payweave.sources.tables import ledger
    book = ledger(spark, sf)
    once = ops.settled_ledger(book, dt.date(2026, 12, 31), dt.datetime(2027, 1, 1))
    assert ops.settlement_summary(once, dt.date(2026, 12, 31)).first()["processed"] == 0
    assert once.count() == book.count()


def test_trigger_replay_against_brute_force(spark):
    ledger, _ = _seed(spark)
    reqs = spark.createDataFrame([
        (1, dt.datetime(2025, 1, 17, 9), 1, 1, "POST", "/api/scheduler/check-payments", None, None),
        (2, dt.datetime(2025, 1, 15, 9), 1, 1, "POST", "/api/scheduler/check-payments", None, None),
    ], REQUESTS)
    out = ops.replay_settlement_triggers(reqs, ledger).collect()
    assert [(r["id"], r["settled_by"]) for r in out] == [(3, 1)]


def test_patches_count_copied_payments_once(spark):
    ledger, employees = _seed(spark)
    reqs = _patch(spark, [(1, '{"amountCFA": 5}'), (2, '{"date": "2025-02-03"}'), (9, "{}")])
    want = patches.apply_payment_patches(reqs, ledger, employees, dt.date(2025, 1, 20)).collect()
    got = patches.apply_payment_patches(reqs, ledger.union(ledger), employees, dt.date(2025, 1, 20)).collect()
    assert len(want) == 3 and sorted(map(str, got)) == sorted(map(str, want))


def test_patches_search_the_ledger_once_for_payments_and_once_for_salaries(spark, tiny):
    plan = jobs.apply_payment_patches(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    # The named payments were found before this plan; only the salaries of their months are left.
    assert sum("Relation" in line and "payment_month" in line for line in plan.splitlines()) == 1
