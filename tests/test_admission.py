import datetime as dt

import pytest
from pyspark.sql import functions as F

from payweave.plans import admission as jobs
from payweave.plans.defaults import AS_OF
from tests.compare import assert_same
from tests.sequential_model import admit_requests


def _admitted(spark, folder):
    single = jobs.admit_payment_requests(spark, folder).collect()
    listed = jobs.admit_payment_batches(spark, folder).collect()
    return {(r["seq"], None): (r["reason"], r["reference"]) for r in single} \
        | {(r["seq"], r["position"]): (r["reason"], r["reference"]) for r in listed}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_admission_equals_sequential_model(spark, data_root, name):
    folder = f"{data_root}/{name}"
    got, want = _admitted(spark, folder), admit_requests(folder, AS_OF)
    assert got.keys() == want.keys()
    diff = {k: (got[k], want[k]) for k in got if got[k] != want[k]}
    assert not diff, list(diff.items())[:10]
    assert any(k[1] is not None and v[0] is None for k, v in want.items())


def test_written_ledger_holds_every_accepted_payment_once(spark, tiny, tmp_path):
    done = jobs.run_admission(spark, tiny, f"{tmp_path}/out")
    book = spark.read.parquet(f"{tmp_path}/out/ledger")
    old = spark.read.parquet(f"{tiny}/payments.parquet").select("id").distinct()
    assert book.count() == book.select("id").distinct().count() \
        == old.count() + done["accepted"] + done["batch_accepted"]
    want = {v[1] for v in admit_requests(tiny, AS_OF).values() if v[1]}
    assert {r[0] for r in book.join(old, "id", "left_anti").select("reference").collect()} == want


def test_assign_ids_matches_sql(spark, sf):
    assert_same(jobs.assign_ids(spark, sf), sf, jobs.ASSIGN_IDS_SQL)


def test_references_are_new_and_unique(spark, sf):
    refs = jobs.assign_references(spark, sf)
    assert refs.count() == refs.select("reference").distinct().count()
    ledger = spark.read.parquet(f"{sf}/payments.parquet").select("reference")
    assert refs.join(ledger, "reference", "left_semi").count() == 0


def test_numbering_matches_plain_window(spark):
    from pyspark.sql import Window
    from payweave.operators.numbering import number_in_order
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("seq"),
                                     (F.col("id") % 3).alias("g"))
    ours = number_in_order(df, ["g"], "seq", width=64)
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("seq")))
    assert sorted(ours.select("seq", "g", "n").collect()) == \
        sorted(plain.select("seq", "g", "n").collect())


def test_status_of_future_and_today(spark):
    from payweave.operators.admission import decide_status
    rows = spark.createDataFrame(
        [(dt.date(2025, 1, 21), None), (dt.date(2025, 1, 20), "processing"),
         (dt.date(2025, 1, 20), ""), (dt.date(2025, 1, 19), "x")], "d date, s string")
    got = [r[0] for r in rows.select(decide_status(F.col("d"), F.col("s"),
                                                   F.lit(dt.date(2025, 1, 20)))).collect()]
    assert got == ["pending", "processing", "paid", "x"]
