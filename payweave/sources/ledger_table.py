"""The merged ledger as a table that changes are applied to, a part at a time.

Payments lie in blocks of ids. Applying changes writes only the blocks that they touch,
into a new folder, and then adds one small commit file that names these blocks and the
last change applied. Readers take each block from its latest commit. So a job that stops
leaves the table as it was, nothing that a reader may hold open is overwritten, and the
next run continues after the last applied change.

Deleted payments stay in their block as marked rows: a change that arrives after a later one
of the same payment is then recognised as outdated.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from payweave.operators.quality import MERGED_COLUMNS, latest_changes

BLOCK_IDS = 1 << 18
_COMMIT = "version bigint, block bigint, folder string, last_change bigint"


def _commits(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMIT).parquet(f"{table}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _COMMIT)


def last_commit(spark: SparkSession, table: str) -> tuple[int, int]:
    """The latest version (-1: the table doesn't exist) and the last change applied."""
    row = _commits(spark, table).agg(F.max("version"), F.max("last_change")).first()
    return (-1, -1) if row[0] is None else (row[0], row[1])


def _stored_rows(spark: SparkSession, table: str, blocks: list[int] | None = None) -> DataFrame | None:
    """Rows of the given blocks (default: all), marked ones included; None if there are none."""
    commits = _commits(spark, table)
    if blocks is not None:
        commits = commits.where(F.col("block").isin(blocks))
    current = commits.groupBy("block").agg(F.max_by("folder", "version").alias("folder")).collect()
    paths = [f"{table}/data/{r['folder']}/block={r['block']}" for r in current]
    return spark.read.parquet(*paths) if paths else None


def _write_version(rows: DataFrame, table: str, version: int) -> None:
    spark, folder, written = rows.sparkSession, f"{version}-{uuid.uuid4().hex}", Observation()
    rows.withColumn("block", F.floor(F.col("id") / BLOCK_IDS)).repartition("block") \
        .observe(written, F.collect_set("block").alias("blocks"), F.max("change_id").alias("last")) \
        .write.partitionBy("block").parquet(f"{table}/data/{folder}")
    commit = [(version, block, folder, written.get["last"]) for block in written.get["blocks"]]
    spark.createDataFrame(commit, _COMMIT).coalesce(1).write.mode("append").parquet(f"{table}/commits")


def _as_rows(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(*MERGED_COLUMNS, F.lit(-1).cast("bigint").alias("change_id"),
                           F.lit(False).alias("deleted"))


def _merged(changes: DataFrame, old: DataFrame | None) -> DataFrame:
    new = latest_changes(changes).withColumnRenamed("payment_id", "id") \
        .select(*MERGED_COLUMNS, "change_id", (F.col("op") == "delete").alias("deleted"))
    rows = new if old is None else new.unionByName(old)
    columns = [c for c in rows.columns if c != "id"]
    return rows.groupBy("id").agg(F.max_by(F.struct(*columns), "change_id").alias("row")) \
        .select("id", "row.*")


def create_table(snapshot: DataFrame, table: str, changes: DataFrame | None = None) -> None:
    """The table's first version: a ledger, with the changes logged since if there are any."""
    rows = _as_rows(snapshot)
    _write_version(rows if changes is None else _merged(changes, rows), table, 0)


def apply_to_table(changes: DataFrame, table: str, version: int) -> None:
    """Upsert ``changes`` as the given version; a version that was committed is left alone.

    Per payment the change with the highest change_id decides, whatever arrived first.
    """
    spark = changes.sparkSession
    if _commits(spark, table).where(F.col("version") == version).take(1):
        return
    touched = [r[0] for r in changes.select(F.floor(F.col("payment_id") / BLOCK_IDS)).distinct().collect()]
    if touched:
        _write_version(_merged(changes, _stored_rows(spark, table, touched)), table, version)


def read_ledger_table(spark: SparkSession, table: str) -> DataFrame:
    """The ledger as the applied changes left it; a null type reads as salary."""
    return _stored_rows(spark, table).where("not deleted").select(*MERGED_COLUMNS) \
        .withColumn("type", F.coalesce("type", F.lit("salary")))
