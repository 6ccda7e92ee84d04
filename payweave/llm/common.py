"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.session import new_output_dir


#: Rows that Spark's readers and Python workers hold at once. Texts are long, so the
#: defaults of thousands of rows would take far more memory than the work needs.
BATCH_ROWS = "500"


def use_small_batches(spark: SparkSession) -> None:
    """Let Parquet readers and Arrow transfers of this session hold few rows at once."""
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one Parquet file or folder per table."""
    use_small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files instead of computing the rows again, and the
    rows survive the loss of the executors that made them.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
