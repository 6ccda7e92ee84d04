"""Gap-free numbering in a given order without a window over whole groups.

A plain ``row_number().over(Window.partitionBy(year).orderBy(seq))`` sends a
whole year of requests to one task. Here the order key is cut into buckets
of ``width`` consecutive values; rows are counted per (group, bucket), a
running sum over that small count table gives each bucket's offset, and
``row_number`` runs only inside one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16


def number_in_order(df: DataFrame, group_cols: list[str], seq_col: str,
                    tie_cols: list[str] | None = None, out: str = "n",
                    width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its group, ordered by
    ``seq_col`` then ``tie_cols``. ``seq_col`` must be integral."""
    tie_cols = tie_cols or []
    bucket = F.floor(F.col(seq_col) / F.lit(width)).alias("_bucket")
    df = df.withColumn("_bucket", bucket)
    counts = df.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group_cols, "_bucket"]
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_count").over(before), F.lit(0))) \
        .select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)], "_offset")
    # Null-safe keys: rows whose group value is null are numbered as a group too.
    cond = [df[k].eqNullSafe(offsets[f"_o{i}"]) for i, k in enumerate(keys)]
    inside = Window.partitionBy(*keys).orderBy(seq_col, *tie_cols)
    return (df.join(offsets, cond, "inner")
            .drop(*[f"_o{i}" for i in range(len(keys))])
            .withColumn(out, (F.col("_offset") + F.row_number().over(inside)).cast("bigint"))
            .drop("_bucket", "_offset"))
