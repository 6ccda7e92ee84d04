"""Token counts of documents in flat token files that have no index.

Such a file is one run of token ids in which a separator ends each document. Blocks
of a file are searched for separators on their own; a prefix scan over two numbers
of each block then stitches the documents that cross from one block into others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payweave.llm.common import stored

TOKEN_TYPE = "<u4"
#: Tokens whose blocks one task scans in order; the totals are scanned in a second level.
GROUP_TOKENS = 1 << 28


def count_document_tokens(blocks: DataFrame, separator: int,
                          token_type: str = TOKEN_TYPE) -> DataFrame:
    """The documents in ``blocks(file, start, tokens)``: file, ordinal, start, n_tokens, ended.

    ``tokens`` holds the bytes of consecutive token ids, the first of which is
    token ``start`` of its file; a block may begin and end anywhere between two
    tokens. ``n_tokens`` leaves out the separator. Tokens after a file's last
    separator are a document that is not ``ended``. Blocks with nulls are left out,
    and repeated blocks count once. Other columns are ignored.
    """
    scanned = stored(blocks.dropna(subset=["file", "start", "tokens"])
                     .select("file", "start", "tokens")
                     .mapInArrow(_scanner(separator, token_type),
                                 "file string, start bigint, size bigint, ends array<bigint>")
                     .dropDuplicates(["file", "start"])
                     .withColumn("group", F.floor(F.col("start") / GROUP_TOKENS)), "separators")
    n_ends, last_end = F.size("ends").cast("bigint"), F.try_element_at("ends", F.lit(-1))

    def before(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    groups = scanned.groupBy("file", "group").agg(
        F.sum(n_ends).alias("n"), F.max(last_end).alias("last"),
        F.max(F.col("start") + F.col("size")).alias("size"))
    earlier = before(Window.partitionBy("file").orderBy("group"))
    offsets = groups.select("file", "group", F.sum("n").over(earlier).alias("group_n"),
                            F.max("last").over(earlier).alias("group_last"))
    earlier = before(Window.partitionBy("file", "group").orderBy("start"))
    placed = scanned.select("file", "group", "ends", F.sum(n_ends).over(earlier).alias("n"),
                            F.max(last_end).over(earlier).alias("last")) \
        .join(offsets, ["file", "group"])
    first = F.coalesce("n", F.lit(0)) + F.coalesce("group_n", F.lit(0))
    begin = F.coalesce("last", "group_last", F.lit(-1)) + 1
    ended = placed.select("file", first.alias("first"), begin.alias("begin"), "ends",
                          F.posexplode("ends").alias("i", "end")) \
        .select("file", (F.col("first") + F.col("i")).alias("ordinal"),
                F.when(F.col("i") == 0, F.col("begin"))
                .otherwise(F.get("ends", F.col("i") - 1) + 1).alias("start"), "end",
                F.lit(True).alias("ended"))
    rest = groups.groupBy("file").agg(
        F.sum("n").alias("ordinal"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"),
        F.max("size").alias("end")).where(F.col("start") < F.col("end"))
    return ended.unionByName(rest.withColumn("ended", F.lit(False))) \
        .select("file", "ordinal", "start", (F.col("end") - F.col("start")).alias("n_tokens"),
                "ended")


def _scanner(separator, token_type):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tokens = np.frombuffer(batch.column("tokens")[i].as_buffer(), token_type)
                start = batch.column("start")[i].as_py()
                ends = np.flatnonzero(tokens == separator) + start
                yield pa.RecordBatch.from_arrays(
                    [batch.column("file").slice(i, 1), pa.array([start], pa.int64()),
                     pa.array([len(tokens)], pa.int64()),
                     pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()),
                                              pa.array(ends.astype(np.int64)))],
                    ["file", "start", "size", "ends"])
    return scan
