"""Packs documents into training sequences of a fixed number of tokens.

Best fit with conflicts: a sequence never holds two documents of one source or of
one group of copies. Sequences are ordered by the room they have left; the search
starts at the tightest one that is large enough and goes on until one has neither
the document's source nor its copies, which two bitmaps for each sequence tell.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweave.llm.common import stored

CAPACITY = 4096
SHARD_PIECES = 4096
BYTES_PER_TOKEN = 4


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokens: Column | None = None,
                   cluster: Column | None = None) -> DataFrame:
    """The place of each document of ``docs(doc_id, text, source)``:
    doc_id, piece, n_tokens, sequence_id, start.

    ``tokens`` is the length of a document (default: a quarter of its bytes,
    rounded up) and ``cluster`` names its group of copies (default: its text). A
    document longer than ``capacity`` is cut into full pieces and a rest. Documents
    without tokens have one piece of length 0 and no sequence. Null sources and
    clusters conflict with nothing. Each shard of a few thousand pieces, dealt by
    a hash, fills its own sequences, so no task depends on how large the table is.
    """
    tokens = F.ceil(F.octet_length("text") / BYTES_PER_TOKEN) if tokens is None else tokens
    cluster = F.when(F.col("text").isNotNull(), F.xxhash64("text")) if cluster is None else cluster
    # Counting tokens is the costly part, so lengths are kept: the pieces are read twice.
    pieces = stored(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
        F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens")), "lengths")
    pieces = pieces.withColumn("piece", F.explode(F.sequence(
        F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("tokens") / capacity) - 1).cast("int")))) \
        .withColumn("n_tokens", F.least(F.lit(capacity), F.col("tokens")
                                        - F.col("piece") * F.lit(capacity)))
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).alias("shard")
    return pieces.select(shard, "doc_id", "piece", "n_tokens", "source", "cluster") \
        .groupBy("shard").applyInPandas(
            lambda rows: pack_shard(rows, capacity),
            "doc_id bigint, piece int, n_tokens bigint, sequence_id bigint, start bigint")


def pack_shard(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Best-fit-decreasing packing of one shard's pieces."""
    rows = rows.sort_values(["n_tokens", "doc_id", "piece"], ascending=[False, True, True])
    source_bits = _bits(rows.source)
    cluster_bits = _bits(rows.cluster)
    room: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    places = []
    for size, source, cluster in zip(rows.n_tokens.tolist(), source_bits, cluster_bits):
        if not size:
            places.append((None, None))
            continue
        at = bisect_left(room, (size, -1))
        while at < len(room) and (sources[room[at][1]] & source
                                  or clusters[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, sequence = room.pop(at)
        else:
            left, sequence = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        places.append((sequence, capacity - left))
        sources[sequence] |= source
        clusters[sequence] |= cluster
        if left > size:
            insort(room, (left - size, sequence))
    shard = int(rows["shard"].iloc[0])
    sequence, start = (pd.array(x, dtype="Int64") for x in zip(*places))
    return pd.DataFrame({"doc_id": rows.doc_id.array, "piece": rows.piece.array,
                         "n_tokens": rows.n_tokens.array,
                         "sequence_id": sequence + (shard << 32), "start": start})


def _bits(values: pd.Series) -> list[int]:
    """A bitmap with one bit for each value; none for null."""
    codes, _ = pd.factorize(values)
    return [1 << int(c) if c >= 0 else 0 for c in codes]
