"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweave.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges(a, b)``: (node, component).

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every
    node hangs on its component's smallest node. A node with many edges is joined
    on, never gathered. Edges with a null end or from a node to itself are left
    out; an empty table gives an empty one.
    """
    edges = stored(_lower_first(edges, "a", "b"), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")) \
            .select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("k")).where("b > a").select("b", "m")
        hung = _lower_first(large, "m", "b")
        least = hung.groupBy("b").agg(F.min("a").alias("m")).withColumnRenamed("b", "k")
        small = hung.join(least, F.col("b") == F.col("k"))
        small = small.select("m", F.explode(F.array("a", "b")).alias("b"))
        edges = stored(_lower_first(small, "m", "b"), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")) \
                .unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
                             .distinct())
        state = now


def _lower_first(edges, a, b):
    return edges.where(F.col(a) != F.col(b)) \
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
