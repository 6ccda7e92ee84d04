"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Rows are laid along a Hilbert curve and cut into blocks, so that a block's vectors are
near each other, and each block keeps the least and the greatest value of every
dimension. From these ranges interval arithmetic gives bounds on the score of any vector
with any row of a block, and only blocks that can hold an answer are read.

An anchor asks for windows of scores. The first covers the best rows of its own label;
each positive found there then sets a window below its score for rows of other labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payweave.llm.common import stored

BLOCK_ROWS = 1024
#: Rows that one task lays along the curve; anchors of so many neighbouring tasks ask together.
PART_ROWS = 1 << 13
PARTS_TOGETHER = 4
#: The curve runs through this many dimensions, those that spread most, in 2 ** CURVE_BITS cells.
CURVE_DIMENSIONS = 8
CURVE_BITS = 7
#: Vector components are held to this many steps either way, so that scores fit 64 bits.
MOST_STEPS = float(1 << 26)
LEAST = np.iinfo(np.int64).min
GREATEST = np.iinfo(np.int64).max

_BLOCKS = "ids array<bigint>, labels array<bigint>, " \
          "values array<int>, low array<int>, high array<int>"
_ANCHORS = "anchor_id bigint, label bigint, value array<int>, floor bigint"
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position of each cell (one row of coordinates below ``2 ** bits``) on the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            upper = (x[i] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    position = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for coordinate in x:
            position = position << 1 | (coordinate >> bit & 1)
    return position


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray):
    """The least and greatest inner product of each vector with any point between low and high."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, exact; in doubles, which are faster, where those suffice."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if most < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of each row's ``n`` highest entries, the first of equals first."""
    n = min(n, scores.shape[1])
    places, best = np.zeros((2, len(scores), n), np.int64)
    rows = np.arange(len(scores))
    for k in range(n):
        places[:, k] = scores.argmax(axis=1)
        best[:, k] = scores[rows, places[:, k]]
        scores[rows, places[:, k]] = LEAST
    return places, best


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return np.asarray(lists.flatten(), np.int64).reshape(-1, width)


@contextmanager
def _few_rows_at_once(spark: SparkSession):
    """Rows that hold whole blocks go to Python a few at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "16")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5,
                        negatives: int = 3, window: tuple[int, int] = (50, 95),
                        scale: int = 256) -> DataFrame:
    """Hard negatives of the anchors in ``rows(vec_id, embedding, label)``: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    Components are rounded down to steps of 1 / ``scale``, and the score of two rows is
    the inner product of the steps. An anchor's positives are its ``positives`` highest
    scoring other rows of the same label; each gets the ``negatives`` highest scoring rows of
    other labels whose score lies within ``window`` percent of the positive's. Of
    equal scores the smaller id comes first.

    Rows with a null id or label, or with a vector that is null or has a null, infinite or
    undefined component, take no part. Shorter vectors are filled up with zeros. Of rows
    with one id the least counts, by label and then vector. Other columns are ignored.
    """
    spark = rows.sparkSession
    steps = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-MOST_STEPS), F.least(
        F.lit(MOST_STEPS), x.cast("double") * scale))).cast("int"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < np.inf))
    vectors = stored(
        rows.where("vec_id is not null and label is not null and embedding is not null")
        .where(usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), F.struct(
            F.col("label").cast("bigint").alias("label"), steps.alias("value"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    with _few_rows_at_once(spark):
        blocks, width = _blocks(vectors)
        anchor_ids = vectors.where("is_anchor").select(F.col("vec_id").alias("anchor_id"))
        # Looking around in its own block tells each anchor which scores are worth a search.
        anchors = stored(
            blocks.select("chunk", "ids", "labels", "values")
            .mapInArrow(_look_around(positives, width), "chunk bigint, " + _ANCHORS)
            .join(anchor_ids, "anchor_id", "left_semi"), "anchors")
        own = _search(blocks, anchors.select(
            "chunk", "anchor_id", "label", "value", F.array(F.struct(
                F.lit(0).cast("bigint").alias("positive_id"), F.lit(0).cast("bigint").alias("score"),
                F.col("floor").alias("low"), F.lit(GREATEST).alias("high"))).alias("windows")),
            width, positives, same_label=True)
        own = stored(_first(own, ["anchor_id"], positives), "positives")
        # Percentages of whole scores, rounded inwards.
        low = F.ceil(F.col("score") * window[0] / F.lit(100).cast("decimal(3,0)")).cast("bigint")
        high = F.floor(F.col("score") * window[1] / F.lit(100).cast("decimal(3,0)")).cast("bigint")
        windows = own.select("anchor_id", F.struct(
            F.col("found_id").alias("positive_id"), "score", low.alias("low"),
            high.alias("high")).alias("w")).where("w.low <= w.high") \
            .groupBy("anchor_id").agg(F.collect_list("w").alias("windows"))
        found = _search(blocks, anchors.drop("floor").join(windows, "anchor_id"), width, negatives,
                        same_label=False)
        found = stored(_first(found, ["anchor_id", "positive_id"], negatives), "hard-negatives")
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))


def _first(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _blocks(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The rows in blocks along the curve, and the number of dimensions."""
    spread = vectors.select(F.posexplode("value").alias("i", "x")).groupBy("i") \
        .agg(F.min("x"), F.max("x"), F.stddev_pop("x").alias("s")).orderBy(F.desc("s"), "i").collect()
    width = len(spread)
    chosen = np.array([r[0] for r in spread[:CURVE_DIMENSIONS]], np.int64)
    least = np.array([r[1] for r in spread[:CURVE_DIMENSIONS]], np.int64)
    size = np.array([r[2] for r in spread[:CURVE_DIMENSIONS]], np.int64) - least + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros((batch.num_rows, width), np.int32)
            lists = batch.column("value")
            lengths = np.diff(np.asarray(lists.offsets))
            values[np.arange(width) < lengths[:, None]] = np.asarray(lists.flatten())
            cells = ((values[:, chosen] - least) << CURVE_BITS) // size
            curve = hilbert_positions(cells, CURVE_BITS) if width else np.zeros(len(cells), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(curve), batch.column("vec_id"), batch.column("label"),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * width, pa.int32()),
                                          pa.array(values.ravel()))],
                ["curve", "vec_id", "label", "value"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                table = pa.Table.from_batches(held).combine_chunks()
                for start in range(0, n - BLOCK_ROWS + 1, BLOCK_ROWS):
                    yield _block(table.slice(start, BLOCK_ROWS), width)
                n %= BLOCK_ROWS
                held = table.slice(table.num_rows - n).to_batches() if n else []
        if n:
            yield _block(pa.Table.from_batches(held), width)

    placed = stored(vectors.select("vec_id", "label", "value").mapInArrow(
        place, "curve bigint, vec_id bigint, label bigint, value array<int>"), "curve")
    parts = placed.count() // PART_ROWS + 1
    return stored(placed.repartitionByRange(parts, "curve", "vec_id")
                  .sortWithinPartitions("curve", "vec_id").drop("curve")
                  .mapInArrow(cut, _BLOCKS)
                  .withColumn("chunk", F.floor(F.spark_partition_id() / PARTS_TOGETHER))
                  .withColumn("block", F.monotonically_increasing_id()), "vector-blocks"), width


def _block(table: pa.Table, width: int) -> pa.RecordBatch:
    # Rows in order of id: of equal scores the first one counts.
    table = table.sort_by("vec_id").combine_chunks()
    values = _matrix(table.column("value").combine_chunks(), width).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [_one_list(x) for x in (table.column("vec_id"), table.column("label"), values.ravel(),
                                values.min(axis=0), values.max(axis=0))],
        ["ids", "labels", "values", "low", "high"])


def _one_list(values) -> pa.Array:
    values = pa.array(np.asarray(values))
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _look_around(positives: int, width: int):
    """All rows of each block with a score that their best ``positives`` there reach."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (np.asarray(batch.column(c)[i].values) for c in ("ids", "labels"))
                values = np.asarray(batch.column("values")[i].values, np.int64).reshape(-1, width)
                scores = _scores(values, values)
                scores[labels[:, None] != labels] = LEAST
                np.fill_diagonal(scores, LEAST)
                floor = np.partition(scores, -positives, axis=1)[:, -positives] \
                    if len(ids) >= positives else np.full(len(ids), LEAST)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("chunk")[i], len(ids)), pa.array(ids), pa.array(labels),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * width, pa.int32()),
                                              pa.array(values.ravel().astype(np.int32))),
                     pa.array(floor)], ["chunk", "anchor_id", "label", "value", "floor"])
    return look


def _search(blocks: DataFrame, anchors: DataFrame, width: int, n: int, same_label: bool) -> DataFrame:
    """The best ``n`` rows of every window in each block that may hold some."""
    asking = stored(anchors.groupBy("chunk").agg(F.collect_list(F.struct(
        "anchor_id", "label", "value", "windows")).alias("anchors")), "anchor-groups")
    # Each group of anchors meets the ranges of all blocks, not the blocks themselves.
    ranges = blocks.groupBy("chunk").agg(F.collect_list(F.struct("block", "low", "high"))
                                         .alias("ranges"))
    last = blocks.agg(F.max("chunk")).first()[0]
    if last is None:
        last = 0
    pages = ranges.select("ranges", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("chunk"))
    wanted = pages.join(asking, "chunk").mapInArrow(_choose_blocks(width),
                                                    "chunk bigint, block bigint")
    return stored(stored(wanted, "wanted-blocks").join(asking, "chunk")
                  .join(blocks.select("block", "ids", "labels", "values"), "block")
                  .mapInArrow(_search_blocks(width, n, same_label), _FOUND), "found")


def _anchors(scalar, width):
    """Ids, labels and vectors of a group of anchors; their windows and whose each is."""
    rows = scalar.values
    windows = rows.field("windows")
    owner = np.repeat(np.arange(len(rows)), np.diff(np.asarray(windows.offsets)))
    return (np.asarray(rows.field("anchor_id")), np.asarray(rows.field("label")),
            _matrix(rows.field("value"), width), windows.flatten(), owner)


def _choose_blocks(width):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ranges = batch.column("ranges")[i].values
                _, _, vectors, windows, owner = _anchors(batch.column("anchors")[i], width)
                least, most = score_bounds(vectors, _matrix(ranges.field("low"), width),
                                           _matrix(ranges.field("high"), width))
                low, high = (np.asarray(windows.field(c))[:, None] for c in ("low", "high"))
                wanted = ((most[owner] >= low) & (least[owner] <= high)).any(axis=0)
                blocks = ranges.field("block").filter(pa.array(wanted))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("chunk")[i], len(blocks)).cast(pa.int64()), blocks],
                    ["chunk", "block"])
    return choose


def _search_blocks(width, n, same_label):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (np.asarray(batch.column(c)[i].values) for c in ("ids", "labels"))
                values = np.asarray(batch.column("values")[i].values, np.int64).reshape(-1, width)
                anchor_ids, own, vectors, windows, owner = _anchors(batch.column("anchors")[i], width)
                scores = _scores(vectors, values)
                scores[((own[:, None] == labels) != same_label) | (anchor_ids[:, None] == ids)] = LEAST
                scores = scores[owner]
                low, high = (np.asarray(windows.field(c))[:, None] for c in ("low", "high"))
                scores[(scores < low) | (scores > high)] = LEAST
                places, best = _best(scores, n)
                window, k = np.nonzero(best > LEAST)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor_ids[owner[window]]),
                     windows.field("positive_id").take(pa.array(window)),
                     windows.field("score").take(pa.array(window)),
                     pa.array(ids[places[window, k]]), pa.array(best[window, k])],
                    ["anchor_id", "positive_id", "positive_score", "found_id", "score"])
    return search
