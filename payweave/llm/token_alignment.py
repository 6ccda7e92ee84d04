"""Aligns the tokens that two tokenizers make of the same text.

Both tokenizers cut a text's bytes; where both end a token, the text is cut into
groups. All tokens of one group are linked with each other, and corpus-wide counts
tell which links are usual.

The two runs of tokens are merged in lockstep: a numpy vector holds a pointer into
either run for every document of a batch, each step moves all of them by one token, and
finished ones leave the vector. A long document takes several places in it, from one
common end to another, so that no step is made for it alone.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweave.llm.common import stored
from payweave.llm.tokenizer import encoding_of, vocabulary_ranks

PIECES = "piece_bpe_32k.model"
#: Tokens after which a document's next common end begins another place in the vector.
LANE_TOKENS = 256
#: Groups with more links than this are counted by distinct ids instead of link by link.
WIDE_GROUP = 64
#: At most so many pairs count as frequent; each holds at least this part of all that is linked.
FREQUENT_PAIRS = 1_000_000

_COLUMNS = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, " \
           "groups_sha256 string, pairs array<bigint>, times array<bigint>"


def piece_model() -> bytes:
    """The model of pieces in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as f:
        return f.read()


class PieceTokenizer:
    """Piece ids of texts, and the bytes that each id stands for."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [self._bytes_of(i) for i in range(self.model.get_piece_size())]

    def _bytes_of(self, i):
        piece = self.model.id_to_piece(i)
        if self.model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


class ByteTokenizer:
    """Byte pair ids of texts with a space before them, and the bytes of each id."""

    def __init__(self, ranks: bytes):
        self.encoding = encoding_of(ranks)
        self.bytes = [self.encoding.decode_single_token_bytes(i)
                      for i in range(self.encoding.max_token_value + 1)]

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


@functools.lru_cache(maxsize=1)
def _tokenizers(ranks: bytes, model: bytes):
    a, b = ByteTokenizer(ranks), PieceTokenizer(model)
    return a, b, np.array(list(map(len, a.bytes))), np.array(list(map(len, b.bytes)))


def common_cuts(ends_a: np.ndarray, ends_b: np.ndarray, last_a: np.ndarray,
                lane: int = LANE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either run lie before each common end, in order.

    ``ends_a`` and ``ends_b`` are the rising byte offsets at which the tokens of all
    documents end, one document after the other; ``last_a`` are the places of the
    documents' last tokens in the first run, where both runs end a token.
    """
    borders = np.union1d(np.arange(lane - 1, len(ends_a), lane), last_a)
    match = np.searchsorted(ends_b, ends_a[borders])
    common = ends_b[match] == ends_a[borders]
    stop, match = borders[common] + 1, match[common] + 1
    a, b = (np.concatenate([[0], x[:-1]]) for x in (stop, match))
    cuts = []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        cuts.append(np.stack([a[cut], b[cut]]))
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    cuts = np.concatenate(cuts, axis=1) if cuts else np.zeros((2, 0), np.int64)
    return tuple(cuts[:, np.argsort(cuts[0])])


def _spread(counts):
    """For each group its number, as often as it has members, and each member's place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def linked_pairs(ids_a, ids_b, to_a, to_b, doc, n_b_ids):
    """(document, pair, times) of all links; a pair is ``a * n_b_ids + b``."""
    n_a, n_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
    from_a, from_b = to_a - n_a, to_b - n_b
    wide = n_a * n_b > WIDE_GROUP
    group, place = _spread(np.where(wide, 0, n_a * n_b))
    pairs = ids_a[from_a[group] + place // n_b[group]] * n_b_ids \
        + ids_b[from_b[group] + place % n_b[group]]
    found = [(doc[group], pairs, np.ones(len(pairs), np.int64))]
    for g in np.flatnonzero(wide):
        a, times_a = np.unique(ids_a[from_a[g]:to_a[g]], return_counts=True)
        b, times_b = np.unique(ids_b[from_b[g]:to_b[g]], return_counts=True)
        pairs = np.add.outer(a * n_b_ids, b).ravel()
        found.append((np.full(len(pairs), doc[g]), pairs, np.outer(times_a, times_b).ravel()))
    doc, pairs, times = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((pairs, doc))
    doc, pairs, times = doc[order], pairs[order], times[order]
    first = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(pairs, prepend=-1))
    return doc[first], pairs[first], np.add.reduceat(times, first) if len(first) else times


@functools.lru_cache(maxsize=2)
def _id_texts(n: int) -> pa.Array:
    """Every id in decimal before a comma, then before a bar, then before a semicolon."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(n)], pa.large_string())


def _digests(ids_a, ids_b, to_a, to_b, last_group):
    """SHA-256 of each document's groups, written ``a1,a2|b1;a3|b2,b3``."""
    n = int(max(ids_a.max(initial=0), ids_b.max(initial=0))) + 1
    mark_a, mark_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    mark_a[to_a - 1], mark_b[to_b - 1] = n, 2 * n
    before_a = np.concatenate([[0], to_a[:-1]])
    group_b = np.repeat(np.arange(len(to_b)), np.diff(to_b, prepend=0))
    group_a = np.repeat(np.arange(len(to_a)), to_a - before_a)
    places = np.zeros(len(ids_a) + len(ids_b), np.int64)
    # A group's tokens of the first run come before those of the second.
    places[np.arange(len(ids_a)) + np.concatenate([[0], to_b[:-1]])[group_a]] = ids_a + mark_a
    places[np.arange(len(ids_b)) + to_a[group_b]] = ids_b + mark_b
    written = _id_texts(n).take(pa.array(places))
    _, offsets, data = written.buffers()
    offsets = np.frombuffer(offsets, np.int64)[:len(written) + 1]
    stops = offsets[(to_a + to_b)[last_group]]
    view, start = memoryview(data), 0
    for stop in stops.tolist():
        yield hashlib.sha256(view[start:stop - 1]).hexdigest()
        start = stop


def _aligner(ranks, model):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, size_a, size_b = _tokenizers(ranks.value, model.value)
        for batch in batches:
            yield _align_batch(batch, a, b, size_a, size_b)
    return align


def _align_batch(batch, a, b, size_a, size_b):
    rows, runs_a, runs_b = [], [], []
    for i, text in enumerate(batch.column("text").to_pylist()):
        if not text:
            continue
        ids_a, ids_b, whole = a.encode(text), b.encode(text), (" " + text).encode()
        if b"".join([b.bytes[t] for t in ids_b]) == whole \
                and b"".join([a.bytes[t] for t in ids_a]) == whole:
            rows.append(i)
            runs_a.append(np.array(ids_a, np.int64))
            runs_b.append(np.array(ids_b, np.int64))
    n = batch.num_rows
    totals, digests = np.zeros((4, n), np.int64), [""] * n
    bounds = np.zeros(n + 1, np.int64)
    pairs = times = np.zeros(0, np.int64)
    if rows:
        ids_a, ids_b = np.concatenate(runs_a), np.concatenate(runs_b)
        last_a = np.cumsum([len(r) for r in runs_a]) - 1
        to_a, to_b = common_cuts(np.cumsum(size_a[ids_a]), np.cumsum(size_b[ids_b]), last_a)
        last_group = np.searchsorted(to_a, last_a + 1)
        groups = np.diff(last_group, prepend=-1)
        doc = np.repeat(np.array(rows), groups)
        links = np.diff(to_a, prepend=0) * np.diff(to_b, prepend=0)
        totals[:, rows] = [list(map(len, runs_a)), list(map(len, runs_b)), groups,
                           np.add.reduceat(links, last_group - groups + 1)]
        for i, digest in zip(rows, _digests(ids_a, ids_b, to_a, to_b, last_group)):
            digests[i] = digest
        of, pairs, times = linked_pairs(ids_a, ids_b, to_a, to_b, doc, len(size_b))
        bounds = np.searchsorted(of, np.arange(n + 1))
    bounds = pa.array(bounds, pa.int32())
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").cast(pa.int64()), *map(pa.array, totals),
         pa.array(digests, pa.string()), pa.ListArray.from_arrays(bounds, pa.array(pairs)),
         pa.ListArray.from_arrays(bounds, pa.array(times))],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def align_tokenizers(docs: DataFrame, ranks: bytes | None = None,
                     model: bytes | None = None) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256.

    ``ranks`` (A) and ``model`` (B) are the contents of the vocabulary files; by default
    those in the folder that TOKENIZER_DIR names. A link's count is the number of rows that
    link the same two ids. ``n_best`` counts the links whose count is the highest that
    their A id has, ties included; ``count_sum`` adds up all links' counts.

    Texts that are null or empty, and those whose tokens don't give back a space and
    the text, have zeros and an empty digest. Repeated rows count as rows of their own;
    a null doc_id stays null. Other columns are ignored.
    """
    share = docs.sparkSession.sparkContext.broadcast
    aligned = stored(docs.select("doc_id", "text").mapInArrow(
        _aligner(share(ranks or vocabulary_ranks()), share(model or piece_model())), _COLUMNS)
        .withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    n_b_ids = PieceTokenizer(model or piece_model()).model.get_piece_size()
    return _with_counts(aligned, n_b_ids)


def _with_counts(aligned: DataFrame, n_b_ids: int) -> DataFrame:
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair")
                    .agg(F.count("*").alias("n")), "linked-pairs") \
        .withColumn("a", F.floor(F.col("pair") / n_b_ids))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    usual = stored(counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most"))
                                                 .cast("bigint").alias("best")), "usual-pairs")
    linked = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")) \
        .select("row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    # Most links belong to frequent pairs, of which there are few; only the others are shuffled.
    total = usual.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") > total / FREQUENT_PAIRS
    held = linked.join(F.broadcast(usual.where(frequent)), "pair", "left")
    rare = held.where("n is null").select("row", "pair", "times") \
        .join(usual.where(~frequent), "pair")
    sums = [_summed(x) for x in (held.where("n is not null"), rare)]
    both = sums[0].unionByName(sums[1]).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(both, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256")


def _summed(linked: DataFrame) -> DataFrame:
    return linked.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                     F.sum(F.col("times") * F.col("n")).alias("count_sum"))
