"""Finds passages of benchmark items in documents by winnowed fingerprints.

Of the k-gram hashes in each window of words only the smallest is kept, so any span
as long as a benchmark window has the same fingerprint in document and item. Where
a document's fingerprint may be an item's, it is extended to its full window and
joined with the benchmark's windows. A bitmap of fixed size holds the benchmark's
fingerprints for that first look; it lets some others pass but misses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweave.llm.common import stored
from payweave.llm.word_hashes import NOT_ALNUM, hash_ngrams, hash_words

WINDOW_WORDS = 10
GRAM_WORDS = 5
BITMAP_BITS = 23


def find_contamination(docs: DataFrame, items: DataFrame,
                       window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, n_words, n_hit, n_items,
    items_sha256, contaminated, longest_hit.

    Words are runs of letters, digits and non-ASCII characters, ASCII letters in
    lower case. Each ``window_words`` consecutive words of an item are a window;
    a shorter item is one window; null texts and items without words have none.
    A document word within any occurrence of a window is hit; ``longest_hit`` is the
    longest unbroken run of such words. ``items_sha256`` is the digest of the ids of all items found, sorted as strings and joined by
    commas; an item without id counts as found but has no place in that list.
    Rows that share a doc_id share its hits. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    windows = stored(items.select(F.col("item_id").cast("string"), "text")
                     .mapInArrow(_item_windows(window_words), "item_id string, words int, "
                                 "window bigint, print bigint").distinct(), "item-windows")
    # Items shorter than a window are few lengths; each is matched as a whole.
    lengths = sorted(r.words for r in windows.select("words").distinct().collect())
    bit = F.shiftrightunsigned("print", 64 - BITMAP_BITS)
    bitmap = windows.groupBy(F.shiftright(bit, 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 32).cast("int")))
        .alias("bits")).collect()
    known = np.zeros(1 << BITMAP_BITS >> 5, np.uint32)
    known[[r.word for r in bitmap]] = [r.bits for r in bitmap]
    known = docs.sparkSession.sparkContext.broadcast(np.packbits(
        np.unpackbits(known.view(np.uint8), bitorder="little")))
    marked = stored(docs.mapInArrow(
        _likely_windows(lengths, window_words, known), "doc_id bigint, n_words bigint, "
        "places array<struct<start:int,words:int,window:bigint>>"), "marked-documents")
    hits = marked.where("doc_id is not null").select("doc_id", F.inline("places")) \
        .join(windows.select("words", "window").distinct(), ["words", "window"])
    hits = stored(hits, "window-hits")
    found = hits.select("doc_id", "words", "window").distinct() \
        .join(windows.select("item_id", "words", "window"), ["words", "window"]) \
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("ids"),
                               F.max(F.col("item_id").isNull().cast("int")).alias("unnamed")) \
        .select("doc_id", (F.size("ids") + F.col("unnamed")).cast("bigint").alias("n_items"),
                F.array_join("ids", ",").alias("ids"))
    covered = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set(
        F.struct("start", (F.col("start") + F.col("words")).alias("stop")))).alias("spans"))
    covered = covered.select(F.col("doc_id").alias("hit_id"), F.aggregate(
        "spans", F.struct(*[F.lit(0).alias(c) for c in ("hit", "upto", "since", "longest")]),
        _add_span).alias("all")) \
        .select("hit_id", F.col("all.hit").cast("bigint").alias("n_hit"),
                F.col("all.longest").cast("bigint").alias("longest_hit"))
    hit = covered.join(found, covered.hit_id == found.doc_id).drop("doc_id")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return marked.join(hit, marked.doc_id == hit.hit_id, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("n_items", F.lit(0).cast("bigint")).alias("n_items"),
        F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.coalesce("longest_hit", F.lit(0).cast("bigint")).alias("longest_hit"))


def _add_span(state: Column, span: Column) -> Column:
    """Words hit so far, where they end, since where they are unbroken, and the longest such run."""
    since = F.when(span.start > state.upto, span.start).otherwise(state.since)
    upto = F.greatest(state.upto, span.stop)
    return F.struct(
        (state.hit + F.greatest(F.lit(0), span.stop - F.greatest(state.upto, span.start))).alias("hit"),
        upto.alias("upto"), since.alias("since"), F.greatest(state.longest, upto - since).alias("longest"))


def fingerprints(words: np.ndarray, n: int, window_words: int) -> np.ndarray:
    """For each run of ``n`` words the least hash of its k-grams.

    A run shorter than ``window_words`` is an item as a whole and its own k-gram.
    """
    gram = min(GRAM_WORDS, n) if n == window_words else n
    grams = hash_ngrams(words, gram)
    least = grams[:max(0, len(words) - n + 1)].copy()
    for i in range(1, n - gram + 1):
        np.minimum(least, grams[i:len(least) + i], out=least)
    return least


def _texts(batches, rows=500):
    """Batches in small slices, with the hashes of their words and where texts begin in them."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            part = batch.slice(i, rows)
            yield part, *hash_words(part.column("text"), NOT_ALNUM)


def _item_windows(window_words):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, first in _texts(batches):
            for i, (lo, hi) in enumerate(zip(first[:-1], first[1:])):
                if n := min(window_words, hi - lo):
                    windows = hash_ngrams(words[lo:hi], n)
                    prints = fingerprints(words[lo:hi], n, window_words)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(part.column("item_id")[i], len(windows)),
                         pa.array(np.full(len(windows), n, np.int32)),
                         pa.array(windows.view(np.int64)), pa.array(prints.view(np.int64))],
                        ["item_id", "words", "window", "print"])
    return cut


def _likely_windows(lengths, window_words, known):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(known.value).view(bool)
        for part, words, first in _texts(batches):
            found = []
            for n in lengths:
                prints = fingerprints(words, n, window_words)
                at = np.flatnonzero(bits[prints >> np.uint64(64 - BITMAP_BITS)])
                owner = np.searchsorted(first, at, side="right") - 1
                inside = at + n <= first[owner + 1]
                at, owner = at[inside], owner[inside]
                found.append((owner, at - first[owner], np.full(len(at), n),
                              hash_ngrams(words, n, at).view(np.int64)))
            owner, start, size, window = (np.concatenate([np.zeros(0, np.int64), *x])
                                          for x in (zip(*found) if found else [()] * 4))
            order = np.argsort(owner, kind="stable")
            places = pa.StructArray.from_arrays(
                [pa.array(start[order].astype(np.int32)), pa.array(size[order].astype(np.int32)),
                 pa.array(window[order])], ["start", "words", "window"])
            ends = np.searchsorted(owner[order], np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(ends, places)], ["doc_id", "n_words", "places"])
    return mark
