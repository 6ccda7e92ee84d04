"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts, of up to two bytes, with the counts of
what followed them. The cost of a byte is its code length in the longest context
that has seen it, plus the escapes from longer ones. The language that codes a text
in the fewest bits wins. Statistics are frozen after training, so costs are a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes are told apart in 64 classes: ASCII letters without case, all other ASCII as
#: one, continuation bytes by their low bits, and leading bytes by block.
CLASSES = 64
_CLASS = np.zeros(256, np.int32)
_CLASS[65:91] = _CLASS[97:123] = np.arange(1, 27)
_CLASS[128:192] = 27 + np.arange(64) % 32
_CLASS[192:256] = 63
_CLASS[[0xC2, 0xC3, 0xC4, 0xC5]] = [59, 60, 61, 61]
_CLASS[0xC6:0xE0] = 62
BLOCK = 1 << 18
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """For each run of three byte classes and each language, the cost in bits of the last one."""

    languages: tuple[str, ...]
    costs: np.ndarray
    priors: np.ndarray


def learn_languages(rows: DataFrame) -> LanguageModel:
    """A model from all rows of ``rows(text, lang)``; null texts and languages don't count."""
    counts = rows.where("lang is not null and text is not null").select("text", "lang") \
        .mapInArrow(_count_runs, "lang string, run int, n bigint") \
        .groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts.lang.unique()))
    costs = np.zeros((CLASSES ** 3, len(languages)), np.float32)
    totals = np.ones(len(languages))
    for i, name in enumerate(languages):
        own = counts[counts.lang == name]
        table = np.zeros(CLASSES ** 3)
        table[own.run.to_numpy()] = own.n.to_numpy()
        totals[i] = table.sum()
        costs[:, i] = code_lengths(table.reshape(CLASSES, CLASSES, CLASSES)).ravel()
    return LanguageModel(languages, costs, -np.log2(totals / totals.sum()))


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each class after each two classes, with escapes to shorter contexts.

    A context that saw n bytes of t kinds gives a seen one count / (n + t) and the
    escape t / (n + t). One that saw nothing is passed over at no cost.
    """
    cost = np.full(CLASSES, np.log2(CLASSES))
    for axes in ((0, 1), (0,), ()):
        seen = counts.sum(axis=axes) if axes else counts
        n, kinds = seen.sum(axis=-1, keepdims=True), (seen > 0).sum(axis=-1, keepdims=True)
        room = np.maximum(n + kinds, 1)
        escape = np.where(n > 0, -np.log2(np.maximum(kinds, 1) / room), 0)
        cost = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / room), cost + escape)
    return cost


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of runs of three byte classes, and where each text begins in the block."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for begin in range(int(offsets[0]), int(offsets[-1]), BLOCK):
        end = min(begin + BLOCK, int(offsets[-1]))
        classes = np.zeros(end - begin + 2, np.int32)
        first = max(begin - 2, int(offsets[0]))
        classes[2 - (begin - first):] = _CLASS[data[first:end]]
        runs = (classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:]
        # Nothing stands before a text: neither before its first byte nor before its second.
        for place, kept in ((1, CLASSES ** 2), (0, CLASSES)):
            starts = offsets[:-1] - begin + place
            runs[starts[(starts >= 0) & (starts < len(runs))]] %= kept
        yield runs, np.clip(offsets - begin, 0, end - begin)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            own = batch.column("text").filter(pa.array(langs == lang))
            total = counts.setdefault(lang, np.zeros(CLASSES ** 3, np.int64))
            for runs, _ in _runs(own):
                total += np.bincount(runs, minlength=CLASSES ** 3)
    for lang, total in counts.items():
        runs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(runs)), pa.array(runs.astype(np.int32)), pa.array(total[runs])],
            ["lang", "run", "n"])


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of the likeliest language and its probability.

    The language is ``und``, with probability 0, if the text is null or has no letter,
    or if the model knows no language.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        bits = np.tile(model.priors, (len(texts), 1))
        for runs, first in _runs(pa.array(texts, pa.large_string(), from_pandas=True)):
            sums = np.zeros((len(runs) + 1, len(model.languages)))
            np.cumsum(model.costs[runs], axis=0, dtype=np.float64, out=sums[1:])
            bits += sums[first[1:]] - sums[first[:-1]]
        known = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
        if not model.languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        best = bits.argmin(axis=1)
        odds = np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -1000, 0)).sum(axis=1)
        return pd.DataFrame({
            "lang": np.where(known, np.array(model.languages, object)[best], UNKNOWN),
            "score": np.where(known, 1 / odds, 0.0)})
    return predict(text)
