"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts to Latin ones,
digits and signs that stand for letters to those letters, everything else to blanks.
Lexicon entries are whole words or word beginnings. An Aho-Corasick automaton finds
them; hits within exception phrases don't count. The weights found, for each word
of the text, make the score.
"""

from __future__ import annotations

import functools
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweave.llm.common import stored

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs used as letters.
LOOK_ALIKES = dict(zip("авеікмнорстухѕјԁαβεικνορτυχ0134578@$", "abeikmhopctyxsjdabeikvoptuxoieastbas"))
#: The planes that hold letters, mathematical ones included.
FOLDED_POINTS = 1 << 17
PREFIX_LENGTHS = (4, 5, 6, 7, 8)
MAX_TRAINING_ROWS = 10_000
MAX_CANDIDATES = 5_000
MAX_ENTRIES = 1_000
#: Toxic documents that an entry needs, and clean ones that excuse a phrase.
MIN_DOCUMENTS = 2
MIN_EXCUSING = 4


@dataclass(frozen=True)
class Lexicon:
    """Entries (with their blanks at word borders) and weights, phrases that excuse them, and
    the weight for each word at which a text is as likely toxic as not."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    pivot: float = 0.01


@functools.lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """For every code point up to FOLDED_POINTS the letter it counts as, a blank, or 0 for what
    can't be seen: such marks would otherwise cut a word in two."""
    table = np.full(FOLDED_POINTS, ord(" "), np.uint32)
    for point in range(FOLDED_POINTS):
        if unicodedata.category(chr(point)) in ("Cf", "Mn"):
            table[point] = 0
            continue
        plain = unicodedata.normalize("NFKC", chr(point).lower())[0]
        plain = LOOK_ALIKES.get(plain, plain)
        if plain.isalpha():
            table[point] = ord(plain)
    return table


def fold(text: str | None) -> str:
    """``text`` as the lexicon sees it: plain words between single blanks."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = _folding()[np.where(points < FOLDED_POINTS, points, 32)]
    plain = plain[plain > 0]
    return " " + " ".join(plain.tobytes().decode("utf-32-le", "replace").split()) + " "


def learn_lexicon(rows: DataFrame, exceptions: tuple[str, ...] = (),
                  max_rows: int = MAX_TRAINING_ROWS) -> Lexicon:
    """A lexicon from ``rows(doc_id, text, toxic)``, where ``toxic`` is 0 or 1.

    At most about ``max_rows`` rows are used, picked by a hash of their id. An
    entry is taken while it covers toxic documents that no earlier entry covers,
    so the words of one text that was copied often do not fill the lexicon.
    Pairs of words that hold an entry, but stand in clean rows only, join ``exceptions``.
    Without toxic rows the lexicon is empty and every score is 0.
    """
    rows = rows.where("toxic in (0, 1) and text is not null")
    share = int(min(1.0, max_rows / max(1, rows.count())) * (1 << 20))
    rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share)
    # Every later step reads these rows, whose selection may take a join of whole texts.
    rows = stored(rows.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")), "toxicity-rows")
    counts = rows.mapInArrow(_count_terms, "term string, toxic bigint, clean bigint") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = counts.where("term = ''").first()
    if totals is None or not totals.toxic:
        return Lexicon({}, exceptions)
    weight = F.log((F.col("toxic") + 0.5) / (totals.toxic + 1)) \
        - F.log((F.col("clean") + 0.5) / (totals.clean + 1))
    likely = counts.where((F.col("term") != "") & (F.col("toxic") >= MIN_DOCUMENTS)) \
        .where(F.col("toxic") >= 9 * F.col("clean")).select("term", weight.alias("weight")) \
        .orderBy(F.desc(F.col("toxic")), "term").limit(MAX_CANDIDATES).collect()
    weights = {r.term: r.weight for r in likely}
    if not weights:
        return Lexicon({}, exceptions)
    seen = rows.where("toxic = 1").select(
        _matches(Lexicon(weights, exceptions))("text").alias("terms")).collect()
    chosen = _cover([set(r.terms) for r in seen], weights)
    exceptions += _harmless_phrases(rows, Lexicon(chosen, exceptions))
    draft = Lexicon(chosen, exceptions)
    rates = rows.select("toxic", _rate(draft)("text").alias("rate")).toPandas()
    return Lexicon(chosen, exceptions, _pivot(rates.rate.to_numpy(), rates.toxic.to_numpy() == 1))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class that hold a term; the empty term counts all documents."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(fold(text).split())
            terms = {f" {w} " for w in words}
            for n in PREFIX_LENGTHS:
                terms.update(f" {w[:n]}" for w in words if len(w) >= n)
            counts[toxic].update(terms)
            counts[toxic][""] += 1
    terms = list(counts[0] | counts[1])
    for i in range(0, len(terms), 50_000):
        part = terms[i:i + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array([counts[1][t] for t in part], pa.int64()),
             pa.array([counts[0][t] for t in part], pa.int64())], ["term", "toxic", "clean"])


def _cover(documents: list[set[str]], weights: dict[str, float]) -> dict[str, float]:
    """Entries picked one by one for the toxic documents that none covers twice yet."""
    chosen: dict[str, float] = {}
    left = [(2, terms) for terms in documents if terms]
    while left and len(chosen) < MAX_ENTRIES:
        gain = Counter(t for _, terms in left for t in terms if t not in chosen)
        best = max(gain, key=lambda t: (gain[t], len(t), t), default=None)
        if best is None or gain[best] < MIN_DOCUMENTS:
            break
        chosen[best] = weights[best]
        left = [(n - (best in terms), terms) for n, terms in left if n > (best in terms)]
    return chosen


def _harmless_phrases(rows: DataFrame, lexicon: Lexicon) -> tuple[str, ...]:
    """Word pairs around entries that several clean rows hold and no toxic one does."""
    held = rows.select("toxic", F.explode(_phrases(lexicon)("text")).alias("phrase")) \
        .groupBy("phrase").agg(F.count("*").alias("rows"), F.sum("toxic").alias("toxic"))
    found = held.where((F.col("toxic") == 0) & (F.col("rows") >= MIN_EXCUSING)) \
        .orderBy(F.desc("rows"), "phrase").limit(MAX_ENTRIES).collect()
    return tuple(r.phrase for r in found)


def phrases_around(folded: str, lexicon: Lexicon) -> set[str]:
    """Each word of a folded text that holds an entry, with the word before it and the one after."""
    found = set()
    for lo, _ in find_places(folded, lexicon):
        end = folded.index(" ", lo + 1)
        before = folded.rfind(" ", 0, lo)
        after = folded.find(" ", end + 1)
        if before >= 0:
            found.add(folded[before + 1:end])
        if after >= 0:
            found.add(folded[lo + 1:after])
    return found


def _phrases(lexicon):
    @F.pandas_udf("array<string>")
    def phrases(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(phrases_around(fold(t), lexicon)) for t in texts])
    return phrases


def _pivot(rates: np.ndarray, toxic: np.ndarray) -> float:
    """The rate that parts toxic from clean rows with the fewest errors."""
    order = np.argsort(rates, kind="stable")
    rates, toxic = rates[order], toxic[order]
    errors = np.cumsum(toxic) + (~toxic).sum() - np.cumsum(~toxic)
    errors[:-1][rates[:-1] == rates[1:]] = len(rates) + 1
    best = int(errors[:-1].argmin()) if len(rates) > 1 else 0
    return max(1e-6, float(rates[best] + rates[min(best + 1, len(rates) - 1)]) / 2)


@functools.lru_cache(maxsize=4)
def _automaton(terms: tuple[str, ...], exceptions: tuple[str, ...]):
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, (term, False))
    for phrase in exceptions:
        found.add_word(fold(phrase), (fold(phrase), True))
    if terms or exceptions:
        found.make_automaton()
    return found


def find_terms(folded: str, lexicon: Lexicon) -> list[str]:
    """The lexicon's entries in a folded text, once for each place outside exception phrases."""
    return [term for _, term in find_places(folded, lexicon)]


def find_places(folded: str, lexicon: Lexicon) -> list[tuple[int, str]]:
    """Where the entries that ``find_terms`` gives begin (at the blank before the word)."""
    automaton = _automaton(tuple(lexicon.weights), lexicon.exceptions)
    if not len(automaton):
        return []
    hits = [(end + 1 - len(term), end, term, excuse)
            for end, (term, excuse) in automaton.iter(folded)]
    excused = [(lo, hi) for lo, hi, _, excuse in hits if excuse]
    return [(lo, term) for lo, hi, term, excuse in hits
            if not excuse and not any(a <= lo and hi <= b for a, b in excused)]


def _matches(lexicon):
    @F.pandas_udf("array<string>")
    def matches(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(find_terms(fold(t), lexicon))) for t in texts])
    return matches


def _rate(lexicon):
    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            folded = fold(text)
            total = sum(lexicon.weights[t] for t in find_terms(folded, lexicon))
            out.append(total / max(1, folded.count(" ") - 1))
        return pd.Series(out, dtype="float64")
    return rate


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """How likely a text is toxic, from 0 to 1; 0 for null texts and texts without words."""
    rate = _rate(lexicon)(text)
    return rate / (rate + F.lit(lexicon.pivot))
