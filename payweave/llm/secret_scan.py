"""Finds secrets in texts: known formats, and strings too random to be words.

Known formats are matched by patterns. Beyond them, long unbroken strings are
candidates: a window slides over each, and the entropy of its characters follows
from the counts of the one that enters and the one that leaves. A string counts if
some window reaches the bound of its character class and no allow-listed form fits.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
SECRET_CHARS = 12

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: The characters that candidates are made of.
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
#: Least entropy in bits a character, by what a candidate is made of.
ENTROPY_BOUNDS = {r"^[0-9a-fA-F-]+$": 3.0, r"[0-9]": 3.6, "": 4.1}
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUID
    r"^[0-9-]+$",  # dates and telephone or account numbers
    # Compound words and paths: letters with single separators. No group repeats, since Java
    # matches those by recursion and long strings would overflow its stack.
    r"^(?=[A-Za-z]+[-_/])(?!.*[-_/]{2})[A-Za-z_/-]+$",
)


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, n_assign, n_access, n_hex,
    base_sha256, spans, n_entropy.

    Spans are ``kind:start:end`` in characters from 0, the end exclusive, ordered by
    start and kind. ``base_sha256`` digests those of the known formats; ``spans``
    lists all, with ``entropy`` strings that overlap no known format. A null text
    counts as empty and has none. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = [_spans(text, pattern, order, kind) for order, (kind, pattern)
             in enumerate(PATTERNS.items())]
    random = _spans(text, CANDIDATE, len(PATTERNS), "entropy", allowed)
    # A generated column is computed once, however often later columns use it.
    rows = docs.select("doc_id", F.explode(F.array(F.struct(
        F.array_sort(F.concat(*found)).alias("base"), random.alias("random")))).alias("s"))
    base = F.col("s.base")
    added = F.filter("s.random", lambda r: ~F.exists(base, lambda b: (b.start < r.stop)
                                                     & (r.start < b.stop)))
    kinds = F.transform(base, lambda s: s.kind)
    counts = [F.size(F.array_remove(kinds, kind)) for kind in PATTERNS]
    counts = [(F.size(kinds) - n).cast("bigint").alias(f"n_{kind}")
              for kind, n in zip(PATTERNS, counts)]
    return rows.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                       _listed(F.array_sort(F.concat(base, added))).alias("spans"),
                       F.size(added).cast("bigint").alias("n_entropy"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.stop.cast("string"))), ",")


def _spans(text: Column, pattern: str, order: int, kind: str, allowed=()) -> Column:
    """Spans (start, order, kind, stop) of all matches that qualify."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches tells where they begin.
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,order:int,kind:string,stop:int,match:string>>")
    placed = F.aggregate(
        F.arrays_zip(whole.alias("match"), F.slice(gaps, 1, F.size(whole)).alias("gap")),
        F.struct(F.lit(0).alias("upto"), none.alias("spans")),
        lambda state, x: F.struct(
            (state.upto + F.length(x.gap) + F.length(x.match)).alias("upto"),
            F.concat(state.spans, F.array(F.struct(
                (state.upto + F.length(x.gap)).alias("start"), F.lit(order).alias("order"),
                F.lit(kind).alias("kind"),
                (state.upto + F.length(x.gap) + F.length(x.match)).alias("stop"),
                x.match.alias("match")))).alias("spans"))).spans
    if kind == "assign":
        placed = F.filter(placed, lambda s: F.length(F.regexp_extract(s.match, pattern, 1))
                          >= SECRET_CHARS)
    if kind == "entropy":
        placed = F.filter(placed, lambda s: _is_random(s.match, allowed))
    placed = F.transform(placed, lambda s: F.struct(s.start.alias("start"), s.order.alias("order"),
                                                    s.kind.alias("kind"), s.stop.alias("stop")))
    return F.when(text.rlike(pattern), placed).otherwise(
        F.array().cast("array<struct<start:int,order:int,kind:string,stop:int>>"))


def _is_random(text: Column, allowed: tuple[str, ...]) -> Column:
    bound = F.coalesce(*[F.when(text.rlike(p), F.lit(b)) for p, b in ENTROPY_BOUNDS.items()])
    fine = F.lit(False)
    for pattern in allowed:
        fine = fine | text.rlike(pattern)
    return ~fine & (window_entropy(text) >= bound)


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits a character, of any ``window`` characters in a row.

    With c as a character's count in the window, entropy is log2(window) - sum(c *
    log2(c)) / window. The counts are carried along: each step adds the character that
    enters and takes away the one that leaves, so time grows with the length only.
    """
    weights = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    codes = F.transform(F.filter(F.split(text, ""), lambda c: c != ""),
                        lambda c: F.position(c, F.lit(ALPHABET)))
    # Place 0 counts what leaves before the window is full.
    leaving = F.concat(F.array_repeat(F.lit(0), window), codes)
    moves = F.arrays_zip(codes.alias("enters"), F.slice(leaving, F.lit(1), F.size(codes)).alias("leaves"))

    def step(state, move):
        has, had = F.get(state.counts, move.enters), F.get(state.counts, move.leaves)
        change = F.get(weights, has + 1) - F.get(weights, has) \
            + F.when(move.leaves > 0, F.get(weights, had - 1) - F.get(weights, had)).otherwise(0.0)
        total = F.when(move.enters == move.leaves, state.total).otherwise(state.total + change)
        counts = F.transform(state.counts, lambda n, place: F.when(place == 0, 0).otherwise(
            n + (place == move.enters).cast("int") - (place == move.leaves).cast("int")))
        return F.struct(counts.alias("counts"), total.alias("total"), (state.seen + 1).alias("seen"),
                        F.when(state.seen + 1 >= window, F.least(state.least, total))
                        .otherwise(state.least).alias("least"))

    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(0).alias("seen"),
                     F.lit(window * math.log2(window)).alias("least"))
    return F.lit(math.log2(window)) - F.aggregate(moves, start, step).least / window
