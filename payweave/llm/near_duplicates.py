"""Near-duplicate documents by HyperMinHash signatures.

A document is the set of its distinct word 5-grams ("shingles"). Its signature
cuts the hash space into buckets and keeps, per bucket, the smallest hash in 16
bits: its leading-zero count and the mantissa bits after it. Documents whose
signatures agree on a whole band of registers are compared.

Groups of copies stay cheap without dropping a link:

* Equal sets are one class from the start; only one document of each is compared.
* Each document first meets the member of its bands with the fewest shingles that
  no other candidate holds (a star, not all pairs). Of the pairs that then lie in
  different components, only those are left whose rare shingles allow the similarity.
* A pair is judged by the collision-corrected estimate of its signatures, then
  confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweave.llm.common import stored
from payweave.llm.components import connected_components
from payweave.llm.word_hashes import SPACES, hash_shingles, hash_words, mix

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85

REGISTERS = 512
MANTISSA_BITS = 9
BAND_ROWS = 8
#: Bands miss a pair that is just similar enough once in so many times.
PAIRS_PER_MISS = 4e6
#: A shingle is rare if no more documents than this hold it, of those still to be compared.
RARE_IN = 16
#: Standard deviations by which an estimate may fall short before a pair is given up.
ESTIMATE_SLACK = 6


def find_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT,
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, n_shingles, component_id, kept.

    Two documents are linked when 100 * shared shingles >= ``percent`` * all
    their shingles; ``component_id`` is the smallest doc_id reachable by links
    and ``kept`` tells whether it is the document's own. A text of fewer words
    than a shingle is one shingle; null and blank texts have none and link with
    nothing. A row without doc_id keeps a null component and is kept. Rows that
    share a doc_id share a component. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    # Smaller sets reach the similarity only if they are equal; they need no signature.
    least = max(1, -(-percent // (100 - percent))) if percent < 100 else 1 << 62
    signed = stored(docs.mapInArrow(_signer(shingle_words, least),
                                    "doc_id bigint, set_key binary, n_shingles bigint, "
                                    "registers binary"), "signatures")
    filled = signed.where("doc_id is not null and n_shingles > 0")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"),
                                            F.max("doc_id").alias("last_id"))
    first = filled.join(classes, "set_key").where("doc_id = first_id")
    links = _links_between_sets(docs, first.where(F.col("n_shingles") >= least), percent,
                                shingle_words)
    copies = filled.join(classes.where("first_id < last_id"), "set_key") \
        .select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    found = connected_components(links.unionByName(copies))
    return signed.join(found, signed.doc_id == found.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.col("component").isNull() | (F.col("component") == F.col("doc_id"))).alias("kept"))


def _links_between_sets(docs, sets, percent, shingle_words):
    """Links (a, b) that join all documents with different sets that belong together."""
    bands = sets.select("doc_id", "n_shingles", "registers") \
        .mapInArrow(_band_keys(band_registers(percent)), "band bigint, doc_id bigint")
    met = bands.groupBy("band").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")) \
        .where("lo < hi").select("band")
    bands = stored(bands.join(met, "band").distinct(), "bands")
    candidates = bands.select("doc_id").distinct()

    # The full sets of the candidates, and how many shingles of each no other candidate has.
    whole = docs.join(candidates, "doc_id").mapInArrow(_shingler(shingle_words),
                                                       "doc_id bigint, shingles array<bigint>")
    whole = stored(sets.select("doc_id", "n_shingles", "registers").join(whole, "doc_id")
                   .dropDuplicates(["doc_id"]), "shingles")
    alone = whole.select("doc_id", F.explode("shingles").alias("shingle")) \
        .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("other")) \
        .where("doc_id = other").groupBy("doc_id").agg(F.count("*").alias("own"))
    sizes = whole.select("doc_id", "n_shingles").join(alone, "doc_id", "left").fillna(0, ["own"])
    bands = stored(bands.join(sizes, "doc_id"), "sized-bands")

    # Star: each document meets the member of its bands with the fewest unshared shingles.
    rank = F.struct((F.col("own") / F.col("n_shingles")).alias("share"), "doc_id")
    centres = bands.groupBy("band").agg(F.min(rank).alias("centre"))
    star = bands.join(centres, "band").groupBy("doc_id").agg(F.min("centre").alias("centre")) \
        .select(F.col("doc_id").alias("b"), F.col("centre.doc_id").alias("a")).where("a != b")
    links = stored(_confirmed(star, whole, percent), "links")

    # What is left: pairs in a common band that the star has not brought together.
    found = connected_components(links)
    placed = bands.join(found, bands.doc_id == found.node, "left") \
        .select("band", "doc_id", "n_shingles",
                F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("lo"),
                                       F.max("component").alias("hi")).where("lo < hi")
    placed = stored(placed.join(mixed.select("band"), "band"), "placed-bands")
    return links.unionByName(_confirmed(_possible_pairs(placed, whole, percent), whole, percent))


def _possible_pairs(placed, whole, percent):
    """Pairs (a, b) of different components that share a band and may be similar enough.

    Two documents share the rare shingles that a join finds, and at most all of their
    others. The first kind is joined on the shingles themselves, each of which few
    documents hold. Pairs without one meet in their bands, but only documents with so few
    rare shingles that the others can suffice take part; in a band that very many
    documents share, hardly any are left.
    """
    members = placed.select("doc_id", "component", "n_shingles").distinct()
    held = members.join(whole.select("doc_id", "shingles"), "doc_id") \
        .select("doc_id", "component", F.explode("shingles").alias("shingle"))
    rare = held.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= RARE_IN)
    held = stored(held.join(rare.select("shingle"), "shingle"), "rare-shingles")
    members = members.join(held.groupBy("doc_id").agg(F.count("*").alias("rare")), "doc_id",
                           "left").select("doc_id", "n_shingles", (F.col("n_shingles")
                                          - F.coalesce("rare", F.lit(0))).alias("others"))

    def sides(rows):
        return [rows.select(rows.columns[0], *[F.col(c).alias(f"{c}_{s}")
                                               for c in rows.columns[1:]]) for s in "ab"]

    def enough(shared_rare):
        shared = F.least("others_a", "others_b") + shared_rare
        return shared * 100 >= (F.col("n_shingles_a") + F.col("n_shingles_b") - shared) * percent

    apart = F.col("component_a") < F.col("component_b")
    one, two = sides(held.select("shingle", "doc_id", "component"))
    sharing = one.join(two, "shingle").where(apart).groupBy("doc_id_a", "doc_id_b") \
        .agg(F.count("*").alias("shared"))
    for side in "ab":
        sharing = sharing.join(members.select(*[F.col(c).alias(f"{c}_{side}")
                                                for c in members.columns]), f"doc_id_{side}")
    one, two = sides(placed.select("band", "doc_id", "component").join(members, "doc_id")
                     .where(F.col("others") * 100 >= F.col("n_shingles") * percent)
                     .select("band", "doc_id", "component", "n_shingles", "others"))
    banded = one.join(two, "band").where(apart & enough(F.lit(0)))
    pairs = [rows.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
             for rows in (sharing.where(enough(F.col("shared"))), banded)]
    return pairs[0].unionByName(pairs[1]).distinct()


def _confirmed(pairs, whole, percent):
    """The pairs (a, b) whose documents are similar enough."""
    for side in "ab":
        pairs = pairs.join(whole.select(F.col("doc_id").alias(side),
                                        F.col("registers").alias(f"registers_{side}"),
                                        F.col("shingles").alias(f"shingles_{side}")), side)
    return pairs.mapInArrow(_verifier(percent), "a bigint, b bigint")


def _signer(shingle_words, least):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            words, first = hash_words(batch.column("text"), SPACES)
            sets = [hash_shingles(words[lo:hi], shingle_words)
                    for lo, hi in zip(first[:-1], first[1:])]
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.binary()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([row.tobytes() for row in signatures(
                     [s if len(s) >= least else s[:0] for s in sets])], pa.binary())],
                ["doc_id", "set_key", "n_shingles", "registers"])
    return sign


def _small(batches, rows=1000):
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers, as 16-bit values, for each sorted set of 64-bit hashes.

    The top bits of a hash name its bucket. Of the rest, the smallest value per
    bucket is kept as a leading-zero count and mantissa bits, which is what the
    exponent and mantissa of its floating-point form hold. An empty bucket takes
    the value of the first filled one in an order that is fixed for that bucket.
    The row of an empty set is zero.
    """
    bits = REGISTERS.bit_length() - 1
    hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    buckets = (owner << bits) | (hashes >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    rest = (hashes[first] << np.uint64(bits)) | np.uint64(1)
    packed = rest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    found = np.zeros((len(sets), REGISTERS), np.uint16)
    found.ravel()[buckets[first]] = packed.astype(np.uint16)
    filled = np.zeros(found.shape, bool)
    filled.ravel()[buckets[first]] = True
    out = found.copy()
    rows, columns = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    step = 0
    while len(rows):
        step += 1
        # Every bucket draws anew in each step, so all filled ones are copied equally often.
        draw = mix(columns.astype(np.uint64) + np.uint64(step * REGISTERS))
        source = (mix(draw + np.uint64(1)) >> np.uint64(64 - bits)).astype(np.int64)
        good = filled[rows, source]
        out[rows[good], columns[good]] = found[rows[good], source[good]]
        rows, columns = rows[~good], columns[~good]
    return out


def estimated_similarity(one: np.ndarray, two: np.ndarray) -> float:
    """Jaccard similarity from two signatures, less the agreement due to chance.

    Different minima agree when they have the same leading-zero count (one time
    in three) and the same mantissa bits.
    """
    chance = 2.0 ** -MANTISSA_BITS / 3
    return max(0.0, (float((one == two).mean()) - chance) / (1 - chance))


def band_registers(percent: int) -> np.ndarray:
    """The registers of each band: 48 bands for a similarity of 85 %, more for a lower one.

    The first bands share no register; each further round deals all registers anew.
    """
    missed = 1 - (min(percent, 99) / 100) ** BAND_ROWS
    bands = math.ceil(math.log(PAIRS_PER_MISS) / -math.log(missed))
    rounds = -(-bands * BAND_ROWS // REGISTERS)
    dealt = [np.arange(REGISTERS)] + [np.argsort(mix(np.arange(REGISTERS, dtype=np.uint64)
                                                     + np.uint64(i * REGISTERS)))
                                      for i in range(1, rounds)]
    return np.concatenate(dealt).reshape(-1, BAND_ROWS)[:bands]


def _band_keys(bands):
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = mix(np.arange(1, 3, dtype=np.uint64)) | np.uint64(1)
        for batch in _small(batches):
            registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16)
            registers = registers.reshape(batch.num_rows, REGISTERS)[:, bands.ravel()]
            registers = np.ascontiguousarray(registers).view(np.uint64)
            registers = registers.reshape(batch.num_rows, len(bands), BAND_ROWS // 4)
            keys = mix((mix(registers) * weight).sum(axis=2, dtype=np.uint64)
                       + np.arange(len(bands), dtype=np.uint64))
            ids = np.repeat(batch.column("doc_id").to_numpy(), len(bands))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["band", "doc_id"])
    return key


def _shingler(shingle_words):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            words, first = hash_words(batch.column("text"), SPACES)
            sets = [hash_shingles(words[lo:hi], shingle_words)
                    for lo, hi in zip(first[:-1], first[1:])]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            hashes = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, hashes)],
                ["doc_id", "shingles"])
    return shingle


def _verifier(percent):
    wanted = percent / 100
    floor = wanted - ESTIMATE_SLACK * (wanted * (1 - wanted) / REGISTERS) ** 0.5

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            one, two = (np.frombuffer(b"".join(batch.column(f"registers_{s}").to_pylist()),
                                      np.uint16).reshape(-1, REGISTERS) for s in "ab")
            alike = []
            for i in range(batch.num_rows):
                good = estimated_similarity(one[i], two[i]) >= floor
                if good:
                    a, b = (batch.column(f"shingles_{s}")[i].values.to_numpy() for s in "ab")
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    good = shared * 100 >= (len(a) + len(b) - shared) * percent
                alike.append(good)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))
    return verify
