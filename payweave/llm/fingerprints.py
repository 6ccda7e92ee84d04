"""Order MinHash fingerprints, whose likeness follows the edit distance of two texts.

A text is its runs of three words, each numbered by how often it occurred before.
They are dealt to slots by their hash, and each slot keeps the smallest. Two slots
make a tuple that is hashed in text order, so both a changed run and a changed order
change it. The fingerprint is the list of tuples.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payweave.llm.common import stored

TUPLES = 32
POSITION_BITS = 28
#: Longer unbroken runs count as several words, for scripts without spaces and encoded data.
WORD_CHARS = 16


def fingerprint_texts(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``texts(doc_id, version, text)``: doc_id, version, fingerprint."""
    return _hash_texts(texts).select("doc_id", "version", _written("tuples").alias("fingerprint"))


def _written(tuples: str) -> Column:
    """The fingerprint as text: 16 hex digits for each tuple, or a dash for a missing one."""
    return F.array_join(F.transform(tuples, lambda t: F.coalesce(F.lpad(F.hex(t), 16, "0"), F.lit("-"))), " ")


def _hash_texts(texts: DataFrame) -> DataFrame:
    """The tuples of ``texts(doc_id, version, text)`` as numbers: doc_id, version, tuples.

    Numbers take half the room of the written fingerprint. Rows are expected to be partitioned by doc_id; then nothing here moves them again.
    """
    words = F.flatten(F.transform(F.split("text", " "), lambda w: F.when(
        F.length(w) > WORD_CHARS, F.regexp_extract_all(w, F.lit(f"(?s).{{1,{WORD_CHARS}}}"), F.lit(0)))
        .otherwise(F.array(w))))
    runs = texts.select("doc_id", "version", F.explode(F.array(words)).alias("words")).select(
        "doc_id", "version", F.posexplode(F.transform("words", lambda w, i: F.xxhash64(
            w, F.get("words", i + 1), F.get("words", i + 2)))).alias("at", "run"))
    seen = Window.partitionBy("run", "doc_id", "version").orderBy("at")
    numbered = runs.select("doc_id", "version", "at",
                           F.xxhash64("run", F.row_number().over(seen)).alias("hash"))
    slot = F.pmod("hash", F.lit(2 * TUPLES))
    # The hash in the high bits decides which run is smallest, the low bits keep its place.
    packed = F.shiftleft(F.shiftrightunsigned("hash", POSITION_BITS + 1), POSITION_BITS) \
        .bitwiseOR(F.pmod("at", F.lit(1 << POSITION_BITS)))
    least = numbered.select("doc_id", "version", F.floor(slot / 2).alias("tuple"),
                            (slot % 2).alias("half"), packed.alias("packed")) \
        .groupBy("doc_id", "version", "tuple") \
        .agg(F.min(F.when(F.col("half") == 0, F.col("packed"))).alias("a"),
             F.min(F.when(F.col("half") == 1, F.col("packed"))).alias("b"))
    a, b = (F.shiftright(c, POSITION_BITS) for c in "ab")
    a_first = F.pmod("a", F.lit(1 << POSITION_BITS)) <= F.pmod("b", F.lit(1 << POSITION_BITS))
    hashed = F.when(F.coalesce(a_first, F.lit(True)), F.xxhash64(a, b, F.lit(0))) \
        .otherwise(F.xxhash64(a, b, F.lit(1)))
    tuples = F.map_from_entries(F.collect_list(F.struct(F.col("tuple").cast("int"), hashed)))
    return least.groupBy("doc_id", "version").agg(tuples.alias("tuples")).select(
        "doc_id", "version", F.transform(F.sequence(F.lit(0), F.lit(TUPLES - 1)),
                                         lambda i: F.try_element_at("tuples", i)).alias("tuples"))


def likeness(one: Column, two: Column) -> Column:
    """The share of tuples that two fingerprints have in common, of those that either has."""
    pairs = F.filter(F.arrays_zip(F.split(one, " ").alias("a"), F.split(two, " ").alias("b")),
                     lambda p: (p.a != "-") | (p.b != "-"))
    same = F.size(F.filter(pairs, lambda p: p.a == p.b))
    return F.when(F.size(pairs) == 0, F.lit(1.0)).otherwise(same / F.size(pairs))


def _numbered(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``n``, the place of each doc_id in rising order, from 1.

    Rows are sorted in ranges of ids. Their places within a range and the sizes of the ranges
    before give the numbers, so no task sees more than one range, however ids are spread.
    """
    placed = stored(sizes.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                    .withColumn("place", F.monotonically_increasing_id()), "ordered-documents")
    part, place = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part.alias("part")).count() \
        .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return stored(placed.withColumn("part", part).join(parts, "part")
                  .withColumn("n", F.col("before") + place + 1).drop("part", "before", "place"),
                  "numbered-documents")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited ones, with their likeness.

    In the edited text of ``docs(doc_id, text)``, the beginning of the next document
    replaces the last third. Next is the next smaller doc_id, and after the smallest
    the largest. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next. A null text counts as empty. Rows
    without doc_id have no place in the order and are left out; rows that share one
    count once, with their longest text. Other columns are ignored.
    """
    docs = docs.where("doc_id is not null") \
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    longest = F.max(F.struct(F.length("text"), "text")).getField("text")
    texts = docs.groupBy("doc_id").agg(longest.alias("text"))
    # Lengths are gathered without the texts, which then move only once.
    sizes = docs.groupBy("doc_id").agg(F.max(F.length("text")).alias("n_chars"))
    sizes = _numbered(sizes)
    count = sizes.count()
    after = F.when(F.col("n") == 1, F.lit(count)).otherwise(F.col("n") - 1)
    order = stored(sizes.select("doc_id", "n_chars", after.alias("n")).join(
        sizes.select(F.col("doc_id").alias("next_id"), "n"), "n").drop("n"), "document-order")
    third = F.floor(F.col("n_chars") / 3).cast("int")
    begun = texts.withColumnRenamed("doc_id", "next_id").join(order, "next_id") \
        .select("doc_id", "next_id", F.col("n_chars").cast("bigint").alias("n_chars"),
                F.substring("text", F.lit(1), third).alias("begin"), third.alias("third"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - F.col("third")).cast("int")),
                      F.col("begin")).alias("edited")
    edits = texts.join(begun, "doc_id").select("doc_id", "next_id", "n_chars", "text", edited)
    versions = edits.select("doc_id", F.posexplode(F.array("text", "edited"))
                            .alias("version", "text"))
    own, new = (F.max(F.when(F.col("version") == i, F.col("tuples"))) for i in (0, 1))
    prints = _hash_texts(versions).groupBy("doc_id").agg(own.alias("own"), new.alias("new"))
    digests = edits.select("doc_id", "next_id", "n_chars", F.unhex(F.sha2("edited", 256)).alias("digest"))
    # Kept and moved as numbers and bytes, written as text only in the result.
    found = stored(digests.join(prints, "doc_id"), "fingerprints")
    following = found.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    return found.join(following, "next_id").select(
        "doc_id", "n_chars", F.lower(F.hex("digest")).alias("edited_sha256"),
        _written("own").alias("fingerprint"), _written("new").alias("edited_fingerprint"),
        _written("next").alias("next_fingerprint")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
