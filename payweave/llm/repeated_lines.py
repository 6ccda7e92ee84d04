"""Removes lines that recur across documents, such as notices, menus and quoted passages.

Each line is parsed by a tree of fixed depth: its number of words, then its leading
words. Lines that meet in a leaf are compared by the words that follow. Fields that vary
(anything with a digit, an address or a link) are left open throughout. A template
that several documents with different texts hold is boilerplate: it stays in its first
document and goes from all others. Copies of a whole document count as one, so copying
alone makes no line boilerplate.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweave.llm.common import stored

LEADING_WORDS = 8
MIN_WORDS = 5
MIN_DOCUMENTS = 3
#: Tried only where a word begins, so that long words take no longer than short ones.
VARIABLE_FIELD = r"(?<!\S)(?=\S*(?:[0-9@]|://))\S+"
#: Lines of one template are dealt to so many tasks.
SHARES = 16


def template_of(line: Column, leading_words: int = LEADING_WORDS) -> Column:
    """The template of a line: hashes of its word count, its leading words and all that follows."""
    line = F.btrim(line)
    words = F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1
    # Most lines hold none of the signs of a variable field, which is quickly seen.
    plain = F.when(line.rlike("[0-9@:]"), F.regexp_replace(line, VARIABLE_FIELD, "*")).otherwise(line)
    lead = F.substring_index(plain, " ", leading_words)
    return F.xxhash64(words, lead, F.substring(plain, F.length(lead) + 1, F.length(plain)))


def remove_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                          min_words: int = MIN_WORDS) -> DataFrame:
    """``docs(doc_id, text, ...)`` with its own columns, less the lines that recur.

    A template of at least ``min_words`` words goes if ``min_documents`` or more
    documents hold it, of which those with equal texts count once. A document may
    lose all its lines and then has an empty text. Rows without doc_id or text stay
    as they are and don't count; rows that share a doc_id count as one document.
    """
    line_text = F.split("text", "\n")
    templates = F.transform(line_text, lambda line: F.when(
        F.length(line) >= 2 * min_words - 1, F.when(
            F.size(F.split(F.substring_index(F.btrim(line), " ", min_words), " ")) >= min_words,
            template_of(line))))
    lines = stored(docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("whole"), F.explode(templates).alias("line"))
        .where("line is not null"), "line-templates")
    repeated = lines.groupBy("line", "whole").agg(F.min("doc_id").alias("first_id")) \
        .groupBy("line").agg(F.count_distinct("first_id").alias("documents"),
                             F.min("first_id").alias("first_id")) \
        .where(F.col("documents") >= min_documents)
    repeated = repeated.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int")
    gone = lines.withColumn("share", share).join(repeated, ["line", "share"]).where("doc_id > first_id").groupBy("doc_id") \
        .agg(F.collect_set("line").alias("gone")) \
        .select(F.col("doc_id").alias("_gone_id"), F.col("gone").alias("_gone_lines"))
    kept = F.array_join(F.filter(line_text, lambda line: ~F.array_contains(
        F.col("_gone_lines"), template_of(line))), "\n")
    text = F.when(F.col("_gone_lines").isNull(), F.col("text")).otherwise(kept)
    return docs.join(gone, docs.doc_id == gone._gone_id, "left") \
        .select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
