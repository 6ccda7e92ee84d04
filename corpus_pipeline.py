"""Cleans a document table and packs what is left into training sequences.

Each stage takes (spark, docs, folder), works on all that the stage before it kept
and returns documents with the columns they came with; the last returns the packing.
A row without doc_id cannot be named by a decision and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.llm.common import corpus_table, stored, use_small_batches
from payweave.llm.decontamination import WINDOW_WORDS, find_contamination
from payweave.llm.near_duplicates import find_near_duplicates
from payweave.llm.packing import pack_documents
from payweave.llm.queries import TOXIC_FROM, toxicity_lexicon
from payweave.llm.repeated_lines import remove_repeated_lines
from payweave.llm.tokenizer import token_count
from payweave.llm.toxicity import toxicity_score

#: Shared shingles, in percent of all, from which two documents are near duplicates here.
NEAR_DUPLICATE_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject."""
    lexicon = toxicity_lexicon(docs, corpus_table(spark, folder, "labels"))
    return docs.where(toxicity_score(F.col("text"), lexicon) < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that recur across them."""
    use_small_batches(spark)
    return remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    use_small_batches(spark)
    return _without(docs, find_near_duplicates(docs, percent=NEAR_DUPLICATE_PERCENT)
                    .where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.

    A passage is a whole window of words in a row. Shorter benchmark items, such as a single
    "yes", count only where they make up half of a document.
    """
    found = find_contamination(docs, corpus_table(spark, folder, "benchmark"))
    passage = (F.col("longest_hit") >= WINDOW_WORDS) | (F.col("n_hit") * 2 >= F.col("n_words"))
    return _without(docs, found.where(F.col("contaminated") & passage))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequence and place of each document."""
    use_small_batches(spark)
    return pack_documents(docs, tokens=token_count(spark))


def _without(docs, rejected):
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the folder's documents, each written to the shared folder."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
