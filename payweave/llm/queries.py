"""The corpus operators applied to the tables of a folder, one function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.llm.common import corpus_table, id_fold, stored
from payweave.llm.decontamination import find_contamination
from payweave.llm.fingerprints import compare_with_edits
from payweave.llm.language import learn_languages, predict_language
from payweave.llm.language_model import score_texts
from payweave.llm.near_duplicates import find_near_duplicates
from payweave.llm.packing import pack_documents
from payweave.llm.quality import learn_rules, text_statistics
from payweave.llm.repeated_lines import remove_repeated_lines
from payweave.llm.secret_scan import find_secrets
from payweave.llm.token_alignment import align_tokenizers
from payweave.llm.token_files import document_token_counts
from payweave.llm.tokenizer import token_count
from payweave.llm.toxicity import Lexicon, learn_lexicon, toxicity_score

TOXIC_FROM = 0.5
GOOD_FROM = 0.3
HELD_OUT_FOLDS = 5
SCORE_HELD_OUT = 1
LANGUAGE_FOLDS = 4
LANGUAGE_HELD_OUT = 2


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents, counted in token files that are made of them."""
    return document_token_counts(corpus_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id, kept."""
    return find_near_duplicates(corpus_table(spark, folder, "documents"))


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """The lexicon learned from the labelled documents that are not held out."""
    labels = labels.where("toxic is not null").where(id_fold(F.col("doc_id"), HELD_OUT_FOLDS) != 0)
    return learn_lexicon(docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"),
                                                            "doc_id"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out, score, predicted."""
    docs = corpus_table(spark, folder, "documents")
    lexicon = toxicity_lexicon(docs, corpus_table(spark, folder, "labels"))
    return docs.select("doc_id", (id_fold(F.col("doc_id"), HELD_OUT_FOLDS) == 0).alias("held_out"),
                       toxicity_score(F.col("text"), lexicon).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the lines that recur across documents."""
    return remove_repeated_lines(corpus_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents: doc_id, n_words, n_hit, n_items, digest, flag."""
    return find_contamination(corpus_table(spark, folder, "documents"),
                              corpus_table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place of all documents."""
    return pack_documents(corpus_table(spark, folder, "documents"), tokens=token_count(spark))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents: doc_id, held_out, score, predicted."""
    statistics = text_statistics(F.col("text"))
    docs = stored(corpus_table(spark, folder, "documents").select(
        "doc_id", *[c.alias(name) for name, c in statistics.items()]), "text-statistics")
    held_out = id_fold(F.col("doc_id"), HELD_OUT_FOLDS) == 0
    labels = corpus_table(spark, folder, "labels").where(~held_out) \
        .select("doc_id", F.col("quality").alias("label"))
    model = learn_rules(docs.join(labels, "doc_id"), list(statistics))
    return docs.select("doc_id", held_out.alias("held_out"), model.score().alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts by kind, a digest and the places."""
    return find_secrets(corpus_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents: doc_id, held_out, lang_pred, score."""
    docs = corpus_table(spark, folder, "documents")
    held_out = F.coalesce(id_fold(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT,
                          F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       predict_language(F.col("text"), model).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited ones, and how alike they are."""
    return compare_with_edits(corpus_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of all documents: doc_id, held_out, token counts, base_score, score."""
    return score_texts(corpus_table(spark, folder, "documents"),
                       F.coalesce(id_fold(F.col("doc_id"), HELD_OUT_FOLDS) != SCORE_HELD_OUT, F.lit(True)))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual the links between their tokens are."""
    return align_tokenizers(corpus_table(spark, folder, "documents"))
