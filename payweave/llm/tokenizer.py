"""Token counts of texts by byte pair encoding with a given vocabulary."""

from __future__ import annotations

import base64
import functools
import os

import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_50k.tiktoken"


def vocabulary_ranks() -> bytes:
    """The vocabulary in the folder that TOKENIZER_DIR names: a token and its rank per line."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=1)
def encoding_of(ranks: bytes) -> tiktoken.Encoding:
    """The encoding with these ranks, made once per process."""
    return tiktoken.Encoding("corpus", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})


def token_count(spark: SparkSession, text: str = "text") -> Column:
    """The number of tokens of the column ``text``; 0 for null."""
    shared = spark.sparkContext.broadcast(vocabulary_ranks())

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        encoding = encoding_of(shared.value)
        return pd.Series([len(encoding.encode_ordinary(t or "")) for t in texts], dtype="int64")

    return count(F.col(text))
