"""Writes documents as flat token files, as training reads them, and counts their tokens there.

Each batch of documents that a task reads makes one file: their token ids, each document
followed by a separator, cut into blocks regardless of where documents end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweave.llm.common import stored
from payweave.llm.token_counts import count_document_tokens
from payweave.llm.tokenizer import encoding_of, vocabulary_ranks

SEPARATOR = 50256
#: All ids of the vocabulary fit 16 bits.
TOKEN_TYPE = "<u2"
BLOCK_TOKENS = 1 << 16


def token_blocks(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Blocks (file, start, tokens, doc_ids) of the flat files that hold ``docs(doc_id, text)``.

    The first block of a file lists its documents in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(shared.value)
        for i, batch in enumerate(b for b in batches if b.num_rows):
            tokens = []
            for text in batch.column("text").to_pylist():
                tokens += [np.array(encoding.encode_ordinary(text or ""), TOKEN_TYPE),
                           np.array([SEPARATOR], TOKEN_TYPE)]
            flat = np.concatenate(tokens)
            starts = range(0, len(flat), BLOCK_TOKENS)
            file = f"{TaskContext.get().partitionId()}-{i}"
            ids = [batch.column("doc_id").to_pylist()] + [[]] * (len(starts) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([file] * len(starts)), pa.array(starts, pa.int64()),
                 pa.array([flat[s:s + BLOCK_TOKENS].tobytes() for s in starts], pa.binary()),
                 pa.array(ids, pa.list_(pa.int64()))], ["file", "start", "tokens", "doc_ids"])

    return docs.select("doc_id", "text").mapInArrow(
        write, "file string, start bigint, tokens binary, doc_ids array<bigint>")


def document_token_counts(docs: DataFrame) -> DataFrame:
    """The tokens of each row of ``docs(doc_id, text)``: doc_id, file, ordinal, start, n_tokens, ended.

    A null text has no tokens. Repeated rows and null ids are documents of their own.
    """
    blocks = stored(token_blocks(docs, vocabulary_ranks()), "token-files")
    counts = count_document_tokens(blocks, SEPARATOR, TOKEN_TYPE)
    names = blocks.where("start = 0").select("file", F.posexplode("doc_ids")
                                             .alias("ordinal", "doc_id"))
    return counts.join(names, ["file", "ordinal"]) \
        .select("doc_id", "file", "ordinal", "start", "n_tokens", "ended")
