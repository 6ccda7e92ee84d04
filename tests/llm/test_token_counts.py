import os
import random

import numpy as np
from tokenizers import Tokenizer

from payweave.llm import token_counts, token_files
from payweave.llm.token_counts import count_document_tokens


def test_counts_do_not_depend_on_where_blocks_end(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "GROUP_TOKENS", 64)
    rng, want, blocks = random.Random(4), set(), []
    for file in ("a", "b", "c"):
        tokens, begin = [], 0
        for ordinal, n in enumerate(rng.choices([0, 1, 5, 150], k=20)):
            want.add((file, ordinal, begin, n, True))
            tokens += [rng.randint(1, 9) for _ in range(n)] + [0]
            begin = len(tokens)
        if file == "b":
            tokens += [3, 4]
            want.add((file, 20, begin, 2, False))
        cuts = sorted({0, len(tokens), *rng.sample(range(len(tokens)), 12)})
        blocks += [(file, lo, np.array(tokens[lo:hi], "<u4").tobytes(), "x")
                   for lo, hi in zip(cuts, cuts[1:])]
    blocks += [blocks[0], (None, 0, b"", None), ("d", 0, None, None), ("e", 0, b"", None)]
    table = spark.createDataFrame(blocks, "file string, start bigint, tokens binary, size string")
    assert sorted(map(tuple, count_document_tokens(table, 0).collect())) == sorted(want)
    assert count_document_tokens(table.limit(0), 0).count() == 0


def test_documents_have_the_tokens_of_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = ["one two", None, "", "ü 東京 " * 40, "<|endoftext|>", "one two", "word " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    counts = {r["doc_id"]: r["n_tokens"] for r in token_files.document_token_counts(docs).collect()}
    assert counts == {i: len(tokenizer.encode(t or "").ids) for i, t in enumerate(texts)}
