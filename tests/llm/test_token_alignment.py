"""Token alignment against a plain loop over the two tokenizers' tokens."""

import hashlib
import os
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payweave.llm.token_alignment import align_tokenizers

TEXTS = [
    "The quick brown fox, 12345 jumps!", "the thethe  lazy\n\n dog's   ", "naïve café ☕ 東京都 🙂",
    "", None, "<|endoftext|> and <s> are plain text", "▁ is not a space", "x" * 3000,
    "The quick brown fox, 12345 jumps!", " \t ", "word " * 2000, "ﬁ ½ \x00 ​ end", "Ünï" * 400,
]


def _plain_loop(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # Byte-level vocabularies write bytes as letters: printable ones as themselves, others from 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(i): i for i in printable}
    letter |= {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    docs = []
    for text in texts:
        if not text:
            docs.append(None)
            continue
        ids_a = a.encode(" " + text, add_special_tokens=False).ids
        ids_b = b.encode(text)
        bytes_a = [bytes(letter[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                   else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            docs.append(None)
            continue
        groups, i, j, end_a, end_b, own_a, own_b = [], 0, 0, 0, 0, [], []
        while i < len(ids_a) or j < len(ids_b):
            if end_a <= end_b:
                own_a.append(ids_a[i])
                end_a += len(bytes_a[i])
                i += 1
            else:
                own_b.append(ids_b[j])
                end_b += len(bytes_b[j])
                j += 1
            if end_a == end_b:
                groups.append((own_a, own_b))
                own_a, own_b = [], []
        docs.append((len(ids_a), len(ids_b), groups))
    links = [[(x, y) for own_a, own_b in d[2] for x in own_a for y in own_b] if d else []
             for d in docs]
    counts = Counter(pair for own in links for pair in set(own))
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(most.get(x, 0), n)
    out = []
    for d, own in zip(docs, links):
        if d is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in d[2])
        out.append((d[0], d[1], len(d[2]), len(own), sum(counts[p] == most[p[0]] for p in own),
                    sum(counts[p] for p in own), hashlib.sha256(written.encode()).hexdigest()))
    return out


def _aligned(docs):
    return {r[0]: tuple(r[1:]) for r in align_tokenizers(docs).collect()}


def test_equals_plain_loop(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string") \
        .withColumn("pair", F.lit("a column of the same name")).repartition(3)
    assert _aligned(docs) == dict(enumerate(_plain_loop(TEXTS)))


def test_corpus_equals_plain_loop(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    rows = docs.collect()
    want = dict(zip([r[0] for r in rows], _plain_loop([r[1] for r in rows])))
    assert _aligned(docs) == want


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")],
                                 "doc_id bigint, text string")
    rows = align_tokenizers(docs).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "1", "None"]
    assert {r["count_sum"] for r in rows} == {6}
    assert align_tokenizers(docs.limit(0)).collect() == []
