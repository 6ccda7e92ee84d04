import base64
import random

import pytest

from corpus_pipeline import STAGES, drop_near_duplicates, pack, run
from payweave.llm.packing import pack_documents
from payweave.llm.queries import packed_documents
from payweave.llm.repeated_lines import remove_repeated_lines
from tests.llm.corpus import edited, text_of, word_list

NOTICE = "Copyright 20{} by the publisher, all rights of this text are reserved."


def test_notices_go_and_copies_stay(spark):
    rng, words = random.Random(3), word_list(3)
    rows = [(i, "\n".join([text_of(rng, words, 12), NOTICE.format(10 + i), text_of(rng, words, 9), "Menu"]))
            for i in range(6)]
    copy = "\n".join(text_of(rng, words, 15) for _ in range(4))
    rows += [(i, copy) for i in range(6, 12)] + [(12, None), (13, ""), (None, rows[1][1]), (14, NOTICE)]
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in rows],
                                 "doc_id bigint, text string, line int, gone string")
    found = remove_repeated_lines(docs)
    assert found.columns == docs.columns
    found = {r.doc_id: r.text for r in found.collect()}
    assert found[0] == rows[0][1] and found[None] == rows[1][1]  # the first place keeps the notice
    for i in range(1, 6):
        assert found[i] == rows[i][1].replace(NOTICE.format(10 + i) + "\n", "")
    assert [found[i] for i in range(6, 15)] == [copy] * 6 + [None, "", ""]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_passages_go_whatever_stands_around_their_lines(spark):
    rng, words = random.Random(5), word_list(5)
    passage = [text_of(rng, words, 12) for _ in range(5)]
    alone = text_of(rng, words, 14)
    own = [[text_of(rng, words, 10) for _ in range(2)] for _ in range(4)]
    rows = [(i, "\n".join([a, *passage, b, "", alone, ""])) for i, (a, b) in enumerate(own)]
    rows += [(4, rows[3][1]), (5, f"{own[0][0]}\nOther"), (6, own[1][0]), (7, own[1][0])]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = {r.doc_id: r.text for r in found.collect()}
    left = {i: "\n".join([*own[min(i, 3)], "", ""]) for i in range(1, 5)}
    assert found == dict(rows) | left


def test_lines_with_one_opening_and_other_endings_stay(spark):
    opening = "in the name of all members of the board "
    docs = [(i, f"{opening}{word} met on day {i} at ab@c{i}.org") for i, word in
            enumerate(["nobody", "anna", "boris", "clara"])]
    docs += [(10 + i, f"{opening}everyone met on day {i} at ab@c{i}.org") for i in range(4)]
    docs.append((20, "x" * 300_000 + " " + opening))
    kept = {r[0] for r in remove_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string"))
            .collect() if r[1]}
    assert kept == {0, 1, 2, 3, 10, 20}


def test_sequences_hold_no_conflicts(spark):
    rng = random.Random(12)
    rows = [(i, "x" * rng.choice([0, 3, 80, 900, 5000]), rng.choice(["hot", "hot", "b", "c", None]))
            for i in range(300)] + [(300, None, "b"), (301, "x" * 10_000, None)]
    docs = spark.createDataFrame([(*r, 5) for r in rows],
                                 "doc_id bigint, text string, source string, piece int")
    placed = pack_documents(docs, capacity=512).collect()
    texts, sources = {r[0]: r[1] or "" for r in rows}, {r[0]: r[2] for r in rows}
    total, inside = dict.fromkeys(texts, 0), {}
    for r in placed:
        total[r.doc_id] += r.n_tokens
        assert (r.sequence_id is None) == (r.n_tokens == 0)
        if r.n_tokens:
            inside.setdefault(r.sequence_id, []).append(r)
    assert total == {i: -(-len(t) // 4) for i, t in texts.items()}
    for pieces in inside.values():
        pieces.sort(key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(p.n_tokens for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(r.n_tokens for r in pieces) <= 512
        named = [sources[r.doc_id] for r in pieces if sources[r.doc_id]]
        assert len(named) == len(set(named))
        assert len({texts[r.doc_id] for r in pieces}) == len(pieces)
    assert pack_documents(docs.limit(0)).count() == 0


def test_lengths_are_tokens_of_the_vocabulary(spark, tmp_path, monkeypatch):
    tokens = [bytes([i]) for i in range(256)] + [b"ab", b"abab"]  # a made-up vocabulary
    (tmp_path / "byte_bpe_50k.tiktoken").write_bytes(
        b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    rows = [(1, "abab ab", "a"), (2, "xyz", "b"), (3, "é", "c"), (4, "", "d"), (5, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for placed in (packed_documents(spark, str(tmp_path)), pack(spark, docs, str(tmp_path))):
        assert {r.doc_id: r.n_tokens for r in placed.collect()} == {1: 3, 2: 3, 3: 2, 4: 0, 5: 0}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables with toxic, copied and contaminated documents among clean ones."""
    folder, rng, words = str(tmp_path_factory.mktemp("corpus")), random.Random(7), word_list(7)
    item = text_of(rng, words, 30)
    rows = [(i, text_of(rng, words, 100)) for i in range(120)]
    toxic = {i for i in range(120) if i % 4 == 1}
    rows = [(i, t + " grobnik" * 3 * (i in toxic)) for i, t in rows]  # a made-up insult
    rows += [(200, edited(rng, rows[0][1], 1)), (201, rows[2][1]), (202, f"{rows[4][1][:50]} {item}"),
             (203, None), (204, ""), (None, "no id")]
    tables = {
        "documents": ([(i, t, "en", f"s{(i or 0) % 5}", len(t or "")) for i, t in rows],
                      "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": ([(i, 1, int(i in toxic)) for i in range(120)], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id bigint, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, {i for i, _ in rows} - toxic - {200, 201, 202}


def test_pipeline_keeps_clean_documents_only(spark, corpus):
    folder, clean = corpus
    assert {r.doc_id for r in run(spark, folder).collect()} == clean


def test_pipeline_drops_documents_that_are_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(100)]
    near, far = list(words), list(words)
    near[30] = near[60] = "x"  # 86 of 106 shingles are shared
    far[20] = far[40] = far[60] = "y"  # 81 of 111
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([words, near, far])],
                                 "doc_id bigint, text string")
    assert {r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_stages_take_empty_tables_and_keep_the_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    for _, stage in STAGES[:-1]:
        assert set(stage(spark, docs, corpus[0]).columns) == set(docs.columns)
        assert stage(spark, docs.limit(0), corpus[0]).count() == 0
