import hashlib
import os
import random
from urllib.parse import unquote, urlparse

from payweave.llm import fingerprints
from payweave.llm.fingerprints import compare_with_edits
from tests.llm.corpus import edited, text_of, word_list


def test_edits_and_likeness(spark):
    rng, words = random.Random(2), word_list(2)
    base = text_of(rng, words, 300)
    moved = " ".join(base.split()[150:] + base.split()[:150])
    rows = [(1, None), (2, ""), (4, "é"), (6, base), (5, base), (8, edited(rng, base, 3)), (7, base),
            (10, moved), (9, base), (11, text_of(rng, words, 300))]
    docs = spark.createDataFrame([(i, t, "z") for i, t in [*rows, rows[3], (None, "no id")]],
                                 "doc_id bigint, text string, n string")
    found = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    texts = {i: t or "" for i, t in rows}
    order = sorted(texts, reverse=True)
    assert sorted(found) == sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        third = len(texts[i]) // 3
        new = texts[i][:len(texts[i]) - third] + texts[after][:third]
        assert found[i].edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
        assert found[i].n_chars == len(texts[i])
        assert 0 <= found[i].near_next <= 1 and 0 <= found[i].near_edited <= 1
    assert found[5].fingerprint == found[6].fingerprint != found[11].fingerprint
    assert found[6].near_next == 1 and found[11].near_next < 0.1
    assert found[8].near_next > 0.7  # a few words differ
    assert 0.2 < found[10].near_next < 0.9  # the same words in another order


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(3, "a b c")], "doc_id bigint, text string")
    assert compare_with_edits(docs).first().near_next == 1
    assert compare_with_edits(docs.limit(0)).count() == 0


def test_texts_without_spaces(spark):
    """Two thirds of an edited text are unchanged; ids are spread as hashes are."""
    rng = random.Random(7)
    rows = [(hash_like, "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(3000)))
            for hash_like in (-2 ** 62, -5, 17, 2 ** 40, 2 ** 62)]
    found = compare_with_edits(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == 5
    assert all(r["near_edited"] > 0.2 > r["near_next"] for r in found)


def test_fingerprints_are_kept_in_eight_bytes_a_tuple(spark, monkeypatch):
    rng, words, kept = random.Random(3), word_list(3), {}

    def keep(df, name, stored=fingerprints.stored):
        kept[name] = stored(df, name)
        return kept[name]
    monkeypatch.setattr(fingerprints, "stored", keep)
    docs = spark.createDataFrame([(i, text_of(rng, words, 300)) for i in range(200)],
                                 "doc_id bigint, text string")
    assert compare_with_edits(docs).count() == 200
    size = sum(os.path.getsize(unquote(urlparse(f).path)) for f in kept["fingerprints"].inputFiles())
    assert size < 200 * 2 * fingerprints.TUPLES * 12
