import hashlib
import random
import re

import corpus_pipeline
from payweave.llm.decontamination import find_contamination
from tests.llm.corpus import text_of, word_list


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        item_words = words_of(passage)
        n = min(10, len(item_words))
        windows = {tuple(item_words[i:i + n]) for i in range(len(item_words) - n + 1) if n}
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return (len(words), len(hit), len(found),
            hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit), longest_run(hit))


def longest_run(places):
    longest = run = 0
    for i in range(max(places, default=-1) + 1):
        run = run + 1 if i in places else 0
        longest = max(longest, run)
    return longest


def test_hits_equal_a_search_for_every_window(spark):
    rng, words = random.Random(5), word_list(5)
    items = [(i, text_of(rng, words, rng.choice([3, 9, 10, 11, 40]))) for i in range(30)]
    items += [(30, items[4][1]), (31, ""), (32, None), (33, "?!")]
    docs = [(0, None), (1, ""), (2, items[3][1].upper().replace(" ", " - "))]
    for i in range(3, 80):
        passage = (items[rng.randrange(30)][1] or "").split()
        begin = rng.randint(0, max(0, len(passage) - 10))
        part = " ".join(passage[begin:begin + rng.randint(8, 20)])
        docs.append((i, f"{text_of(rng, words, 30)} {part}, {text_of(rng, words, 5)} {part}"))
    found = find_contamination(
        spark.createDataFrame([(i, t, "w") for i, t in docs],
                              "doc_id bigint, text string, window string"),
        spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: brute_force(t, items) for i, t in docs}


def test_without_items_nothing_is_contaminated(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert [r.contaminated for r in find_contamination(docs, items).collect()] == [False, False]
    assert find_contamination(docs.limit(0), items).count() == 0


def test_pipeline_keeps_documents_with_short_answers(spark, tmp_path):
    """A benchmark answer of one word is no passage, unless the document is little more than it."""
    rng, words = random.Random(15), word_list(15)
    passage = text_of(rng, words, 12)
    spark.createDataFrame([(1, "yes"), (2, passage), (3, None)], "item_id bigint, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    long = text_of(rng, words, 40)
    docs = [(1, f"yes {long} yes, yes yes"), (2, f"{long} {passage} {long}"), (3, "Yes. OK"), (4, None),
            (5, ""), (None, passage), (6, " ".join(["yes", *words[:3]] * 12))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, n_hit int")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4, 5, None, 6}
