"""The language model: exact columns against a plain loop, laws of seatings, and held-out texts."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payweave.llm import language_model
from payweave.llm.language_model import draw_tables, learn_language_model, score_texts, text_tokens
from tests.llm.corpus import text_of, word_list

ODD = [None, "", " \t\n\x0b\x0c\r ", "Ünï ÜNÏ a\x00b A\x00B", "x" * 200_000, "a " * 50_000, "new words"]


def _words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in re.split("[ \x09-\x0d]+", lower) if w] + [None]


def _rows(seed=3, n=120):
    """Texts in two made-up languages, so that what stands before a word tells much about it."""
    rng = random.Random(seed)
    lists = [word_list(1, 300, "abcdefg"), word_list(2, 300, "opqrstu")]
    texts = [text_of(rng, lists[i % 2][:9] * 20 + lists[i % 2], 200) for i in range(n)]
    return list(enumerate(texts + ODD))


def _scores(spark, rows, parts=3):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(parts) \
        .withColumn("row", F.lit("a column of the same name"))
    return {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 5 != 1).collect()}


@pytest.mark.parametrize("group_tokens", [500, 10 ** 7])
def test_counts_and_base_score(spark, monkeypatch, group_tokens):
    monkeypatch.setattr(language_model, "GROUP_TOKENS", group_tokens)
    rows = _rows()
    got = _scores(spark, rows)
    counts = Counter(w for i, t in rows if i % 5 != 1 for w in _words(t))
    total = sum(counts.values())
    assert sorted(got) == [i for i, _ in rows]
    for i, text in rows:
        words, r = _words(text), got[i]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (i % 5 == 1, len(words), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0 and math.isfinite(r["score"])


def test_held_out_texts(spark):
    rows = _rows()
    got = _scores(spark, rows)
    held_out = [got[i] for i, _ in rows[:120] if i % 5 == 1]
    # One of two languages is worth a bit, a third of a digit, for each word.
    assert sum(r["score"] - r["base_score"] for r in held_out) > 0.2 * sum(r["n_tokens"] for r in held_out)
    other = _scores(spark, [(i, "something else" if i % 5 == 1 else t) for i, t in rows], parts=1)
    assert all(got[i]["score"] == pytest.approx(other[i]["score"]) for i, _ in rows if i % 5 != 1)


def test_each_rare_word_is_a_context_of_its_own(spark):
    """Made-up texts in which each rare word has one follower, a rare or a frequent word."""
    rare, partners, frequent = word_list(1, 1200, "abcdefg"), word_list(2, 1200, "opqrstu"), ["to", "of"]
    follower = [partners[i] if i % 2 else frequent[i // 2 % 2] for i in range(1200)]
    rows = [(5 * i, " ".join(f"{rare[j]} {follower[j]}" for j in range(i % 40, 1200, 40))) for i in range(400)]
    tries = {1: (rare[1], follower[1]), 6: (rare[1], follower[3]), 11: (rare[0], "to"), 16: (rare[0], "of")}
    got = _scores(spark, rows + [(i, " ".join(words)) for i, words in tries.items()])
    assert got[1]["score"] > got[6]["score"] + 1
    assert got[11]["score"] > got[16]["score"] + 0.2


def test_probabilities_sum_to_one(spark):
    model = learn_language_model(spark.createDataFrame([(t,) for _, t in _rows(n=20)[:20]], "text string"))
    totals, seen, spelled = model.seating.totals, np.zeros(len(model.frequent) + 1), 0
    for row in model.counts.collect():
        group = language_model._Group(row.asDict())
        own, parent = group.chances(model.seating)
        seen += np.bincount(group.context, own, len(seen)) + parent.sum() * totals.back_off
        spelled += group.spelled(model.seating.spelling).sum()
    # What is left is for the words that were never seen, each by its spelling.
    left = (1 - spelled) * totals.parent_new_table / (language_model.STRENGTH + totals.parent_customers)
    assert seen + left * totals.back_off == pytest.approx(1)


def test_spelling_sums_to_one():
    runs, times = language_model.spelling_runs(pa.array(["ab", "abba", " ", "b"]), np.array([3, 1, 2, 1]))
    spelling = language_model.learn_spelling(runs, times)
    chance = 10.0 ** spelling.costs
    others = 257 - (chance.shape[0] - 1)
    assert chance[..., :-1].sum(axis=-1) + others * chance[..., -1] == pytest.approx(1, abs=1e-4)
    costs = spelling(pa.array(["ab", "ab", "zz"]))
    assert costs[0] == costs[1] > costs[2]


def test_tables_follow_their_law():
    """Against all ways to seat six customers one after the other."""
    discount, weight, n = 0.6, 0.7, 6
    law = Counter()
    for choice in itertools.product(range(n), repeat=n):
        sizes, odds = [], 1.0
        for table in choice:
            if table > len(sizes):
                odds = 0.0
                break
            if table == len(sizes):
                odds *= weight
                sizes.append(1)
            else:
                odds *= sizes[table] - discount
                sizes[table] += 1
        law[len(sizes)] += odds
    rng = np.random.default_rng(5)
    drawn = draw_tables(np.full(40_000, n), np.full(40_000, weight), discount, rng)
    for tables in range(1, n + 1):
        assert (drawn == tables).mean() == pytest.approx(law[tables] / sum(law.values()), abs=0.01)
    many = draw_tables(np.array([1, 2, 10 ** 9]), np.array([0.5, 1e-300, 40.0]), discount, rng)
    assert many[:2].tolist() == [1, 1] and 40 < many[2] < 10 ** 5


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id bigint, text string")
    rows = score_texts(docs, F.lit(False)).collect()
    assert [r["n_known"] for r in rows] == [0, 0] and all(r["score"] < 0 for r in rows)
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_tokens_are_split_at_ascii_white_space():
    codes, text, words = text_tokens(pa.array(["B\x1cb b\xa0", None, " b"]))
    assert [words[c].as_py() for c in codes] == ["b\x1cb", "b\xa0", " ", " ", "b", " "]
    assert text.tolist() == [0, 0, 0, 1, 2, 2]
