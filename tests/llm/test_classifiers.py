"""Held-out accuracy of the trained operators on made-up texts, and their odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from payweave.llm.language import CLASSES, code_lengths, learn_languages, predict_language
from payweave.llm.quality import learn_rules, text_statistics
from payweave.llm.toxicity import (Lexicon, find_terms, fold, learn_lexicon, phrases_around,
                                   toxicity_score)
from tests.llm.corpus import text_of, word_list


def share_right(rows):
    return sum(a == b for a, b in rows) / len(rows)


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    words = {"aa": word_list(1, letters="aeioulmnr"), "bb": word_list(2, letters="aeioutskp"),
             "cc": word_list(3, letters="абвгдеж")}
    rows = [(i, text_of(rng, words[lang], rng.randint(3, 60)), lang)
            for i, lang in enumerate(rng.choices(sorted(words), k=300))]
    odd = [(300, None, "aa"), (301, "", "aa"), (302, "12 34 !", None), (303, "lamina", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    model = learn_languages(docs.where("doc_id % 2 = 0"))
    assert model.languages == ("aa", "bb", "cc")
    found = docs.select("doc_id", "lang", predict_language(F.col("text"), model).alias("p"))
    held_out = found.where("doc_id % 2 = 1 and doc_id < 300").select("lang", "p.lang").collect()
    assert share_right(held_out) > 0.97
    odd = {r.doc_id: r.p for r in found.where("doc_id >= 300").collect()}
    assert [odd[i].lang for i in (300, 301, 302, 303)] == ["und", "und", "und", "aa"]
    assert all(0 <= p.score <= 1 for p in odd.values())
    nothing = learn_languages(docs.limit(0))
    assert docs.select(predict_language(F.col("text"), nothing).lang).distinct().collect() == [("und",)]


def test_languages_do_not_depend_on_other_texts(spark):
    texts = ["en", "fr", "e", "", None, "the end", "la fin", "é", "en"]
    rows = spark.createDataFrame([("the end of the tent", "en"), ("la fin de la fête", "fr"), ("e", "en"),
                                  ("f", "fr")], "text string, lang string")
    alone = learn_languages(rows.repartition(4))
    together = learn_languages(rows.coalesce(1))
    assert (alone.costs == together.costs).all()

    def found(texts, parts):
        df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(parts)
        return {r["i"]: tuple(r["p"]) for r in df.select("i", predict_language(F.col("text"), alone)
                                                         .alias("p")).collect()}

    want = {i: found([t], 1)[0] for i, t in enumerate(texts)}
    for parts in (1, 3):
        got = found(texts, parts)
        assert all(got[i][0] == want[i][0] and abs(got[i][1] - want[i][1]) < 1e-9 for i in want)


def test_code_lengths_leave_room_for_escapes():
    counts = np.zeros((CLASSES,) * 3)
    counts[1, 2, 3], counts[1, 2, 4], counts[5, 2, 6] = 6, 2, 1
    bits = code_lengths(counts)
    assert np.isclose(bits[1, 2, 3], -np.log2(6 / 10)) and np.isclose(bits[1, 2, 4], -np.log2(2 / 10))
    # Not seen after (1, 2) but after 2: one escape, then 1 of 9 bytes of 3 kinds.
    assert np.isclose(bits[1, 2, 6], -np.log2(2 / 10) - np.log2(1 / 12))
    assert (bits > 0).all()


def test_rules_find_poor_texts(spark):
    rng, words = random.Random(8), word_list(8)
    rows = []
    for i in range(400):
        good = rng.random() < 0.7
        text = text_of(rng, words, rng.randint(20, 80))
        rows.append((i, text if good else text.replace(" ", " # | "), int(good)))
    odd = [(400, None, None), (401, "", 1), (402, "word", 7)]
    statistics = text_statistics(F.col("text"))
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, label int") \
        .select("doc_id", "label", *[c.alias(n) for n, c in statistics.items()])
    model = learn_rules(docs.where("doc_id % 2 = 0"), list(statistics))
    assert 0 < len(model.rules) < 60
    found = docs.select("doc_id", "label", model.score().alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert share_right([(r.label, int(r.score >= 0.5)) for r in found
                        if r.doc_id % 2 and r.doc_id < 400]) > 0.97
    for label in (0, 1):
        rest = learn_rules(docs.where(f"label = {label}"), list(statistics))
        assert not rest.rules and docs.select(F.round(model.score() * 0 + rest.score())) \
            .distinct().collect() == [(label,)]
    assert learn_rules(docs.limit(0), list(statistics)).intercept == 0


def test_folding_and_exceptions():
    assert fold("Gr0ss, Вad​ W@RD") == " gross bad ward "
    lexicon = Lexicon({" bad ": 2.0, " gros": 1.0}, ("not bad",))
    assert find_terms(fold("BAD grosser not b4d? not bad; bad"), lexicon) == [" bad ", " gros", " bad "]
    assert find_terms(" bad ", Lexicon({})) == []


def test_folding_sees_through_mathematical_letters_and_hidden_marks():
    assert fold("\U0001d41b\U0001d41a\U0001d41d b\u200bad ba\u0301d b\u00adad") == " bad bad bad bad "


def test_toxic_texts_are_found_in_disguise(spark):
    rng, words = random.Random(9), word_list(9)
    bad = ["grobnik", "zoltar", "prufkin"]  # made-up insults
    rows = []
    for i in range(300):
        text, toxic = text_of(rng, words, rng.randint(20, 60)).split(), int(rng.random() < 0.3)
        for _ in range(4 * toxic):
            word = rng.choice(bad)
            text.insert(rng.randrange(len(text)), rng.choice([word, word.replace("o", "0"),
                                                              word.upper()]))
        rows.append((i, " ".join(text), toxic))
    odd = [(300, None, None), (301, "", 1), (302, "?!", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, toxic int")
    lexicon = learn_lexicon(docs.where("doc_id % 2 = 0"))
    found = docs.select("doc_id", "toxic", toxicity_score(F.col("text"), lexicon).alias("s")).collect()
    assert share_right([(r.toxic, int(r.s >= 0.5)) for r in found if r.doc_id % 2 and r.doc_id < 300]) > 0.97
    assert [r.s for r in found if r.doc_id >= 300] == [0, 0, 0]
    assert learn_lexicon(docs.where("toxic = 0")).weights == {}


def test_a_lexicon_selects_its_rows_once(spark):
    """Made-up texts; their selection is run for a count of the rows and to keep them."""
    read = spark.sparkContext.accumulator(0)

    def selected(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([(i, "grobnik soup" if i % 2 else "tomato soup", i % 2) for i in range(40)],
                                 "doc_id bigint, text string, toxic int")
    assert learn_lexicon(docs.mapInArrow(selected, docs.schema)).weights
    assert read.value == 2 * 40


def test_phrases_are_the_words_beside_an_entry():
    lexicon = Lexicon({" bad ": 2.0, " gros": 1.0}, ("not bad",))
    assert phrases_around(" bad dog grosser ", lexicon) == {"bad dog", "dog grosser"}
    assert phrases_around(" bad ", lexicon) == phrases_around(" not bad ", lexicon) == set()


def test_harmless_phrases_are_learned(spark):
    """The made-up insult is also half of a dish, which clean texts mention."""
    rng, words = random.Random(10), word_list(10)
    rows = []
    for i in range(1200):
        text, toxic = text_of(rng, words, 30), int(i % 3 == 0)
        rows.append((i, text + (" grobnik" * 3 if toxic else " grobnik soup" if i % 40 == 1 else ""), toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    lexicon = learn_lexicon(docs)
    assert "grobnik soup" in lexicon.exceptions
    assert find_terms(fold("Grobnik soup"), lexicon) == []
    assert " grobnik " in find_terms(fold("you gr0bnik, eat soup"), lexicon)
    assert learn_lexicon(docs.where("toxic = 1")).exceptions == ()
