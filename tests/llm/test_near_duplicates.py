import random
import re
from itertools import combinations

import numpy as np
import pytest

from payweave.llm.components import connected_components
from payweave.llm.near_duplicates import (ESTIMATE_SLACK, REGISTERS, band_registers,
                                          estimated_similarity, find_near_duplicates, signatures)
from tests.llm.corpus import edited, text_of, word_list


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """The smallest reachable doc_id of each document, from all pairs."""
    sets = {i: shingles(text) for i, text in rows}
    component = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
            one, two = sorted((component[a], component[b]))
            component = {i: one if c == two else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_groups_equal_those_of_all_pairs(spark):
    rng, words = random.Random(1), word_list(1)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  TWO"), (5, "one")]
    for _ in range(12):
        base = text_of(rng, words, rng.choice([20, 60, 200]))
        for changes in rng.choices([0, 0, 1, 2, 3, 5], k=rng.randint(1, 8)):
            rows.append((len(rows), edited(rng, base, changes)))
    base = text_of(rng, words, 150)  # one large group, with copies of edited copies
    for _ in range(60):
        rows.append((len(rows), edited(rng, rng.choice([base, rows[-1][1]]), rng.randint(0, 4))))
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows],
                                 "doc_id bigint, text string, component bigint, band string")
    found = {r.doc_id: tuple(r)[1:] for r in find_near_duplicates(docs).collect()}
    assert found == brute_force(rows)


def test_rows_without_id_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f g"), (7, "a b c d e f g"), (7, "h i j"),
                                  (9, "h i j")], "doc_id bigint, text string")
    found = sorted(map(tuple, find_near_duplicates(docs).collect()), key=str)
    assert found == [(7, 1, 7, True), (7, 3, 7, True), (9, 1, 7, False), (None, 3, None, True)]
    assert find_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.5, 0.85])
def test_estimate_is_close_to_the_similarity(share):
    rng = np.random.default_rng(3)
    both, one, two = (rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2)
                      for n in (int(20_000 * share), int(10_000 * (1 - share)),
                                int(10_000 * (1 - share))))
    found = signatures([np.unique(np.concatenate([both, x])) for x in (one, two)])
    assert abs(estimated_similarity(*found) - len(both) / (len(both) + len(one) + len(two))) < 0.1


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("union", [7, 14, 20, 40, 67])
def test_short_texts_above_the_similarity_are_not_given_up(union, percent):
    rng, shared = np.random.default_rng(union), -(-percent * union // 100)
    wholes = [np.unique(rng.integers(0, 2**63, union, dtype=np.uint64) * np.uint64(2))
              for _ in range(2000)]
    parts = [np.sort(rng.permutation(s)[:shared]) for s in wholes]
    one, two = signatures(wholes), signatures(parts)
    wanted = percent / 100
    least = wanted - ESTIMATE_SLACK * (wanted * (1 - wanted) / REGISTERS) ** 0.5
    assert min(map(estimated_similarity, one, two)) >= least
    assert (one == two)[:, band_registers(percent)].all(axis=2).any(axis=1).all()


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(None, 5), (7, 7)]
    found = dict(map(tuple, connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
