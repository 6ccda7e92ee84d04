"""Hard negatives against a loop over all pairs, and the curve and bounds they rest on."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from payweave.llm import hard_negatives
from payweave.llm.hard_negatives import hilbert_positions, mine_hard_negatives, score_bounds

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _all_pairs(rows, every):
    known = {}
    for i, vector, label in rows:
        if i is None or label is None or vector is None \
                or any(x is None or not math.isfinite(x) for x in vector):
            continue
        known.setdefault(i, ([math.floor(256 * float(np.float32(x))) for x in vector], label))
    out = set()
    for a, (vector, label) in known.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), i)
                        for i, (other, _) in known.items() if i != a)
        for minus, p in [s for s in scores if known[s[1]][1] == label][:5]:
            fits = [(n, -m) for m, n in scores
                    if known[n][1] != label and -50 * minus <= -100 * m <= -95 * minus]
            out |= {(a, p, k + 1, n, -minus, s) for k, (n, s) in enumerate(fits[:3])}
    return out


def _mined(spark, rows, every=5):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("of the same name"))
    found = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % every == 0).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_all_pairs(spark, monkeypatch):
    # Small blocks, so that windows reach over many of them.
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 64)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)], rng.randrange(3))
            for i in range(300)]
    rows += [(1000 + i, rows[7][1], i % 2) for i in range(60)]  # many equal vectors
    assert _mined(spark, rows) == _all_pairs(rows, 5)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.75, 0.25], 2), (2, [0.75, 0.25], 2),
            (3, None, 1), (4, [1.0, None], 1), (5, [float("nan"), 1.0], 1), (6, [1.0, 0.5], None),
            (None, [1.0, 0.5], 1), (7, [float("inf"), 1.0], 2), (8, [0.9], 2), (9, [], 2)]
    assert _mined(spark, rows) == {(0, 1, 1, 8, 81920, 58880), (0, 1, 2, 2, 81920, 57344)}
    assert _mined(spark, [r for r in rows if r[0] == 3]) == set()


def test_curve_visits_neighbours_in_turn():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    position = hilbert_positions(cells, 3)
    assert sorted(position) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(position)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_all_scores():
    rng = np.random.default_rng(2)
    anchors, rows = rng.integers(-9, 9, (20, 5)), rng.integers(-9, 9, (40, 5))
    least, most = score_bounds(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = anchors @ rows.T
    assert (least <= scores).all() and (scores <= most).all()
