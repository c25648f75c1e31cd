from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, score long"


def expected(rows: list[tuple]) -> list[tuple]:
    vectors = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in rows}
    labels = {i: y for i, _, y in rows}
    out = []
    for a in [i for i in vectors if i % 10 == 0]:
        score = {i: sum(x * y for x, y in zip(v, vectors[a])) for i, v in vectors.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            inside = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(inside[:3])]
    return sorted(out)


def mined(spark, rows: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hard.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))


@pytest.mark.parametrize("block", [16, 4096])
def test_equals_scoring_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard, "SLICE_ANCHORS", 7)
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0.3, 0.4) for _ in range(5)], draw.randrange(3)) for i in range(200)]
    rows += [(i, [0.5, 0.25, 0.0, 0.0, 0.5], i % 2) for i in range(200, 300)]  # many equal vectors
    rows += [(300, [0.0] * 5, 1), (310, [-0.5] * 5, 0)]
    found = mined(spark, rows)
    assert found == expected(rows) and len(found) > 100


def test_reading_stops_early_where_the_best_rows_stand_out():
    vectors = np.arange(4000)[:, None] * np.array([[1, 2]])
    lists, scored = hard.SortedLists(vectors), []
    whole = lists.scores
    lists.scores = lambda places, anchor: scored.append(len(places)) or whole(places, anchor)
    (places, _), = lists.best(np.array([1, 1]), np.ones(4000, bool), [(None, None)], 3)
    assert places.tolist() == [3999, 3998, 3997] and sum(scored) < 100


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.5, 0.5], 2), (2, [0.5, 0.5], 2), (3, [float("nan"), 1.0], 2),
            (4, [float("inf"), 1.0], 2), (5, [None, 1.0], 2), (6, None, 2), (7, [1.0, 0.5], None), (8, [0.75], 2), (9, [], 2)]
    kept = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.5, 0.5], 2), (8, [0.75, 0.0], 2)]
    assert mined(spark, rows) == expected(kept) != []
    assert mined(spark, []) == []
