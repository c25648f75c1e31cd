"""The labels here are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tabml.operators.metrics import area_under_roc
from tabml.operators.pairs import label_conflicts
from tabml.plans import pair_runs


def test_equal_to_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(25), rng.randrange(25), int(rng.random() < 0.3)) for _ in range(260)]
    rows += [(0, n, 1) for n in range(1, 60)] + [(n, n + 1, 0) for n in range(30, 50)]  # one ad is in very many pairs
    labels = {}
    for a, b, label in rows:
        if a != b:
            labels.setdefault((min(a, b), max(a, b)), []).append(label)
    twins = {n: {m for p, found in labels.items() if n in p and 1 in found for m in p if m != n} for n in range(60)}
    expected = {(a, b, labels[a, b].count(0), labels[a, b].count(1), len(twins[a] & twins[b]))
                for a, b in combinations(range(60), 2)
                if 0 in labels.get((a, b), []) and (1 in labels[a, b] or twins[a] & twins[b])}
    found = label_conflicts(spark.createDataFrame(rows, "itemID_1 long, itemID_2 long, isDuplicate int")).collect()
    assert len(found) == len(expected) > 20
    assert {tuple(r) for r in found} == expected


def test_probabilities_rank_better_than_labels(spark, data_root):
    rows = {r.score: r for r in pair_runs.pair_ranking_quality(spark, f"{data_root}/sf0.01").collect()}
    assert set(rows) == {"prediction", "probability"}
    assert rows["probability"].areaUnderROC >= rows["prediction"].areaUnderROC
    assert rows["probability"].areaUnderROC > 0.5


def test_only_numbers_and_vectors_are_scores(spark):
    with pytest.raises(TypeError):
        area_under_roc(spark.createDataFrame([("0.5", 1.0)], "score string, label double"))
