"""Metrics on model-free scores."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors

from tabml.operators.metrics import area_under_pr, area_under_roc, evaluate, multiclass_metrics


def pairs(spark):
    rows = [(1.0, 1.0)] * 2 + [(1.0, 0.0), (0.0, 1.0)] + [(0.0, 0.0)] * 4
    return spark.createDataFrame(rows, "score double, label double")


def test_areas_of_hard_predictions(spark):
    df = pairs(spark)
    assert area_under_roc(df) == pytest.approx(0.733333, abs=1e-6)
    assert area_under_pr(df) == pytest.approx(0.618056, abs=1e-6)
    assert evaluate(df, "precision", "label", "score") == pytest.approx(0.75)


def test_multiclass_rows(spark):
    df = pairs(spark).withColumnsRenamed({"score": "prediction"})
    got = {r.metric: r.value for r in multiclass_metrics(df).collect()}
    assert got["accuracy"] == pytest.approx(0.75)
    for name in ("weightedPrecision", "weightedRecall", "f1"):
        assert got[name] == pytest.approx(evaluate(df, name, "label", "prediction"))


def test_area_of_a_probability_vector_ranks_by_its_second_element(spark):
    rows = [(Vectors.dense([1 - p, p]), p, y) for p, y in [(0.9, 1), (0.6, 0), (0.55, 1), (0.2, 0), (0.1, 0)]]
    df = spark.createDataFrame(rows, ["probability", "score", "label"])
    assert area_under_roc(df, "probability") == pytest.approx(area_under_roc(df)) == pytest.approx(5 / 6)
    assert area_under_pr(df, "probability") == pytest.approx(area_under_pr(df))
