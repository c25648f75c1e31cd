"""Model search: every candidate is scored, the winner is the best of them, and a fitted
forest depends on its seed and input only."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabml.operators import models
from tabml.operators.metrics import evaluate
from tabml.operators.models import (
    DecodedEvaluator,
    Layout,
    cross_validate_forest,
    encode_for_forest,
    fit_forest,
    forest_estimator,
    tune_mlp,
)
from tabml.operators.sampling import fold_column, hash_unit
from tabml.plans import incident_runs


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the label follows the first feature, with one in five turned round; label 1
    is the more frequent one."""
    x = F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000.0
    noise = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0
    label = (x > 0.35).cast("int")
    other = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(997)) / 997.0
    return spark.range(1200).select("id", F.when(noise, 1 - label).otherwise(label).alias("label"),
                                    array_to_vector(F.array(x, other)).alias("features")).cache()


def mean_over_folds(rows, metric, folds, seed):
    encoded, lab, _ = encode_for_forest(rows, keys=["id"])
    train = encoded.where(hash_unit(["id"], seed) < 0.8).withColumn("fold", fold_column(["id"], folds, seed))
    scores = []
    for fold in range(folds):
        model = forest_estimator(3, 2, 32, seed).fit(train.where(F.col("fold") != fold))
        scores.append(DecodedEvaluator(metric, lab.labels).evaluate(model.transform(train.where(F.col("fold") == fold))))
    return sum(scores) / folds


@pytest.mark.parametrize("metric", ["areaUnderROC", "areaUnderPR", "accuracy"])
def test_a_single_candidate_is_scored_by_its_folds(rows, metric):
    run = cross_validate_forest(rows, ["id"], 0.8, (3,), (2,), (32,), 3, 7, metric)
    found = run.candidates.collect()
    assert len(found) == 1 and found[0]["best"]
    assert found[0]["metric"] == pytest.approx(mean_over_folds(rows, metric, 3, 7))


def test_a_metric_where_less_is_better_picks_the_least(rows):
    run = cross_validate_forest(rows, ["id"], 0.8, (3,), (1, 5), (32,), 3, 7, "hammingLoss")
    found = run.candidates.collect()
    best = next(r for r in found if r["best"])
    assert best["metric"] == min(r["metric"] for r in found)
    assert max(t.depth for t in run.forest.trees) <= best["maxDepth"]
    assert run.forest.getMaxDepth() == best["maxDepth"]


def test_binary_areas_take_label_one_as_positive_when_it_is_the_majority(rows):
    run = fit_forest(rows, ["id"], 0.8, 3, 2, 32, 7, "areaUnderPR")
    assert run.label_model.labels[0] == "1"
    assert run.test_metric == pytest.approx(evaluate(run.test, "areaUnderPR", "label", "predictedLabel"))
    assert run.test_metric == pytest.approx(DecodedEvaluator("areaUnderPR", run.label_model.labels).evaluate(
        run.test.drop("predictedLabel")))


@pytest.mark.parametrize("folds", [None, 3])
def test_perceptron_search_scores_every_candidate(rows, folds):
    run = tune_mlp(rows, ["id"], 0.8, [[2], [4]], [5], [64], 7, folds, 0.7)
    found = run.candidates.collect()
    metrics = [r["metric"] for r in found]
    assert None not in metrics
    assert [r["best"] for r in found] == [i == metrics.index(max(metrics)) for i in range(2)]
    single = tune_mlp(rows, ["id"], 0.8, [[2]], [5], [64], 7, folds, 0.7).candidates.first()
    assert single["metric"] == pytest.approx(metrics[0])


def test_equal_candidates_go_to_the_first(rows):
    run = tune_mlp(rows, ["id"], 0.8, [[2], [2]], [5], [64], 7, None, 0.7)
    assert [r["best"] for r in run.candidates.collect()] == [True, False]


def test_forest_does_not_depend_on_the_shuffle_setting(spark, sf001):
    old, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("4", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted(map(tuple, incident_runs.forest_multiclass(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert found[0] == found[1]


def test_partitions_follow_the_row_count():
    layout = Layout(least_rows=10, most_rows=100, spread=4)
    assert [layout.partitions(n) for n in (0, 10, 11, 400, 401, 4000)] == [1, 1, 2, 4, 5, 40]


def test_folds_of_a_forest_search_read_saved_codes(spark, monkeypatch):
    searched, fit = [], models.CrossValidator.fit
    monkeypatch.setattr(models.CrossValidator, "fit", lambda self, rows: searched.append(rows) or fit(self, rows))
    data = spark.range(400).select("id", F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("label"), array_to_vector(
        F.array((F.col("id") % 3).cast("double"), F.col("id").cast("double"))).alias("features"))
    run = cross_validate_forest(data, ["id"], num_folds=2, metric="precision")
    assert run.test_metric > 0.9
    plan = searched[0]._jdf.queryExecution().toString()
    assert "md5" not in plan and "UDF" not in plan
