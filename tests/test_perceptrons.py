"""Perceptrons fitted together come out as if fitted alone, and share their passes over the rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabml.operators.models import tune_mlp
from tabml.operators.perceptrons import Task, _matrices, _pack, fit_together, losses_and_gradients


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows of three classes that follow two features."""
    x, y = (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1000)) / 1000.0 for k in (1, 2))
    label = F.when(x > y + 0.2, 2.0).when(x + y > 1, 1.0).otherwise(0.0)
    return spark.range(900).select("id", label.alias("label"), (F.col("id") % 3).alias("part"),
                                   array_to_vector(F.array(x, y)).alias("features")).repartition(4).cache()


def test_gradients_are_the_slopes_of_the_loss():
    draw, layers = np.random.default_rng(3), [[4, 5, 3], [4, 2, 6, 3]]
    features, labels = draw.normal(size=(7, 4)), draw.integers(0, 3, 7)
    weights = [draw.normal(size=sum((a + 1) * b for a, b in zip(n, n[1:]))) for n in layers]
    found = losses_and_gradients(layers, weights, labels, features)
    for k, (_, gradient) in enumerate(found):
        for i in range(len(gradient)):
            moved = [w.copy() for w in weights]
            moved[k][i] += 1e-6
            slope = (losses_and_gradients(layers, moved, labels, features)[k][0] - found[k][0]) / 1e-6
            assert gradient[i] == pytest.approx(slope, abs=1e-3)


def test_rows_that_do_not_count_change_nothing():
    draw, layers = np.random.default_rng(4), [[4, 5, 3], [4, 2, 3]]
    features, labels, learns = draw.normal(size=(9, 4)), draw.integers(0, 3, 9), [np.arange(9) % 3 != k for k in (0, 1)]
    weights = [draw.normal(size=sum((a + 1) * b for a, b in zip(n, n[1:]))) for n in layers]
    for k, (loss, gradient) in enumerate(losses_and_gradients(layers, weights, labels, features, learns)):
        alone = losses_and_gradients(layers[k:k + 1], weights[k:k + 1], labels[learns[k]], features[learns[k]])[0]
        assert loss == pytest.approx(alone[0]) and gradient == pytest.approx(alone[1])


@pytest.mark.parametrize("step, size", [(1.0, 1), (0.5, 4), (-1.0, 4)])
def test_rows_of_all_groups_share_a_matrix(step, size):
    values = np.arange(200, dtype=np.float32).reshape(100, 2) * step
    rows = pa.RecordBatch.from_arrays([pa.array(np.arange(100) % 10, pa.int32()), pa.array(np.arange(100) % 3, pa.int32()),
                                       pa.array(values.tolist(), pa.list_(pa.float32()))], ["group", "label", "features"])
    packed = [tuple(row.values()) for batch in _pack([rows]) for row in batch.to_pylist()]
    assert [len(row[2]) for row in packed] == [200 * size]
    groups, labels, features = next(_matrices(packed))
    assert (groups == np.arange(100) % 10).all() and (labels == np.arange(100) % 3).all() and (features == values).all()


def test_each_learns_from_its_own_groups_as_if_alone(rows):
    one = MultilayerPerceptronClassifier(layers=[2, 6, 3], maxIter=40, blockSize=64, seed=5)
    parts = [frozenset((0, 1)), frozenset((1, 2)), frozenset((0, 1, 2))]
    for part, model in zip(parts, fit_together(rows, [Task(one, p) for p in parts], "part", parallelism=2)):
        own = rows.where(F.col("part").isin(*part))
        alone = one.fit(own)
        hits = [m.transform(own).where("label = prediction").count() / own.count() for m in (model, alone)]
        assert hits[0] > 0.9 and hits[0] == pytest.approx(hits[1], abs=0.03)


def test_more_folds_take_no_more_passes(spark, rows):
    jobs = {}
    for folds in (2, 8):
        spark.sparkContext.setJobGroup(f"folds-{folds}", "perceptron search")
        tune_mlp(rows, ["id"], 0.8, [[3]], [25], [64], 7, folds)
        jobs[folds] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"folds-{folds}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[8] < 2 * jobs[2]
