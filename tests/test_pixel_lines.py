"""Pixel lines are cut into fields once, and scored where they are read.  All lines are made up for the tests."""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from tabml.operators.models import MlpRun
from tabml.plans.pixels import submission
from tabml.sources.vectors import scan_labeled_vectors


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_line_is_cut_into_fields_once(spark):
    texts = ["label,a,b", "7,1,2", "3,4,5,,,", "1,2", "1,2,3,4", "", ",,", None]
    lines = spark.createDataFrame([("f", n, text) for n, text in enumerate(texts)], "file string, line_no long, line string")
    rows = scan_labeled_vectors(lines, width=3)
    assert plan(rows).count("split(") == 1
    found = rows.select("line_no", "label", vector_to_array("features")).orderBy("line_no").collect()
    assert [tuple(r) for r in found] == [(1, 7.0, [1.0, 2.0]), (2, 3.0, [4.0, 5.0])]


def test_images_are_scored_before_they_are_numbered(spark):
    known = spark.createDataFrame([(float(k % 2), Vectors.dense([k % 2, 1.0])) for k in range(20)], ["label", "features"])
    estimator = MultilayerPerceptronClassifier(layers=[2, 3, 2], seed=1)
    run = MlpRun(model=estimator.fit(known), estimator=estimator, test=known, accuracy=1.0)
    images = spark.createDataFrame([(f, n, Vectors.dense([float(n % 3 == 0), 1.0])) for f in "ba" for n in (5, 3, 9, 4)],
                                   ["file", "line_no", "features"])
    found = submission(run, images)
    # above the window that numbers the rows, nothing is scored any more
    assert "UDF" not in plan(found).partition("Window")[0]
    assert [tuple(r) for r in found.orderBy("ImageId").collect()] == list(enumerate([1.0, 0.0, 0.0, 1.0] * 2))
