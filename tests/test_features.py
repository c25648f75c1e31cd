"""Encoders and the feature combiner on small hand-made rows."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tabml.operators.features import (
    FeatureCombiner,
    category_map_table,
    index_columns,
    label_decoder,
    label_indexer,
    vector_indexer,
)


def test_index_ties_by_text(spark):
    df = spark.createDataFrame([("10",), ("9",), ("2",), ("2",)], "v string")
    model = index_columns(df, ["v"])
    got = {r.v: r.vIndexed for r in model.transform(df).collect()}
    assert got == {"2": 0.0, "10": 1.0, "9": 2.0}


def test_slot_codes_put_zero_first(spark):
    df = spark.createDataFrame([([-1.0, 7.0],), ([0.0, 7.0],), ([5.0, 8.0],), ([5.0, 9.0],)], "a array<double>")
    df = df.select(array_to_vector("a").alias("features"))
    model = vector_indexer(df, max_categories=2)
    rows = category_map_table(spark, model, 2).collect()
    # both slots have three values: neither is categorical at maxCategories = 2
    assert sorted((r.slot, r.categorical, r.value, r.code) for r in rows) == [
        (0, False, None, None), (1, False, None, None)]
    model = vector_indexer(df, max_categories=3)
    table = {(r.slot, r.value): r.code for r in category_map_table(spark, model, 2).collect()}
    assert table[(0, 0.0)] == 0.0 and table[(0, -1.0)] == 1.0 and table[(0, 5.0)] == 2.0
    assert table[(1, 7.0)] == 0.0 and table[(1, 8.0)] == 1.0 and table[(1, 9.0)] == 2.0


def test_decoder_inverts_indexer(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",)], "label string")
    lab = label_indexer(df)
    coded = lab.transform(df).withColumn("prediction", F.col("indexedLabel"))
    back = label_decoder(lab).transform(coded)
    assert all(r.label == r.predictedLabel for r in back.collect())


def test_combiner_packs_in_order_and_skips_missing(spark):
    df = spark.createDataFrame([("x", 1, 2.5, 3.0)], "label string, a int, b double, c double")
    comb = FeatureCombiner(inputCols=["c", "a", "b"], labelCol="label")
    out = comb.transform(df)
    assert out.columns == ["label", "features"]
    assert out.select(vector_to_array("features")).first()[0] == [3.0, 1.0, 2.5]
    assert comb.feature_spec() == [("c", True), ("a", True), ("b", True)]
    missing = FeatureCombiner(inputCols=["a", "zzz"], labelCol="label")
    assert missing.transform(df).columns == df.columns
