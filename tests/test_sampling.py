"""Keyed splits, folds and consecutive ids."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabml.operators.sampling import assign_row_ids, fold_column, split_side, train_test_split


def keyed(spark, n=20000):
    return spark.range(n).select(F.lit("f").alias("file"), (F.col("id") + 1).alias("line_no"))


def test_split_is_disjoint_complete_and_partitioning_free(spark):
    df = keyed(spark)
    train, test = train_test_split(df, ["file", "line_no"], 0.8, 13309)
    a = {r.line_no for r in train.collect()}
    b = {r.line_no for r in test.collect()}
    assert not (a & b) and len(a | b) == 20000
    n = 20000
    assert abs(len(a) / n - 0.8) <= 4 * math.sqrt(0.8 * 0.2 / n)
    again = df.repartition(7).where(split_side(["file", "line_no"], 0.8, 13309) == "train")
    assert {r.line_no for r in again.collect()} == a
    other = df.where(split_side(["file", "line_no"], 0.8, 1) == "train")
    assert {r.line_no for r in other.collect()} != a


def test_folds_cover_range(spark):
    folds = keyed(spark, 3000).select(fold_column(["file", "line_no"], 5, 13309).alias("k"))
    counts = {r.k: r["count"] for r in folds.groupBy("k").count().collect()}
    assert sorted(counts) == [0, 1, 2, 3, 4]
    assert min(counts.values()) > 450


def test_row_ids_consecutive_across_chunks(spark):
    rows = [(f, i) for f in ("b", "a") for i in range(1, 40) if i % 5]
    df = spark.createDataFrame(rows, "file string, line_no long").repartition(4)
    out = assign_row_ids(df, chunk_rows=4).orderBy("id").collect()
    assert [r.id for r in out] == list(range(len(rows)))
    assert [(r.file, r.line_no) for r in out] == sorted(rows)
