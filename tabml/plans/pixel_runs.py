"""Named pixel-vector queries over a data folder holding ``pixel_train_lines``
and ``pixel_test_lines``.  Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.operators.models import (
    DEFAULT_SEED,
    MLP_LAYOUT,
    fit_mlp,
    stable_layout,
    tune_mlp,
)
from tabml.operators.reports import mlp_details_table
from tabml.operators.sampling import assign_row_ids as row_ids
from tabml.plans import pixels
from tabml.session import fresh_folder
from tabml.sources.sinks import cut_lineage, sink_parquet
from tabml.sources.tables import read_table
from tabml.sources.vectors import filter_field_count as width_filter


def _train(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "pixel_train_lines")


def _test(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "pixel_test_lines")


def scan_labeled_vectors(spark: SparkSession, d: str) -> DataFrame:
    return pixels.labeled_vectors(spark, _train(spark, d)).withColumn("features", vector_to_array("features"))


def scan_unlabeled_vectors(spark: SparkSession, d: str) -> DataFrame:
    return pixels.unlabeled_vectors(spark, _test(spark, d)).withColumn("features", vector_to_array("features"))


def filter_field_count(spark: SparkSession, d: str) -> DataFrame:
    return width_filter(_train(spark, d), 785).select("file", "line_no")


def assign_row_ids(spark: SparkSession, d: str) -> DataFrame:
    vectors = pixels.unlabeled_vectors(spark, _test(spark, d))
    return row_ids(vectors.select("file", "line_no")).select("file", "line_no", "id")


def pixel_class_balance(spark: SparkSession, d: str) -> DataFrame:
    counts = pixels.labeled_vectors(spark, _train(spark, d)).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select("label", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def sink_parquet_vectors(spark: SparkSession, d: str) -> DataFrame:
    path = fresh_folder(spark, "pixel-parquet")
    sink_parquet(pixels.labeled_vectors(spark, _train(spark, d)), path)
    return spark.read.parquet(path).withColumn("features", vector_to_array("features"))


def job_pixel_mlp(spark: SparkSession, d: str) -> DataFrame:
    run = pixels.job_pixel_mlp(spark, _train(spark, d))
    return run.test.select("file", "line_no", "label", "prediction")


def _tvs(spark: SparkSession, d: str, output: str | None):
    return pixels.job_pixel_mlp_tvs(spark, _train(spark, d), predict=_test(spark, d), output=output)


def job_pixel_mlp_tvs(spark: SparkSession, d: str) -> DataFrame:
    run, _ = _tvs(spark, d, fresh_folder(spark, "pixel-mlp-tvs"))
    return run.test.select("file", "line_no", "label", "prediction")


def job_pixel_mlp_cv(spark: SparkSession, d: str) -> DataFrame:
    run, _ = pixels.job_pixel_mlp_cv(spark, _train(spark, d), predict=_test(spark, d),
                                     output=fresh_folder(spark, "pixel-mlp-cv"))
    return run.test.select("file", "line_no", "label", "prediction")


def mlp_classifier(spark: SparkSession, d: str) -> DataFrame:
    data = cut_lineage(stable_layout(pixels.labeled_vectors(spark, _train(spark, d)), pixels.KEYS, MLP_LAYOUT))
    model, _ = fit_mlp(data, [64], 100, 128, DEFAULT_SEED)
    return model.transform(data).select("file", "line_no", "label", "prediction")


def _candidates(spark: SparkSession, d: str, num_folds: int | None) -> DataFrame:
    run = tune_mlp(pixels.labeled_vectors(spark, _train(spark, d)), pixels.KEYS, 0.8,
                   hidden_opts=[[32], [64]], iter_opts=[30], block_opts=[128], seed=DEFAULT_SEED,
                   num_folds=num_folds, tv_ratio=0.7)
    return run.candidates


def mlp_cross_validation(spark: SparkSession, d: str) -> DataFrame:
    return _candidates(spark, d, 3)


def mlp_train_validation(spark: SparkSession, d: str) -> DataFrame:
    return _candidates(spark, d, None)


def mlp_best_parameters(spark: SparkSession, d: str) -> DataFrame:
    run, _ = _tvs(spark, d, fresh_folder(spark, "pixel-mlp-details"))
    return mlp_details_table(spark, run.estimator)


def multiclass_submission(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_folder(spark, "pixel-submission")
    _, sub = _tvs(spark, d, out)
    return sub


def pixel_confusion(spark: SparkSession, d: str) -> DataFrame:
    """Holdout confusion counts of the tuned perceptron: ``label, prediction, n``.
    The diagonal over the total is the reported holdout accuracy."""
    run, _ = _tvs(spark, d, None)
    return run.test.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def pixel_class_accuracy(spark: SparkSession, d: str) -> DataFrame:
    """Per class, holdout rows, recall and precision of the tuned perceptron:
    ``label, n, predicted, correct, recall, precision`` (precision 0 when the
    class is never predicted)."""
    counts = cut_lineage(pixel_confusion(spark, d))  # read twice, so the holdout is scored before
    actual = counts.groupBy("label").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("correct"))
    predicted = counts.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    out = actual.join(predicted, "label", "left").fillna(0, ["predicted"])
    return out.select(
        "label", "n", "predicted", "correct",
        (F.col("correct") / F.col("n")).alias("recall"),
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(0.0).alias("precision"))


def job_pixel_label_audit(spark: SparkSession, d: str) -> DataFrame:
    """Every labeled pixel line, judged by a perceptron that never saw it, to find wrong labels."""
    return pixels.job_pixel_label_audit(spark, _train(spark, d))
