"""Pixel-vector jobs: train one perceptron, or tune it on an inner split or by
k folds, report holdout accuracy and optionally score unlabeled vectors."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.models import (
    DEFAULT_SEED,
    MlpRun,
    out_of_fold,
    parse_layers,
    parse_options,
    train_mlp,
    tune_mlp,
)
from tabml.operators.reports import mlp_details
from tabml.operators.sampling import assign_row_ids
from tabml.plans.common import as_lines, out_path
from tabml.sources.sinks import cut_lineage, sink_text_report, sink_tsv
from tabml.sources.vectors import scan_labeled_vectors, scan_unlabeled_vectors

KEYS = ("file", "line_no")


def labeled_vectors(spark: SparkSession, data) -> DataFrame:
    """``file, line_no, label, features`` from labeled pixel lines."""
    return scan_labeled_vectors(as_lines(spark, data))


def unlabeled_vectors(spark: SparkSession, data) -> DataFrame:
    """``file, line_no, label, features`` from unlabeled pixel lines (label 0)."""
    return scan_unlabeled_vectors(as_lines(spark, data))


def job_pixel_mlp(spark: SparkSession, data, train_ratio: float = 0.7, layers: str = "64",
                  iterations: int = 100, block_size: int = 128, seed: int = DEFAULT_SEED) -> MlpRun:
    """One perceptron with stacked hidden ``layers`` (``"64,32"`` is 784-64-32-10);
    prints the holdout accuracy and writes no files."""
    run = train_mlp(labeled_vectors(spark, data), KEYS, train_ratio, parse_layers(layers),
                    iterations, block_size, seed)
    print(f"precision : {run.accuracy}")
    return run


def submission(run: MlpRun, vectors: DataFrame) -> DataFrame:
    """``ImageId, Label``: consecutive ids in file and line order, predicted class.

    Rows are numbered after they are scored, when a row is a few bytes instead of a whole image:
    the lines of one file are scored by many tasks, and no image is shuffled.
    """
    scored = run.model.transform(vectors).select(*KEYS, F.col("prediction").alias("Label"))
    return assign_row_ids(scored, id_col="ImageId").select("ImageId", "Label")


def _tuned(spark: SparkSession, data, predict, output, train_ratio, hidden_layer_opts,
           iteration_opts, block_size_opts, seed, num_folds, tv_ratio) -> tuple[MlpRun, DataFrame | None]:
    hidden = [[h] for h in parse_options(hidden_layer_opts)]
    run = tune_mlp(labeled_vectors(spark, data), KEYS, train_ratio, hidden,
                   parse_options(iteration_opts), parse_options(block_size_opts), seed,
                   num_folds=num_folds, tv_ratio=tv_ratio)
    print(f"TestPrecision : {run.accuracy}")
    sub = submission(run, unlabeled_vectors(spark, predict)) if predict is not None else None
    if output:
        sink_text_report(spark, [f"{n} : {v}" for n, v in mlp_details(run.estimator)],
                         out_path(output, "ModelDetails"))
        sink_text_report(spark, [f"TestPrecision : {run.accuracy}"], out_path(output, "TestPrecision"))
        sink_tsv(run.test.select("prediction", "label"), out_path(output, "TestPredictions"))
        if sub is not None:
            sub = cut_lineage(sub)  # scored once for the file and the caller
            sink_tsv(sub, out_path(output, "Predictions"), order_by=["ImageId"])
    return run, sub


def job_pixel_mlp_tvs(spark: SparkSession, data, predict=None, output: str | None = None,
                      train_ratio: float = 0.8, tv_ratio: float = 0.7, hidden_layer_opts="128",
                      iteration_opts="100", block_size_opts="512",
                      seed: int = DEFAULT_SEED) -> tuple[MlpRun, DataFrame | None]:
    """Tune on one inner split (``tv_ratio`` fit, rest validation); each value of
    ``hidden_layer_opts`` is one single-hidden-layer candidate."""
    return _tuned(spark, data, predict, output, train_ratio, hidden_layer_opts, iteration_opts,
                  block_size_opts, seed, None, tv_ratio)


def job_pixel_mlp_cv(spark: SparkSession, data, predict=None, output: str | None = None,
                     train_ratio: float = 0.8, num_folds: int = 10, hidden_layer_opts="128",
                     iteration_opts="100", block_size_opts="512",
                     seed: int = DEFAULT_SEED) -> tuple[MlpRun, DataFrame | None]:
    """Tune by k-fold grid search on the training side."""
    return _tuned(spark, data, predict, output, train_ratio, hidden_layer_opts, iteration_opts,
                  block_size_opts, seed, num_folds, 0.7)


def job_pixel_label_audit(spark: SparkSession, data, num_folds: int = 10, classes: int = 10, layers: str = "64",
                          iterations: int = 100, block_size: int = 128, seed: int = DEFAULT_SEED) -> DataFrame:
    """Labeled lines whose label a perceptron that never saw them doubts: ``file, line_no, label,
    prediction, labelProbability, suspect``.  Labels are class numbers below ``classes``."""
    judged = out_of_fold(labeled_vectors(spark, data), KEYS, classes, num_folds, parse_layers(layers),
                         iterations, block_size, seed)
    return judged.select(
        "file", "line_no", "label", "prediction",
        F.element_at(vector_to_array("probability"), F.col("label").cast("int") + 1).alias("labelProbability"),
        (F.col("prediction") != F.col("label")).alias("suspect"))
