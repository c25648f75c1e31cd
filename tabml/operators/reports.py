"""Text reports of fitted models and metrics, as ordered lines or small tables.

Report contents come from fitted model objects (trees, parameters, metrics),
which are small, so they are built on the driver and written as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

TRANSFORMER_SECTION = "RfTransformerParams"
ESTIMATOR_SECTION = "RfEstimatorParams"


def forest_description(forest) -> list[str]:
    """The trees of a fitted forest as readable text lines."""
    return forest.toDebugString.splitlines()


def _param_rows(stage, section: str) -> list[tuple[str, str, str]]:
    rows = []
    for param, value in sorted(stage.extractParamMap().items(), key=lambda kv: kv[0].name):
        rows.append((section, param.name, str(value)))
    return rows


def parameter_rows(model, estimator) -> list[tuple[str, str, str]]:
    """``(section, name, value)`` for the fitted model's and the estimator's parameters."""
    return _param_rows(model, TRANSFORMER_SECTION) + _param_rows(estimator, ESTIMATOR_SECTION)


def parameter_table(spark: SparkSession, model, estimator) -> DataFrame:
    schema = StructType([StructField("section", StringType(), False),
                         StructField("name", StringType(), False),
                         StructField("value", StringType(), True)])
    return spark.createDataFrame(parameter_rows(model, estimator), schema)


def parameter_lines(model, estimator) -> list[str]:
    """Parameter report: a section title, then ``name : value`` lines, per section."""
    lines: list[str] = []
    current = None
    for section, name, value in parameter_rows(model, estimator):
        if section != current:
            lines.append(section)
            current = section
        lines.append(f"{name} : {value}")
    return lines


def metric_line(metric: str, value: float) -> str:
    """``<metric> : <value>``."""
    return f"{metric} : {value}"


MLP_DETAIL_NAMES = ["Blocksize", "Iterations", "Layers", "Features Col", "Label Col",
                    "Prediction Col", "Tolerance", "Seed"]


def mlp_details(estimator) -> list[tuple[str, str]]:
    """Eight ``(name, value)`` settings of a perceptron estimator, in report order."""
    return [
        ("Blocksize", str(estimator.getBlockSize())),
        ("Iterations", str(estimator.getMaxIter())),
        ("Layers", ",".join(str(x) for x in estimator.getLayers())),
        ("Features Col", estimator.getFeaturesCol()),
        ("Label Col", estimator.getLabelCol()),
        ("Prediction Col", estimator.getPredictionCol()),
        ("Tolerance", str(estimator.getTol())),
        ("Seed", str(estimator.getSeed())),
    ]


def mlp_details_table(spark: SparkSession, estimator) -> DataFrame:
    schema = StructType([StructField("position", IntegerType(), False),
                         StructField("name", StringType(), False),
                         StructField("value", StringType(), True)])
    return spark.createDataFrame(
        [(i + 1, n, v) for i, (n, v) in enumerate(mlp_details(estimator))], schema)
