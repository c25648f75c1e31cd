"""Classifier metrics: ROC and precision-recall areas, and multiclass metrics.

Areas use Spark's evaluator with ``numBins=0`` (every distinct score is a
threshold).  Multiclass metrics come from one distributed confusion count of
``(label, prediction)``; only that small table is aggregated further.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Names that mean overall accuracy, as older releases used them.
ACCURACY_ALIASES = {"precision": "accuracy", "recall": "accuracy"}
BINARY_METRICS = ("areaUnderROC", "areaUnderPR")


def _binary_input(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Score and label as doubles; of a probability vector, the element for label 1."""
    score = F.col(score_col)
    if isinstance(df.schema[score_col].dataType, VectorUDT):
        score = vector_to_array(score)[1]
    return df.select(score.cast("double").alias("score"),
                     F.col(label_col).cast("double").alias("label"))


def _ranking_input(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """As :func:`_binary_input`, but only a number or a vector can be a score."""
    kind = df.schema[score_col].dataType
    if not isinstance(kind, (NumericType, VectorUDT)):
        raise TypeError(f"a score must be a number or a probability vector, not {kind.simpleString()}")
    return _binary_input(df, score_col, label_col)


def area_under_roc(df: DataFrame, score_col: str = "score", label_col: str = "label") -> float:
    """ROC area of a score (a number or a probability vector) against a 0/1 label (ties count one half)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(_ranking_input(df, score_col, label_col)))


def area_under_pr(df: DataFrame, score_col: str = "score", label_col: str = "label") -> float:
    """Precision-recall area of a score (as above) against a 0/1 label."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderPR", numBins=0)
    return float(ev.evaluate(_ranking_input(df, score_col, label_col)))


def multiclass_evaluator(metric: str, label_col: str = "indexedLabel",
                         prediction_col: str = "prediction") -> MulticlassClassificationEvaluator:
    """Evaluator for ``metric``; ``precision`` and ``recall`` mean accuracy."""
    name = ACCURACY_ALIASES.get(metric, metric)
    return MulticlassClassificationEvaluator(metricName=name, labelCol=label_col,
                                             predictionCol=prediction_col)


def binary_evaluator(metric: str, label_col: str = "indexedLabel",
                     score_col: str = "prediction") -> BinaryClassificationEvaluator:
    """Evaluator of a hard or soft double score with every threshold kept."""
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                         metricName=metric, numBins=0)


def evaluate(df: DataFrame, metric: str, label_col: str, prediction_col: str) -> float:
    """Evaluate ``prediction_col`` against ``label_col`` with a binary or multiclass metric."""
    if metric in BINARY_METRICS:
        ev = binary_evaluator(metric, "label", "score")
        return float(ev.evaluate(_binary_input(df, prediction_col, label_col)))
    return float(multiclass_evaluator(metric, label_col, prediction_col).evaluate(df))


def multiclass_metrics(df: DataFrame, label_col: str = "label",
                       prediction_col: str = "prediction", count_col: str | None = None) -> DataFrame:
    """``metric, value`` rows: accuracy, weightedPrecision, weightedRecall, f1.
    With ``count_col`` a row stands for that many.

    Per class c: precision = correct c / predicted c (0 if never predicted),
    recall = correct c / actual c, f1 = 2pr / (p + r) (0 if both are 0); the
    weights are the actual class shares.
    """
    conf = df.groupBy(F.col(label_col).alias("l"), F.col(prediction_col).alias("p")).agg(
        F.sum(count_col if count_col else F.lit(1)).alias("n"))
    actual = conf.groupBy(F.col("l").alias("c")).agg(F.sum("n").alias("actual"))
    predicted = conf.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("predicted"))
    correct = conf.where(F.col("l") == F.col("p")).select(F.col("l").alias("c"), F.col("n").alias("correct"))
    per = actual.join(predicted, "c", "left").join(correct, "c", "left").fillna(0, ["predicted", "correct"])
    total = F.sum("actual").over(Window.partitionBy())
    per = per.select(
        "actual", "correct",
        (F.col("actual") / total).alias("w"),
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(0.0).alias("p"),
        (F.col("correct") / F.col("actual")).alias("r"),
    ).withColumn("f1", F.when(F.col("p") + F.col("r") > 0,
                              2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0))
    agg = per.agg(
        (F.sum("correct") / F.sum("actual")).alias("accuracy"),
        F.sum(F.col("w") * F.col("p")).alias("weightedPrecision"),
        F.sum(F.col("w") * F.col("r")).alias("weightedRecall"),
        F.sum(F.col("w") * F.col("f1")).alias("f1"),
    )
    names = ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names
    ])).alias("m")).select("m.metric", "m.value")
