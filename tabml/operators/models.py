"""Training, tuning and scoring of random forests and multilayer perceptrons.

Label and vector encoders are fitted on the whole table (holdout included), so
the holdout never meets an unseen value.  The encoded table is checkpointed
into the session's shared checkpoint folder before any fit, which cuts its
lineage: the many passes of forest growth and tuning read the saved copy and a
lost executor costs a re-read, not a recomputation from raw text.
Splits and folds are keyed hashes (see ``sampling``), never per-partition draws.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from tabml.operators.features import label_indexer, vector_indexer
from tabml.operators.metrics import BINARY_METRICS, evaluate, multiclass_evaluator
from tabml.operators.perceptrons import Task, fit_together
from tabml.operators.sampling import fold_column, hash_unit
from tabml.sources.sinks import cut_lineage

DEFAULT_SEED = 13309


@dataclass
class ForestRun:
    """A fitted forest with its encoders, the split and the reported metrics."""

    model: PipelineModel                # label coder, vector coder, forest, label decoder
    forest: object                      # RandomForestClassificationModel
    estimator: RandomForestClassifier   # the estimator with the chosen settings
    label_model: StringIndexerModel
    train: DataFrame                    # encoded training rows
    test: DataFrame                     # holdout rows with prediction and predictedLabel
    metric: str
    train_metric: float
    test_metric: float
    candidates: DataFrame | None = None  # numTrees, maxDepth, maxBins, metric, best


@dataclass(frozen=True)
class Layout:
    """Partition sizes of a training table.  Small tables are spread over up to ``spread``
    partitions of at least ``least_rows``; larger ones get partitions of ``most_rows``."""

    least_rows: int
    most_rows: int
    spread: int

    def partitions(self, rows: int) -> int:
        return max(1, min(-(-rows // self.least_rows), max(self.spread, -(-rows // self.most_rows))))


FOREST_LAYOUT = Layout(least_rows=5_000, most_rows=200_000, spread=64)
# A dense row of 784 values takes about 6.3 KB, so 20,000 rows make about 125 MB.
MLP_LAYOUT = Layout(least_rows=500, most_rows=20_000, spread=8)
# Perceptrons fitted together read several partitions per core, so small ones keep all cores busy.
TOGETHER_LAYOUT = Layout(least_rows=500, most_rows=5_000, spread=8)


def stable_layout(data: DataFrame, keys: Sequence[str], layout: Layout = FOREST_LAYOUT) -> DataFrame:
    """Fix how rows are spread and ordered: hash-partition by ``keys`` and sort
    within partitions by the keys, the label and a hash of the features.

    Forest bootstraps and perceptron blocks follow partition and row order, which
    after a shuffle varies from run to run; with this layout the same seed and
    input give the same model.  The partition count follows from the row count
    alone, never from cores or session settings.
    """
    n = layout.partitions(data.count())
    order = [F.col(k) for k in keys]
    if "label" in data.columns:
        order.append(F.col("label"))
    if "features" in data.columns:
        order.append(F.xxhash64(vector_to_array("features")))
    return data.repartition(n, *[F.col(k) for k in keys]).sortWithinPartitions(*order)


def encode_for_forest(data: DataFrame, max_categories: int = 100, checkpoint: bool = True,
                      index_on: DataFrame | None = None,
                      keys: Sequence[str] = ()) -> tuple[DataFrame, StringIndexerModel, object]:
    """Code labels and decide categorical slots over all rows.

    ``data`` is checkpointed first, so the encoder fits, the split and every
    forest pass read the saved copy instead of recomputing its plan.
    ``index_on`` adds rows (for example the rows to be scored later) whose
    ``features`` take part in deciding and coding the categorical slots, so
    that scoring never meets an unseen slot value.
    """
    if keys:
        data = stable_layout(data, keys)
    if checkpoint:
        data = cut_lineage(data)
    lab = label_indexer(data)
    slots = data.select("features")
    if index_on is not None:
        slots = slots.unionByName(index_on.select("features"))
    vec = vector_indexer(slots, max_categories=max_categories)
    encoded = vec.transform(lab.transform(data))
    return encoded, lab, vec


def forest_estimator(num_trees: int, max_depth: int, max_bins: int, seed: int) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol="indexedLabel", featuresCol="indexedFeatures",
                                  numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
                                  seed=seed)


def _split(encoded: DataFrame, keys: Sequence[str], ratio: float, seed: int):
    u = hash_unit(keys, seed)
    return encoded.where(u < F.lit(ratio)), encoded.where(u >= F.lit(ratio))


def _score_metric(pred: DataFrame, metric: str) -> float:
    if metric in BINARY_METRICS:
        return evaluate(pred, metric, "label", "predictedLabel")
    return evaluate(pred, metric, "indexedLabel", "prediction")


class DecodedEvaluator(Evaluator):
    """Scores forest predictions as the holdout is scored: binary metrics take label 1, not
    label code 1, as positive."""

    def __init__(self, metric: str, labels: Sequence[str]):
        super().__init__()
        self.metric, self.labels = metric, list(labels)

    def _evaluate(self, dataset: DataFrame) -> float:
        decoder = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=self.labels)
        return _score_metric(decoder.transform(dataset), self.metric)

    def isLargerBetter(self) -> bool:
        return self.metric in BINARY_METRICS or multiclass_evaluator(self.metric).isLargerBetter()


def fit_forest(data: DataFrame, keys: Sequence[str], train_ratio: float = 0.8,
               num_trees: int = 10, max_depth: int = 5, max_bins: int = 100,
               seed: int = DEFAULT_SEED, metric: str = "precision",
               max_categories: int = 100, index_on: DataFrame | None = None) -> ForestRun:
    """Holdout split, label and vector coding, a seeded forest and the label decoder.

    ``data`` has ``label`` and a ``features`` vector plus the ``keys`` that
    identify a row for the split.  Binary metrics score the decoded hard
    prediction against the label, so ROC area equals balanced accuracy.
    """
    encoded, lab, vec = encode_for_forest(data, max_categories, index_on=index_on, keys=keys)
    train, test = _split(encoded, keys, train_ratio, seed)
    est = forest_estimator(num_trees, max_depth, max_bins, seed)
    rf = est.fit(train)
    return _finish(rf, est, lab, vec, train, test, metric)


def _finish(rf, est, lab, vec, train, test, metric, candidates=None) -> ForestRun:
    decoder = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=lab.labels)
    model = PipelineModel(stages=[lab, vec, rf, decoder])
    pred_test = decoder.transform(rf.transform(test))
    pred_train = decoder.transform(rf.transform(train))
    return ForestRun(model=model, forest=rf, estimator=est, label_model=lab, train=train,
                     test=pred_test, metric=metric, train_metric=_score_metric(pred_train, metric),
                     test_metric=_score_metric(pred_test, metric), candidates=candidates)


def score_rows(run: ForestRun, vectors: DataFrame) -> DataFrame:
    """Apply a fitted forest run to unlabeled ``features`` rows: adds ``prediction``
    (label code) and ``predictedLabel``.  Each row is scored on its own."""
    vec, rf, decoder = run.model.stages[1], run.model.stages[2], run.model.stages[3]
    return decoder.transform(rf.transform(vec.transform(vectors)))


def forest_grid(num_trees_opts: Sequence[int], max_depth_opts: Sequence[int],
                max_bins_opts: Sequence[int], seed: int = DEFAULT_SEED):
    """The cartesian grid numTrees x maxDepth x maxBins (numTrees varies slowest),
    as the estimator and its list of parameter maps."""
    est = forest_estimator(num_trees_opts[0], max_depth_opts[0], max_bins_opts[0], seed)
    grid = (ParamGridBuilder().addGrid(est.numTrees, list(num_trees_opts))
            .addGrid(est.maxDepth, list(max_depth_opts)).addGrid(est.maxBins, list(max_bins_opts)).build())
    return est, grid


def _grid_table(spark: SparkSession, rows: list[tuple], names: list[tuple[str, object]]) -> DataFrame:
    schema = StructType([StructField(n, t, True) for n, t in names])
    return spark.createDataFrame(rows, schema)


def _first_best(metrics: Sequence[float], larger_is_better: bool = True) -> int:
    """Index of the best metric, the first of equals."""
    return metrics.index(max(metrics) if larger_is_better else min(metrics))


def cross_validate_forest(data: DataFrame, keys: Sequence[str], train_ratio: float = 0.8,
                          num_trees_opts: Sequence[int] = (10,), max_depth_opts: Sequence[int] = (5,),
                          max_bins_opts: Sequence[int] = (100,), num_folds: int = 5,
                          seed: int = DEFAULT_SEED, metric: str = "areaUnderROC",
                          max_categories: int = 100, parallelism: int = 2) -> ForestRun:
    """k-fold grid search on the training side, refit of the best candidate on the
    whole training side, evaluation on the holdout.  Ties go to the first
    candidate in grid order (numTrees slowest, maxBins fastest)."""
    encoded, lab, vec = encode_for_forest(data, max_categories, keys=keys)
    train, test = _split(encoded, keys, train_ratio, seed)
    train = train.withColumn("fold", fold_column(keys, num_folds, seed))
    est, grid = forest_grid(num_trees_opts, max_depth_opts, max_bins_opts, seed)
    spark = data.sparkSession
    schema = [("numTrees", IntegerType()), ("maxDepth", IntegerType()), ("maxBins", IntegerType()),
              ("metric", DoubleType()), ("best", BooleanType())]
    ev = DecodedEvaluator(metric, lab.labels)
    cv = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=ev, numFolds=num_folds,
                        seed=seed, foldCol="fold", parallelism=parallelism)
    # every fold reads these rows again, so codes and fold numbers are worked out once
    cvm = cv.fit(cut_lineage(train.select("fold", "label", "indexedLabel", "indexedFeatures")))
    metrics = list(cvm.avgMetrics)
    best = _first_best(metrics, ev.isLargerBetter())
    rows = [(int(pm[est.numTrees]), int(pm[est.maxDepth]), int(pm[est.maxBins]), float(m), i == best)
            for i, (pm, m) in enumerate(zip(grid, metrics))]
    cands = _grid_table(spark, rows, schema)
    chosen = est.copy(grid[best])
    return _finish(cvm.bestModel, chosen, lab, vec, train.drop("fold"), test, metric, cands)


# ---------------------------------------------------------------- perceptrons


@dataclass
class MlpRun:
    """A fitted perceptron, its holdout predictions and tuning candidates."""

    model: object                       # MultilayerPerceptronClassificationModel
    estimator: MultilayerPerceptronClassifier
    test: DataFrame                     # holdout rows with prediction
    accuracy: float
    candidates: DataFrame | None = None  # hidden, maxIter, blockSize, metric, best
    layers: list[int] = field(default_factory=list)


def layer_widths(data: DataFrame) -> tuple[int, int]:
    """Input width (vector size) and output width (largest label + 1) from the data."""
    row = data.agg(F.max(F.col("label")).alias("m"),
                   F.max(F.size(vector_to_array("features"))).alias("w")).first()
    return int(row["w"]), int(row["m"]) + 1


def parse_layers(text: str) -> list[int]:
    """``"64,32"`` to ``[64, 32]``: stacked hidden layer sizes."""
    return [int(x) for x in str(text).split(",") if x.strip()]


def parse_options(text: str | Sequence[int]) -> list[int]:
    """Comma-separated option list to ints; each value is one candidate."""
    if isinstance(text, str):
        return [int(x) for x in text.split(",") if x.strip()]
    return [int(x) for x in text]


def _mlp(layers: list[int], max_iter: int, block_size: int, seed: int) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(layers=layers, maxIter=max_iter, blockSize=block_size,
                                          seed=seed, featuresCol="features", labelCol="label",
                                          predictionCol="prediction")


def fit_mlp(data: DataFrame, hidden: Sequence[int], max_iter: int = 100, block_size: int = 128,
            seed: int = DEFAULT_SEED):
    """Fit a perceptron with layers ``[inputs, *hidden, classes]`` on ``data``."""
    n_in, n_out = layer_widths(data)
    layers = [n_in, *hidden, n_out]
    return _mlp(layers, max_iter, block_size, seed).fit(data), layers


def _accuracy(pred: DataFrame) -> float:
    return evaluate(pred, "accuracy", "label", "prediction")


def train_mlp(data: DataFrame, keys: Sequence[str], train_ratio: float = 0.7,
              hidden: Sequence[int] = (64,), max_iter: int = 100, block_size: int = 128,
              seed: int = DEFAULT_SEED) -> MlpRun:
    """Holdout split, one perceptron, holdout accuracy."""
    data = cut_lineage(stable_layout(data, keys, MLP_LAYOUT))
    u = hash_unit(keys, seed)
    train, test = data.where(u < F.lit(train_ratio)), data.where(u >= F.lit(train_ratio))
    model, layers = fit_mlp(train, hidden, max_iter, block_size, seed)
    pred = model.transform(test)
    return MlpRun(model=model, estimator=_mlp(layers, max_iter, block_size, seed), test=pred,
                  accuracy=_accuracy(pred), layers=layers)


def _mlp_grid(hidden_opts, iter_opts, block_opts):
    return list(itertools.product(hidden_opts, iter_opts, block_opts))


def _candidate_table(spark, grid, metrics) -> DataFrame:
    best = _first_best(metrics)
    rows = [(",".join(str(h) for h in hid), int(it), int(bs), float(m), i == best)
            for i, ((hid, it, bs), m) in enumerate(zip(grid, metrics))]
    schema = [("hidden", StringType()), ("maxIter", IntegerType()), ("blockSize", IntegerType()),
              ("metric", DoubleType()), ("best", BooleanType())]
    return _grid_table(spark, rows, schema), best


def tune_mlp(data: DataFrame, keys: Sequence[str], train_ratio: float = 0.8,
             hidden_opts: Sequence[Sequence[int]] = ((128,),), iter_opts: Sequence[int] = (100,),
             block_opts: Sequence[int] = (512,), seed: int = DEFAULT_SEED,
             num_folds: int | None = None, tv_ratio: float = 0.7, parallelism: int = 16) -> MlpRun:
    """Grid search for the perceptron, then refit of the best on the training side.

    With ``num_folds`` each candidate is scored by mean k-fold accuracy over
    keyed folds; otherwise on one keyed inner split, ``tv_ratio`` for fitting and
    the rest for validation.  Ties go to the first candidate in grid order.
    ``parallelism`` perceptrons are fitted together, in the same passes over the rows.
    """
    data = cut_lineage(stable_layout(data, keys, TOGETHER_LAYOUT))
    u = hash_unit(keys, seed)
    train, test = data.where(u < F.lit(train_ratio)), data.where(u >= F.lit(train_ratio))
    n_in, n_out = layer_widths(data)
    grid = _mlp_grid([list(h) for h in hidden_opts], list(iter_opts), list(block_opts))
    ests = [_mlp([n_in, *h, n_out], it, bs, seed) for h, it, bs in grid]
    spark = data.sparkSession
    if num_folds:
        train = train.withColumn("_group", fold_column(keys, num_folds, seed))
        judges = [r[0] for r in train.select("_group").distinct().orderBy("_group").collect()]
        everything = frozenset(judges)
    else:
        v = hash_unit(keys, seed, salt="validation:")
        train = train.withColumn("_group", (v >= F.lit(tv_ratio)).cast("int"))
        judges, everything = [1], frozenset((0, 1))
    tasks = [Task(e, everything - {judge}) for e in ests for judge in judges]
    # the winner of one candidate is known beforehand
    refit = [Task(ests[0], everything)] if len(ests) == 1 else []
    models = fit_together(train, tasks + refit, "_group", parallelism)
    scores = [_accuracy(m.transform(train.where(F.col("_group") == judge)))
              for m, judge in zip(models, judges * len(ests))]
    metrics = [sum(scores[i:i + len(judges)]) / len(judges) for i in range(0, len(scores), len(judges))]
    model = models[-1] if refit else fit_together(train, [Task(ests[_first_best(metrics)], everything)], "_group")[0]
    cands, best = _candidate_table(spark, grid, metrics)
    chosen = ests[best]
    pred = model.transform(test)
    return MlpRun(model=model, estimator=chosen, test=pred, accuracy=_accuracy(pred),
                  candidates=cands, layers=list(chosen.getLayers()))


def out_of_fold(data: DataFrame, keys: Sequence[str], classes: int, num_folds: int = 10, hidden: Sequence[int] = (64,),
                max_iter: int = 100, block_size: int = 128, seed: int = DEFAULT_SEED, parallelism: int = 16) -> DataFrame:
    """``data`` with the ``prediction`` and ``probability`` of a perceptron that never saw the row, nor
    any row of equal features: those share a fold, and a fold is judged by a perceptron fitted to all
    others.  ``parallelism`` of them are fitted together.  Needs two different rows at least."""
    same = data.withColumn("_same", F.xxhash64(vector_to_array("features")))
    folds = same.withColumn("_fold", fold_column(["_same"], num_folds, seed)).drop("_same")
    saved = cut_lineage(stable_layout(folds, keys, TOGETHER_LAYOUT))
    width = saved.select(F.size(vector_to_array("features"))).first()[0]
    perceptron = _mlp([width, *hidden, classes], max_iter, block_size, seed)

    present = [r[0] for r in saved.select("_fold").distinct().orderBy("_fold").collect()]
    models = fit_together(saved, [Task(perceptron, frozenset(present) - {fold}) for fold in present], "_fold", parallelism)
    judged = [model.transform(saved.where(F.col("_fold") == fold)) for model, fold in zip(models, present)]
    return reduce(DataFrame.unionByName, judged).drop("_fold", "rawPrediction")
