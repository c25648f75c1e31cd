"""Incident jobs: profile raw lines, prepare the feature table, dump stages,
and train or tune the multiclass category forest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators import records
from tabml.operators.features import IncidentExtractor, fit_incident_chain, incident_chain, vector_text
from tabml.operators.models import (
    DEFAULT_SEED,
    ForestRun,
    cross_validate_forest,
    encode_for_forest,
    fit_forest,
    forest_estimator,
)
from tabml.operators.reports import forest_description, metric_line, parameter_lines
from tabml.operators.sampling import train_test_split
from tabml.plans.common import as_lines, out_path
from tabml.sources.sinks import cut_lineage, save_rows, sink_parquet, sink_single_csv, sink_table, sink_text_report

KEYS = ("file", "line_no")


def job_incident_profile(spark: SparkSession, data, show: bool = True) -> DataFrame:
    """How quoted commas break field counts on each side of the weekday column,
    before and after masking: ``stage, side, measure, value, lines``.

    With ``show``, prints each histogram, largest count first.
    """
    lines = as_lines(spark, data)
    profile = records.weekday_side_profile(lines)
    if show:
        rows = profile.orderBy("stage", "side", "measure", F.desc("lines"), "value").collect()
        current = None
        for r in rows:
            key = (r["stage"], r["side"], r["measure"])
            if key != current:
                print(f"-- {r['stage']} {r['side']} {r['measure']}")
                current = key
            print(f"{r['value']}\t{r['lines']}")
    return profile


def prepare(spark: SparkSession, data) -> tuple[DataFrame, object]:
    """Raw incident lines to ``file, line_no, label, features`` and the fitted chain.  The parsed
    fields are saved once for the fit and everything after it."""
    feats = cut_lineage(records.incident_features(as_lines(spark, data)))
    chain = fit_incident_chain(feats)
    return chain.transform(feats).select("file", "line_no", "label", "features"), chain


def job_incident_prepare(spark: SparkSession, data, output: str | None = None) -> DataFrame:
    """Raw incident lines to the labeled 9-slot feature table; written as one CSV
    under ``<output>/df`` with vectors as ``[a,b,...]`` text."""
    prepared, _ = prepare(spark, data)
    target = out_path(output, "df")
    if target:
        sink_single_csv(prepared.select("file", "line_no", "label", vector_text("features").alias("features")),
                        target, order_by=["file", "line_no"])
    return prepared


def incident_stage(spark: SparkSession, data, stages: int = 0) -> DataFrame:
    """Incident preparation stopped after ``stages``: 0 or below, labeled lines;
    1, raw features; 2, plus districtNum; 3, plus dayOfWeekNum; 11, the full
    table fitted as one chain; any other value, the full table step by step."""
    lines = as_lines(spark, data)
    if stages <= 0:
        return records.label_rows(lines)
    feats = records.incident_features(lines)
    if stages == 1:
        return feats
    if stages in (2, 3):
        cols = ["district"] if stages == 2 else ["district", "dayOfWeek"]
        outs = ["districtNum"] if stages == 2 else ["districtNum", "dayOfWeekNum"]
        return StringIndexer(inputCols=cols, outputCols=outs).fit(feats).transform(feats)
    if stages == 11:
        return fit_incident_chain(feats).transform(feats).select("file", "line_no", "label", "features")
    chain = fit_incident_chain(feats)
    indexed = chain.stages[0].transform(feats)
    return chain.stages[1].transform(indexed).select("file", "line_no", "label", "features")


def job_incident_stages(spark: SparkSession, data, output: str | None = None, stages: int = 0,
                        coalesce: bool = True) -> DataFrame:
    """Run preparation up to ``stages``, print the row count, and write the rows as
    Parquet under ``<output>/parquet`` and CSV under ``<output>/csv`` (one file
    each when ``coalesce``)."""
    df = save_rows(incident_stage(spark, data, stages))
    print(f"rows: {df.count()}")
    if output:
        flat = df
        for f in df.schema.fields:
            if f.dataType.typeName() == "vector":
                flat = flat.withColumn(f.name, vector_text(f.name))
        sink_parquet(df, out_path(output, "parquet"), single_file=coalesce, saved=True)
        if coalesce:
            sink_single_csv(flat, out_path(output, "csv"), saved=True)
        else:
            flat.write.mode("overwrite").option("header", True).option("escape", '"').csv(out_path(output, "csv"))
    return df


def _forest_outputs(spark: SparkSession, run: ForestRun, output: str | None,
                    train_metric: bool = False) -> None:
    if not output:
        return
    sink_text_report(spark, forest_description(run.forest), out_path(output, "RfModel"))
    sink_text_report(spark, parameter_lines(run.forest, run.estimator), out_path(output, "RfModelParams"))
    if train_metric:
        sink_text_report(spark, [metric_line(run.metric, run.train_metric)],
                         out_path(output, f"TrainMetric_{run.metric}"))
    sink_text_report(spark, [metric_line(run.metric, run.test_metric)],
                     out_path(output, f"TestMetric_{run.metric}"))
    sink_single_csv(run.test.select("predictedLabel", "label"), out_path(output, "TestPredictions"))


def job_incident_forest(spark: SparkSession, data, output: str | None = None,
                        train_ratio: float = 0.8, num_trees: int = 10, max_depth: int = 5,
                        max_bins: int = 100, metric: str = "precision",
                        seed: int = DEFAULT_SEED) -> ForestRun:
    """Multiclass forest predicting the category from time and place.

    Writes ``RfModel``, ``RfModelParams``, ``TestMetric_<metric>`` and
    ``TestPredictions`` under ``output`` when given.
    """
    prepared, _ = prepare(spark, data)
    run = fit_forest(prepared, KEYS, train_ratio, num_trees, max_depth, max_bins, seed, metric)
    print(metric_line(metric, run.test_metric))
    _forest_outputs(spark, run, output)
    return run


def job_incident_forest_cv(spark: SparkSession, data, output: str | None = None,
                           train_ratio: float = 0.8, num_trees_opts=(10,), max_depth_opts=(5,),
                           max_bins_opts=(100,), num_folds: int = 10, metric: str = "precision",
                           seed: int = DEFAULT_SEED) -> ForestRun:
    """The incident forest tuned by k-fold grid search on the training split."""
    prepared, _ = prepare(spark, data)
    run = cross_validate_forest(prepared, KEYS, train_ratio, num_trees_opts, max_depth_opts,
                                max_bins_opts, num_folds, seed, metric)
    print(metric_line(metric, run.test_metric))
    _forest_outputs(spark, run, output)
    return run


def holdout_rows(run: ForestRun) -> DataFrame:
    """``file, line_no, label, predictedLabel`` of the holdout."""
    return run.test.select("file", "line_no", "label", "predictedLabel")


def features_array(df: DataFrame) -> DataFrame:
    return df.withColumn("features", vector_to_array("features"))


def fit_report_scorer(spark: SparkSession, data, train_ratio: float = 0.8, num_trees: int = 10, max_depth: int = 5,
                      max_bins: int = 100, seed: int = DEFAULT_SEED) -> PipelineModel:
    """One chain from raw report lines to the probability of every category.

    Its forest learns from the training side only; the codes of districts, weekdays and
    categories come from all lines.  Its last stage knows the categories by name.
    """
    prepared, codes = prepare(spark, data)
    run = fit_forest(prepared, KEYS, train_ratio, num_trees, max_depth, max_bins, seed)
    _, slots, forest, names = run.model.stages
    return PipelineModel(stages=[IncidentExtractor(), *codes.stages, slots, forest, names])


def score_reports(scorer: PipelineModel, lines: DataFrame) -> DataFrame:
    """``file, line_no, category, probability``: one row per report line and category.  ``lines``
    are exports as they arrive, each file with its header; a line is scored on its own."""
    names = F.array(*[F.lit(name) for name in scorer.stages[-1].getLabels()])
    return scorer.transform(lines).select(
        "file", "line_no", F.posexplode(vector_to_array("probability")).alias("code", "probability")).select(
        "file", "line_no", F.element_at(names, F.col("code") + 1).alias("category"), "probability")


def job_incident_score(spark: SparkSession, data, model_path: str, train_ratio: float = 0.8,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit a report scorer, save it in ``model_path``, reopen it and score the lines of the test side
    with their category taken out, as reports that nobody has filed yet."""
    lines = as_lines(spark, data)
    fit_report_scorer(spark, lines, train_ratio, seed=seed).write().overwrite().save(model_path)
    unfiled = train_test_split(records.blank_labels(lines), KEYS, train_ratio, seed)[1]
    return score_reports(PipelineModel.load(model_path), lines.where("line_no = 1").unionByName(unfiled))


def _predict_from_past(past: DataFrame, reports: DataFrame, num_trees: int, max_depth: int, max_bins: int,
                       seed: int) -> tuple[DataFrame, str]:
    """``reports`` with the ``predictedLabel`` of a forest that knows ``past`` alone, and the most
    frequent label of the past.  Values that the past lacks share a code of their own."""
    codes = incident_chain(unseen="keep").fit(past)
    encoded, labels, slots = encode_for_forest(codes.transform(past), keys=KEYS)
    if len(labels.labels) == 1:
        return reports.withColumn("predictedLabel", F.lit(labels.labels[0])), labels.labels[0]
    forest = forest_estimator(num_trees, max_depth, max_bins, seed).fit(encoded)
    names = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=labels.labels)
    tolerant = slots.copy({slots.handleInvalid: "keep"})
    return PipelineModel(stages=[codes, tolerant, forest, names]).transform(reports), labels.labels[0]


def job_incident_backtest(spark: SparkSession, data, num_trees: int = 10, max_depth: int = 5, max_bins: int = 100,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """How well the forest would have predicted each year from the years before it: ``year,
    trainReports, testReports, accuracy, baselineAccuracy`` for every year but the first.  The
    baseline always names the most frequent category of the earlier years.

    Nothing of a year or of later ones reaches its forest, neither codes nor labels.  The loop runs
    over calendar years; each turn is a Spark job that returns one row.
    """
    reports = cut_lineage(records.incident_features(as_lines(spark, data), with_year=True))
    sizes = {r["year"]: r["count"] for r in reports.where("year is not null").groupBy("year").count().collect()}
    rows = []
    for year in sorted(sizes)[1:]:
        past, present = reports.where(F.col("year") < year), reports.where(F.col("year") == year)
        predicted, usual = _predict_from_past(past, present, num_trees, max_depth, max_bins, seed)
        hits = predicted.agg(F.avg((F.col("label") == F.col("predictedLabel")).cast("int")),
                             F.avg((F.col("label") == F.lit(usual)).cast("int"))).first()
        rows.append((year, sum(n for y, n in sizes.items() if y < year), sizes[year], *hits))
    return spark.createDataFrame(
        rows, "year int, trainReports long, testReports long, accuracy double, baselineAccuracy double")


def job_incident_table(spark: SparkSession, data, output: str | None = None) -> DataFrame:
    """The raw incident export as a typed table, each report once: ``file, line_no`` and the ten columns.

    With ``output``, ``reports`` gets the table as Parquet, partitioned by the year of ``Dates``, and
    ``quarantine`` the file, line and reason of every rejected line.  A rerun replaces both.
    """
    judged = records.judged_reports(as_lines(spark, data))
    if not output:
        return records.report_table(judged)
    judged = cut_lineage(judged)
    reports = records.report_table(judged)
    whole = {"partitionOverwriteMode": "static"}
    (reports.withColumn("year", F.year("Dates")).hint("rebalance", "year").write.mode("overwrite").options(**whole)
     .partitionBy("year").parquet(out_path(output, "reports")))
    sink_table(judged.where("reason is not null").select("file", "line_no", "reason"), out_path(output, "quarantine"))
    return spark.read.schema(reports.schema).parquet(out_path(output, "reports")).select(*reports.columns)
