"""Named incident queries over a data folder holding ``incident_lines``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Job outputs
go to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabml.functions.numeric import calendar_day
from tabml.operators import records
from tabml.operators.features import (
    FeatureCombiner,
    category_map_table,
    fit_incident_chain,
    label_indexer,
    vector_indexer,
)
from tabml.operators.metrics import multiclass_metrics as multiclass_metric_rows
from tabml.operators.models import DEFAULT_SEED, cross_validate_forest, encode_for_forest, forest_estimator
from tabml.operators.sampling import split_side
from tabml.plans import incidents
from tabml.session import fresh_folder
from tabml.sources.sinks import cut_lineage
from tabml.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_lines")


def mask_quoted_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.mask_lines(_lines(spark, data_dir))


def replace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.replace_weekdays(_lines(spark, data_dir))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.drop_header_rows(_lines(spark, data_dir))


def label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.label_rows(_lines(spark, data_dir))


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.extract_fields(_lines(spark, data_dir))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.incident_date_parts(_lines(spark, data_dir))


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.incident_features(_lines(spark, data_dir)).select("file", "line_no", "quarter")


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.incident_features(_lines(spark, data_dir)).select("file", "line_no", "weekend")


def incident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.incident_features(_lines(spark, data_dir))


def field_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.field_count_profile(_lines(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.stage_row_counts(_lines(spark, data_dir))


def combine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = records.incident_features(_lines(spark, data_dir))
    names = ["xCoord", "yCoord", "dayOfMonth", "month", "hr", "quarter", "weekend"]
    combiner = FeatureCombiner(inputCols=names, nominal=[False] * len(names), labelCol="label",
                               keepCols=["file", "line_no"])
    return combiner.transform(feats).withColumn("features", vector_to_array("features"))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = records.incident_features(_lines(spark, data_dir))
    model = StringIndexer(inputCols=["district", "dayOfWeek"],
                          outputCols=["districtIndexed", "dayOfWeekIndexed"]).fit(feats)
    return model.transform(feats).select("file", "line_no", "district", "districtIndexed",
                                         "dayOfWeek", "dayOfWeekIndexed")


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, _ = incidents.prepare(spark, _lines(spark, data_dir))
    return prepared


def _label_table(spark: SparkSession, prepared: DataFrame) -> DataFrame:
    model = label_indexer(prepared)
    codes = spark.createDataFrame([(v, float(i)) for i, v in enumerate(model.labels)],
                                  "label string, index double")
    counts = prepared.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(codes, "label").select("label", "n", "index")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _label_table(spark, _prepared(spark, data_dir))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    model = label_indexer(_prepared(spark, data_dir))
    schema = StructType([StructField("prediction", DoubleType(), False)])
    codes = spark.createDataFrame([(float(i),) for i in range(len(model.labels))], schema)
    return IndexToString(inputCol="prediction", outputCol="predictedLabel",
                         labels=model.labels).transform(codes)


def index_vector_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    model = vector_indexer(_prepared(spark, data_dir), max_categories=100)
    return category_map_table(spark, model, model.numFeatures)


def feature_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = records.incident_features(_lines(spark, data_dir))
    path = fresh_folder(spark, "incident-chain")
    fit_incident_chain(feats).write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return loaded.transform(feats).select("file", "line_no", "label",
                                          vector_to_array("features").alias("features"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = records.label_rows(_lines(spark, data_dir))
    return labeled.select("file", "line_no", split_side(["file", "line_no"], 0.8, DEFAULT_SEED).alias("side"))


def job_incident_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.job_incident_profile(spark, _lines(spark, data_dir))


def job_incident_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_folder(spark, "incident-prepare")
    df = incidents.job_incident_prepare(spark, _lines(spark, data_dir), output=out)
    return df.withColumn("features", vector_to_array("features"))


def job_incident_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_folder(spark, "incident-stages")
    return incidents.job_incident_stages(spark, _lines(spark, data_dir), output=out, stages=0)


def job_incident_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_folder(spark, "incident-forest")
    run = incidents.job_incident_forest(spark, _lines(spark, data_dir), output=out)
    return incidents.holdout_rows(run)


def job_incident_forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_folder(spark, "incident-forest-cv")
    run = incidents.job_incident_forest_cv(spark, _lines(spark, data_dir), output=out)
    return incidents.holdout_rows(run)


def forest_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded, lab, _ = encode_for_forest(_prepared(spark, data_dir), keys=incidents.KEYS)
    rf = forest_estimator(10, 5, 100, DEFAULT_SEED).fit(encoded)
    decoder = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=lab.labels)
    return decoder.transform(rf.transform(encoded)).select(
        "file", "line_no", "label", "prediction", "predictedLabel")


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    run = cross_validate_forest(_prepared(spark, data_dir), incidents.KEYS, 0.8,
                                num_trees_opts=(5, 10), max_depth_opts=(3, 5), max_bins_opts=(100,),
                                num_folds=3, seed=DEFAULT_SEED, metric="accuracy")
    return run.candidates


def incident_category_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = records.labeled_fields(_lines(spark, data_dir), records.INCIDENT_LABEL)
    return feats.groupBy("district", "label").agg(F.count(F.lit(1)).alias("reports"))


def incident_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = records.incident_features(_lines(spark, data_dir))
    counts = feats.groupBy("quarter", "weekend", "label").agg(F.count(F.lit(1)).alias("n"))
    # The counts table has one row per (bucket, flag, label): small, so the
    # window that ranks labels inside each group is cheap.
    w = Window.partitionBy("quarter", "weekend")
    ranked = counts.withColumn("reports", F.sum("n").over(w)).withColumn(
        "rk", F.row_number().over(w.orderBy(F.desc("n"), "label")))
    return ranked.where(F.col("rk") == 1).select(
        "quarter", "weekend", "reports", F.col("label").alias("top_label"),
        (F.col("n") / F.col("reports")).alias("top_share"))


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of guessing each district's most frequent category.  The counts per district and
    category, saved once, hold both the guesses and how often they are right."""
    feats = records.labeled_fields(_lines(spark, data_dir))
    counts = cut_lineage(feats.groupBy("district", "label").agg(F.count(F.lit(1)).alias("n")))
    top = counts.withColumn("rk", F.row_number().over(
        Window.partitionBy("district").orderBy(F.desc("n"), "label"))).where(F.col("rk") == 1)
    guess = top.select("district", F.col("label").alias("guess"))
    return multiclass_metric_rows(counts.join(guess, "district"), "label", "guess", "n")


def incident_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per year (of the rolled-over report date) and category, with the
    category's share of that year: shows how the label mix moves over time."""
    df = records.labeled_lines(_lines(spark, data_dir), records.INCIDENT_LABEL, ("Dates",))
    dates = F.element_at(F.split("row", ",", -1), F.col("pos_Dates") + 1)
    year = F.year(calendar_day(dates))
    counts = df.groupBy(year.alias("year"), "label").agg(F.count(F.lit(1)).alias("reports"))
    return counts.withColumn("share", F.col("reports") / F.sum("reports").over(Window.partitionBy("year")))


def job_incident_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each report's address before it happened."""
    return records.address_history(_lines(spark, data_dir))


def job_incident_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each category is for reports whose category is not known yet."""
    return incidents.job_incident_score(spark, _lines(spark, data_dir), fresh_folder(spark, "report-scorer"))


def job_incident_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each year's categories can be predicted from the years before."""
    return incidents.job_incident_backtest(spark, _lines(spark, data_dir))


def job_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid report of the raw export once, typed, its texts as written."""
    return incidents.job_incident_table(spark, _lines(spark, data_dir), fresh_folder(spark, "incident-table"))
