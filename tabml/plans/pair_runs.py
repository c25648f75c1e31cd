"""Named duplicate-ad queries over a data folder holding ``ad_pairs``,
``ad_items``, ``ad_categories``, ``ad_locations``, ``ad_item_lines`` and
``ad_pairs_test``.  Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, DoubleType, StringType, StructField, StructType

from tabml.functions.numeric import safe_double as safe_double_expr
from tabml.functions.numeric import vectorize as vectorize_expr
from tabml.operators import pairs as P
from tabml.operators.csv_repair import repair_csv
from tabml.operators.features import (
    basic_pair_vectors,
    basic_vocabulary,
    rich_pair_vectors,
    vocabulary_table,
)
from tabml.operators.metrics import area_under_pr as area_pr
from tabml.operators.metrics import area_under_roc as area_roc
from tabml.operators.features import vector_indexer
from tabml.operators.graph import linked_groups
from tabml.operators.models import DEFAULT_SEED, fit_forest, forest_grid
from tabml.operators.profile import category_histogram, column_drift, label_balance, match_shares
from tabml.operators.reports import parameter_table
from tabml.operators.similarity import MEASURES, similar_titles
from tabml.plans import pairs as jobs
from tabml.plans.common import out_path
from tabml.session import fresh_folder
from tabml.sources.tables import read_table
from tabml.sources.text import read_text_lines


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _master(spark: SparkSession, d: str) -> DataFrame:
    return P.pair_master(_t(spark, d, "ad_pairs"), _t(spark, d, "ad_items"),
                         _t(spark, d, "ad_categories"), _t(spark, d, "ad_locations"))


def _scoring(spark: SparkSession, d: str) -> DataFrame:
    return jobs.job_pair_master_scoring(spark, _t(spark, d, "ad_item_lines"), _t(spark, d, "ad_pairs_test"),
                                        _t(spark, d, "ad_categories"), _t(spark, d, "ad_locations"))


def join_pair_items(spark: SparkSession, d: str) -> DataFrame:
    return P.join_pair_items(_t(spark, d, "ad_pairs"), _t(spark, d, "ad_items"))


def join_pair_regions(spark: SparkSession, d: str) -> DataFrame:
    joined = P.join_pair_regions(join_pair_items(spark, d), _t(spark, d, "ad_locations"))
    return joined.select("itemID_1", "itemID_2", "isDuplicate", "locationID_1", "locationID_2",
                         "regionID_1", "regionID_2")


def join_pair_parent_categories(spark: SparkSession, d: str) -> DataFrame:
    joined = P.join_pair_parent_categories(join_pair_items(spark, d), _t(spark, d, "ad_categories"))
    return joined.select("itemID_1", "itemID_2", "isDuplicate", "categoryID_1", "categoryID_2",
                         "parentCategoryID_1", "parentCategoryID_2")


def job_pair_master(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_folder(spark, "pair-master")
    return jobs.job_pair_master(spark, _t(spark, d, "ad_pairs"), _t(spark, d, "ad_items"),
                                _t(spark, d, "ad_categories"), _t(spark, d, "ad_locations"), output=out)


def job_pair_master_scoring(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_folder(spark, "pair-master-scoring")
    return jobs.job_pair_master_scoring(spark, _t(spark, d, "ad_item_lines"), _t(spark, d, "ad_pairs_test"),
                                        _t(spark, d, "ad_categories"), _t(spark, d, "ad_locations"),
                                        output=out)


def pair_match_flags(spark: SparkSession, d: str) -> DataFrame:
    return P.pair_match_flags(_master(spark, d)).select("itemID_1", "itemID_2", "isDuplicate", *P.FLAGS)


def pair_attribute_agreement(spark: SparkSession, d: str) -> DataFrame:
    return match_shares(P.pair_match_flags(_master(spark, d)))


def pair_label_balance(spark: SparkSession, d: str) -> DataFrame:
    return label_balance(_t(spark, d, "ad_pairs"))


def value_histogram(spark: SparkSession, d: str) -> DataFrame:
    return category_histogram(_t(spark, d, "ad_items"), "categoryID")


def safe_double(spark: SparkSession, d: str) -> DataFrame:
    items = _t(spark, d, "ad_items")
    return items.select(
        "itemID",
        F.col("price").alias("priceRaw"), safe_double_expr("price", 1.0).alias("price"),
        F.col("lat").alias("latRaw"), safe_double_expr("lat", 0.0).alias("lat"),
        F.col("lon").alias("lonRaw"), safe_double_expr("lon", 0.0).alias("lon"),
    )


def vectorize(spark: SparkSession, d: str) -> DataFrame:
    items = _t(spark, d, "ad_items")
    vec = vectorize_expr([safe_double_expr("price", 1.0), safe_double_expr("lat", 0.0),
                          safe_double_expr("lon", 0.0)])
    return items.select("itemID", vector_to_array(vec).alias("features"))


def log_price(spark: SparkSession, d: str) -> DataFrame:
    return P.with_price_logs(_master(spark, d)).select("itemID_1", "itemID_2", "price1Log", "price2Log")


def coordinate_diffs(spark: SparkSession, d: str) -> DataFrame:
    return P.with_coordinate_diffs(_master(spark, d)).select("itemID_1", "itemID_2", "latDiff", "lonDiff")


def union_all(spark: SparkSession, d: str) -> DataFrame:
    train = _t(spark, d, "ad_pairs").select("itemID_1", "itemID_2", F.lit("train").alias("source"))
    test = _t(spark, d, "ad_pairs_test").select("itemID_1", "itemID_2", F.lit("test").alias("source"))
    return train.unionByName(test)


def select_features(spark: SparkSession, d: str) -> DataFrame:
    return _master(spark, d).select(F.col("isDuplicate").alias("label"), *P.CATEGORICAL)


def pair_basic_features(spark: SparkSession, d: str) -> DataFrame:
    master = jobs.narrow(_master(spark, d), jobs.LABELED_CATEGORICAL)
    vec = basic_pair_vectors(master, basic_vocabulary([master]))
    return vec.select("itemID_1", "itemID_2", F.col("label").cast("double").alias("label"),
                      vector_to_array("features").alias("features"))


def pair_rich_features(spark: SparkSession, d: str) -> DataFrame:
    vec = rich_pair_vectors(jobs.narrow(_master(spark, d), jobs.RICH_INPUTS))
    return vec.select("itemID_1", "itemID_2", F.col("label").cast("double").alias("label"),
                      vector_to_array("features").alias("features"))


def _first_side():
    """The four side-one attributes as an unscaled, unindexed vector."""
    return vectorize_expr(["categoryID_1", "locationID_1", "regionID_1", "parentCategoryID_1"])


def assemble_labeled(spark: SparkSession, d: str) -> DataFrame:
    master = _master(spark, d)
    return master.select(F.col("isDuplicate").alias("label"),
                         vector_to_array(_first_side()).alias("features"))


def assemble_unlabeled(spark: SparkSession, d: str) -> DataFrame:
    scoring = _scoring(spark, d)
    return scoring.select("id", vector_to_array(_first_side()).alias("features"))


def index_shared_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    model = basic_vocabulary([_master(spark, d), _scoring(spark, d)])
    return vocabulary_table(spark, model, P.CATEGORICAL).where(F.col("value").isNotNull())


def area_under_roc(spark: SparkSession, d: str) -> DataFrame:
    value = area_roc(P.price_similarity(_master(spark, d)))
    return spark.createDataFrame([(value,)], "areaUnderROC double")


def area_under_pr(spark: SparkSession, d: str) -> DataFrame:
    value = area_pr(P.price_similarity(_master(spark, d)))
    return spark.createDataFrame([(value,)], "areaUnderPR double")


def forest_binary(spark: SparkSession, d: str) -> DataFrame:
    rich = rich_pair_vectors(jobs.narrow(_master(spark, d), jobs.RICH_INPUTS))
    run = fit_forest(rich, jobs.KEYS, 0.8, 10, 5, 100,
                     DEFAULT_SEED, "areaUnderROC")
    return run.test.select("itemID_1", "itemID_2", F.col("label").cast("double").alias("label"),
                           "prediction", "predictedLabel")


def _holdout(run) -> DataFrame:
    return run.test.select("itemID_1", "itemID_2", "label", "predictedLabel")


def job_pair_forest(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_folder(spark, "pair-forest")
    return _holdout(jobs.job_pair_forest(spark, _master(spark, d), output=out))


def job_pair_forest_cv(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_folder(spark, "pair-forest-cv")
    return _holdout(jobs.job_pair_forest_cv(spark, _master(spark, d), output=out))


def job_pair_rich_cv(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_folder(spark, "pair-rich-cv")
    return _holdout(jobs.job_pair_rich_cv(spark, _master(spark, d), output=out))


def _submit(spark: SparkSession, d: str, output: str | None):
    return jobs.job_pair_submit(spark, _master(spark, d), _scoring(spark, d), output=output)


def job_pair_submit(spark: SparkSession, d: str) -> DataFrame:
    _, scored = _submit(spark, d, fresh_folder(spark, "pair-submit"))
    return scored.select("id", F.col("predictedLabel").cast("double").alias("probability"))


def score_batch(spark: SparkSession, d: str) -> DataFrame:
    _, scored = _submit(spark, d, None)
    return scored.select("id", "prediction", "predictedLabel")


def binary_submission(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_folder(spark, "pair-submission")
    _submit(spark, d, out)
    schema = StructType([StructField("id", LongType()), StructField("probability", DoubleType())])
    return spark.read.schema(schema).option("header", True).csv(out_path(out, "SubmitPredictions"))


def _reported_forest(spark: SparkSession, d: str):
    out = fresh_folder(spark, "pair-forest-report")
    return jobs.job_pair_forest(spark, _master(spark, d), output=out), out


def forest_description(spark: SparkSession, d: str) -> DataFrame:
    run, out = _reported_forest(spark, d)
    return read_text_lines(spark, out_path(out, "RfModel")).select("line_no", "line")


def forest_parameters(spark: SparkSession, d: str) -> DataFrame:
    run, _ = _reported_forest(spark, d)
    return parameter_table(spark, run.forest, run.estimator)


def metric_report(spark: SparkSession, d: str) -> DataFrame:
    run, _ = _reported_forest(spark, d)
    rows = [("train", run.metric, run.train_metric), ("test", run.metric, run.test_metric)]
    return spark.createDataFrame(rows, "split string, metric string, value double")


def holdout_predictions(spark: SparkSession, d: str) -> DataFrame:
    _, out = _reported_forest(spark, d)
    schema = StructType([StructField("predictedLabel", StringType()), StructField("label", IntegerType())])
    return spark.read.schema(schema).option("header", True).csv(out_path(out, "TestPredictions"))


def repair_multiline_csv(spark: SparkSession, d: str) -> DataFrame:
    return repair_csv(_t(spark, d, "ad_item_lines"), materialize=True).records


def validate_csv_records(spark: SparkSession, d: str) -> DataFrame:
    return repair_csv(_t(spark, d, "ad_item_lines"), materialize=True).rejected


def job_clean_item_csv(spark: SparkSession, d: str) -> DataFrame:
    from tabml.plans.cleaning import job_clean_item_csv as clean

    out = fresh_folder(spark, "clean-item-csv")
    return clean(spark, _t(spark, d, "ad_item_lines"), output=out).valid


def parameter_grid(spark: SparkSession, d: str) -> DataFrame:
    """Candidates of a forest grid for the basic pair model, each checked against
    the data: a forest needs maxBins at least the number of values of its widest
    categorical slot, so candidates with fewer bins cannot be trained."""
    master = jobs.narrow(_master(spark, d), jobs.LABELED_CATEGORICAL)
    vectors = basic_pair_vectors(master, basic_vocabulary([master]))
    widest = max([len(m) for m in vector_indexer(vectors, max_categories=100).categoryMaps.values()] or [0])
    est, grid = forest_grid((10, 20), (5, 8), (32, 100))
    rows = [(int(pm[est.numTrees]), int(pm[est.maxDepth]), int(pm[est.maxBins]), int(widest),
             int(pm[est.maxBins]) >= widest) for pm in grid]
    return spark.createDataFrame(rows, "numTrees int, maxDepth int, maxBins int, "
                                       "widest_categorical int, bins_cover boolean")


def pair_category_duplicate_rate(spark: SparkSession, d: str) -> DataFrame:
    """Per parent category of side one: pairs, duplicates, their share, and the
    share of pairs whose two ads share the parent category."""
    flags = P.pair_match_flags(_master(spark, d))
    return flags.groupBy(F.col("parentCategoryID_1").alias("parentCategoryID")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("isDuplicate").cast("long").alias("duplicates"),
        (F.sum("isDuplicate") / F.count(F.lit(1))).alias("duplicate_share"),
        (F.sum(F.when(F.col("parentCategoryIDMatch"), 1).otherwise(0)) / F.count(F.lit(1)))
        .alias("same_parent_share"),
    )


def pair_price_gap_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per isDuplicate: pairs and approximate quartiles (relative error 1/10,000)
    of the price-log gap ``|price1Log - price2Log|`` (null logs as 0.0) and of the
    absolute latitude and longitude differences, to see which numeric slots
    separate duplicates.  Quantile sketches merge across partitions, so no
    group is collected."""
    df = P.with_coordinate_diffs(P.with_price_logs(_master(spark, d)))
    gap = F.abs(F.coalesce(F.col("price1Log"), F.lit(0.0)) - F.coalesce(F.col("price2Log"), F.lit(0.0)))
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))

    def quartiles(col, name):
        q = F.percentile_approx(col, probs, 10000)
        return [q[i].alias(f"{name}_{p}") for i, p in enumerate(("q1", "median", "q3"))]

    return df.groupBy("isDuplicate").agg(
        F.count(F.lit(1)).alias("pairs"),
        *quartiles(gap, "price_gap"),
        *quartiles(F.abs("latDiff"), "lat_gap"),
        *quartiles(F.abs("lonDiff"), "lon_gap"),
    )


def job_item_table(spark: SparkSession, d: str) -> DataFrame:
    """Every valid record of the raw item export, typed, its texts whole."""
    return jobs.job_item_table(spark, _t(spark, d, "ad_item_lines"), output=fresh_folder(spark, "item-table"))


def _similar(spark: SparkSession, d: str) -> DataFrame:
    return jobs.job_pair_similarity(_t(spark, d, "ad_pairs"), _t(spark, d, "ad_items"),
                                    _t(spark, d, "ad_categories"), _t(spark, d, "ad_locations"))


def job_pair_similarity(spark: SparkSession, d: str) -> DataFrame:
    """How alike the two ads of every labeled pair are."""
    return _similar(spark, d).select("itemID_1", "itemID_2", "isDuplicate", *MEASURES)


def _ranking_tables(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    """The labeled pairs and those to be scored, both with their similarity measures."""
    scoring = jobs.job_pair_similarity(
        _t(spark, d, "ad_pairs_test"), jobs.job_item_table(spark, _t(spark, d, "ad_item_lines")),
        _t(spark, d, "ad_categories"), _t(spark, d, "ad_locations"), key_columns=["id", "itemID_1", "itemID_2"])
    return _similar(spark, d), scoring


def job_pair_rank(spark: SparkSession, d: str) -> DataFrame:
    """The candidate pairs to be scored, the likeliest duplicates first."""
    return jobs.job_pair_rank(spark, *_ranking_tables(spark, d), output=fresh_folder(spark, "pair-rank"))


def job_candidate_pairs(spark: SparkSession, d: str) -> DataFrame:
    """Ads of one category and location whose titles share at least half of their words."""
    return similar_titles(_t(spark, d, "ad_items"))


def job_duplicate_groups(spark: SparkSession, d: str) -> DataFrame:
    """Groups of ads that labeled duplicates connect, directly or through other ads."""
    links = _t(spark, d, "ad_pairs").where("isDuplicate = 1").select(F.col("itemID_1").alias("a"), F.col("itemID_2").alias("b"))
    return linked_groups(links).select(F.col("node").alias("itemID"), F.col("component").alias("groupID"),
                                       F.col("size").alias("ads"))


def job_pair_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Whether each candidate pair can be scored, and if not, the first reason why."""
    return jobs.job_pair_coverage(spark, _t(spark, d, "ad_item_lines"), _t(spark, d, "ad_pairs_test"),
                                  _t(spark, d, "ad_categories"), _t(spark, d, "ad_locations"))


def job_pair_label_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Pairs labeled as different although other labels say that they are duplicates."""
    return P.label_conflicts(_t(spark, d, "ad_pairs"))


def pair_ranking_quality(spark: SparkSession, d: str) -> DataFrame:
    """How well the ranking forest's hard labels and its probabilities order held-out pairs."""
    return jobs.ranking_quality(spark, *_ranking_tables(spark, d))


def job_pair_drift(spark: SparkSession, d: str) -> DataFrame:
    """How far the pairs to be scored differ from the labeled ones, column by column."""
    codes, amounts = ([f"{c}_{side}" for c in names for side in (1, 2)] for names in (
        ("categoryID", "locationID", "regionID", "parentCategoryID"), ("price", "lat", "lon")))
    return column_drift(_master(spark, d), _scoring(spark, d), codes, amounts)


def job_pair_unseen_ads(spark: SparkSession, d: str) -> DataFrame:
    """How the duplicate forest does on pairs with ads that it never saw."""
    return jobs.job_pair_unseen_ads(spark, _master(spark, d), output=fresh_folder(spark, "unseen-ads"))


def job_pair_feature_value(spark: SparkSession, d: str) -> DataFrame:
    """How much the ranking forest relies on each of its features."""
    return jobs.job_pair_feature_value(spark, *_ranking_tables(spark, d))
