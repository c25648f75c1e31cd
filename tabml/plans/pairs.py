"""Duplicate-ad jobs: build the pair tables, train, tune and submit."""

from __future__ import annotations

import random

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabml.operators.csv_repair import DEFAULT_MAX_OPEN_LINES, parse_records, repair_csv
from tabml.operators.features import basic_pair_vectors, basic_vocabulary, rich_pair_vectors, rich_vocabulary
from tabml.operators.metrics import area_under_pr, area_under_roc
from tabml.operators.models import (
    DEFAULT_SEED,
    ForestRun,
    cross_validate_forest,
    encode_for_forest,
    fit_forest,
    forest_estimator,
    score_rows,
)
from tabml.operators.pairs import CATEGORICAL, FLAGS, ITEM_COLUMNS, NUMERIC_SLOTS, pair_coverage, pair_master
from tabml.operators.reports import forest_description, metric_line, parameter_lines
from tabml.operators.sampling import global_rank, hash_unit
from tabml.operators.similarity import MEASURES, comparable, with_similarity
from tabml.plans.cleaning import job_clean_item_csv
from tabml.plans.common import as_lines, out_path
from tabml.sources.sinks import cut_lineage, save_rows, sink_single_csv, sink_table, sink_text_report

KEYS = ("itemID_1", "itemID_2")
# Column types of an item record read from a repaired CSV export.
ITEM_TYPES = {"itemID": "bigint", "categoryID": "bigint", "locationID": "bigint",
              "price": "double", "metroID": "double", "lat": "double", "lon": "double"}


# Marker written for null, so that a null and an empty string stay apart
# (an empty field would read back as null for both).
NULL_MARKER = "\\N"


def write_pair_table(df: DataFrame, path: str, partitions: int = 128, saved: bool = False) -> None:
    """CSV with a header, at most ``partitions`` gzip files, replacing the folder.
    Quotes are doubled and nulls written as ``\\N``, so text with line breaks,
    quotes and empty strings reads back unchanged with ``read_pair_table``.  Text that
    looks like the null marker gets one more backslash."""
    marked = df.select(*[
        F.when(F.col(f.name).rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])
    sink_table(marked, path, fmt="csv", partitions=partitions, saved=saved,
               options={"header": "true", "escape": '"', "nullValue": NULL_MARKER, "compression": "gzip",
                        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})


def read_pair_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by ``write_pair_table`` with its declared schema."""
    df = (spark.read.schema(schema).option("header", True).option("multiLine", True)
          .option("escape", '"').option("nullValue", NULL_MARKER).csv(path))
    return df.select(*[
        F.when(F.col(f.name).rlike(r"\A\\\\+N\z"), F.substring(f.name, 2, 1 << 30)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])


def job_pair_master(spark: SparkSession, pairs: DataFrame, info: DataFrame, category: DataFrame,
                    location: DataFrame, output: str | None = None, partitions: int = 128) -> DataFrame:
    """The 30-column labeled pair table; written as CSV to ``output`` when given.  The joined
    rows are then saved once, and both the file and the result come from that copy."""
    master = pair_master(pairs, info, category, location)
    if output:
        master = save_rows(master)
        write_pair_table(master, output, partitions, saved=True)
    return master


def scoring_items(spark: SparkSession, item_lines, max_open_lines: int = DEFAULT_MAX_OPEN_LINES,
                  output: str | None = None) -> DataFrame:
    """Items of a raw CSV export: repaired, validated, read by the 11 header columns."""
    cleaned = job_clean_item_csv(spark, item_lines, output=output, max_open_lines=max_open_lines)
    return parse_records(cleaned.valid, ITEM_COLUMNS, ITEM_TYPES)


def job_item_table(spark: SparkSession, item_lines, output: str | None = None, line_break: str = " ",
                   max_open_lines: int = DEFAULT_MAX_OPEN_LINES) -> DataFrame:
    """The raw item export as a typed table without loss: ``file``, ``first_line`` and the 11 item
    columns, inner quotes kept and the lines of a text joined by ``line_break``.

    With ``output``, ``items`` gets the table as CSV (read it back with :func:`read_pair_table`) and
    ``quarantine`` the file, line and reason of every rejected record.
    """
    parts = repair_csv(as_lines(spark, item_lines), max_open_lines, materialize=True, materialize_judged=True,
                       line_break=line_break, keep_inner_quotes=True, keep_blank_lines=True)
    items = parse_records(parts.valid, ITEM_COLUMNS, ITEM_TYPES, keep=("file", "first_line"))
    if output:
        write_pair_table(items, out_path(output, "items"))
        sink_table(parts.rejected.select("file", F.col("first_line").alias("line"), "reason"), out_path(output, "quarantine"),
                   fmt="csv", options={"header": "true"})
    return items


def job_pair_master_scoring(spark: SparkSession, item_lines, pairs_test: DataFrame,
                            category: DataFrame, location: DataFrame, output: str | None = None,
                            max_open_lines: int = DEFAULT_MAX_OPEN_LINES,
                            partitions: int = 128) -> DataFrame:
    """The unlabeled pair table to be scored: ``id, itemID_1, itemID_2``, both
    sides' item columns and the lookups.  Items come from the repaired export."""
    items = scoring_items(spark, item_lines, max_open_lines, out_path(output, "items"))
    master = pair_master(pairs_test, items, category, location,
                         key_columns=["id", "itemID_1", "itemID_2"])
    target = out_path(output, "pairs")
    if target:
        master = save_rows(master)
        write_pair_table(master, target, partitions, saved=True)
    return master


def job_pair_coverage(spark: SparkSession, item_lines, pairs_test: DataFrame, category: DataFrame, location: DataFrame,
                      max_open_lines: int = DEFAULT_MAX_OPEN_LINES) -> DataFrame:
    """What becomes of every pair to be scored: ``id`` and ``status``, ``scored`` or the first reason
    why the pair can't be.  A rejected record still names its ad by the digits in its first field."""
    lines = as_lines(spark, item_lines)
    parts = repair_csv(lines, max_open_lines, materialize=True, materialize_judged=True)
    named = F.regexp_extract("line", r'\A("?)([0-9]+)\1(,|\z)', 2).try_cast("bigint")
    rejected = parts.rejected.select("file", F.col("first_line").alias("line_no")).join(lines, ["file", "line_no"]).select(
        named.alias("itemID")).where(F.col("itemID").isNotNull())
    return pair_coverage(pairs_test, parse_records(parts.valid, ITEM_COLUMNS, ITEM_TYPES), rejected, category, location)


def forest_outputs(spark: SparkSession, run: ForestRun, output: str | None) -> None:
    """``RfModel``, ``RfModelParams``, ``TrainMetric_<m>``, ``TestMetric_<m>`` and
    ``TestPredictions`` under ``output``; nothing when no folder is given."""
    if not output:
        return
    sink_text_report(spark, forest_description(run.forest), out_path(output, "RfModel"))
    sink_text_report(spark, parameter_lines(run.forest, run.estimator), out_path(output, "RfModelParams"))
    sink_text_report(spark, [metric_line(run.metric, run.train_metric)],
                     out_path(output, f"TrainMetric_{run.metric}"))
    sink_text_report(spark, [metric_line(run.metric, run.test_metric)],
                     out_path(output, f"TestMetric_{run.metric}"))
    sink_single_csv(run.test.select("predictedLabel", "label"), out_path(output, "TestPredictions"))


def narrow(df: DataFrame, columns: list[str]) -> DataFrame:
    """Checkpoint only ``columns`` of a pair table: the encoder fits and the
    vectors then read the saved narrow copy instead of redoing the joins."""
    return cut_lineage(df.select(*columns))


LABELED_CATEGORICAL = [*KEYS, "isDuplicate", *CATEGORICAL]
RICH_INPUTS = [*LABELED_CATEGORICAL, "price_1", "lat_1", "lon_1", "price_2", "lat_2", "lon_2"]


def _basic(master: DataFrame) -> DataFrame:
    master = narrow(master, LABELED_CATEGORICAL)
    return basic_pair_vectors(master, basic_vocabulary([master]))


def job_pair_forest(spark: SparkSession, master: DataFrame, output: str | None = None,
                    train_ratio: float = 0.8, num_trees: int = 10, max_depth: int = 5,
                    max_bins: int = 100, metric: str = "areaUnderROC",
                    seed: int = DEFAULT_SEED) -> ForestRun:
    """Baseline duplicate classifier on the eight categorical pair features."""
    run = fit_forest(_basic(master), KEYS, train_ratio, num_trees, max_depth, max_bins, seed, metric)
    print(metric_line(metric, run.test_metric))
    forest_outputs(spark, run, output)
    return run


def job_pair_forest_cv(spark: SparkSession, master: DataFrame, output: str | None = None,
                       train_ratio: float = 0.8, num_trees_opts=(10,), max_depth_opts=(5,),
                       max_bins_opts=(100,), num_folds: int = 5, metric: str = "areaUnderROC",
                       seed: int = DEFAULT_SEED) -> ForestRun:
    """The baseline classifier tuned by k-fold grid search on the training split."""
    run = cross_validate_forest(_basic(master), KEYS, train_ratio, num_trees_opts, max_depth_opts,
                                max_bins_opts, num_folds, seed, metric)
    print(metric_line(metric, run.test_metric))
    forest_outputs(spark, run, output)
    return run


def job_pair_rich_cv(spark: SparkSession, master: DataFrame, output: str | None = None,
                     train_ratio: float = 0.8, num_trees_opts=(10,), max_depth_opts=(5,),
                     max_bins_opts=(100,), num_folds: int = 5, metric: str = "areaUnderROC",
                     seed: int = DEFAULT_SEED) -> ForestRun:
    """A classifier on 22 features (codes, match flags, prices, coordinates), tuned by k folds."""
    run = cross_validate_forest(rich_pair_vectors(narrow(master, RICH_INPUTS)), KEYS, train_ratio, num_trees_opts,
                                max_depth_opts, max_bins_opts, num_folds, seed, metric)
    print(metric_line(metric, run.test_metric))
    forest_outputs(spark, run, output)
    return run


def fit_submit_model(master: DataFrame, scoring: DataFrame | None, train_ratio: float = 0.8,
                     num_trees: int = 10, max_depth: int = 5, max_bins: int = 100,
                     metric: str = "areaUnderROC", seed: int = DEFAULT_SEED):
    """Fit the baseline forest with codes and categorical slots fitted on training
    and scoring rows together.  Returns the run, the category vocabulary and the
    scoring vectors (None without scoring rows)."""
    master = narrow(master, LABELED_CATEGORICAL)
    scoring = narrow(scoring, ["id", *CATEGORICAL]) if scoring is not None else None
    vocab = basic_vocabulary([master] + ([scoring] if scoring is not None else []))
    train_vec = basic_pair_vectors(master, vocab)
    score_vec = (basic_pair_vectors(scoring, vocab, keep=("id",), label=None)
                 if scoring is not None else None)
    run = fit_forest(train_vec, KEYS, train_ratio, num_trees, max_depth, max_bins, seed, metric,
                     index_on=score_vec)
    return run, vocab, score_vec


def job_pair_submit(spark: SparkSession, master: DataFrame, scoring: DataFrame | None = None,
                    output: str | None = None, train_ratio: float = 0.8, num_trees: int = 10,
                    max_depth: int = 5, max_bins: int = 100, metric: str = "areaUnderROC",
                    seed: int = DEFAULT_SEED) -> tuple[ForestRun, DataFrame | None]:
    """Train the baseline forest and score every row of ``scoring``.

    Category codes and categorical slots are fitted on training and scoring rows
    together, so scoring never meets an unseen value.  The submission holds
    ``id, probability``, where probability is the predicted label.  Without
    ``scoring`` only the training outputs are written.
    """
    run, _, score_vec = fit_submit_model(master, scoring, train_ratio, num_trees, max_depth,
                                         max_bins, metric, seed)
    print(metric_line(metric, run.test_metric))
    forest_outputs(spark, run, output)
    if score_vec is None:
        return run, None
    scored = score_rows(run, score_vec)
    submission = scored.select("id", F.col("predictedLabel").cast("double").alias("probability"))
    target = out_path(output, "SubmitPredictions")
    if target:
        sink_single_csv(submission, target, order_by=["id"])
    return run, scored


def job_pair_similarity(pairs: DataFrame, info: DataFrame, category: DataFrame, location: DataFrame,
                        key_columns: list[str] | None = None) -> DataFrame:
    """The pair table with the five similarity measures.  Titles, descriptions, images and
    attributes are word sets, sets and maps here, made once per item."""
    return with_similarity(pair_master(pairs, comparable(info), category, location, key_columns))


def fit_ranking_forest(master: DataFrame, scoring: DataFrame, train_ratio: float = 0.8, num_trees: int = 10,
                       max_depth: int = 5, max_bins: int = 100, seed: int = DEFAULT_SEED) -> tuple[ForestRun, DataFrame, Column]:
    """A forest on the 22 pair features and the five measures of two :func:`job_pair_similarity` tables.
    Codes and categorical slots come from both tables.  Returns the run, the vectors to be scored, and the
    probability of being a duplicate as a column of scored rows."""
    inputs = [c for c in RICH_INPUTS if c not in (*KEYS, "isDuplicate")] + MEASURES
    master, scoring = narrow(master, [*KEYS, "isDuplicate", *inputs]), narrow(scoring, ["id", *inputs])
    codes = rich_vocabulary([master, scoring])
    vectors = rich_pair_vectors(scoring, codes, keep=("id",), label=None, measures=MEASURES)
    run = fit_forest(rich_pair_vectors(master, codes, measures=MEASURES), KEYS, train_ratio, num_trees, max_depth,
                     max_bins, seed, "areaUnderROC", index_on=vectors)
    labels = list(run.label_model.labels)
    return run, vectors, vector_to_array("probability")[labels.index("1")] if "1" in labels else F.lit(0.0)


def ranking_quality(spark: SparkSession, master: DataFrame, scoring: DataFrame, **forest) -> DataFrame:
    """``score, areaUnderROC, areaUnderPR`` on the held-out pairs of :func:`fit_ranking_forest`, once with the
    predicted label as the score and once with the probability of being a duplicate."""
    run, _, chance = fit_ranking_forest(master, scoring, **forest)
    held_out = cut_lineage(run.test.select(F.col("label").cast("double").alias("label"), chance.alias("probability"),
                                           F.col("predictedLabel").cast("double").alias("prediction")))
    rows = [(score, area_under_roc(held_out, score), area_under_pr(held_out, score)) for score in ("prediction", "probability")]
    return spark.createDataFrame(rows, "score string, areaUnderROC double, areaUnderPR double")


def _with_moved_values(ranked: DataFrame, n: int, places: dict[int, int]) -> DataFrame:
    """``ranked`` with a column ``moved_<slot>`` for each slot in ``places``: that slot's value in the row so
    many places before, counted in a circle of ``n``.  All slots' values travel in one shuffle."""
    sent = F.explode(F.array(*[F.struct(
        (F.pmod(F.col("place") - 1 + by, F.lit(n)) + 1).alias("place"), F.lit(slot).alias("slot"),
        F.col("values")[slot].alias("value")) for slot, by in places.items()])).alias("sent")
    # dealt first, since no two values for one place start out together
    arrived = ranked.select(sent).select("sent.*").repartition("place").groupBy("place").agg(
        *[F.max(F.when(F.col("slot") == slot, F.col("value"))).alias(f"moved_{slot}") for slot in places])
    return ranked.join(arrived, "place")


def job_pair_feature_value(spark: SparkSession, master: DataFrame, scoring: DataFrame, seed: int = DEFAULT_SEED,
                           **forest) -> DataFrame:
    """How much the ranking forest relies on each feature: ``feature, areaUnderROC, shuffledAreaUnderROC, loss``.

    The held-out pairs are put in one random order.  For each feature alone, every pair then takes the
    value of the pair a random number of places further on, and all are scored again without
    refitting.  A feature that no tree uses loses nothing and isn't tried.
    """
    run, _, chance = fit_ranking_forest(master, scoring, seed=seed, **forest)
    rows = run.test.select(*KEYS, F.col("label").cast("double").alias("label"), vector_to_array("indexedFeatures").alias("values"))
    order = [F.xxhash64(F.lit(seed), *KEYS), *map(F.col, (*KEYS, "label", "values"))]
    ranked = cut_lineage(global_rank(rows, order, "place").select("place", "label", "values"))
    n = ranked.count()

    def area(df: DataFrame) -> float:
        scored = run.forest.transform(df.withColumn("indexedFeatures", array_to_vector("values")))
        return area_under_roc(scored.select("label", chance.alias("score")))

    names = [*CATEGORICAL, *FLAGS, *NUMERIC_SLOTS, *MEASURES]
    whole, importances = area(ranked), run.forest.featureImportances.toArray()
    used = [slot for slot in range(len(names)) if importances[slot] > 0]
    areas = dict.fromkeys(range(len(names)), whole)
    if used:
        moved = cut_lineage(_with_moved_values(ranked, n, {
            slot: random.Random(f"{seed}:{slot}").randrange(1, max(2, n)) for slot in used}))
        for slot in used:
            areas[slot] = area(moved.withColumn("values", F.transform(
                "values", lambda value, i: F.when(i == slot, F.col(f"moved_{slot}")).otherwise(value))))
    areas = [areas[slot] for slot in range(len(names))]
    return spark.createDataFrame([(name, whole, a, whole - a) for name, a in zip(names, areas, strict=True)],
                                 "feature string, areaUnderROC double, shuffledAreaUnderROC double, loss double")


def job_pair_rank(spark: SparkSession, master: DataFrame, scoring: DataFrame, output: str | None = None,
                  train_ratio: float = 0.8, num_trees: int = 10, max_depth: int = 5, max_bins: int = 100,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """``id, probability, rank``: every pair to be scored by its probability of being a duplicate.

    ``master`` and ``scoring`` are :func:`job_pair_similarity` tables; a forest learns from the 22 pair
    features and the five measures.  Codes and categorical slots come from both tables.  Ranks are
    gapless, equal probabilities in order of id.  With ``output``, ``ranking`` gets one CSV of id and
    probability, and ``HoldoutAreas`` the areas under both curves on held-out pairs.
    """
    run, vectors, chance = fit_ranking_forest(master, scoring, train_ratio, num_trees, max_depth, max_bins, seed)
    scored = score_rows(run, vectors).select("id", chance.alias("probability"))
    ranked = global_rank(scored, [F.desc("probability"), F.asc("id")])
    held_out = run.test.select(chance.alias("score"), F.col("label").cast("double").alias("label"))
    areas = [metric_line("areaUnderROC", area_under_roc(held_out)), metric_line("areaUnderPR", area_under_pr(held_out))]
    print("\n".join(areas))
    if output:
        sink_text_report(spark, areas, out_path(output, "HoldoutAreas"))
        sink_single_csv(ranked.select("id", "probability"), out_path(output, "ranking"), order_by=[F.desc("probability"), "id"])
    return ranked


def job_pair_unseen_ads(spark: SparkSession, master: DataFrame, output: str | None = None, known_ratio: float = 0.8,
                        num_trees: int = 10, max_depth: int = 5, max_bins: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """A forest tested on ads it never saw: ``itemID_1, itemID_2, label, new_1, new_2, probability`` per pair.

    A share ``known_ratio`` of all ads, whichever side they are on, is known; the forest learns from
    pairs of two known ads.  The others get their ``probability`` of being duplicates.  Codes and
    slots cover all rows, labels only those learned from.  With ``output``, ``UnseenAdAreas`` gets the
    areas under both curves, apart for pairs with one and with two new ads.
    """
    new = {f"new_{side}": hash_unit([f"itemID_{side}"], seed) >= known_ratio for side in (1, 2)}
    rows = cut_lineage(rich_pair_vectors(narrow(master, RICH_INPUTS)).withColumns(new))
    encoded, labels, slots = encode_for_forest(rows.where("not new_1 and not new_2"), index_on=rows, keys=KEYS)
    names = list(labels.labels)
    if len(names) > 1:
        forest = forest_estimator(num_trees, max_depth, max_bins, seed).fit(encoded)
        rows, chance = forest.transform(slots.transform(rows)), vector_to_array("probability")[names.index("1")]
    else:  # nothing to tell apart
        chance = F.lit(float(names == ["1"]))
    scored = rows.select(*KEYS, F.col("label").cast("int").alias("label"), "new_1", "new_2",
                         F.when(F.col("new_1") | F.col("new_2"), chance).alias("probability"))
    if output:
        scored, areas = cut_lineage(scored), []
        for count in (1, 2):
            tested = scored.where(F.col("new_1").cast("int") + F.col("new_2").cast("int") == count)
            if tested.select("label").distinct().count() == 2:
                areas += [f"new ads: {count}", metric_line("areaUnderROC", area_under_roc(tested, "probability")),
                          metric_line("areaUnderPR", area_under_pr(tested, "probability"))]
        sink_text_report(spark, areas, out_path(output, "UnseenAdAreas"))
    return scored
