"""End-to-end jobs on the sf0.01 tables: written outputs, quality floors on the
planted labels, and metrics that agree with the rows they are computed from."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabml.operators import records
from tabml.operators.features import fit_incident_chain, incident_chain
from tabml.operators.metrics import area_under_roc
from tabml.plans import incidents, pair_runs, pairs, pixels
from tabml.sources.tables import read_table
from tests.helpers import as_bag


def _t(spark, d, name):
    return read_table(spark, d, name)


def _master(spark, d):
    return pairs.job_pair_master(spark, _t(spark, d, "ad_pairs"), _t(spark, d, "ad_items"),
                                 _t(spark, d, "ad_categories"), _t(spark, d, "ad_locations"))


def test_pair_master_csv_round_trip(spark, sf001, scratch):
    master = _master(spark, sf001)
    pairs.write_pair_table(master, scratch + "/m", partitions=4)
    assert 1 <= len(glob.glob(scratch + "/m/part-*")) <= 4
    back = pairs.read_pair_table(spark, scratch + "/m", master.schema)
    assert as_bag(back.collect()) == as_bag(master.collect())


def test_pair_forest_reports_match_rows(spark, sf001, scratch):
    run = pairs.job_pair_forest(spark, _master(spark, sf001), output=scratch)
    rows = run.test.select(F.col("predictedLabel").cast("double").alias("score"),
                           F.col("label").cast("double").alias("label"))
    assert area_under_roc(rows) == pytest.approx(run.test_metric)
    assert run.test_metric > 0.5
    with open(glob.glob(scratch + "/TestMetric_areaUnderROC/part-*")[0]) as fh:
        assert fh.read().strip() == f"areaUnderROC : {run.test_metric}"
    for name in ("RfModel", "RfModelParams", "TrainMetric_areaUnderROC", "TestPredictions"):
        assert glob.glob(f"{scratch}/{name}/part-*"), name
    with open(glob.glob(scratch + "/TestPredictions/part-*")[0]) as fh:
        assert fh.readline().strip() == "predictedLabel,label"


def test_pair_forest_skips_files_without_output(spark, sf001, scratch):
    pairs.job_pair_forest(spark, _master(spark, sf001), output=None)
    assert not os.listdir(scratch)


def test_pair_submit_scores_every_scoring_row(spark, sf001, scratch):
    d = sf001
    scoring = pairs.job_pair_master_scoring(spark, _t(spark, d, "ad_item_lines"), _t(spark, d, "ad_pairs_test"),
                                            _t(spark, d, "ad_categories"), _t(spark, d, "ad_locations"))
    run, scored = pairs.job_pair_submit(spark, _master(spark, d), scoring, output=scratch)
    ids = [r.id for r in scoring.select("id").collect()]
    assert len(ids) == len(set(ids))
    sub = spark.read.schema("id long, probability double").option("header", True) \
        .csv(scratch + "/SubmitPredictions")
    assert sorted(r.id for r in sub.collect()) == sorted(ids)
    assert {r.probability for r in sub.collect()} <= {0.0, 1.0}
    # scoring a row does not depend on the other rows
    one = scored.where(F.col("id") == ids[0]).select("prediction").first()[0]
    alone = pairs.score_rows(run, scored.where(F.col("id") == ids[0]).select("id", "features"))
    assert alone.select("prediction").first()[0] == one


def test_incident_forest_quality_and_metric(spark, sf001, scratch):
    lines = _t(spark, sf001, "incident_lines")
    run = incidents.job_incident_forest(spark, lines, output=scratch)
    test = run.test.select("label", "predictedLabel").collect()
    acc = sum(r.label == r.predictedLabel for r in test) / len(test)
    assert acc == pytest.approx(run.test_metric)
    top = max(sum(r.label == lab for r in test) for lab in {r.label for r in test}) / len(test)
    assert acc > top
    total = records.label_rows(lines).count()
    assert 0.15 < len(test) / total < 0.25


def test_incident_cv_picks_best_candidate(spark, sf001):
    prepared, _ = incidents.prepare(spark, _t(spark, sf001, "incident_lines"))
    from tabml.operators.models import cross_validate_forest

    run = cross_validate_forest(prepared, incidents.KEYS, 0.8, num_trees_opts=(3, 6),
                                max_depth_opts=(2, 4), num_folds=2, metric="accuracy")
    cands = run.candidates.collect()
    assert sum(c.best for c in cands) == 1
    best = [c for c in cands if c.best][0]
    assert best.metric == max(c.metric for c in cands)
    assert run.estimator.getNumTrees() == best.numTrees and run.estimator.getMaxDepth() == best.maxDepth


def test_chain_equals_steps_and_survives_save(spark, sf001, scratch):
    feats = records.incident_features(_t(spark, sf001, "incident_lines"))
    chain = fit_incident_chain(feats)
    chain.write().overwrite().save(scratch + "/chain")
    loaded = PipelineModel.load(scratch + "/chain")
    a = chain.transform(feats).select("file", "line_no", vector_to_array("features"))
    b = loaded.transform(feats).select("file", "line_no", vector_to_array("features"))
    steps = incidents.incident_stage(spark, _t(spark, sf001, "incident_lines"), stages=5)
    c = steps.select("file", "line_no", vector_to_array("features"))
    assert as_bag(a.collect()) == as_bag(b.collect()) == as_bag(c.collect())


def test_pixel_perceptron_beats_majority(spark, sf001):
    run = pixels.job_pixel_mlp(spark, _t(spark, sf001, "pixel_train_lines"), iterations=40)
    rows = run.test.select("label", "prediction").collect()
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    assert acc == pytest.approx(run.accuracy)
    top = max(sum(r.label == c for r in rows) for c in {r.label for r in rows}) / len(rows)
    assert acc > top
    assert {r.prediction for r in rows} <= {float(i) for i in range(10)}


def test_pixel_tvs_writes_reports_and_submission(spark, sf001, scratch):
    run, sub = pixels.job_pixel_mlp_tvs(spark, _t(spark, sf001, "pixel_train_lines"),
                                        predict=_t(spark, sf001, "pixel_test_lines"), output=scratch,
                                        hidden_layer_opts="16,32", iteration_opts="20",
                                        block_size_opts="128")
    with open(glob.glob(scratch + "/ModelDetails/part-*")[0]) as fh:
        names = [line.split(" : ")[0] for line in fh.read().splitlines()]
    assert names == ["Blocksize", "Iterations", "Layers", "Features Col", "Label Col",
                     "Prediction Col", "Tolerance", "Seed"]
    ids = sorted(r.ImageId for r in sub.collect())
    assert ids == list(range(len(ids)))
    assert "UDF" not in sub._jdf.queryExecution().executedPlan().toString()  # images are not scored again
    with open(glob.glob(scratch + "/Predictions/part-*")[0]) as fh:
        assert fh.readline().strip() == "ImageId\tLabel"


def test_confusion_counts_match_accuracy(spark, sf001):
    from tabml.plans import pixel_runs

    rows = pixel_runs.pixel_confusion(spark, sf001).collect()
    total = sum(r.n for r in rows)
    run, _ = pixels.job_pixel_mlp_tvs(spark, _t(spark, sf001, "pixel_train_lines"))
    assert total == run.test.count()
    assert sum(r.n for r in rows if r.label == r.prediction) / total == pytest.approx(run.accuracy)


def test_parameter_grid_flags_untrainable_bins(spark, sf001):
    from tabml.plans import pair_runs

    rows = pair_runs.parameter_grid(spark, sf001).collect()
    assert len(rows) == 8
    assert [(r.numTrees, r.maxDepth, r.maxBins) for r in rows][:2] == [(10, 5, 32), (10, 5, 100)]
    for r in rows:
        assert r.bins_cover == (r.maxBins >= r.widest_categorical)


def test_same_seed_and_input_give_same_predictions(spark, sf001):
    from tabml.plans import incident_runs, pair_runs

    a = incident_runs.forest_multiclass(spark, sf001).collect()
    b = incident_runs.forest_multiclass(spark, sf001).collect()
    assert as_bag(a) == as_bag(b)
    c = pair_runs.job_pair_submit(spark, sf001).collect()
    d = pair_runs.job_pair_submit(spark, sf001).collect()
    assert as_bag(c) == as_bag(d)


def _accuracy_and_majority(rows, label="label", pred="predictedLabel"):
    acc = sum(r[label] == r[pred] for r in rows) / len(rows)
    labels = [r[label] for r in rows]
    top = max(labels.count(v) for v in set(labels)) / len(rows)
    return acc, top


def test_training_fits_beat_majority_and_repeat(spark, sf001):
    from tabml.plans import incident_runs, pixel_runs

    rows = incident_runs.forest_multiclass(spark, sf001).collect()
    acc, top = _accuracy_and_majority(rows)
    assert acc > top
    assert all(r.predictedLabel is not None for r in rows)
    a = pixel_runs.mlp_classifier(spark, sf001).collect()
    acc, top = _accuracy_and_majority(a, pred="prediction")
    assert acc > top
    b = pixel_runs.mlp_classifier(spark, sf001).collect()
    assert as_bag(a) == as_bag(b)


def test_prepare_reads_raw_text_files_like_the_line_table(spark, sf001, scratch):
    lines = _t(spark, sf001, "incident_lines")
    rows = lines.orderBy("file", "line_no").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file, []).append(r.line)
    for i, (name, text) in enumerate(by_file.items()):
        with open(f"{scratch}/export-{i}.csv", "w", encoding="utf-8") as fh:
            fh.write("\n".join(text) + "\n")
    from_files = incidents.job_incident_prepare(spark, scratch)
    from_table = incidents.job_incident_prepare(spark, lines)

    def keyed(df):
        return as_bag(df.select("line_no", "label", vector_to_array("features")).collect())

    assert keyed(from_files) == keyed(from_table)


def test_class_accuracy_agrees_with_confusion(spark, sf001):
    from tabml.plans import pixel_runs

    accuracy = pixel_runs.pixel_class_accuracy(spark, sf001)
    assert "UDF" not in accuracy._jdf.queryExecution().executedPlan().toString()  # scored once, for both counts
    per_class = accuracy.collect()
    confusion = pixel_runs.pixel_confusion(spark, sf001).collect()
    for r in per_class:
        row = [c for c in confusion if c.label == r.label]
        assert r.n == sum(c.n for c in row)
        assert r.correct == sum(c.n for c in row if c.prediction == c.label)
        assert r.predicted == sum(c.n for c in confusion if c.prediction == r.label)
        assert 0.0 <= r.recall <= 1.0 and 0.0 <= r.precision <= 1.0


def test_price_gap_quartiles_are_ordered(spark, sf001):
    from tabml.plans import pair_runs

    rows = pair_runs.pair_price_gap_profile(spark, sf001).collect()
    assert sorted(r.isDuplicate for r in rows) == [0, 1]
    master_rows = pair_runs.pair_match_flags(spark, sf001).count()
    assert sum(r.pairs for r in rows) == master_rows
    for r in rows:
        for name in ("price_gap", "lat_gap", "lon_gap"):
            q = [r[f"{name}_q1"], r[f"{name}_median"], r[f"{name}_q3"]]
            assert q == sorted(q) and q[0] >= 0.0


def test_text_like_the_null_marker_survives_the_pair_table(spark, scratch):
    # made-up texts around the marker that stands for null
    rows = [(i, t) for i, t in enumerate(["\\N", "\\\\N", "N", "", None, "\\N\n", 'a"b,c\r\nd'])]
    df = spark.createDataFrame(rows, "id int, title string")
    pairs.write_pair_table(df, scratch + "/t")
    assert sorted(map(tuple, pairs.read_pair_table(spark, scratch + "/t", df.schema).collect())) == rows


def test_chain_from_lines_survives_save(spark, sf001, scratch):
    lines = _t(spark, sf001, "incident_lines")
    chain = incident_chain(from_lines=True).fit(lines)
    chain.write().overwrite().save(scratch + "/lines-chain")
    found = PipelineModel.load(scratch + "/lines-chain").transform(lines)
    expected, _ = incidents.prepare(spark, lines)
    assert as_bag(found.select("line_no", vector_to_array("features")).collect()) == as_bag(
        expected.select("line_no", vector_to_array("features")).collect())


def test_binary_forest_holdout(spark, sf001):
    rows = pair_runs.forest_binary(spark, sf001).collect()
    total = _master(spark, sf001).count()
    assert 0.15 < len(rows) / total < 0.25
    # the code is the label's rank by frequency; decoding it gives the label back
    assert len({(r.prediction, r.predictedLabel) for r in rows}) == len({r.predictedLabel for r in rows})
    scores = spark.createDataFrame([(float(r.predictedLabel), r.label) for r in rows], "score double, label double")
    assert area_under_roc(scores) > 0.5


def test_forest_reports_name_their_settings_and_rows(spark, sf001):
    found = {r["name"]: r["value"] for r in pair_runs.forest_parameters(spark, sf001).collect()}
    assert {k: found[k] for k in ("numTrees", "maxDepth", "maxBins", "seed")} == {
        "numTrees": "10", "maxDepth": "5", "maxBins": "100", "seed": "13309"}
    job = pair_runs.job_pair_forest(spark, sf001).collect()
    written = pair_runs.holdout_predictions(spark, sf001).collect()
    assert sorted((str(r.predictedLabel), int(r.label)) for r in written) == sorted(
        (str(r.predictedLabel), int(r.label)) for r in job)


@pytest.mark.parametrize("job", ["job_pair_forest_cv", "job_pair_rich_cv", "job_incident_forest_cv"])
def test_tuning_jobs_score_their_default_candidate(spark, data_root, job):
    small = f"{data_root}/sf0.001"
    if job == "job_incident_forest_cv":
        run = incidents.job_incident_forest_cv(spark, _t(spark, small, "incident_lines"))
    else:
        run = getattr(pairs, job)(spark, _master(spark, small))
    found = run.candidates.collect()
    assert [(r.numTrees, r.maxDepth, r.maxBins, r.best) for r in found] == [(10, 5, 100, True)]
    assert 0 < found[0].metric <= 1


@pytest.mark.parametrize("job", ["job_pixel_mlp_cv", "job_pixel_mlp_tvs"])
def test_perceptron_tuning_jobs_score_a_single_candidate(spark, data_root, job):
    lines = _t(spark, f"{data_root}/sf0.001", "pixel_train_lines")
    run, _ = getattr(pixels, job)(spark, lines, iteration_opts="3", hidden_layer_opts="8")
    found = run.candidates.collect()
    assert len(found) == 1 and found[0].best and 0 <= found[0].metric <= 1
