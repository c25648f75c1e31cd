"""Streaming jobs: results equal the batch results, and a restart after a stop
neither loses nor repeats input."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabml.operators import records
from tabml.sources.tables import read_table
from tabml.streaming.incident_counts import incident_counts
from tests.helpers import as_bag


def test_incident_counts_restart(spark, sf001, scratch):
    lines = read_table(spark, sf001, "incident_lines")
    header = lines.where(F.col("line_no") == 1).first()["line"]
    parts = lines.withColumn("part", F.pmod(F.col("line_no"), F.lit(4)))
    source, ck, out = scratch + "/in", scratch + "/ck", scratch + "/out"
    # first arrival: two of four parts; then a stop and a restart with the rest
    parts.where("part < 2").drop("part").write.mode("append").parquet(source)
    first = incident_counts(spark, source, header, ck, out)
    assert first.count() > 0
    parts.where("part >= 2").drop("part").repartition(3).write.mode("append").parquet(source)
    final = incident_counts(spark, source, header, ck, out)
    batch = (records.labeled_fields(lines, "Category")
             .groupBy("district", "label").agg(F.count(F.lit(1)).alias("reports")))
    assert as_bag(final.collect()) == as_bag(batch.collect())


def test_pair_scoring_does_not_depend_on_batches(spark, sf001, scratch):
    from tabml.plans import pairs as jobs
    from tabml.sources.sinks import cut_lineage
    from tabml.streaming.pair_scoring import pair_scoring

    def t(name):
        return read_table(spark, sf001, name)

    cats, locs, pairs_test = t("ad_categories"), t("ad_locations"), t("ad_pairs_test")
    master = jobs.job_pair_master(spark, t("ad_pairs"), t("ad_items"), cats, locs)
    items = cut_lineage(jobs.scoring_items(spark, t("ad_item_lines")))
    scoring = jobs.pair_master(pairs_test, items, cats, locs, key_columns=["id", "itemID_1", "itemID_2"])
    run, vocab, _ = jobs.fit_submit_model(master, scoring)
    pairs_test.repartition(5).write.parquet(scratch + "/in")
    one = pair_scoring(spark, scratch + "/in", items, cats, locs, run, vocab,
                       scratch + "/ck1", scratch + "/out1", files_per_batch=1)
    all_at_once = pair_scoring(spark, scratch + "/in", items, cats, locs, run, vocab,
                               scratch + "/ck2", scratch + "/out2", files_per_batch=100)
    assert as_bag(one.collect()) == as_bag(all_at_once.collect())
    assert one.count() == scoring.count()


def test_pair_scoring_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    from tabml.plans import pairs as jobs
    from tabml.sources.sinks import cut_lineage
    from tabml.streaming.pair_scoring import pair_scoring

    def t(name):
        return read_table(spark, sf001, name)

    cats, locs, items = t("ad_categories"), t("ad_locations"), cut_lineage(t("ad_items"))
    run, vocab, _ = jobs.fit_submit_model(jobs.job_pair_master(spark, t("ad_pairs"), items, cats, locs), None)
    arriving = t("ad_pairs").select(F.monotonically_increasing_id().alias("id"), "itemID_1", "itemID_2").limit(2000).cache()
    expected = jobs.pair_master(arriving, items, cats, locs, key_columns=["id", "itemID_1", "itemID_2"]).select("id")
    source, ck, out = scratch + "/in", scratch + "/ck", scratch + "/out"
    arriving.where("id % 3 = 0").write.mode("append").parquet(source)
    first = pair_scoring(spark, source, items, cats, locs, run, vocab, ck, out).count()
    assert 0 < first < expected.count()
    arriving.where("id % 3 != 0").repartition(2).write.mode("append").parquet(source)
    final = pair_scoring(spark, source, items, cats, locs, run, vocab, ck, out)
    assert as_bag(final.select("id").collect()) == as_bag(expected.collect())
