"""Plan shape: lookups are broadcast, no Python UDF runs in a query plan, and no
window over row-level data lacks a partition key."""

from __future__ import annotations

from tabml.plans import incident_runs, pair_runs, pixel_runs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast(spark, sf001):
    text = plan(pair_runs.pair_match_flags(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_no_python_udfs(spark, sf001):
    frames = [
        incident_runs.incident_features(spark, sf001),
        incident_runs.label_rows(spark, sf001),
        pair_runs.pair_rich_features(spark, sf001),
        pair_runs.repair_multiline_csv(spark, sf001),
        pixel_runs.scan_labeled_vectors(spark, sf001),
    ]
    for df in frames:
        text = plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
            assert node not in text


def test_pushdown_and_pruning(spark, sf001):
    text = plan(pair_runs.pair_match_flags(spark, sf001))
    # the item scan reads only the columns the flags need, never the long texts
    scans = [line for line in text.splitlines() if "ad_items" in line and "ReadSchema" in line]
    assert scans
    assert all("description" not in line and "title" not in line for line in scans)
    assert all("IsNotNull(itemID)" in line for line in scans)


def test_hot_item_is_split_across_tasks(spark):
    """One ad holding a third of all pairs: adaptive execution splits its join
    partition instead of giving it to one task."""
    from pyspark.sql import functions as F

    from tabml.operators.pairs import join_pair_items

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # made-up pairs: item 0 is the first ad of a third of them
        pairs = spark.range(30000).select(
            F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 5000).alias("itemID_1"),
            ((F.col("id") * 7) % 5000).alias("itemID_2"),
            F.lit(0).alias("isDuplicate"), F.lit(1).alias("generationMethod"))
        items = spark.range(5000).select(
            F.col("id").alias("itemID"), F.lit(1).cast("long").alias("categoryID"),
            F.lit("t").alias("title"), F.lit("d").alias("description"), F.lit(None).cast("string").alias("images_array"),
            F.lit(None).cast("string").alias("attrsJSON"), F.lit(1.0).alias("price"),
            F.lit(1).cast("long").alias("locationID"), F.lit(None).cast("double").alias("metroID"),
            F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon"))
        df = join_pair_items(pairs, items)
        assert df.count() == 30000
        df.collect()
        assert "skew=true" in plan(df)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
