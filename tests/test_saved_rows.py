"""Wide rows that a job writes are saved once and not shuffled again for each file."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabml.plans import incidents, pairs
from tabml.sources import sinks
from tabml.sources.tables import read_table


def test_stages_write_single_files_from_saved_rows(spark, sf001, scratch):
    lines = read_table(spark, sf001, "incident_lines")
    rows = incidents.job_incident_stages(spark, lines, scratch)
    assert rows.inputFiles()
    assert len(spark.read.parquet(f"{scratch}/parquet").inputFiles()) == 1
    assert len(spark.read.text(f"{scratch}/csv").inputFiles()) == 1
    assert spark.read.parquet(f"{scratch}/parquet").exceptAll(rows).isEmpty()
    assert spark.read.parquet(f"{scratch}/parquet").count() == rows.count() > 0


def test_pair_table_takes_little_room(spark, scratch):
    """Made-up ads with long, repeated texts and odd characters."""
    text = F.concat(F.lit('a "word",\n\\N'), F.repeat(F.lit("text "), 400))
    items = spark.range(20).select(
        F.col("id").alias("itemID"), F.lit(1).cast("long").alias("categoryID"), text.alias("title"), text.alias("description"),
        F.lit("").alias("images_array"), F.lit(None).cast("string").alias("attrsJSON"), F.lit(1.5).alias("price"),
        F.lit(2).cast("long").alias("locationID"), *[F.lit(0.5).alias(c) for c in ("metroID", "lat", "lon")])
    links = spark.range(400).select((F.col("id") % 20).alias("itemID_1"), F.floor(F.col("id") / 20).alias("itemID_2"),
                                    F.lit(1).alias("isDuplicate"), F.lit(1).alias("generationMethod"))
    master = pairs.job_pair_master(spark, links, items, spark.createDataFrame([(1, 7)], "categoryID long, parentCategoryID int"),
                                   spark.createDataFrame([(2, 8)], "locationID long, regionID int"), f"{scratch}/pairs")
    back = pairs.read_pair_table(spark, f"{scratch}/pairs", master.schema)
    assert master.count() == back.count() == 400
    assert back.exceptAll(master).isEmpty()
    written = spark.read.format("binaryFile").load(f"{scratch}/pairs").agg(F.sum("length")).first()[0]
    assert written < 400 * 4 * 2000 / 10


def test_one_ordered_file_is_not_sorted_by_one_task(spark, scratch):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("id"), F.lit("a").alias("text")).repartition(6)
    assert "Sort" not in sinks._one_partition(rows, ["id"])._jdf.queryExecution().toString()
    sinks.sink_single_csv(rows, f"{scratch}/one", order_by=[F.desc("id")])
    written = spark.read.text(f"{scratch}/one")
    assert len(written.inputFiles()) == 1
    assert [r.value for r in written.collect()] == ["id,text", *[f"{i},a" for i in reversed(range(5000))]]


def test_an_ordered_file_without_rows_has_its_header(spark, scratch):
    sinks.sink_tsv(spark.range(0).select("id", F.lit("a").alias("text")), f"{scratch}/none", order_by=["id"])
    assert [r.value for r in spark.read.text(f"{scratch}/none").collect()] == ["id\ttext"]
