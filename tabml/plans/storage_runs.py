"""Named storage queries: read by format, write in bounded, single or
tab-separated files, text reports and checkpoints, each read back.
Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.session import fresh_folder
from tabml.sources import sinks
from tabml.sources.tables import read_table
from tabml.sources.tables import scan_table as scan
from tabml.sources.text import read_text_lines


def scan_table(spark: SparkSession, d: str) -> DataFrame:
    return scan(spark, f"{d.rstrip('/')}/ad_pairs.parquet", "parquet")


def sink_table(spark: SparkSession, d: str) -> DataFrame:
    items = read_table(spark, d, "ad_items")
    path = fresh_folder(spark, "sink-table")
    sinks.sink_table(items, path, "parquet", partitions=128)
    return spark.read.parquet(path)


def sink_single_csv(spark: SparkSession, d: str) -> DataFrame:
    table = read_table(spark, d, "ad_pairs_test")
    path = fresh_folder(spark, "sink-single-csv")
    sinks.sink_single_csv(table, path, order_by=["id"])
    return spark.read.schema(table.schema).option("header", True).csv(path)


def sink_tsv(spark: SparkSession, d: str) -> DataFrame:
    table = read_table(spark, d, "ad_pairs")
    path = fresh_folder(spark, "sink-tsv")
    sinks.sink_tsv(table, path)
    return spark.read.schema(table.schema).option("header", True).option("sep", "\t").csv(path)


def sink_text_report(spark: SparkSession, d: str) -> DataFrame:
    cats = read_table(spark, d, "ad_categories")
    lines = cats.select("categoryID", F.concat_ws(" : ", F.col("categoryID").cast("string"),
                                                  F.col("parentCategoryID").cast("string")).alias("text"))
    path = fresh_folder(spark, "sink-text-report")
    sinks.report_lines_frame(lines, "categoryID", "text", path)
    return read_text_lines(spark, path).select("line_no", "line")


def checkpoint_table(spark: SparkSession, d: str) -> DataFrame:
    items = read_table(spark, d, "ad_items")
    return sinks.checkpoint_table(items, fresh_folder(spark, "checkpoint-table"), "parquet")
