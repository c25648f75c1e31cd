"""Text exports as line tables ``(file, line_no, line)``.

Line numbers are computed without a window over a whole file: each input split
numbers its own lines, and per-split line counts (one small row per split) give
the offsets.  A file of any size is therefore numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.text import field_count_kept
from tabml.sources.sinks import broadcast_if_small


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files into ``(file, line_no, line)``; ``line_no`` counts from 1 per file.

    The offsets table has one row of four longs per input split (one split per
    ``spark.sql.files.maxPartitionBytes`` of input, 128 MB by default), about
    25 MB for 100 TB of text; it is broadcast after a check of its size.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.xxhash64(F.col("_metadata.file_path")).alias("file_key"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_key", "block").agg(
        F.min("mid").alias("first_mid"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("file_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_key", "block",
        (F.coalesce(F.sum("n").over(w), F.lit(0)) - F.col("first_mid") + 1).alias("shift"),
    )
    return raw.join(broadcast_if_small(offsets), ["file_key", "block"]).select(
        "file", (F.col("mid") + F.col("shift")).alias("line_no"), "line",
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file, header`` (its line 1)."""
    return lines.where(F.col("line_no") == 1).select("file", F.col("line").alias("header")).dropDuplicates(["file"])


def scan_text_lines(lines: DataFrame) -> DataFrame:
    """Per file: ``file, header, field_count`` (header pieces on ``,``), ``lines`` (all lines)."""
    counts = lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    return (
        file_headers(lines)
        .join(counts, "file")
        .select("file", "header", field_count_kept("header").cast("int").alias("field_count"), "lines")
    )
