"""Per-district, per-category incident counts kept current over a stream of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tabml.functions.text import field_count_trimmed, mask_quoted_delimiters

LINE_SCHEMA = StructType([StructField("file", StringType()), StructField("line_no", LongType()),
                          StructField("line", StringType())])


def label_with_header(lines: DataFrame, header: str, label: str = "Category",
                      fields: tuple[str, ...] = ("PdDistrict",)) -> DataFrame:
    """Clean lines against a header known in advance: drop header lines, mask quoted
    commas, keep lines of the header's width, and take ``label`` and ``fields`` by
    position.  Works on batch and streaming frames alike (row-local)."""
    names = header.split(",")
    row = mask_quoted_delimiters("line")
    parts = F.split(row, ",", -1)
    kept = lines.where((F.col("line") != F.lit(header)) & (field_count_trimmed(row) == len(names)))
    return kept.select(
        "file", "line_no",
        parts.getItem(names.index(label)).alias("label"),
        *[parts.getItem(names.index(f)).alias(f) for f in fields],
    )


def _snapshot_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole current table.  Each batch has a folder of its
        # own, so readers never meet a half-replaced one and a replayed batch is idempotent.
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")
    return write


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """The newest snapshot under ``output`` that was written to its end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{output}/batch=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    complete = sorted(str(f.getPath().getParent().toString()) for f in found or [])
    if not complete:
        raise FileNotFoundError(f"no complete snapshot under {output}")
    return spark.read.parquet(complete[-1])


def file_stream(spark: SparkSession, schema: StructType, source: str, files_per_batch: int | None) -> DataFrame:
    """Parquet files arriving in ``source``; each batch takes all that wait, or up to a limit."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_incident_counts(spark: SparkSession, source: str, header: str, checkpoint: str,
                          output: str, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start counting reports by ``district, label`` over the Parquet line files
    arriving in ``source``; every batch leaves the counts so far in a folder of its
    own under ``output`` (see :func:`latest_counts`)."""
    lines = file_stream(spark, LINE_SCHEMA, source, files_per_batch)
    labeled = label_with_header(lines, header)
    counts = labeled.groupBy(F.col("PdDistrict").alias("district"), "label").agg(
        F.count(F.lit(1)).alias("reports"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def incident_counts(spark: SparkSession, source: str, header: str, checkpoint: str,
                    output: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the counting stream over everything in ``source`` and return the counts."""
    start_incident_counts(spark, source, header, checkpoint, output, files_per_batch).awaitTermination()
    return latest_counts(spark, output)
