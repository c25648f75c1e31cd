"""Scoring of candidate pairs as they arrive, with a forest trained beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tabml.operators.features import basic_pair_vectors
from tabml.operators.models import ForestRun, score_rows
from tabml.operators.pairs import pair_master
from tabml.streaming.incident_counts import file_stream

PAIR_SCHEMA = StructType([StructField("id", LongType()), StructField("itemID_1", LongType()),
                          StructField("itemID_2", LongType())])


def start_pair_scoring(spark: SparkSession, source: str, items: DataFrame, categories: DataFrame,
                       locations: DataFrame, run: ForestRun, vocabulary, checkpoint: str,
                       output: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Score pairs arriving as Parquet files in ``source``; write ``id, probability``
    to ``output`` through the file sink (exactly once with the checkpoint).

    ``items`` should already be materialized (for example checkpointed): the
    static side of a stream-static join is re-read for every micro-batch.
    """
    pairs = file_stream(spark, PAIR_SCHEMA, source, files_per_batch)
    master = pair_master(pairs, items, categories, locations, key_columns=["id", "itemID_1", "itemID_2"])
    vectors = basic_pair_vectors(master, vocabulary, keep=("id",), label=None)
    scored = score_rows(run, vectors).select(
        "id", F.col("predictedLabel").cast("double").alias("probability"))
    writer = (scored.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def pair_scoring(spark: SparkSession, source: str, items: DataFrame, categories: DataFrame,
                 locations: DataFrame, run: ForestRun, vocabulary, checkpoint: str, output: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Run the scoring stream over everything in ``source`` and return the scores."""
    start_pair_scoring(spark, source, items, categories, locations, run, vocabulary, checkpoint,
                       output, files_per_batch).awaitTermination()
    return spark.read.schema("id bigint, probability double").parquet(output)
