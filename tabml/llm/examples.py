"""Labelled examples for fitting a scorer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.sources.sinks import cut_lineage


def labelled_examples(documents: DataFrame, labels: DataFrame, label: str, usable: Column | None,
                      max_examples: int) -> DataFrame:
    """``(doc_id, text, label)`` of up to ``max_examples`` labelled documents that satisfy ``usable``,
    drawn by a hash of their id.

    Rows without an id or label are skipped and repeated ones count once: the largest label and
    the last text in order win.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    chosen = (chosen if usable is None else chosen.where(usable)).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return cut_lineage(texts.groupBy("doc_id").agg(F.max("text").alias("text"), F.first("label").alias("label")))
