"""From raw documents to token ids: five stages, each a job of its own.

``STAGES`` names them in order.  A stage takes ``(spark, docs, data_dir)`` and returns the
documents it keeps, with the columns of ``documents``; the last one adds the tokens.  ``run``
writes every result as Parquet under the session's checkpoint folder and reads it back, so a
lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import decontamination, near_duplicates, personal_data, tokens, toxicity
from tabml.llm.corpus_runs import held_out
from tabml.session import fresh_folder
from tabml.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier harmless than toxic, by their nearest labelled examples.
    Without usable examples all stay."""
    scorer = toxicity.fit(docs, read_table(spark, data_dir, "labels"), usable=~held_out())
    scored = toxicity.toxicity(docs, scorer, into="_toxicity")
    return scored.where(F.col("_toxicity.score") < 0.5).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = decontamination.benchmark_hits(docs, read_table(spark, data_dir, "benchmark"), into="_hits")
    return found.where(F.size("_hits.ranges") == 0).drop("_hits")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data in their text replaced by its kind."""
    return personal_data.masked(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with ``encoded``: token ids and the bytes of the text that each stands for.
    The model is the 32k piece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return tokens.encode(docs, file.read())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
