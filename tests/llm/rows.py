"""Made-up documents with every oddity an operator must bear: nulls, empty, blank and very long
texts, repeated rows and ids, and extra columns named like the operators' own."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "id long, n long, word string, copy long, shingle string, spans string")


def words(n: int, seed: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents 1, 2, ... with these texts."""
    rows = [(i + 1, t, "en", f"s{i % 2}", len(t or ""), 7, 7, "x", 7, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd(spark: SparkSession) -> DataFrame:
    """Nine rows; the last two repeat an id, one of them a whole row."""
    extra = (7, 7, "x", 7, "y", "z")
    long = " ".join(words(30_000, 1))
    rows = [(1, None, None, None, None, *extra), (2, "", "en", "s", 0, *extra), (3, " \n\t ", "en", "s", 4, *extra),
            (4, long, "en", "s", len(long), *extra), (None, "no id here", None, "s", 10, *extra),
            (6, "é😀 ß ▁ x" * 3, "de", "s", 27, *extra), (7, "a b c d e f", "en", "s", 11, *extra),
            (7, "a b c d e f", "en", "s", 11, *extra), (7, "other text", "en", "s", 10, *extra)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
