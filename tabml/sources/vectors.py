"""Pixel CSV lines to ``(label, features)`` rows with dense vectors."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.text import count_char


def _trimmed(line: Column) -> Column:
    return F.rtrim(line, F.lit(","))


def _numbers(line: Column, start: int, length: int) -> Column:
    fields = F.split(_trimmed(line), ",", -1)
    # ANSI casts fail the job on a field that is not a number.
    return F.transform(F.slice(fields, start, length), lambda x: x.cast("double"))


def filter_field_count(lines: DataFrame, width: int, line_col: str = "line") -> DataFrame:
    """Keep lines with exactly ``width`` comma-separated fields, trailing empty fields
    not counted.  Other widths are dropped silently.

    Commas are counted: cutting a line into hundreds of fields takes longer, and is left to
    whoever needs the fields."""
    return lines.where(count_char(_trimmed(F.col(line_col)), ",") == width - 1)


def scan_labeled_vectors(lines: DataFrame, width: int = 785, header_prefix: str = "label",
                         keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Labeled pixel lines to ``keep..., label double, features vector``.

    Drops every line starting with ``header_prefix`` and every line whose width
    (trailing empty fields discarded) is not ``width``.  Field 1 is the label;
    the rest are the unscaled features.
    """
    kept = filter_field_count(lines.where(~F.col("line").startswith(header_prefix)), width)
    return kept.select(
        *keep,
        F.substring_index("line", ",", 1).cast("double").alias("label"),
        array_to_vector(_numbers(F.col("line"), 2, width - 1)).alias("features"),
    )


def scan_unlabeled_vectors(lines: DataFrame, width: int = 784, header_prefix: str = "pixel",
                           keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Unlabeled pixel lines to ``keep..., label int (always 0), features vector``."""
    kept = filter_field_count(lines.where(~F.col("line").startswith(header_prefix)), width)
    return kept.select(
        *keep,
        F.lit(0).alias("label"),
        array_to_vector(_numbers(F.col("line"), 1, width)).alias("features"),
    )
