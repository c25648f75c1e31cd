"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabml.sources.text import read_text_lines


def as_lines(spark: SparkSession, data: DataFrame | str | list[str]) -> DataFrame:
    """A line table ``(file, line_no, line)`` from text files or from such a table."""
    if isinstance(data, DataFrame):
        return data.select("file", "line_no", "line")
    return read_text_lines(spark, data)


def out_path(output: str | None, name: str) -> str | None:
    """``<output>/<name>``, or None when no output folder is given."""
    if output is None or not str(output).strip():
        return None
    return f"{str(output).rstrip('/')}/{name}"
