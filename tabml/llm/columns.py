"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def lowered(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters as they are; null reads as empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def copy_key(text: Column) -> Column:
    """A number that equal texts share."""
    return F.xxhash64(text, F.length(text))


def running(values: Column, zero: Column, step: Callable[[Column, Column], Column], block: int = 128) -> Column:
    """For each value what ``step``, which must be associative, makes of ``zero`` and all values before it.

    Arrays grow by copying, so the values are taken in blocks: one pass over the blocks' totals,
    then one within each block.
    """
    def before(items: Column, start: Column) -> Column:
        empty = F.struct(start.alias("now"), F.slice(F.array(start), 1, F.lit(0)).alias("out"))
        return F.aggregate(items, empty, lambda acc, x: F.struct(
            step(acc["now"], x).alias("now"), F.concat(acc["out"], F.array(acc["now"])).alias("out")), lambda acc: acc["out"])

    def scan(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, zero, step))
        return F.flatten(F.zip_with(blocks, before(totals, zero), before))

    starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(block))).otherwise(F.array().cast("array<int>"))
    return bind(F.transform(starts, lambda i: F.slice(values, i, F.lit(block))), scan)
