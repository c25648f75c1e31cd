"""Shards cut from a Hilbert curve over several metadata columns.

Every dimension is quantised into levels holding about equal numbers of rows, the
levels of a row become its position on a Hilbert curve, and the rows, sorted by that
position, are cut into runs of equal length.  Neighbours on the curve are neighbours in
every dimension, so a shard spans a small range of each column and a reader that filters
on any of them skips most files by their min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabml.llm.columns import bind
from tabml.sources.sinks import cut_lineage


def text_cuts(df: DataFrame, name: str, parts: int) -> list[str]:
    """Up to ``parts`` - 1 values of a text column, ascending, where its rows can be cut into runs of about
    equal length.

    The distinct values are counted, sorted over all partitions and numbered by how many rows
    come before them; only the first value of each run reaches the driver.
    """
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    placed = cut_lineage(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition of the sorted values
    offsets = placed.groupBy("part").agg(F.sum("n").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))
    runs = placed.join(F.broadcast(offsets), "part").select("value", F.floor(before * parts / F.col("total")).alias("run"))
    return sorted(r["cut"] for r in runs.groupBy("run").agg(F.min("value").alias("cut")).collect() if r["run"])


def levels(df: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Per dimension the level 0..2^bits-1 of a row: how many of the column's quantiles lie
    below its value, or, for text, at or below it.  Nulls take level 0."""
    parts, numeric = 1 << bits, [d for d in dimensions if isinstance(df.schema[d].dataType, NumericType)]
    quantiles = [F.percentile_approx(F.col(d).cast("double"), [k / parts for k in range(1, parts)], 10000) for d in numeric]
    cuts = dict(zip(numeric, df.agg(*quantiles).first() if numeric else (), strict=True))
    out = []
    for name in dimensions:
        if name in cuts:
            reached = [F.col(name).cast("double") > edge for edge in sorted(set(cuts[name] or []))]
        else:
            reached = [F.col(name).cast("string") >= edge for edge in text_cuts(df, name, parts)]
        out.append(sum((F.when(r, 1).otherwise(0) for r in reached), F.lit(0)).cast("long"))
    return out


def hilbert_index(axes: Column, dimensions: int, bits: int) -> Column:
    """Position on the Hilbert curve of a point given as an array of ``dimensions`` integers
    below 2^bits (``bits`` of 2 or more).

    Going from the highest bit down, the reflections and axis swaps of the nested curve
    cells are undone; the Gray code of the result is then read bit by bit.
    """
    zero = F.lit(0).cast("long")
    high_bits = [1 << b for b in range(bits - 1, 0, -1)]

    def steps(masks: Sequence[int]) -> Column:
        return F.array(*[F.struct(F.lit(q).cast("long").alias("q"), F.lit(i).alias("i"))
                         for q in masks for i in range(dimensions)])

    def turn(x: Column, s: Column) -> Column:
        low, own = s["q"] - 1, F.get(x, s["i"])
        reflected = own.bitwiseAND(s["q"]) != 0
        swapped = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        return F.transform(x, lambda v, j: F.when(
            j == 0, v.bitwiseXOR(F.when(reflected, low).otherwise(swapped))
        ).when((j == s["i"]) & ~reflected, v.bitwiseXOR(swapped)).otherwise(v))

    def running_xor(x: Column) -> Column:
        return F.aggregate(x, F.array().cast("array<bigint>"), lambda done, v: F.concat(
            done, F.array(v.bitwiseXOR(F.coalesce(F.get(done, F.size(done) - 1), zero)))))

    def read(x: Column) -> Column:
        flip = F.aggregate(F.array(*[F.lit(q).cast("long") for q in high_bits]), zero,
                           lambda t, q: F.when(F.get(x, F.lit(dimensions - 1)).bitwiseAND(q) != 0,
                                               t.bitwiseXOR(q - 1)).otherwise(t))
        return bind(flip, lambda f: F.aggregate(
            steps([*high_bits, 1]), zero, lambda h, s: h * 2 + F.when(
                F.get(x, s["i"]).bitwiseXOR(f).bitwiseAND(s["q"]) != 0, 1).otherwise(0)))

    return bind(F.aggregate(steps(high_bits), axes, turn, running_xor), read)


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], tie_breakers: Sequence[str],
                   shards: int, bits: int = 5) -> DataFrame:
    """``df`` with ``curve`` (position on the curve), ``shard`` (0..shards-1) and ``slot`` (0, 1, ...
    within the shard).

    Shards are consecutive runs of the rows in curve order whose counts differ by at most
    one.  ``tie_breakers`` order rows of one curve cell, so a cell holding a third of all
    rows is spread over many sort partitions; rows equal in all of them are interchangeable.
    An empty table gives an empty result.

    The rows are range-partitioned and numbered per partition; a table of one count per
    partition turns these into global ranks, and no window spans the table.  Keep ``df``
    narrow: the sorted rows are saved once under the checkpoint folder, because range
    boundaries are drawn from a sample and must not change between the two steps.
    """
    axes = F.array(*levels(df, dimensions, bits))
    placed = df.withColumn("curve", hilbert_index(axes, len(dimensions), bits))
    spread = F.xxhash64(*tie_breakers)
    order = [F.col("curve"), F.col("_spread"), *[F.col(c) for c in tie_breakers]]
    ranged = (placed.withColumn("_spread", spread).repartitionByRange(*order)
              .sortWithinPartitions(*order).drop("_spread")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    saved = cut_lineage(ranged)
    counts = saved.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                            F.sum("_n").over(Window.partitionBy()).alias("_total"))
    # one row per partition of the sorted table
    ranked = saved.join(F.broadcast(offsets), "_part")
    first_rank = f"(shard * _total + {shards - 1}) div {shards}"
    return (ranked.withColumn("shard", F.expr(f"int((_before + _row) * {shards} div _total)"))
            .withColumn("slot", F.expr(f"_before + _row - {first_rank}"))
            .drop("_part", "_row", "_before", "_total"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in slot order, so that file statistics are tight."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
