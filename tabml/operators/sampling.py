"""Keyed random splits, fold numbers and consecutive row ids.

Splits hash a key with the seed instead of drawing per-partition random
numbers, so a row's side depends only on the seed and its key: reruns, other
partitionings and recomputation after a lost executor give the same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.sources.sinks import cut_lineage


def hash_unit(keys: Sequence[str], seed: int, salt: str = "") -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5('<salt><seed>:<k1>:<k2>...')."""
    text = F.concat_ws(":", F.lit(f"{salt}{seed}"), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def split_side(keys: Sequence[str], ratio: float, seed: int) -> Column:
    """``train`` when the keyed hash falls below ``ratio``, else ``test``."""
    return F.when(hash_unit(keys, seed) < F.lit(ratio), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, keys: Sequence[str], ratio: float,
                     seed: int) -> tuple[DataFrame, DataFrame]:
    """Seeded, disjoint split of ``df`` into (train, test) by a hash of ``keys``."""
    u = hash_unit(keys, seed)
    return df.where(u < F.lit(ratio)), df.where(u >= F.lit(ratio))


def fold_column(keys: Sequence[str], num_folds: int, seed: int) -> Column:
    """Fold number 0..num_folds-1 from a differently salted keyed hash."""
    return F.floor(hash_unit(keys, seed, salt="fold:") * num_folds).cast("int")


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with its 1-based, gapless rank in ``order``, which must tell all rows apart.

    Rows are range-partitioned, numbered within their partition and shifted by a table of one
    count per partition; no window spans the table.  The sorted rows are saved in between,
    since range borders are drawn from a sample.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    saved = cut_lineage(sorted_rows.withColumns({
        "_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return saved.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, F.col("_before") + F.col("_row") + 1).drop("_part", "_row", "_before")


def assign_row_ids(df: DataFrame, file_col: str = "file", pos_col: str = "line_no",
                   id_col: str = "id", chunk_rows: int = 1 << 20) -> DataFrame:
    """Consecutive 0-based ids in order of ``(file_col, pos_col)``.

    Rows are grouped in chunks of ``chunk_rows`` positions; a table of one row
    per chunk holds the offsets (a window over that small table), and row
    numbers are taken only inside each chunk.  No window spans the whole table.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(pos_col) / F.lit(chunk_rows)))
    counts = chunked.groupBy(file_col, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(file_col, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(file_col, "_chunk",
                            F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(file_col, "_chunk").orderBy(pos_col)
    numbered = chunked.withColumn("_rn", F.row_number().over(inner))
    return numbered.join(offsets, [file_col, "_chunk"]).withColumn(
        id_col, (F.col("_offset") + F.col("_rn") - 1).cast("long")
    ).drop("_chunk", "_rn", "_offset")
