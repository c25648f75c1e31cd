"""Profiles: value histograms, label balance, agreement shares and drift between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.sources.sinks import cut_lineage


def value_histogram(df: DataFrame, col: str) -> DataFrame:
    """``col, count`` per value (a partial and final hash aggregate), largest first."""
    return df.groupBy(col).count().orderBy(F.desc("count"), F.col(col))


def category_histogram(df: DataFrame, col: str) -> DataFrame:
    """``col, n, rank``: rows per value and a gapless rank, 1 for the largest n,
    equal n ordered by value ascending.  The ranking window runs over the
    aggregated table (one row per distinct value), not over the rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.col(col))).cast("int")
    return counts.select(col, "n", rank.alias("rank"))


def label_balance(pairs: DataFrame) -> DataFrame:
    """Per ``generationMethod, isDuplicate``: ``pairs`` (rows) and ``distinct_pairs``
    (distinct ordered id pairs).  The distinct count is exact and is made by
    first collapsing repeats per group key (a shuffle aggregate), then counting."""
    keys = ["generationMethod", "isDuplicate"]
    per_pair = pairs.groupBy(*keys, "itemID_1", "itemID_2").agg(F.count(F.lit(1)).alias("c"))
    return per_pair.groupBy(*keys).agg(F.sum("c").alias("pairs"),
                                      F.count(F.lit(1)).alias("distinct_pairs"))


def match_shares(flags: DataFrame) -> DataFrame:
    """Per ``isDuplicate``: ``pairs`` and the share of rows where each match flag is
    true (a null flag counts as not true)."""
    def share(flag: str):
        return (F.sum(F.when(F.col(flag), 1).otherwise(0)) / F.count(F.lit(1))).alias(
            flag.replace("IDMatch", "Share").replace("parentCategoryShare", "parentShare"))

    return flags.groupBy("isDuplicate").agg(
        F.count(F.lit(1)).alias("pairs"),
        share("categoryIDMatch"), share("locationIDMatch"), share("regionIDMatch"),
        share("parentCategoryIDMatch"),
    )


def column_drift(before: DataFrame, after: DataFrame, codes: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    """How far columns of ``after`` differ from those of ``before``: ``column, trainNullShare, scoringNullShare,
    unseenShare, distance``, one row per column.

    ``distance`` compares the shares of known values: for ``codes`` half the sum of all differences,
    for ``amounts`` the largest difference between the shares of values up to any value.
    ``unseenShare``, for codes only, is the share of values of ``after`` that ``before`` lacks.  A
    share of nothing is null.

    Both tables are counted by value first.  Amounts are then cut into ranges, and running counts
    are carried from range to range, so no window spans a column.
    """
    def counted(df: DataFrame, n_before: int, n_after: int) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("code"), F.lit(None).cast("double").alias("amount"))
                 for c in codes]
        cells += [F.struct(F.lit(c).alias("column"), F.lit(None).cast("long").alias("code"), F.col(c).cast("double").alias("amount"))
                  for c in amounts]
        return df.select(F.explode(F.array(*cells)).alias("c")).select("c.*", F.lit(n_before).alias("b"), F.lit(n_after).alias("a"))

    values = cut_lineage(counted(before, 1, 0).unionByName(counted(after, 0, 1)).groupBy("column", "code", "amount").agg(
        F.sum("b").alias("b"), F.sum("a").alias("a")))
    known = F.col("code").isNotNull() | F.col("amount").isNotNull()
    totals = values.groupBy("column").agg(
        F.sum("b").alias("rows_b"), F.sum("a").alias("rows_a"), F.sum(F.when(known, F.col("b")).otherwise(0)).alias("all_b"),
        F.sum(F.when(known, F.col("a")).otherwise(0)).alias("all_a"))
    shared = values.where(known).join(F.broadcast(totals), "column")  # one row per column

    def gap(n_before: Column, n_after: Column) -> Column:
        return F.abs(F.try_divide(n_before, F.col("all_b")) - F.try_divide(n_after, F.col("all_a")))

    of_codes = shared.where("code is not null").groupBy("column").agg(
        F.try_divide(F.sum(F.when(F.col("b") == 0, F.col("a")).otherwise(0)), F.first("all_a")).alias("unseenShare"),
        (F.sum(gap(F.col("b"), F.col("a"))) / 2).alias("distance"))

    ranges = cut_lineage(shared.where("amount is not null").repartitionByRange("column", "amount").withColumn(
        "part", F.spark_partition_id()))
    earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("column", "part").agg(F.sum("b").alias("b"), F.sum("a").alias("a")).select(
        "column", "part", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_start") for n in ("b", "a")])
    inner = Window.partitionBy("column", "part").orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranges.join(F.broadcast(starts), ["column", "part"]).withColumn("gap", gap(
        F.col("b_start") + F.sum("b").over(inner), F.col("a_start") + F.sum("a").over(inner)))
    of_amounts = running.groupBy("column").agg(F.lit(None).cast("double").alias("unseenShare"), F.max("gap").alias("distance"))

    names = before.sparkSession.createDataFrame([(c,) for c in (*codes, *amounts)], "column string")
    return names.join(totals, "column", "left").join(of_codes.unionByName(of_amounts), "column", "left").select(
        "column", F.try_divide(F.col("rows_b") - F.col("all_b"), F.col("rows_b")).alias("trainNullShare"),
        F.try_divide(F.col("rows_a") - F.col("all_a"), F.col("rows_a")).alias("scoringNullShare"), "unseenShare", "distance")
