from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tabml.llm.sharding import hilbert_index, hilbert_shards, levels, write_shards
from tests.llm.rows import empty, odd

DIMENSIONS = ["lang", "source", "n_chars"]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 3), (3, 2), (3, 3)])
def test_the_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    cells = list(itertools.product(range(1 << bits), repeat=dimensions))
    df = spark.createDataFrame([(list(c),) for c in cells], "axes array<long>")
    placed = {r["h"]: r["axes"] for r in df.select("axes", hilbert_index(F.col("axes"), dimensions, bits).alias("h")).collect()}
    assert sorted(placed) == list(range(len(cells)))
    for h in range(len(cells) - 1):
        assert sum(abs(a - b) for a, b in zip(placed[h], placed[h + 1], strict=True)) == 1


def test_counts_differ_by_at_most_one_and_slots_have_no_gaps(spark):
    df = spark.range(103).select("id", (F.col("id") % 2).alias("a"), (F.col("id") * 7 % 50).alias("b"))
    rows = hilbert_shards(df, ["a", "b"], ["id"], 10, bits=3).collect()
    assert sorted(r["id"] for r in rows) == list(range(103))
    sizes = []
    for shard in range(10):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
        sizes.append(len(slots))
    assert set(sizes) == {10, 11}
    ordered = [r["curve"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert ordered == sorted(ordered)


def test_a_filter_on_any_dimension_meets_few_shards(spark):
    df = spark.range(4096).select("id", (F.col("id") % 64).alias("a"), F.floor(F.col("id") / 64).alias("b"))
    placed = hilbert_shards(df, ["a", "b"], ["id"], 64, bits=5).cache()
    for name in ("a", "b"):
        spans = placed.groupBy("shard").agg(F.min(name).alias("low"), F.max(name).alias("high"))
        assert spans.where("low <= 10 and high >= 10").count() <= 16


def test_texts_that_differ_late_get_levels_of_their_own(spark):
    name = F.concat(F.lit("https://example.org/" + "a" * 400), F.format_string("/%03d", F.col("id") % 100))
    df = spark.range(1000).select("id", name.alias("url"))
    level, = levels(df, ["url"], 3)
    rows = df.groupBy("url").agg(F.countDistinct(level).alias("levels"), F.min(level).alias("level")).orderBy("url").collect()
    assert all(r["levels"] == 1 for r in rows)
    found = [r["level"] for r in rows]
    assert found == sorted(found) and {found.count(x) for x in range(8)} == {12, 13}


def test_odd_rows_and_empty_tables(spark, scratch):
    rows = hilbert_shards(odd(spark), DIMENSIONS, ["doc_id", "text"], 4)
    assert rows.count() == 9 and rows.select("shard").distinct().count() == 4
    write_shards(rows, scratch + "/shards")
    assert spark.read.parquet(scratch + "/shards").count() == 9
    assert hilbert_shards(empty(spark), DIMENSIONS, ["doc_id"], 4).count() == 0
