"""Archive records and their damage are made up for the tests."""

from __future__ import annotations

import pytest

from tabml.llm.fixity import audit

SCHEMA = "file string, offset long, payload string"


def archive(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("leaf_bytes", [10, 64, 1 << 20])
def test_finds_exactly_the_damaged_records(spark, leaf_bytes):
    rows = [(f"f{f}", 10 * i, f"record {f} {i}") for f in range(3) for i in range(200)]
    other = [r for r in rows if r[:2] != ("f0", 50)]
    other = [(f, o, p + "!") if (f, o) in (("f1", 0), ("f1", 1990)) else (f, o, p) for f, o, p in other]
    other += [("f2", 5000, "more"), ("f3", 0, "new file")]
    found = audit(archive(spark, rows), archive(spark, other), leaf_bytes).collect()
    assert {(r["file"], r["offset"]): r["status"] for r in found} == {
        ("f0", 50): "missing", ("f1", 0): "changed", ("f1", 1990): "changed", ("f2", 5000): "added", ("f3", 0): "added"}


def test_equal_replicas_odd_rows_and_empty_tables(spark):
    rows = [(None, 0, "a"), ("f", None, "b"), ("f", 0, None), ("f", 5, ""), ("f", 9, "x"), ("f", 9, "x"), ("f", 9, "y")]
    assert audit(archive(spark, rows), archive(spark, rows[::-1])).count() == 0
    assert audit(archive(spark, []), archive(spark, [])).count() == 0
    assert {r["status"] for r in audit(archive(spark, rows), archive(spark, [])).collect()} == {"missing"}
    changed = audit(archive(spark, rows), archive(spark, [*rows[:2], ("f", 0, ""), *rows[3:]])).collect()
    assert [(r["offset"], r["status"]) for r in changed] == [(0, "changed")]
