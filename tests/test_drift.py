"""The two tables and their values are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tabml.operators.profile import column_drift
from tabml.plans import pair_runs

SCHEMA = "code int, amount double, empty double"


def share(part: int, whole: int) -> float | None:
    return part / whole if whole else None


def expected(before, after, place, is_code):
    old, new = ([r[place] for r in rows if r[place] is not None] for rows in (before, after))
    unseen = share(sum(v not in old for v in new), len(new)) if is_code else None
    distance = None
    if old and new:
        values = set(old + new)
        if is_code:
            distance = sum(abs(old.count(v) / len(old) - new.count(v) / len(new)) for v in values) / 2
        else:
            distance = max(abs(sum(x <= v for x in old) / len(old) - sum(x <= v for x in new) / len(new)) for v in values)
    return share(len(before) - len(old), len(before)), share(len(after) - len(new), len(after)), unseen, distance


def test_equal_to_brute_force(spark):
    rng = random.Random(3)

    def table(n, top, shift):
        return [(rng.choice([None, *range(top)]), rng.choice([None, 7.0, rng.gauss(shift, 1)]), None) for _ in range(n)]

    for before, after in ((table(300, 5, 0), table(200, 9, 1)), (table(50, 5, 0), [])):
        frames = [spark.createDataFrame(rows, SCHEMA) for rows in (before, after)]
        found = {r[0]: tuple(r)[1:] for r in column_drift(*frames, ["code"], ["amount", "empty"]).collect()}
        assert set(found) == {"code", "amount", "empty"}
        for place, name in enumerate(("code", "amount", "empty")):
            assert found[name] == pytest.approx(expected(before, after, place, name == "code"))


def test_a_table_does_not_drift_from_itself(spark, data_root):
    assert pair_runs.job_pair_drift(spark, f"{data_root}/odd").count() == 14
    rows = spark.createDataFrame([(1, 2.5, None), (1, -1.0, None), (None, 0.0, None)], SCHEMA)
    found = column_drift(rows, rows.repartition(3), ["code"], ["amount"]).collect()
    assert [r.distance for r in found] == [0.0, 0.0]
