from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabml.plans import pair_runs, pairs


def test_loss_of_each_feature(spark, sf001):
    rows = pair_runs.job_pair_feature_value(spark, sf001).collect()
    assert len({r.feature for r in rows}) == len(rows) == 27
    whole = {r.areaUnderROC for r in rows}
    reported = {r.score: r.areaUnderROC for r in pair_runs.pair_ranking_quality(spark, sf001).collect()}
    assert whole.pop() == pytest.approx(reported["probability"]) and not whole
    assert all(r.loss == r.areaUnderROC - r.shuffledAreaUnderROC for r in rows)
    assert max(r.loss for r in rows) > 0.01


def test_values_of_all_features_move_in_one_shuffle(spark):
    n, places = 50, {0: 7, 2: 49}
    ranked = spark.range(1, n + 1).select(F.col("id").alias("place"), F.array(*[F.col("id") * k + 0.5 for k in (1, 2, 3)]).alias("values"))
    moved = pairs._with_moved_values(ranked, n, places)
    values = {place: [place * k + 0.5 for k in (1, 2, 3)] for place in range(1, n + 1)}
    rows = moved.collect()
    assert sorted(r["place"] for r in rows) == list(range(1, n + 1))
    for r in rows:
        for slot, by in places.items():
            assert r[f"moved_{slot}"] == values[(r["place"] - 1 - by) % n + 1][slot]
