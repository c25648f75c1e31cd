from __future__ import annotations

from pyspark.sql import functions as F

from tabml.operators.metrics import area_under_roc
from tabml.plans import pair_runs, pairs
from tabml.sources import read_table


def test_new_ads_are_new_everywhere(spark, sf001, scratch):
    master = pairs.pair_master(*[read_table(spark, sf001, f"ad_{t}") for t in ("pairs", "items", "categories", "locations")])
    scored = pairs.job_pair_unseen_ads(spark, master, output=scratch)
    sides = scored.select(F.explode(F.array(F.struct(F.col("itemID_1").alias("ad"), F.col("new_1").alias("new")),
                                            F.struct(F.col("itemID_2").alias("ad"), F.col("new_2").alias("new")))).alias("s"))
    ads = sides.select("s.*").distinct()
    n = ads.count()
    assert n == ads.select("ad").distinct().count()
    assert abs(ads.where("not new").count() / n - 0.8) <= 4 * (0.16 / n) ** 0.5
    assert scored.count() == pair_runs.job_pair_master(spark, sf001).count()
    assert scored.where("(probability is null) != (not new_1 and not new_2)").count() == 0
    assert area_under_roc(scored.where("probability is not null"), "probability") > 0.5
    assert "areaUnderROC" in " ".join(r.value for r in spark.read.text(f"{scratch}/UnseenAdAreas").collect())

    # labels of pairs with a new ad change no probability
    new = scored.where("new_1 or new_2").select("itemID_1", "itemID_2").distinct().withColumn("flip", F.lit(1))
    flipped = master.join(new, ["itemID_1", "itemID_2"], "left").withColumn(
        "isDuplicate", F.when(F.col("flip") == 1, 1 - F.col("isDuplicate")).otherwise(F.col("isDuplicate"))).select(master.columns)
    again = pairs.job_pair_unseen_ads(spark, flipped)
    columns = ["itemID_1", "itemID_2", "probability"]
    assert scored.select(columns).exceptAll(again.select(columns)).count() == 0
