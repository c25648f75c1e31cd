"""The ads and pairs here are made up for the tests."""

from __future__ import annotations

from tabml.plans import pair_runs, pairs
from tests.helpers import as_bag

HEADER = "itemID,categoryID,title,description,images_array,attrsJSON,price,locationID,metroID,lat,lon"


def ad(number: int, category: int = 1, location: int = 1) -> str:
    return f'{number},{category},desk,"old, brown","","",5.0,{location},,1.0,2.0'


def test_first_reason_of_each_pair(spark):
    export = [HEADER, ad(1), ad(2), ad(3, location=9), ad(4, category=9), ad(5, 9, 9),
              "6,1,too,few", ad(7) + ",too,many", ad(8), "8,broken",  # 8 has a usable record too
              ad(10, location=9), ad(10), "99999999999999999999999,x",
              '11,1,desk,"never closed', "12,1,inside the open text"]
    lines = spark.createDataFrame([("a", n, x) for n, x in enumerate(export, 1)], "file string, line_no long, line string")
    cases = [(1, 2, "scored"), (1, 1, "scored"), (8, 10, "scored"), (1, 3, "missing_location"), (4, 1, "missing_category"),
             (4, 3, "missing_location"), (5, 1, "missing_location"), (6, 3, "rejected_ad"), (1, 7, "rejected_ad"),
             (11, 1, "rejected_ad"), (12, 6, "missing_ad"), (404, 1, "missing_ad"), (None, 1, "missing_ad")]
    wanted = spark.createDataFrame([(n, a, b) for n, (a, b, _) in enumerate(cases)], "id long, itemID_1 long, itemID_2 long")
    categories = spark.createDataFrame([(1, 1), (1, 1)], "categoryID long, parentCategoryID int")
    locations = spark.createDataFrame([(1, 1), (None, 2)], "locationID long, regionID int")
    found = pairs.job_pair_coverage(spark, lines, wanted, categories, locations)
    assert as_bag(found.collect()) == as_bag([(n, status) for n, (_, _, status) in enumerate(cases)])


def test_scored_pairs_are_those_of_the_scoring_table(spark, sf001):
    coverage = pair_runs.job_pair_coverage(spark, sf001)
    counts = {r.status: r["count"] for r in coverage.groupBy("status").count().collect()}
    assert sum(counts.values()) == pair_runs.union_all(spark, sf001).where("source = 'test'").count()
    assert len(counts) > 2
    scored = coverage.where("status = 'scored'").select("id")
    assert as_bag(scored.collect()) == as_bag(pair_runs.job_pair_master_scoring(spark, sf001).select("id").distinct().collect())
