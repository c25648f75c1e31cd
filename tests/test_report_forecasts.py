"""Scoring reports without a category, and predicting years from earlier ones.  All reports here are
made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.ml import PipelineModel

from tabml.operators import records
from tabml.plans import incidents
from tests.helpers import as_bag

HEADER = "Dates,Category,Descript,DayOfWeek,PdDistrict,Resolution,Address,X,Y,Id"


def report(year: int, label: str, district: str, number: int) -> str:
    return f'{year}-04-{1 + number % 31:02d} 0{number % 9}:00:00,{label},"a, b",Monday,{district},NONE,Main St,-1.5,3.5,{number}'


def table(spark, reports: list[str]):
    return spark.createDataFrame([("a", n, line) for n, line in enumerate([HEADER, *reports], 1)],
                                 "file string, line_no long, line string")


@pytest.fixture(scope="module")
def reports() -> list[str]:
    """The district tells the category; 2012 brings a new one of each."""
    draw = random.Random(4)
    rows = [report(2010, "THEFT", "NORTH", n) for n in range(30)]
    for year, kinds in ((2011, "AB"), (2012, "ABC"), (2013, "ABC")):
        for n in range(90):
            kind = draw.choice(kinds)
            rows.append(report(year, {"A": "THEFT", "B": "FRAUD", "C": "ARSON"}[kind], {"A": "NORTH", "B": "SOUTH", "C": "PIER"}[kind], n))
    return rows


def test_blank_labels_change_nothing_else(spark, reports):
    lines = table(spark, reports)
    blank = records.blank_labels(lines)
    found = records.incident_features(lines.where("line_no = 1").unionByName(blank))
    assert {r.label for r in found.select("label").collect()} == {""}
    assert as_bag(found.drop("label").collect()) == as_bag(records.incident_features(lines).drop("label").collect())


def test_reopened_scorer_needs_only_lines(spark, reports, scratch):
    lines = table(spark, reports)
    scorer = incidents.fit_report_scorer(spark, lines)
    scorer.write().overwrite().save(scratch + "/scorer")
    reopened = PipelineModel.load(scratch + "/scorer")
    scores = incidents.score_reports(reopened, lines)
    assert as_bag(scores.collect()) == as_bag(incidents.score_reports(scorer, lines).collect())
    blank = lines.where("line_no = 1").unionByName(records.blank_labels(lines))
    assert as_bag(incidents.score_reports(reopened, blank).collect()) == as_bag(scores.collect())
    alone = incidents.score_reports(reopened, blank.where("line_no in (1, 200)")).collect()
    assert len(alone) == 3 and as_bag(alone) == as_bag(scores.where("line_no = 200").collect())


def test_scores_of_the_test_side(spark, reports, scratch):
    lines = table(spark, reports)
    rows = incidents.job_incident_score(spark, lines, scratch + "/scorer").collect()
    sums, best = Counter(), {}
    for r in rows:
        sums[r.line_no] += r.probability
        best[r.line_no] = max(best.get(r.line_no, (0, "")), (r.probability, r.category))
    assert 30 < len(sums) < 100 and len(rows) == 3 * len(sums)
    assert all(total == pytest.approx(1) for total in sums.values())
    labels = {n: line.split(",")[1] for n, line in enumerate(reports, 2)}
    assert sum(best[n][1] == labels[n] for n in best) > 0.9 * len(best)


def test_backtest_knows_only_earlier_years(spark, reports):
    rows = {r.year: r for r in incidents.job_incident_backtest(spark, table(spark, reports)).collect()}
    by_year = {y: [r.split(",")[1] for r in reports if r.startswith(str(y))] for y in (2010, 2011, 2012, 2013)}
    assert sorted(rows) == [2011, 2012, 2013]
    for year, row in rows.items():
        past = [label for y in by_year if y < year for label in by_year[y]]
        usual = min(Counter(past).items(), key=lambda x: (-x[1], x[0]))[0]
        assert (row.trainReports, row.testReports) == (len(past), len(by_year[year]))
        assert row.baselineAccuracy == pytest.approx(by_year[year].count(usual) / len(by_year[year]))
    # one label is known at first, so it is what 2011 gets; ARSON is new in 2012 and can't be right
    assert rows[2011].accuracy == rows[2011].baselineAccuracy
    assert rows[2012].accuracy == pytest.approx(1 - by_year[2012].count("ARSON") / 90)
    assert rows[2013].accuracy > 0.9  # each tree sees some of the features only
    earlier = [r for r in reports if r < "2013"]
    again = incidents.job_incident_backtest(spark, table(spark, earlier)).collect()
    assert as_bag(again) == as_bag([rows[2011], rows[2012]])


def test_backtest_of_a_single_year_is_empty(spark, reports):
    assert incidents.job_incident_backtest(spark, table(spark, reports[:5])).count() == 0
