"""The report lines here are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from tabml.plans import incident_runs, incidents

HEADER = "Dates,Category,Descript,DayOfWeek,PdDistrict,Resolution,Address,X,Y,Id"


def report(number, date="2014-04-30 10:00:00", text="plain", x="-97.5"):
    return f"{date},THEFT,{text},Monday,NORTH,,1 A ST,{x},30.25,{number}"


def test_every_line_has_one_fate(spark, scratch):
    good = [report(1), report(2, text='"a, ""b"""'), report(3, date="2014-04-31 23:59:59"), report(4, text=" x "), report(5, text='""')]
    bad = [(report(6, text='"open'), "unclosed_quote"), (report(7, text='a "b" c'), "quote_in_field"),
           (report(8, text='"a"b"c"'), "quote_in_field"), (report(9) + ",more", "field_count"), ("one,two", "field_count"),
           (report(10, date="2014-4-30 10:00:00"), "bad_value"), (report(11, x="NaN"), "bad_value"), (report(12, x=""), "bad_value"),
           (report("1.5"), "bad_value"), (report("99999999999999999999"), "bad_value")]
    body = [*good, "", "  ", HEADER, *[line for line, _ in bad], good[0]]
    rows = [("b", n, x) for n, x in enumerate([HEADER, *body], 1)] + [("a", 1, HEADER), ("a", 2, good[1])]
    lines = spark.createDataFrame(rows, "file string, line_no long, line string").repartition(3)
    for _ in range(2):  # a rerun replaces what is there
        table = {r.Id: r for r in incidents.job_incident_table(spark, lines, scratch).collect()}
        rejected = spark.read.parquet(f"{scratch}/quarantine").collect()
        assert spark.read.parquet(f"{scratch}/reports").where("year = 2014").count() == len(good)
    assert sorted(table) == [1, 2, 3, 4, 5]
    assert [(table[i].file, table[i].line_no) for i in (1, 2)] == [("b", 2), ("a", 2)]
    assert [table[i].Descript for i in (1, 2, 4, 5)] == ["plain", 'a, "b"', " x ", None]
    assert table[3].Dates == datetime(2014, 5, 1, 23, 59, 59) and table[1].Resolution is None and table[1].X == -97.5
    start = 2 + len(good) + 3
    assert sorted((r.line_no, r.reason) for r in rejected) == [(start + n, reason) for n, (_, reason) in enumerate(bad)]


def test_reports_of_an_export(spark, data_root):
    table = incident_runs.job_incident_table(spark, f"{data_root}/odd")
    assert dict(table.dtypes)["Dates"] == "timestamp_ntz" and table.columns == ["file", "line_no", *HEADER.split(",")]
    assert table.count() == table.select("file", "line_no").distinct().count() > 0
