"""Readers and writers: line numbering across many input splits, round trips
through every sink, and checkpoints."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException

from tabml.sources import (
    checkpoint_table,
    read_text_lines,
    scan_csv_inferred,
    scan_table,
    scan_text_lines,
    sink_single_csv,
    sink_table,
    sink_text_report,
    sink_tsv,
)
from tabml.sources.sinks import report_lines_frame
from tests.helpers import as_bag


def test_line_numbers_across_splits(spark, scratch):
    expected = {}
    # made-up text files for the test: numbered lines, some with quotes, one blank
    for name, n in (("a.txt", 3000), ("b.txt", 5)):
        lines = [f"{name} line {i}" + ("" if i % 7 else " ,\"x\"") for i in range(1, n + 1)]
        lines[10 % n] = ""  # a blank line keeps its number
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("\n".join(lines))
        expected[name] = lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, scratch)
        assert df.rdd.getNumPartitions() > 5
        got = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file), {})[r.line_no] = r.line
    for name, lines in expected.items():
        assert by_file[name] == {i + 1: x for i, x in enumerate(lines)}
    summary = {os.path.basename(r.file): (r.header, r.field_count, r.lines)
               for r in scan_text_lines(df).collect()}
    assert summary["a.txt"] == ("a.txt line 1", 1, 3000)


def test_csv_inferred_types(spark, scratch):
    spark.createDataFrame([(1, 10), (2, 20)], "a int, b int").write.option("header", True).csv(scratch + "/c")
    df = scan_csv_inferred(spark, scratch + "/c", partitions=1)
    assert df.dtypes == [("a", "int"), ("b", "int")]
    assert df.rdd.getNumPartitions() == 1


def test_sink_table_bounded_files_and_overwrite(spark, sf001, scratch):
    items = scan_table(spark, f"{sf001}/ad_items.parquet")
    path = scratch + "/t"
    sink_table(items, path, partitions=3)
    sink_table(items, path, partitions=3)
    assert len(glob.glob(path + "/*.parquet")) <= 3
    back = spark.read.parquet(path)
    assert back.schema == items.schema
    assert as_bag(back.collect()) == as_bag(items.collect())


def test_single_csv_keeps_text_with_breaks_and_quotes(spark, scratch):
    rows = [(1, 'say "hi",\nthen go', None), (2, "", "x")]  # made-up text with a quote and a break
    df = spark.createDataFrame(rows, "id long, text string, tag string")
    path = scratch + "/s"
    sink_single_csv(df, path, order_by=["id"], options={"nullValue": "\\N"})
    assert len(glob.glob(path + "/part-*")) == 1
    back = spark.read.schema(df.schema).option("header", True).option("multiLine", True) \
        .option("escape", '"').option("nullValue", "\\N").csv(path)
    assert back.orderBy("id").collect() == df.orderBy("id").collect()


def test_tsv_refuses_existing_path(spark, scratch):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    sink_tsv(df, scratch + "/tsv")
    with open(glob.glob(scratch + "/tsv/part-*")[0]) as fh:
        assert fh.read().splitlines()[0] == "a\tb"
    with pytest.raises(PySparkException):
        sink_tsv(df, scratch + "/tsv")


def test_text_report_order_and_blank_folder(spark, scratch):
    assert sink_text_report(spark, ["x"], "  ") is False
    lines = [f"line {i}" for i in range(50, 0, -1)]
    assert sink_text_report(spark, lines, scratch + "/r")
    files = glob.glob(scratch + "/r/part-*")
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.read().splitlines() == lines
    frame = spark.createDataFrame([(i, f"n{i}") for i in range(30, 0, -1)], "k int, v string")
    report_lines_frame(frame, "k", "v", scratch + "/r2")
    back = read_text_lines(spark, scratch + "/r2").orderBy("line_no").collect()
    assert [r.line for r in back] == [f"n{i}" for i in range(1, 31)]


def test_checkpoint_new_folder_each_time(spark, sf001, scratch):
    items = scan_table(spark, f"{sf001}/ad_items.parquet")
    a = checkpoint_table(items, scratch)
    b = checkpoint_table(items, scratch, fmt="json")
    assert len(glob.glob(scratch + "/dfCp*")) == 2
    for copy in (a, b):
        assert copy.schema == items.schema
        assert copy.count() == items.count()
    assert "dfCp" in a.inputFiles()[0]


def test_parquet_vectors_one_file(spark, sf001, scratch):
    from pyspark.ml.functions import vector_to_array

    from tabml.sources import scan_labeled_vectors, sink_parquet

    vectors = scan_labeled_vectors(scan_table(spark, f"{sf001}/pixel_train_lines.parquet"))
    sink_parquet(vectors, scratch + "/p", single_file=True)
    assert len(glob.glob(scratch + "/p/part-*.parquet")) == 1
    back = spark.read.parquet(scratch + "/p")
    assert back.schema == vectors.schema

    def arrays(df):
        return as_bag(df.select("file", "line_no", "label", vector_to_array("features")).collect())

    assert arrays(back) == arrays(vectors)
