"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

import csv
import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabml.functions import (
    date_parts,
    field_count_kept,
    field_count_trimmed,
    hour_bucket,
    log10_price,
    mask_quoted_delimiters,
    replace_tokens,
    safe_double,
    split_outside_quotes,
    vectorize,
    weekend_flag,
)


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_mask_examples(spark):
    out = one(spark, [('a,"b, c",d,"e,f"',), ('a,"b,c',), ("",), ("plain,text",)], "l string",
              mask_quoted_delimiters("l"))
    assert out == ["a,b__OR__ c,d,e__OR__f", 'a,"b,c', "", "plain,text"]


def _mask_by_regex(line: str) -> str:
    return re.sub(r'"([^"]*)"', lambda m: m.group(1).replace(",", "__OR__"), line)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"', max_size=12), min_size=1, max_size=8))
def test_mask_matches_shortest_span_regex(spark, lines):
    out = one(spark, [(x,) for x in lines], "l string", mask_quoted_delimiters("l"))
    assert out == [_mask_by_regex(x) for x in lines]


def test_replace_tokens_is_case_sensitive(spark):
    out = one(spark, [("x,Saturday,y",), ("saturday",), ("Sundays",), ("none",)], "l string",
              replace_tokens("l"))
    assert out == ["x,__DOW__,y", "saturday", "__DOW__s", "none"]


def test_field_counts(spark):
    rows = [("a,b,,",), ("",), ("a,,b",), ("a,b,c",)]
    assert one(spark, rows, "l string", field_count_trimmed("l")) == [2, 1, 3, 3]
    assert one(spark, rows, "l string", field_count_kept("l")) == [4, 1, 3, 3]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.text(alphabet="ab ,\n", max_size=5), min_size=1, max_size=4),
                min_size=1, max_size=5))
def test_split_outside_quotes_matches_csv_module(spark, records):
    lines = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_ALL, lineterminator="").writerow(fields)
        lines.append(buf.getvalue().replace("\n", " "))
    out = one(spark, [(x,) for x in lines], "l string", split_outside_quotes("l"))
    expected = [[f'"{f.replace(chr(10), " ")}"' for f in fields] for fields in records]
    assert [list(x) for x in out] == expected


def test_date_parts_roll_over_and_buckets(spark):
    # made-up report dates, two of them impossible calendar days
    df = spark.createDataFrame([("2015-05-13 23:53:00",), ("2015-01-03 02:59:59",),
                                ("2014-04-31 10:00:00",), ("2016-02-30 21:00:00",)], "d string")
    parts = date_parts("d")
    rows = df.select(parts["dayOfMonth"], parts["month"], parts["hr"], hour_bucket(parts["hr"])).collect()
    assert [tuple(r) for r in rows] == [(13.0, 4.0, 23.0, 7.0), (3.0, 0.0, 2.0, 0.0),
                                        (1.0, 4.0, 10.0, 3.0), (1.0, 2.0, 21.0, 7.0)]


def test_bad_date_fails(spark):
    df = spark.createDataFrame([("13/05/2015 10:00",)], "d string")
    with pytest.raises(PySparkException):
        df.select(date_parts("d")["hr"]).collect()


def test_weekend_flag_reads_text_exactly(spark):
    out = one(spark, [("Saturday",), ("Sunday",), ("saturday",), ("Sunday ",), (None,)], "w string",
              weekend_flag("w"))
    assert out == [1.0, 1.0, 0.0, 0.0, 0.0]


def test_safe_double_text(spark):
    out = one(spark, [(None,), ("null",), ("2.5",)], "v string", safe_double("v", 1.0, is_text=True))
    assert out == [1.0, 1.0, 2.5]
    with pytest.raises(PySparkException):
        one(spark, [("abc",)], "v string", safe_double("v", 1.0, is_text=True))


def test_log_price(spark):
    out = one(spark, [(None,), (100.0,), (0.0,), (-3.0,)], "p double", log10_price("p"))
    assert out == [0.0, 2.0, None, None]


def test_vectorize_parses_text_and_rejects_null(spark):
    df = spark.createDataFrame([("1.5", 2)], "a string, b int")
    assert one(spark, [("1.5", 2)], "a string, b int",
               vector_to_array(vectorize(["a", "b"], text_slots=(0,)))) == [[1.5, 2.0]]
    with pytest.raises(PySparkException):
        df.select(vectorize([F.lit(None).cast("double"), "b"])).collect()


def test_a_carriage_return_is_a_field_of_its_own(spark):
    row = spark.createDataFrame([("a,b,\r", "a,b,,")], "x string, y string")
    assert tuple(row.select(field_count_trimmed("x"), field_count_trimmed("y")).first()) == (3, 2)
