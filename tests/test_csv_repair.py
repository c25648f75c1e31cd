"""Multi-line CSV repair and validation on hand-made exports, including records
that cross chunk borders."""

from __future__ import annotations

import glob

import pytest

from tabml.operators.csv_repair import assign_records, parse_records, repair_csv

HEADER = "id,text,tag"


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def run(spark, files, **kw):
    res = repair_csv(lines_df(spark, files), **kw)
    records = {(r.file, r.first_line): r.record for r in res.records.collect()}
    rejected = {(r.file, r.first_line): r.reason for r in res.rejected.collect()}
    valid = {(r.file, r.first_line) for r in res.valid.collect()}
    return records, rejected, valid


# A made-up export for the test, deliberately broken in the ways real exports are.
CASES = [
    HEADER,
    '1,"a',             # 2: record spans two lines; words fuse
    'b, c",x',
    '2,"{""k"":""v""}",x',   # 4: escaped quotes vanish
    '3,"",x',           # 5: empty quoted field
    "4,a,",             # 6: trailing empty field is a valid record
    "",                 # 7: blank line between records
    "5,a,b,c",          # 8: too many fields
    "6,a",              # 9: too few
    '7,a"b"c,x',        # 10: quotes inside an unquoted field
    '8,"a"b,x',         # 11: text after the closing quote
]


@pytest.mark.parametrize("chunk", [1 << 18, 2, 3])
def test_repair_cases(spark, chunk):
    records, rejected, valid = run(spark, {"f": CASES}, chunk_lines=chunk)
    assert records[("f", 2)] == '1,"ab, c",x'
    assert records[("f", 4)] == '2,"{k:v}",x'
    assert records[("f", 5)] == "3,,x"
    assert records[("f", 6)] == "4,a,"
    assert ("f", 7) not in records and ("f", 1) not in records
    assert rejected == {("f", 8): "too_many_fields", ("f", 9): "too_few_fields",
                        ("f", 10): "quote_in_field", ("f", 11): "quote_in_field"}
    assert valid == {("f", 2), ("f", 4), ("f", 5), ("f", 6)}


@pytest.mark.parametrize("chunk", [1 << 18, 2])
def test_unfinished_and_open_too_long(spark, chunk):
    # made-up exports: one ends inside a quote, one holds a field open for three lines
    files = {
        "g": [HEADER, '9,"open', "more"],
        "h": [HEADER, '10,"a', "b", "c", 'd",x', "11,ok,y"],
    }
    records, rejected, valid = run(spark, files, max_open_lines=2, chunk_lines=chunk)
    assert rejected[("g", 2)] == "unfinished_record"
    assert ("g", 2) not in records
    assert rejected[("h", 2)] == "open_too_long"
    assert records[("h", 2)] == '10,"abcd",x'
    assert valid == {("h", 6)}
    # every record is either returned or rejected, never both
    assert not (valid & set(rejected))


def test_line_breaks_other_than_newline_stay_inside_fields(spark):
    # made-up records whose quoted text holds a carriage return, a next-line sign or U+0001
    odd = ["a\rb", "a\u0085b", "a\u2028b", "a\u0001,b", "a\u0001sb"]
    rows = spark.createDataFrame([(f'{i},"{text}",x',) for i, text in enumerate(odd)], "record string")
    parsed = parse_records(rows, ["id", "text", "tag"], {"id": "int"})
    assert {r["id"]: r["text"] for r in parsed.collect()} == dict(enumerate(odd))


def test_text_after_a_closing_quote_is_rejected_even_if_it_is_a_carriage_return(spark):
    # made-up export: the last field ends with a carriage return after its quote
    _, rejected, valid = run(spark, {"f": [HEADER, '1,a,"x"\r', '2,a,"x"']})
    assert rejected == {("f", 2): "quote_in_field"} and valid == {("f", 3)}


def test_chunk_tables_are_joined_without_broadcast_hints(spark):
    tags, _ = assign_records(lines_df(spark, {"f": CASES}))
    assert "broadcast" not in tags._jdf.queryExecution().logical().toString().lower()


def test_line_breaks_can_be_replaced_and_inner_quotes_kept(spark):
    # made-up export with a break and a quoted word inside a field
    lines = lines_df(spark, {"f": [HEADER, '1,"a ""b""', 'c, d",x', '2,"",y']})
    result = repair_csv(lines, line_break=" ", keep_inner_quotes=True)
    assert {r.first_line: r.record for r in result.valid.collect()} == {2: '1,"a ""b"" c, d",x', 4: '2,"",y'}
    parsed = parse_records(result.valid, ["id", "text", "tag"], {"id": "int"}).orderBy("id").collect()
    assert [tuple(r) for r in parsed] == [(1, 'a "b" c, d', "x"), (2, None, "y")]
