"""Cleaning of delimited text lines ``(file, line_no, line)``: header removal,
quote masking, width filtering, labeling and field extraction.

Each file's header is its line 1.  Headers form a table of one row per file,
which is broadcast to the lines; nothing is grouped by file, so a file of any
size is processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tabml.functions.numeric import (
    DATE_PATTERN,
    calendar_day,
    calendar_seconds,
    calendar_time,
    date_parts,
    hour_bucket,
    weekend_flag,
)
from tabml.functions.text import (
    count_char,
    field_count_kept,
    field_count_trimmed,
    mask_quoted_delimiters,
    replace_tokens,
    split_outside_quotes,
)
from tabml.sources.sinks import broadcast_if_small, cut_lineage
from tabml.sources.text import file_headers

# Column names of an incident export, as its header names them.
INCIDENT_LABEL = "Category"
INCIDENT_FIELDS = ("Dates", "DayOfWeek", "PdDistrict", "X", "Y")
REPORT_COLUMNS = ("Dates", "Category", "Descript", "DayOfWeek", "PdDistrict", "Resolution", "Address", "X", "Y", "Id")
NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def with_headers(lines: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Attach each file's ``header``, its ``width`` and the 0-based position
    ``pos_<name>`` of each named column (-1 when absent)."""
    headers = file_headers(lines)
    hsplit = F.split(F.col("header"), ",", -1)
    headers = headers.select(
        "file",
        "header",
        F.size(hsplit).alias("width"),
        *[(F.array_position(hsplit, n) - 1).cast("int").alias(f"pos_{n}") for n in names],
    )
    # One row per file; joining on the file would put a whole file in one task.
    return lines.join(broadcast_if_small(headers), "file")


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Drop every line equal to its file's header, wherever it occurs."""
    return with_headers(lines).where(F.col("line") != F.col("header")).select(lines.columns)


def drop_lines_with_prefix(lines: DataFrame, prefix: str, line_col: str = "line") -> DataFrame:
    """Drop every line starting with ``prefix``."""
    return lines.where(~F.col(line_col).startswith(prefix))


def mask_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, masked``: every line with quoted commas hidden."""
    return lines.select("file", "line_no", mask_quoted_delimiters("line").alias("masked"))


def replace_weekdays(lines: DataFrame) -> DataFrame:
    """``file, line_no, replaced``: weekday names replaced by ``__DOW__``."""
    return lines.select("file", "line_no", replace_tokens("line").alias("replaced"))


def _field(row: Column, pos_col: str) -> Column:
    return F.element_at(F.split(row, ",", -1), F.col(pos_col) + 1)


def labeled_lines(lines: DataFrame, label: str, names: Sequence[str]) -> DataFrame:
    """Labeled lines with their header columns: ``row`` (masked line), ``label``,
    ``header``, ``width`` and ``pos_<name>`` for ``label`` and each of ``names``."""
    withh = with_headers(lines, [label, *names])
    masked = withh.where(F.col("line") != F.col("header")).withColumn(
        "row", mask_quoted_delimiters("line")
    )
    kept = masked.where(field_count_trimmed("row") == F.col("width"))
    return kept.withColumn("label", _field(F.col("row"), f"pos_{label}"))


def label_rows(lines: DataFrame, label: str = INCIDENT_LABEL) -> DataFrame:
    """``file, line_no, label, row``: header lines dropped, quoted commas masked,
    lines of the header's width kept, labeled by the ``label`` field."""
    return labeled_lines(lines, label, ()).select("file", "line_no", "label", "row")


def labeled_fields(lines: DataFrame, label: str = INCIDENT_LABEL) -> DataFrame:
    """Labeled lines with ``district, dayOfWeek, xCoord, yCoord`` and the raw ``dates`` text."""
    df = labeled_lines(lines, label, INCIDENT_FIELDS)
    return df.select(
        "file", "line_no", "label", "row",
        _field(F.col("row"), "pos_PdDistrict").alias("district"),
        _field(F.col("row"), "pos_DayOfWeek").alias("dayOfWeek"),
        _field(F.col("row"), "pos_X").cast("double").alias("xCoord"),
        _field(F.col("row"), "pos_Y").cast("double").alias("yCoord"),
        _field(F.col("row"), "pos_Dates").alias("dates"),
    )


def address_history(lines: DataFrame, label: str = INCIDENT_LABEL) -> DataFrame:
    """``file, line_no, label, earlierReports, topLabel, topShare`` for every labeled line: how many
    reports its address had at strictly earlier times, their most frequent label (of equally
    frequent ones the first in order) and its share.  Equal lines count once.

    A label's running count never falls, so the most frequent label so far is the one with the
    largest running count met so far.  Running counts and maxima are carried from day to day in
    tables of one row per address and day, and windows run within a day, over one row per second
    and label at most: an address with a large share of all reports is spread over its days.
    """
    rows = labeled_lines(lines, label, ("Dates", "Address")).select(
        "file", "line_no", "label", "row", _field(F.col("row"), "pos_Address").alias("address"),
        calendar_seconds(_field(F.col("row"), "pos_Dates")).alias("time"))
    rows = cut_lineage(rows.withColumn("day", F.floor(F.col("time") / 86400)).withColumn("same", F.xxhash64("row", F.length("row"))).drop("row"))

    def until(keys: list[str], order: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def before(keys: list[str], order: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    counted = rows.dropDuplicates(["same", "address", "time", "label"]).groupBy("address", "label", "day", "time").agg(
        F.count("time").alias("n"))
    daily = counted.groupBy("address", "label", "day").agg(F.sum("n").alias("n")).select(
        "address", "label", "day", F.coalesce(F.sum("n").over(before(["address", "label"], "day")), F.lit(0)).alias("earlier"))
    running = counted.join(daily, ["address", "label", "day"]).withColumn(
        "count", F.col("earlier") + F.sum("n").over(until(["address", "label", "day"], "time")))
    seconds = running.groupBy("address", "day", "time").agg(
        F.sum("n").alias("n"), F.min(F.struct((-F.col("count")).alias("fewer"), "label")).alias("top"))
    days = seconds.groupBy("address", "day").agg(F.sum("n").alias("n"), F.min("top").alias("top"))
    carried = days.select("address", "day", F.sum("n").over(before(["address"], "day")).alias("day_n"),
                          F.min("top").over(before(["address"], "day")).alias("day_top"))
    within = before(["address", "day"], "time")
    known = seconds.select("address", "day", "time", F.sum("n").over(within).alias("n"), F.min("top").over(within).alias("top")).join(
        carried, ["address", "day"]).select(
        "address", "time", (F.coalesce("n", F.lit(0)) + F.coalesce("day_n", F.lit(0))).alias("earlierReports"),
        F.least("top", "day_top").alias("top"))
    return rows.join(known, ["address", "time"]).select(
        "file", "line_no", "label", "earlierReports", F.col("top.label").alias("topLabel"),
        (-F.col("top.fewer") / F.col("earlierReports")).alias("topShare"))


def extract_fields(lines: DataFrame, label: str = INCIDENT_LABEL) -> DataFrame:
    """``file, line_no, district, dayOfWeek, xCoord, yCoord`` by header position.

    Text fields are kept as written; a coordinate that is not a number fails the job.
    """
    return labeled_fields(lines, label).select(
        "file", "line_no", "district", "dayOfWeek", "xCoord", "yCoord"
    )


def incident_date_parts(lines: DataFrame, label: str = INCIDENT_LABEL) -> DataFrame:
    """``file, line_no, dayOfMonth, month, hr`` from the ``Dates`` field."""
    df = labeled_lines(lines, label, ("Dates",)).withColumn("dates", _field(F.col("row"), "pos_Dates"))
    parts = date_parts("dates")
    return df.select("file", "line_no", *[c.alias(n) for n, c in parts.items()])


def blank_labels(lines: DataFrame, label: str = INCIDENT_LABEL) -> DataFrame:
    """``file, line_no, line``: the labeled lines as they look before anyone has filled in their
    ``label`` field, which may be any but the last."""
    fields = F.transform(F.split("row", ",", -1), lambda x, i: F.when(i == F.col(f"pos_{label}"), F.lit("")).otherwise(x))
    return labeled_lines(lines, label, ()).select("file", "line_no", F.array_join(fields, ",").alias("line"))


def incident_features(lines: DataFrame, label: str = INCIDENT_LABEL, with_year: bool = False) -> DataFrame:
    """Raw time and place features of every labeled incident line:
    ``file, line_no, label, district, dayOfWeek, xCoord, yCoord, dayOfMonth,
    month, hr, quarter, weekend``, and the ``year`` on request."""
    df = labeled_fields(lines, label)
    parts = date_parts("dates")
    return df.select(
        "file", "line_no", "label", "district", "dayOfWeek", "xCoord", "yCoord",
        parts["dayOfMonth"].alias("dayOfMonth"),
        parts["month"].alias("month"),
        parts["hr"].alias("hr"),
        hour_bucket(parts["hr"]).alias("quarter"),
        weekend_flag("dayOfWeek").alias("weekend"),
        *([F.year(calendar_day("dates")).alias("year")] if with_year else []),
    )


def field_count_profile(lines: DataFrame, header_prefix: str = "Dates") -> DataFrame:
    """Histogram of field counts (empty pieces kept) before and after masking:
    ``stage, n_fields, lines``.  Lines starting with ``header_prefix`` are skipped."""
    body = drop_lines_with_prefix(lines, header_prefix)
    staged = body.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("stage"), field_count_kept("line").alias("n")),
                F.struct(F.lit("masked").alias("stage"),
                         field_count_kept(mask_quoted_delimiters("line")).alias("n")),
            )
        ).alias("s")
    )
    return staged.groupBy(
        F.col("s.stage").alias("stage"), F.col("s.n").cast("int").alias("n_fields")
    ).agg(F.count(F.lit(1)).alias("lines"))


def weekday_side_profile(lines: DataFrame, header_prefix: str = "Dates",
                         marker: str = "__DOW__") -> DataFrame:
    """How quoting breaks field counts on each side of the weekday column.

    Weekday names become ``marker``; side ``left`` is the text before the first
    marker (the whole line without one), side ``right`` the text between the
    first and second marker or to the end.  Rows ``stage, side, measure, value,
    lines`` for (raw, fields), (raw, quotes) and (masked, fields).
    """
    body = drop_lines_with_prefix(lines, header_prefix)
    parts = F.split(replace_tokens("line", marker=marker), marker, -1)
    sides = body.select(
        F.explode(
            F.array(
                F.struct(F.lit("left").alias("side"), parts.getItem(0).alias("text")),
                F.struct(F.lit("right").alias("side"),
                         F.when(F.size(parts) > 1, parts.getItem(1)).alias("text")),
            )
        ).alias("s")
    ).select("s.side", "s.text").where(F.col("text").isNotNull())
    measured = sides.select(
        "side",
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("stage"), F.lit("fields").alias("measure"),
                         field_count_kept("text").alias("value")),
                F.struct(F.lit("raw").alias("stage"), F.lit("quotes").alias("measure"),
                         (F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit(""))))
                         .alias("value")),
                F.struct(F.lit("masked").alias("stage"), F.lit("fields").alias("measure"),
                         field_count_kept(mask_quoted_delimiters("text")).alias("value")),
            )
        ).alias("m"),
    )
    return measured.groupBy(
        F.col("m.stage").alias("stage"), "side", F.col("m.measure").alias("measure"),
        F.col("m.value").cast("int").alias("value"),
    ).agg(F.count(F.lit(1)).alias("lines"))


def stage_row_counts(lines: DataFrame, label: str = INCIDENT_LABEL) -> DataFrame:
    """``stage, n`` for all lines, lines other than their file's header, and labeled lines,
    computed in one pass over the lines."""
    withh = with_headers(lines, [label])
    row = mask_quoted_delimiters("line")
    not_header = F.col("line") != F.col("header")
    labeled = not_header & (field_count_trimmed(row) == F.col("width"))
    agg = withh.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(not_header, 1)).alias("without_headers"),
        F.count(F.when(labeled, 1)).alias("labeled"),
    )
    return agg.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(s).alias("stage"), F.col(s).alias("n"))
                  for s in ("lines", "without_headers", "labeled")]
            )
        ).alias("r")
    ).select("r.stage", "r.n")


def judged_reports(lines: DataFrame) -> DataFrame:
    """``file, line_no, line, values, reason`` for every line that is neither blank nor its file's header.

    ``values`` are the line's fields without outer quotes, doubled quotes as one, empty ones null.
    ``reason`` is null for a valid report; else the first of ``unclosed_quote``, ``quote_in_field`` (quotes
    that neither enclose a field nor are doubled), ``field_count`` and ``bad_value`` that applies.
    """
    headers = broadcast_if_small(file_headers(lines))
    rows = lines.join(headers, "file", "left").where(
        (F.trim("line", F.lit(" \t\r")) != "") & ~F.col("line").eqNullSafe(F.col("header")))

    def inner(field: Column) -> Column:
        return F.substring(field, F.lit(2), F.length(field) - 2)

    def enclosed(field: Column) -> Column:
        return ((F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
                & ~F.contains(F.replace(inner(field), F.lit('""'), F.lit("")), F.lit('"')))

    def value(field: Column) -> Column:
        return F.nullif(F.when(field.startswith('"'), F.replace(inner(field), F.lit('""'), F.lit('"'))).otherwise(field), F.lit(""))

    rows = rows.withColumn("fields", split_outside_quotes("line"))
    rows = rows.withColumn("values", F.transform("fields", value))

    def matches(name: str, pattern: str) -> Column:
        return F.coalesce(F.get("values", F.lit(REPORT_COLUMNS.index(name))).rlike(pattern), F.lit(False))

    whole = F.get("values", F.lit(REPORT_COLUMNS.index("Id"))).try_cast("bigint").isNotNull()
    typed = matches("Dates", DATE_PATTERN) & matches("X", NUMBER) & matches("Y", NUMBER) & matches("Id", r"\A[+-]?[0-9]+\z") & whole
    reason = (F.when(count_char("line", '"') % 2 == 1, "unclosed_quote")
              .when(F.exists("fields", lambda f: F.contains(f, F.lit('"')) & ~enclosed(f)), "quote_in_field")
              .when(F.size("fields") != len(REPORT_COLUMNS), "field_count")
              .when(~typed, "bad_value"))
    return rows.select("file", "line_no", "line", "values", reason.alias("reason"))


def report_table(judged: DataFrame) -> DataFrame:
    """The valid rows of :func:`judged_reports` as typed columns after ``file`` and ``line_no``; of equal
    lines the first by file and line."""
    first = judged.where("reason is null").groupBy("line").agg(
        F.min(F.struct("file", "line_no", "values")).alias("r")).select("r.*")
    readers = {"Dates": calendar_time, "X": lambda c: c.cast("double"), "Y": lambda c: c.cast("double"),
               "Id": lambda c: c.cast("long")}
    fields = [(name, F.get("values", F.lit(i))) for i, name in enumerate(REPORT_COLUMNS)]
    return first.select("file", "line_no", *[readers.get(name, lambda c: c)(c).alias(name) for name, c in fields])
