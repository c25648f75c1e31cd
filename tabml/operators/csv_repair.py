"""Repair and validation of CSV exports whose quoted fields span lines.

Input is a line table ``(file, line_no, line)``.  Within a file, a line starts a
record when the number of ``"`` characters on all earlier lines is even.  A
record is its start line plus the lines up to the next start.

The running quote count is computed in chunks of ``chunk_lines`` lines: a small
per-chunk table (one row per chunk) carries the counts of earlier chunks, and a
window ordered by ``line_no`` runs only inside each chunk.  The same two-level
scheme carries the latest record start and field start across chunk borders.
No step groups a whole file, so one huge export is still spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions.text import count_char, field_count_kept, split_outside_quotes
from tabml.sources.sinks import broadcast_if_small, cut_lineage
from tabml.sources.text import file_headers

DEFAULT_CHUNK_LINES = 1 << 18
DEFAULT_MAX_OPEN_LINES = 1000

# Rejection reasons, in the order they are tested.
REASONS = ("unfinished_record", "open_too_long", "quote_in_field",
           "too_many_fields", "too_few_fields")


@dataclass
class RepairResult:
    """All outputs of one repair pass over a line table."""

    records: DataFrame      # file, first_line, record: every closed record but the header
    rejected: DataFrame     # file, first_line, reason
    valid: DataFrame        # file, first_line, record: records not rejected


def assign_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
                   materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Tag each line with ``first_line`` (its record's start line) and ``field_id``
    (the line where the quoted field open at its end began).

    The tags are narrow (no text): ``file, line_no, nonempty, open_end,
    first_line, field_id``.  With ``materialize`` they are checkpointed, so the
    windows run once and later steps read the saved tags instead of scanning
    the text again.  Also returns a per-file table ``file, total_quotes, last_start``.
    """
    base = lines.select(
        "file", "line_no",
        (F.length("line") > 0).alias("nonempty"),
        count_char("line", '"').alias("q"),
        # Quotes that open or close a field: escaped pairs "" do neither.
        count_char(F.replace(F.col("line"), F.lit('""'), F.lit("")), '"').alias("qn"),
        F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)).alias("chunk"),
    )
    chunk_q = base.groupBy("file", "chunk").agg(F.sum("q").alias("cq"))
    prior = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    q_off = chunk_q.select("file", "chunk", F.coalesce(F.sum("cq").over(prior), F.lit(0)).alias("q_off"))

    inner = Window.partitionBy("file", "chunk").orderBy("line_no")
    before = F.col("q_off") + F.coalesce(
        F.sum("q").over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    tagged = base.join(q_off, ["file", "chunk"]).withColumn("before", before)
    tagged = tagged.withColumn("start", F.col("before") % 2 == 0)
    tagged = tagged.withColumn("open_end", (F.col("before") + F.col("q")) % 2 == 1)
    tagged = tagged.withColumn("fstart", F.col("start") | (F.col("qn") > 0))
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = tagged.withColumn("start_in_chunk", F.max(F.when(F.col("start"), F.col("line_no"))).over(upto))
    tagged = tagged.withColumn("fstart_in_chunk", F.max(F.when(F.col("fstart"), F.col("line_no"))).over(upto))
    tagged = tagged.select("file", "chunk", "line_no", "nonempty", "open_end", "start", "fstart",
                           "start_in_chunk", "fstart_in_chunk")
    if materialize:
        tagged = cut_lineage(tagged)

    chunk_marks = tagged.groupBy("file", "chunk").agg(
        F.max(F.when(F.col("start"), F.col("line_no"))).alias("cs"),
        F.max(F.when(F.col("fstart"), F.col("line_no"))).alias("cf"),
    )
    carry = chunk_marks.select(
        "file", "chunk",
        F.max("cs").over(prior).alias("carry_start"),
        F.max("cf").over(prior).alias("carry_fstart"),
    )
    out = tagged.join(carry, ["file", "chunk"]).select(
        "file", "line_no", "nonempty", "open_end",
        F.coalesce("start_in_chunk", "carry_start").alias("first_line"),
        F.coalesce("fstart_in_chunk", "carry_fstart").alias("field_id"),
    )
    file_info = chunk_q.groupBy("file").agg(F.sum("cq").alias("total_quotes")).join(
        chunk_marks.groupBy("file").agg(F.max("cs").alias("last_start")), "file"
    )
    return out, file_info


def repair_csv(lines: DataFrame, max_open_lines: int = DEFAULT_MAX_OPEN_LINES,
               chunk_lines: int = DEFAULT_CHUNK_LINES, materialize: bool = False,
               materialize_judged: bool = False, line_break: str = "",
               keep_inner_quotes: bool = False, keep_blank_lines: bool = False) -> RepairResult:
    """Reassemble multi-line records and validate them.

    Record text is the record's lines joined by ``line_break`` (by default nothing, which
    joins the words at a break too), then every ``""`` deleted unless
    ``keep_inner_quotes``.  Blank lines inside a record are dropped unless
    ``keep_blank_lines``.  The final record of a file whose quote never closes is
    rejected as unfinished and not returned as a record.  With ``materialize``
    the narrow line tags are checkpointed once, so the text is scanned three
    times in all (chunk quote counts, tags, assembly).  With
    ``materialize_judged`` the judged records are checkpointed too, for callers
    that read both the valid and the rejected records.
    """
    tagged, file_info = assign_records(lines, chunk_lines, materialize)
    headers = file_headers(lines).select("file", field_count_kept("header").alias("ncols"))

    unfinished = file_info.where(F.col("total_quotes") % 2 == 1).select(
        "file", F.col("last_start").alias("first_line"), F.lit("unfinished_record").alias("reason")
    )
    # Ends of non-empty lines inside each quoted field; an aggregate, not a collection.
    open_runs = (
        tagged.where(F.col("open_end") & F.col("nonempty"))
        .groupBy("file", "first_line", "field_id").agg(F.count(F.lit(1)).alias("open_lines"))
        .groupBy("file", "first_line").agg(F.max("open_lines").alias("open_lines"))
    )
    too_long = open_runs.where(F.col("open_lines") >= max_open_lines).select(
        "file", "first_line", F.lit("open_too_long").alias("reason")
    )

    # Text enters only here: lines joined with their record tags.
    # A line that starts a record and ends outside quotes is the whole record.
    record_of = tagged.where(F.col("nonempty") | F.lit(keep_blank_lines)).select(
        "file", "line_no", "first_line",
        ((F.col("first_line") == F.col("line_no")) & ~F.col("open_end")).alias("alone"))
    closed = (lines.where((F.length("line") > 0) | F.lit(keep_blank_lines)).select("file", "line_no", "line")
              .join(record_of, ["file", "line_no"])
              .join(unfinished.select("file", "first_line"), ["file", "first_line"], "left_anti"))
    too_long = too_long.join(unfinished.select("file", "first_line"), ["file", "first_line"], "left_anti")
    # Every closed record, for callers that want the repaired text of all of them.
    records = _assemble(closed, line_break, keep_inner_quotes)
    # Validation never assembles records already rejected as open too long, so
    # no group here holds a field open across maxOpenLines lines or more.
    short = _assemble(closed.join(too_long.select("file", "first_line"), ["file", "first_line"], "left_anti"),
                      line_break, keep_inner_quotes)

    fields = split_outside_quotes(F.replace("record", F.lit('""'), F.lit("")))
    bad_quote = F.exists(
        fields, lambda f: (F.instr(f, '"') > 0) & ~f.rlike(r'\A"[^"]*"\z')
    )
    n = F.size(fields)
    reason = (
        F.when(bad_quote, F.lit("quote_in_field"))
        .when(n > F.col("ncols"), F.lit("too_many_fields"))
        .when(n < F.col("ncols"), F.lit("too_few_fields"))
    )
    judged = short.join(broadcast_if_small(headers), "file").select(
        "file", "first_line", "record", reason.alias("reason"))
    if materialize_judged:
        judged = cut_lineage(judged)
        unfinished = cut_lineage(unfinished)
        too_long = cut_lineage(too_long)
    rejected = unfinished.unionByName(too_long).unionByName(
        judged.where(F.col("reason").isNotNull()).select("file", "first_line", "reason")
    )
    valid = judged.where(F.col("reason").isNull()).select("file", "first_line", "record")
    return RepairResult(records=records, rejected=rejected, valid=valid)


def _assemble(lines: DataFrame, line_break: str, keep_inner_quotes: bool) -> DataFrame:
    """``file, first_line, record``: each record's lines in order, joined by ``line_break``,
    every ``""`` deleted unless kept; the header record and empty records dropped.

    A line that is a whole record passes straight through; only records that span
    lines are grouped."""
    body = lines.where(F.col("first_line") != 1)
    whole = body.where("alone").select("file", "first_line", F.col("line").alias("record"))
    spanning = (
        body.where("not alone").groupBy("file", "first_line")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
        .select("file", "first_line",
                F.array_join(F.transform("parts", lambda p: p["line"]), line_break).alias("record"))
    )
    records = whole.unionByName(spanning)
    if not keep_inner_quotes:
        records = records.withColumn("record", F.replace("record", F.lit('""'), F.lit("")))
    return records.where(F.length("record") > 0)


def parse_records(records: DataFrame, names: list[str], types: dict[str, str],
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Read repaired records as CSV rows: fields split at commas outside quotes,
    outer quotes removed, inner pairs read as one quote, an empty field (quoted or not)
    null, then cast to ``types``.  The columns ``keep`` stay in front."""
    fields = split_outside_quotes("record")
    cols = []
    for i, name in enumerate(names):
        raw = fields.getItem(i)
        quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) > 1)
        inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
        text = F.when(quoted, inner).otherwise(raw)
        cols.append(F.nullif(text, F.lit("")).cast(types.get(name, "string")).alias(name))
    return records.select(*keep, *cols)
