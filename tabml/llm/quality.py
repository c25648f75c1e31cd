"""Quality rules: counts over each document, and lines that too many documents of a host share.

Menus, notices and other boilerplate repeat from page to page.  Lines are normalised and
hashed, the distinct documents holding each line are counted per host, and lines above the
limit are taken out.  A document that loses most of its words this way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.columns import bind, copy_key, lowered
from tabml.sources.sinks import cut_lineage

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def blank_separated(text: Column) -> Column:
    """The words of a text: runs of anything but spaces, tabs and line ends."""
    return F.array_remove(F.split(text, BLANK), "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words stand inside a run of ``window`` words that the text has more than once,
    its first occurrence included.

    Runs are compared by 64-bit hash: sorting (hash, position) brings equal runs together,
    and the positions of the repeated ones, sorted again, give the words they cover.
    """
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - window),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
    longs = F.array().cast("array<bigint>")

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeated = bind(placed, lambda p: F.transform(F.filter(p, lambda x, i: (
            F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False)))), lambda x: x["at"]))
        return F.aggregate(F.sort_array(repeated), F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
                           lambda acc, at: F.struct((acc["n"] + F.least(F.lit(window), at - acc["last"])).alias("n"),
                                                    at.alias("last")), lambda acc: acc["n"])

    return bind(F.when(F.size(words) > window, runs).otherwise(longs), lambda r: F.when(
        F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(F.lit(0)))


def normalized(line: Column) -> Column:
    """A line with letters lower-cased, digits read as 0 and blanks joined."""
    return F.trim(F.regexp_replace(F.translate(lowered(line), "123456789", "000000000"), BLANK, " "))


def normalized_lines(text: Column) -> Column:
    """Lines with a word, in order, as ``array<struct<line, words>>``: the hash of the normalized line
    and its number of words."""
    plain = F.transform(F.split(text, "\n"), normalized)
    return F.transform(F.filter(plain, lambda x: x != ""), lambda x: F.struct(
        F.xxhash64(x).alias("line"), F.size(F.split(x, " ")).alias("words")))


def boilerplate(df: DataFrame, host: Column, text: Column, max_documents: int) -> DataFrame:
    """``(host, copy, boilerplate_words, boilerplate_lines)`` of the texts that hold lines found in more than
    ``max_documents`` documents of their host: the words in these lines, and their hashes.
    ``copy`` is the text's ``copy_key``."""
    found = df.select(host.alias("host"), copy_key(text).alias("copy"), F.posexplode(normalized_lines(text)))
    # copies of a text fall together here; one very common line is still spread over its texts
    placed = found.groupBy("host", "copy", "pos", "col").agg(F.count(F.lit(1)).alias("documents"))
    lines = cut_lineage(placed.groupBy("host", "copy", "col.line").agg(
        F.sum("col.words").alias("words"), F.max("documents").alias("documents")))
    common = lines.groupBy("host", "line").agg(F.sum("documents").alias("n")).where(F.col("n") > max_documents)
    return (lines.join(common.select("host", "line"), ["host", "line"]).groupBy("host", "copy").agg(
        F.sum("words").alias("boilerplate_words"), F.collect_list("line").alias("boilerplate_lines")))


def without_lines(text: Column, hashes: Column) -> Column:
    """A text without the lines that, normalized, have one of these hashes."""
    left = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(hashes, F.xxhash64(normalized(x))))
    return F.when(F.size(hashes) > 0, F.array_join(left, "\n")).otherwise(text)


def document_quality(df: DataFrame, host: str = "source", text: str = "text", into: str = "quality",
                     max_documents: int = 100, min_left: float = 0.3, min_words: int = 50, return_text: bool = False) -> DataFrame:
    """``df`` with ``into``, a struct of counts and verdicts for each row.

    * ``n_words``, ``word_chars`` (their characters), ``n_symbols``, ``n_dup_lines`` (lines with a
      word that equal an earlier line), ``n_repeat_words`` (see :func:`repeated_words`);
    * ``base_failed``: fewer than ``min_words`` words, or more than half of them repeated;
    * ``boilerplate_words``: words in lines that more than ``max_documents`` documents of the same
      host hold; with ``return_text`` also ``text_left``, the text without these lines, for which
      whole texts are shuffled;
    * ``kept``: not failed, and at least ``min_left`` of the words are left without boilerplate.

    A null text has no words and fails; rows without a host form a host of their own.
    """
    whole, owner = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(host).cast("string"), F.lit(""))
    counted = (df.withColumn(into, blank_separated(whole)).withColumn(into, F.struct(
        owner.alias("host"), copy_key(whole).alias("copy"), F.size(into).cast("long").alias("n_words"),
        F.length(F.array_join(into, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
             lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col(into)).cast("long").alias("n_repeat_words"))))
    removed = boilerplate(df, owner, whole, max_documents)
    q = F.col(into)
    failed = (q["n_words"] < min_words) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    lost = F.coalesce(removed["boilerplate_words"], F.lit(0))
    joined = counted.join(removed, (q["host"] == removed["host"]) & (q["copy"] == removed["copy"]), "left")
    return joined.select(*[df[c] for c in df.columns if c.lower() != into.lower()], F.struct(
        *[q[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), lost.alias("boilerplate_words"),
        *([without_lines(df[text], F.coalesce(removed["boilerplate_lines"], F.array().cast("array<bigint>"))).alias("text_left")]
          if return_text else []),
        (~failed & (q["n_words"] - lost >= min_left * q["n_words"])).alias("kept")).alias(into))
