"""Secrets in text: known formats, and candidate strings whose characters look random.

Known formats are key assignments (``assign``), cloud access keys (``access``) and long runs of
hexadecimal digits (``hex``).  Any other long string of letters and digits is a candidate: a
window slides over it, the entropy of the characters in the window is kept up to date from
their counts, and a string with a window above the limit of its character class is reported
as ``random``.  Spans are counted in code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.columns import bind, running

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
          r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
# A candidate is 20 or more characters of base-64 text that hold a digit and a letter, or letters or digits alone.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?:(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
             r"|(?:[A-Za-z]{20,}|[0-9]{20,})(?![A-Za-z0-9+/_=-]))")
WINDOW = 20
# Entropy limits in bits per character of a window, by the class of a candidate's characters.
# Letters alone may be a long word, which stays below their limit.
LIMITS = {"letters": 3.9, "digits": 2.6, "digits_and_hex": 3.0, "one_case": 3.5, "mixed": 3.7}
# Strings that are random by design but no secrets: checksums named as such, UUIDs, placeholders.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"(?i)example|sample|placeholder|dummy",
           r"^sha(256|384|512)-", r"^(.)\1+$")


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern as ``array<struct<start, match>>``.

    The text between matches gives their positions: a match starts after all gaps and
    matches before it.
    """
    def placed(found: Column) -> Column:
        sizes = F.transform(found, lambda m: F.length(m["gap"]) + F.coalesce(F.length(m["match"]), F.lit(0)))
        starts = bind(sizes, lambda x: running(x, F.lit(0), lambda total, size: total + size))
        every = F.zip_with(found, starts, lambda m, at: F.struct((at + F.length(m["gap"])).alias("start"), m["match"].alias("match")))
        return F.filter(every, lambda m: m["match"].isNotNull())

    found = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.when(text.rlike(pattern), bind(found, placed)).otherwise(F.array().cast("array<struct<start:int,match:string>>"))


def apart(candidates: Column, spans: Column) -> Column:
    """The candidates ``(start, match)`` that overlap none of the spans.  Both lie in one order of
    start, where the furthest end before and the nearest start after a candidate decide."""
    far = F.lit((1 << 31) - 1)
    marks = F.array_sort(F.concat(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast("string").alias("match"))),
        F.transform(candidates, lambda m: F.struct(m["start"].alias("start"), (m["start"] + F.length(m["match"])).alias("end"),
                                                   m["match"].alias("match")))))

    def free(marks: Column) -> Column:
        ends = running(F.transform(marks, lambda m: F.when(m["match"].isNull(), m["end"]).otherwise(0)), F.lit(0), lambda a, b: F.greatest(a, b))
        starts = F.reverse(running(F.reverse(F.transform(marks, lambda m: F.when(m["match"].isNull(), m["start"]).otherwise(far))),
                                   far, lambda a, b: F.least(a, b)))
        judged = F.zip_with(marks, F.arrays_zip(ends.alias("before"), starts.alias("after")), lambda m, near: F.struct(
            m["start"].alias("start"), m["match"].alias("match"),
            ((near["before"] <= m["start"]) & (near["after"] >= m["end"])).alias("free")))
        return F.transform(F.filter(judged, lambda m: m["match"].isNotNull() & m["free"]),
                           lambda m: F.struct(m["start"].alias("start"), m["match"].alias("match")))

    return F.when((F.size(candidates) > 0) & (F.size(spans) > 0), bind(marks, free)).otherwise(candidates)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``window`` consecutive
    characters (of all characters, if there are fewer).

    One pass: the character that enters and the one that leaves change two counts, and with
    them the sum of n log n, from which the entropy follows.
    """
    width = F.least(F.length(value), F.lit(window))

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(F.lit(0.0))

    def count(counts: Column, char: Column) -> Column:
        return F.coalesce(F.element_at(counts, char), F.lit(0))

    def put(counts: Column, char: Column, change: int) -> Column:
        other = F.map_filter(counts, lambda k, _: k != char)
        return F.map_concat(other, F.create_map(char, count(counts, char) + change))

    def step(chars: Column, acc: Column, i: Column) -> Column:
        enters, leaves = F.get(chars, i), F.get(chars, i - width)
        n_in = count(acc["counts"], enters)
        grown = F.struct(put(acc["counts"], enters, 1).alias("counts"),
                         (acc["sum"] + weight(n_in + 1) - weight(n_in)).alias("sum"))
        full = bind(grown, lambda g: F.when(i < width, g).otherwise(F.struct(
            put(g["counts"], leaves, -1).alias("counts"),
            (g["sum"] + weight(count(g["counts"], leaves) - 1) - weight(count(g["counts"], leaves))).alias("sum"))))
        return bind(full, lambda g: F.struct(
            g["counts"].alias("counts"), g["sum"].alias("sum"),
            F.when(i >= width - 1, F.greatest(acc["best"], F.log2(width.cast("double")) - g["sum"] / width))
            .otherwise(acc["best"]).alias("best")))

    start = F.struct(F.create_map().cast("map<string,int>").alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    largest = bind(F.split(value, ""), lambda chars: F.aggregate(
        F.sequence(F.lit(0), F.length(value) - 1), start, lambda acc, i: step(chars, acc, i), lambda acc: acc["best"]))
    return F.when(F.length(value) > 0, largest).otherwise(F.lit(0.0))


def _spans(matches: Column, kind: str, score: float = 1.0) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
        (m["start"] + F.length(m["match"])).alias("end"), F.lit(kind).alias("kind"), F.lit(score).alias("score")))


def find_secrets(df: DataFrame, text: str = "text", into: str = "secrets",
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``df`` with ``into``: start, end, kind and score of each secret in ``text``, by start,
    then by kind in the order of ``KINDS``.

    Known formats always stay.  A random-looking string is left out where it overlaps one of
    them or matches an ``allowed`` pattern; its score is its entropy over the possible
    maximum.  Null and empty texts have no secrets.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    assign = F.filter(located(whole, ASSIGN), lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 1)) >= 6)
    access = F.filter(located(whole, ACCESS), lambda m: F.length(m["match"]) >= 20)
    known = F.concat(_spans(assign, "assign"), _spans(access, "access"), _spans(located(whole, HEX), "hex"))

    def limit(match: Column) -> Column:
        return (F.when(match.rlike("^[A-Za-z]+$"), LIMITS["letters"]).when(match.rlike("^[0-9]+$"), LIMITS["digits"])
                .when(match.rlike("^[0-9a-fA-F-]+$"), LIMITS["digits_and_hex"])
                .when(match.rlike("[a-z]") & match.rlike("[A-Z]"), LIMITS["mixed"]).otherwise(LIMITS["one_case"]))

    def suspicious(m: Column) -> Column:
        suppressed = F.lit(False)
        for pattern in allowed:
            suppressed = suppressed | m["match"].rlike(pattern)
        return ~suppressed

    with_known = df.withColumn(into, F.struct(known.cast(SPAN).alias("known"), located(whole, CANDIDATE).alias("candidates")))
    spans, candidates = F.col(into)["known"], F.col(into)["candidates"]
    scored = F.transform(F.filter(apart(candidates, spans), suspicious), lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index("random")).alias("rank"),
        (m["start"] + F.length(m["match"])).alias("end"), F.lit("random").alias("kind"),
        (window_entropy(m["match"]) - limit(m["match"])).alias("score")))
    random = F.transform(F.filter(scored, lambda s: s["score"] > 0), lambda s: s.withField(
        "score", F.least(F.lit(1.0), 0.5 + s["score"])))
    return with_known.withColumn(into, F.array_sort(F.concat(spans, random.cast(SPAN))))
