"""String expressions for delimited text: quote masking, token markers, field counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, replaced in this order by ``replace_tokens``.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Marker that stands for a comma hidden inside a quoted span.
OR_MARKER = "__OR__"
# Marker that stands for a weekday name.
DOW_MARKER = "__DOW__"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_quoted_delimiters(line: Column | str, marker: str = OR_MARKER) -> Column:
    """Hide commas inside ``"..."`` spans and drop the span's quotes.

    Scanning left to right, each quote opens a span that the next quote closes.
    Inside a span every comma becomes ``marker``.  A last unmatched quote and
    the text after it are kept as they are.  Splitting on the quote gives the
    pieces; odd pieces followed by another piece are span interiors.
    """
    pieces = F.split(_col(line), '"', -1)
    n = F.size(pieces)
    return F.array_join(
        F.transform(
            pieces,
            lambda s, i: F.when(
                (i % 2 == 1) & (i <= n - 2), F.replace(s, F.lit(","), F.lit(marker))
            )
            .when(i % 2 == 1, F.concat(F.lit('"'), s))
            .otherwise(s),
        ),
        "",
    )


def replace_tokens(line: Column | str, tokens: Sequence[str] = WEEKDAYS,
                   marker: str = DOW_MARKER) -> Column:
    """Replace each literal token by ``marker``, in list order, anywhere in the text."""
    out = _col(line)
    for token in tokens:
        out = F.replace(out, F.lit(token), F.lit(marker))
    return out


def field_count_kept(line: Column | str, sep: str = ",") -> Column:
    """Number of ``sep``-separated pieces, empty pieces kept (a blank line has 1)."""
    return F.size(F.split(_col(line), _regex_literal(sep), -1))


def field_count_trimmed(line: Column | str, sep: str = ",") -> Column:
    """Number of pieces once empty pieces at the end are discarded (a blank line has 1)."""
    sep_re = _regex_literal(sep)
    return F.size(F.split(F.regexp_replace(_col(line), f"(?:{sep_re})+\\z", ""), sep_re, -1))


def count_char(text: Column | str, ch: str) -> Column:
    """How often the single character ``ch`` occurs in the text."""
    t = _col(text)
    return F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))


def split_outside_quotes(text: Column | str, sep: str = ",") -> Column:
    """Split at separators outside quotes; each ``"`` toggles inside/outside.

    Quotes are kept in the pieces.  Separators inside quoted pieces are written as
    an escape sequence before the split and restored afterwards; the escape
    character itself is escaped first, so any text comes back unchanged.
    """
    escape, hidden, literal = "\u0001", "\u0001s", "\u0001e"
    pieces = F.split(F.replace(_col(text), F.lit(escape), F.lit(literal)), '"', -1)
    protected = F.array_join(
        F.transform(
            pieces,
            lambda s, i: F.when(i % 2 == 1, F.replace(s, F.lit(sep), F.lit(hidden))).otherwise(s),
        ),
        '"',
    )
    return F.transform(
        F.split(protected, _regex_literal(sep), -1),
        lambda f: F.replace(F.replace(f, F.lit(hidden), F.lit(sep)), F.lit(literal), F.lit(escape)),
    )


def _regex_literal(s: str) -> str:
    special = set(".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in s)
