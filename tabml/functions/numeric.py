"""Numeric and date expressions: safe doubles, logs, coordinate differences,
lenient date parts, weekend flags and dense-vector packing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_double(value: Column | str, default: float, is_text: bool = False) -> Column:
    """Null, or the text ``null``, becomes ``default``; anything else is read as a double.

    For a text column, text that is not a number fails the job instead of
    turning silently into null.
    """
    v = _col(value)
    if not is_text:
        return F.coalesce(v.cast("double"), F.lit(float(default)))
    parsed = v.try_cast("double")
    missing = v.isNull() | (v == F.lit("null"))
    return (
        F.when(missing, F.lit(float(default)))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit("not a number: "), v)))
        .otherwise(parsed)
    )


def log10_price(price: Column | str, missing: float = 1.0) -> Column:
    """Base-10 log of a price after a null price becomes ``missing``.

    A price of 0 or below has no logarithm and gives null.
    """
    p = F.coalesce(_col(price).cast("double"), F.lit(float(missing)))
    return F.when(p > 0, F.log10(p))


def coordinate_diff(a: Column | str, b: Column | str, missing: float = 0.0) -> Column:
    """Signed difference ``a - b`` after null coordinates become ``missing``."""
    fill = F.lit(float(missing))
    return F.coalesce(_col(a), fill) - F.coalesce(_col(b), fill)


DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _date_or_fail(text: Column, value: Column) -> Column:
    """``value`` where ``text`` is a ``yyyy-MM-dd HH:mm:ss`` date; other text fails the job."""
    return F.when(text.rlike(DATE_PATTERN), value).otherwise(
        F.raise_error(F.concat(F.lit("not a yyyy-MM-dd HH:mm:ss date: "), F.coalesce(text, F.lit("null")))))


def _seconds(text: Column) -> Column:
    hour, minute, second = (F.substring(text, start, 2).cast("int") for start in (12, 15, 18))
    return hour * 3600 + minute * 60 + second


def calendar_day(text: Column | str) -> Column:
    """The date of ``yyyy-MM-dd HH:mm:ss`` wall-clock text, rolled over like a calendar:
    ``2014-04-31 10:00:00`` is 1 May 2014.  Text not in the pattern fails the job."""
    t = _col(text)
    year, month, day = F.substring(t, 1, 4).cast("int"), F.substring(t, 6, 2).cast("int"), F.substring(t, 9, 2).cast("int")
    rolled = F.date_add(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1),
                        day - 1 + F.floor(_seconds(t) / 86400).cast("int"))
    return _date_or_fail(t, rolled)


def calendar_seconds(text: Column | str) -> Column:
    """Seconds from 1970 to ``yyyy-MM-dd HH:mm:ss`` wall-clock text, rolled over as in :func:`calendar_day`."""
    t = _col(text)
    return F.unix_date(calendar_day(t)).cast("long") * 86400 + _seconds(t) % 86400


def calendar_time(text: Column | str) -> Column:
    """Wall-clock timestamp of ``yyyy-MM-dd HH:mm:ss`` text, rolled over as in :func:`calendar_day`."""
    return calendar_day(text).cast("timestamp_ntz") + F.make_dt_interval(secs=calendar_seconds(text) % 86400)


def date_parts(text: Column | str) -> dict[str, Column]:
    """Day of month (1-31), zero-based month (0-11) and hour (0-23) of
    ``yyyy-MM-dd HH:mm:ss`` wall-clock text, as doubles.

    Days and months roll over as in :func:`calendar_day`.  No time zone applies.
    """
    t = _col(text)
    day = calendar_day(t)
    return {
        "dayOfMonth": F.dayofmonth(day).cast("double"),
        "month": (F.month(day) - 1).cast("double"),
        "hr": _date_or_fail(t, F.floor((_seconds(t) % 86400) / 3600).cast("double")),
    }


def hour_bucket(hour: Column | str) -> Column:
    """Three-hour bucket of the day, 0-7 (not the calendar quarter)."""
    return F.floor(_col(hour) / 3).cast("double")


def weekend_flag(day_of_week: Column | str) -> Column:
    """1.0 when the weekday text is exactly ``Saturday`` or ``Sunday``, else 0.0."""
    return F.when(_col(day_of_week).isin("Saturday", "Sunday"), 1.0).otherwise(0.0)


def vectorize(values: Sequence[Column | str], text_slots: Sequence[int] = ()) -> Column:
    """Pack values into a dense vector, in order.

    Slots listed in ``text_slots`` hold text and are read as numbers (text that is
    not a number fails the job).  A null element fails the job.
    """
    elems = []
    for i, v in enumerate(values):
        c = _col(v)
        if i in text_slots:
            parsed = c.try_cast("double")
            c = F.when(c.isNotNull() & parsed.isNull(),
                       F.raise_error(F.concat(F.lit("not a number: "), c))).otherwise(parsed)
        elems.append(c.cast("double"))
    guarded = [
        F.when(e.isNull(), F.raise_error(F.lit(f"null value in vector slot {i}"))).otherwise(e)
        for i, e in enumerate(elems)
    ]
    return array_to_vector(F.array(*guarded))
