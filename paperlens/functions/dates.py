"""Parsing of free-text catalogue dates.

``publish_time`` holds ``YYYY-MM-DD``, ``YYYY-MM``, ``YYYY`` and junk.  A value
parses only when it has exactly one of these shapes (no edge spaces) and, for
a day, names a real calendar date.  Parsing uses the ``try_`` functions so
ANSI mode never fails a job on a bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_SHAPE = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
YEAR_SHAPE = r"^[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def publish_precision(c: Column | str) -> Column:
    """'day', 'month' or 'year' for values that parse, else null."""
    c = _col(c)
    day = F.try_to_date(c, "yyyy-MM-dd")
    return (
        F.when(c.rlike(DAY_SHAPE) & day.isNotNull(), F.lit("day"))
        .when(c.rlike(MONTH_SHAPE), F.lit("month"))
        .when(c.rlike(YEAR_SHAPE), F.lit("year"))
    )


def publish_date(c: Column | str) -> Column:
    """First day of the parsed day, month or year; null if it does not parse."""
    c = _col(c)
    return (
        F.when(c.rlike(DAY_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(MONTH_SHAPE), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd"))
        .when(c.rlike(YEAR_SHAPE), F.try_to_date(F.concat(c, F.lit("-01-01")), "yyyy-MM-dd"))
    )


def publish_year(c: Column | str) -> Column:
    """Year of a value that parses with any precision, else null."""
    return F.year(publish_date(c))


def folder_date(path: Column | str) -> Column:
    """The ``YYYY-MM-DD`` date in the second segment of a landing path."""
    seg = F.element_at(F.split(_col(path), "/"), 2)
    return F.when(seg.rlike(DAY_SHAPE), F.try_to_date(seg, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def week_start(d: Column | str, origin: str) -> Column:
    """Start of the 7-day window, aligned to ``origin`` (a date), holding ``d``."""
    o = F.lit(origin).cast("date")
    offset = F.floor(F.datediff(_col(d), o) / 7).cast("int") * 7
    return F.date_add(o, offset)
