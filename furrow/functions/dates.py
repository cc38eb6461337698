"""Date and time expressions: ticket timestamps and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnLike, _col

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June", "July",
    "August", "September", "October", "November", "December",
]

# English weekday names, Monday first (Monday is weekday 0).
WEEKDAY_NAMES = [
    "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday",
    "Sunday",
]


def split_created(c: ColumnLike) -> tuple[Column, Column]:
    """Split an already cleaned (lower-cased) timestamp text at 't'.

    Returns (date part, time part).  The time part is NULL when the text has
    no 't'.
    """
    parts = F.split(_col(c), "t")
    return F.get(parts, 0), F.get(parts, 1)


def parse_day(date_part: ColumnLike) -> Column:
    """A date from text that is exactly ``yyyy-MM-dd``, optionally followed by
    a space and anything; impossible dates give NULL."""
    col = _col(date_part)
    day_text = F.regexp_extract(col, r"(?s)^(\d{4}-\d{2}-\d{2})(?: .*)?\z", 1)
    return F.when(day_text != F.lit(""), day_text.try_cast("date"))


def hour_of(time_part: ColumnLike) -> Column:
    """Leading two-digit hour 00..23 followed by ':', else NULL."""
    hour_text = F.regexp_extract(_col(time_part), r"^([01]\d|2[0-3]):", 1)
    return F.when(hour_text != F.lit(""), hour_text.cast("int"))


def month_name(month: ColumnLike, names_list=None) -> Column:
    """Month name of a month number 1..12 (full English names unless other
    names, January first, are given)."""
    names = F.array(*[F.lit(n) for n in (names_list or MONTH_NAMES)])
    return F.try_element_at(names, _col(month))


def weekday_name(d: ColumnLike) -> Column:
    """Full English weekday name of a date."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.try_element_at(names, F.weekday(_col(d)) + 1)


def iso_timestamp(ts: ColumnLike) -> Column:
    """ISO-8601 text of a timestamp, whole seconds."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss")


def day_key(c: ColumnLike) -> Column:
    """Day key of an ISO text: its first 10 characters as a date."""
    return F.substring(_col(c), 1, 10).try_cast("date")


def month_index(year: ColumnLike, month: ColumnLike) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return _col(year) * 12 + _col(month) - 1
