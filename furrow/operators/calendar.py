"""Calendar dimension: a series of ticks at a pandas-style frequency, and
its day, weekday, month, quarter and year attributes."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import iso_timestamp, month_name, weekday_name
from .dedupe import pick_first

DEFAULT_START = "2021/01/01"
DEFAULT_END = "2024/12/31"

# Anchored weekly frequencies: W means weeks ending on Sunday.
_WEEKDAYS = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]

# Fixed steps in seconds, by unit.
_STEP_SECONDS = {"D": 86400, "H": 3600, "MIN": 60, "T": 60, "S": 1}

_FREQ = re.compile(r"^(\d*)(MIN|D|H|T|S|B|W(?:-[A-Z]{3})?|ME|MS|M|QE|QS|Q|"
                   r"YE|YS|Y|A)$")


def parse_day_text(text: str) -> dt.date:
    """A date written yyyy/MM/dd or yyyy-MM-dd."""
    return dt.date.fromisoformat(text.strip().replace("/", "-"))


def _anchor_filter(unit: str):
    d = F.col("ts")
    if unit == "D":
        return None
    if unit == "B":
        return F.weekday(d) < 5
    if unit.startswith("W"):
        day = unit.split("-", 1)[1] if "-" in unit else "SUN"
        if day not in _WEEKDAYS:
            raise ValueError(f"unknown weekly anchor: {unit}")
        return F.weekday(d) == _WEEKDAYS.index(day)
    if unit in ("M", "ME"):
        return F.to_date(d) == F.last_day(d)
    if unit == "MS":
        return F.dayofmonth(d) == 1
    if unit in ("Q", "QE"):
        return (F.to_date(d) == F.last_day(d)) & (F.month(d) % 3 == 0)
    if unit == "QS":
        return (F.dayofmonth(d) == 1) & (F.month(d) % 3 == 1)
    if unit in ("Y", "YE", "A"):
        return (F.month(d) == 12) & (F.dayofmonth(d) == 31)
    if unit == "YS":
        return F.dayofyear(d) == 1
    raise ValueError(f"unsupported frequency: {unit}")


def date_series(spark: SparkSession, start: str, end: str, freq: str = "D",
                ) -> DataFrame:
    """One row per tick ``ts`` (timestamp_ntz) from start to end inclusive.

    Fixed steps (``nD``, ``nH``, ``nMIN``/``nT``, ``nS``) count from the
    start; anchored frequencies (``B``, ``W[-DAY]``, ``M``/``ME``, ``MS``,
    ``Q``/``QE``, ``QS``, ``Y``/``YE``/``A``, ``YS``) keep the days of a daily
    series that fall on the anchor.  A start after the end gives no rows.
    """
    m = _FREQ.match(freq.strip().upper())
    if not m:
        raise ValueError(f"unsupported frequency: {freq!r}")
    mult_text, unit = m.groups()
    mult = int(mult_text) if mult_text else 1
    if mult < 1:
        raise ValueError(f"frequency multiple must be positive: {freq!r}")
    first, last = parse_day_text(start), parse_day_text(end)
    span = int((last - first).total_seconds())
    # A text literal cast to timestamp_ntz does not depend on time zones.
    origin = F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz")
    if unit in _STEP_SECONDS:
        step = _STEP_SECONDS[unit] * mult
        count = span // step + 1 if span >= 0 else 0
        return spark.range(count).select(
            F.timestamp_add("SECOND", F.col("id") * step, origin).alias("ts"))
    if mult != 1:
        raise ValueError(f"multiples of anchored frequencies are not "
                         f"supported: {freq!r}")
    days = span // 86400 + 1 if span >= 0 else 0
    series = spark.range(days).select(
        F.timestamp_add("DAY", F.col("id"), origin).alias("ts"))
    cond = _anchor_filter(unit)
    return series if cond is None else series.where(cond)


def calendar_attributes(ticks: DataFrame, month_names=None) -> DataFrame:
    """The eight calendar columns from a ``ts`` column; ``month_names``
    (twelve names, January first) replaces the English month names."""
    ts = F.col("ts")
    return ticks.select(
        iso_timestamp(ts).alias("date"),
        F.dayofmonth(ts).alias("day"),
        F.weekday(ts).alias("weekday"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        F.quarter(ts).alias("quarter"),
        weekday_name(ts).alias("weekName"),
        month_name(F.month(ts), month_names).alias("MonthName"))


def build_calendar(spark: SparkSession, start: str = DEFAULT_START,
                   end: str = DEFAULT_END, freq: str = "D",
                   month_names=None) -> DataFrame:
    """The calendar dimension between two dates at a frequency."""
    if month_names is not None and len(month_names) != 12:
        raise ValueError("month_names needs twelve names")
    return calendar_attributes(date_series(spark, start, end, freq),
                               month_names)


def calendar_days(calendar: DataFrame) -> DataFrame:
    """One calendar row per day (the earliest tick), keyed by ``day_date``,
    so joining tickets on their date never multiplies them."""
    keyed = calendar.withColumn(
        "day_date", F.substring("date", 1, 10).try_cast("date"))
    return pick_first(keyed.where(F.col("day_date").isNotNull()),
                      ["day_date"], [F.col("date")])


def days_between(start: str, end: str) -> int:
    """Number of days of a daily calendar; bounds its broadcast size."""
    return max((parse_day_text(end) - parse_day_text(start)).days + 1, 0)
