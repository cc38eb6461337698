"""Calendar series against pandas.date_range, and calendar attributes."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from furrow.operators.calendar import build_calendar, date_series


@pytest.mark.parametrize("freq,rows", [
    ("D", 352), ("B", 252), ("W", 50), ("W-MON", 51), ("M", 12), ("ME", 12),
    ("MS", 11), ("Q", 4), ("QE", 4), ("QS", 3), ("Y", 1), ("A", 1),
    ("YS", 0), ("2D", 176)])
def test_frequency_counts(spark, freq, rows):
    assert date_series(spark, "2024/01/15", "2024/12/31", freq).count() == rows


@pytest.mark.parametrize("start,end,freq,pandas_freq", [
    ("2024/01/15", "2024/12/31", "W-WED", "W-WED"),
    ("2023/11/20", "2024/02/10", "MS", "MS"),
    ("2023/11/20", "2024/02/10", "B", "B"),
    ("2023/12/30", "2024/01/02", "6H", "6h"),
    ("2024/01/15", "2024/01/16", "H", "h"),
    ("2023/12/31", "2024/01/01", "30MIN", "30min"),
])
def test_series_equals_pandas(spark, start, end, freq, pandas_freq):
    got = [r.ts for r in date_series(spark, start, end, freq)
           .orderBy("ts").collect()]
    want = list(pd.date_range(start.replace("/", "-"), end.replace("/", "-"),
                              freq=pandas_freq).to_pydatetime())
    assert got == want


def test_reversed_range_is_empty(spark):
    assert date_series(spark, "2024/02/01", "2024/01/01", "D").count() == 0


def test_unknown_frequency_rejected(spark):
    with pytest.raises(ValueError):
        date_series(spark, "2024/01/01", "2024/01/31", "FORTNIGHT")


def test_calendar_row(spark):
    cal = build_calendar(spark, "2024/02/29", "2024/02/29", "D").collect()
    assert tuple(cal[0]) == ("2024-02-29T00:00:00", 29, 3, 2, 2024, 1,
                             "Thursday", "February")


def test_hourly_calendar_does_not_multiply_mart(spark):
    from furrow.operators.calendar import calendar_days
    cal = build_calendar(spark, "2024/01/01", "2024/01/03", "H")
    days = calendar_days(cal)
    assert days.count() == 3
    assert {r.day_date for r in days.collect()} == {
        dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)}


def test_series_ignores_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        first = date_series(spark, "2024/03/01", "2024/03/02", "D") \
            .orderBy("ts").collect()[0].ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert first == dt.datetime(2024, 3, 1)


def test_month_names_parameter(spark):
    names = ["January", "Febuary"] + [f"M{i}" for i in range(3, 13)]
    cal = build_calendar(spark, "2024/02/01", "2024/02/01", "D",
                         month_names=names).collect()
    assert cal[0].MonthName == "Febuary"
    with pytest.raises(ValueError):
        build_calendar(spark, "2024/02/01", "2024/02/01", "D",
                       month_names=["x"])
