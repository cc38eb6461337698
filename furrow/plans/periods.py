"""Distinct questions over any period, from stored daily sketches.

Distinct counts of days don't add up to that of a month, so each period would
need all of its tickets again.  HyperLogLog sketches do add up: a sketch per
district and day is stored once, and any period merges those of its days.  A
sketch takes 16 KB at most, whatever the number of tickets.

Sketches are stored by workbook, like staged tickets, so a month that is landed
again replaces its own only.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.published import publish, read_published

SKETCH_SCHEMA = ("DistrictName string, day date, tickets long, "
                 "questions binary, workbook string")
_LG_K = 14  # 2**14 registers: a standard error of 0.8%


def publish_question_sketches(staged: DataFrame, path: str,
                              workbooks: DataFrame | None = None) -> None:
    """Write the sketches of ``staged`` tickets to ``path``, in place of all
    sketches there or only of those of ``workbooks``."""
    daily = staged.groupBy(
        "DistrictName", F.col("convertedDate").alias("day"), "workbook").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.hll_sketch_agg("QueryText", _LG_K).alias("questions"))
    publish(daily.select("DistrictName", "day", "tickets", "questions",
                         "workbook"), path, [], workbooks)


def read_question_sketches(spark: SparkSession, path: str) -> DataFrame:
    return read_published(spark, path, SKETCH_SCHEMA)


def _merged() -> list[Column]:
    return [F.sum("tickets").alias("tickets"),
            F.hll_sketch_estimate(F.hll_union_agg("questions"))
            .alias("distinct_questions")]


def questions_between(sketches: DataFrame, first: datetime.date,
                      last: datetime.date, *by: str) -> DataFrame:
    """Tickets and estimated distinct questions from ``first`` to ``last``, both
    included, in all or for each value of ``by`` (``"DistrictName"``)."""
    return sketches.where(F.col("day").between(first, last)) \
        .groupBy(*by).agg(*_merged())


def questions_by_period(sketches: DataFrame) -> DataFrame:
    """The same for every month, quarter and year of each district:
    ``DistrictName, period, begins, tickets, distinct_questions``.  Tickets
    without a date are in no period."""
    periods = F.explode(F.array(*(
        F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("begins"))
        for p in ("month", "quarter", "year"))))
    return (sketches.where(F.col("day").isNotNull())
            .select("DistrictName", periods.alias("p"), "tickets", "questions")
            .groupBy("DistrictName", "p.period", "p.begins").agg(*_merged()))
