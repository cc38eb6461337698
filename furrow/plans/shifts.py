"""Lasting shifts in the number of tickets of a district.

The weeks of a district are one stretch at first.  A stretch is cut where two
means instead of one leave the smallest squared error, if that gains much
against what varies from week to week, and both halves are looked at again.
Running sums give the error of every possible cut at once, so each round is a
window over a row per district and week, however many tickets there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def weekly_volume(staged: DataFrame) -> DataFrame:
    """Tickets per district and week (numbered, from Monday), from the first to
    the last week of all tickets, weeks without tickets included."""
    week = F.floor((F.unix_date("convertedDate") + 3) / 7).cast("int")
    counts = (staged.where(F.col("convertedDate").isNotNull())
              .groupBy("DistrictName", week.alias("week"))
              .agg(F.count(F.lit(1)).alias("tickets")))
    first, last = (counts.agg(f("week")).scalar() for f in (F.min, F.max))
    grid = counts.select("DistrictName").distinct().select(
        F.col("DistrictName").alias("_name"),
        F.explode(F.sequence(first, last)).alias("_week"))
    return grid.join(counts, F.col("DistrictName").eqNullSafe(F.col("_name"))
                     & (F.col("week") == F.col("_week")), "left").select(
        F.col("_name").alias("DistrictName"), F.col("_week").alias("week"),
        F.coalesce("tickets", F.lit(0)).alias("tickets"))


def _cuts(weeks: DataFrame, fewest: int, evidence: float) -> DataFrame:
    """The best cut of every stretch, where there is evidence for one."""
    stretch = Window.partitionBy("DistrictName", "stretch")
    before = stretch.orderBy("week").rowsBetween(
        Window.unboundedPreceding, -1)
    n, total = F.count("week").over(stretch), F.sum("tickets").over(stretch)
    n1, sum1 = F.count("week").over(before), F.sum("tickets").over(before)
    sums = weeks.select(
        "DistrictName", "stretch", "week", n.alias("n"), total.alias("total"),
        F.sum(F.col("tickets") * F.col("tickets")).over(stretch)
        .alias("squares"), n1.alias("n1"), sum1.alias("sum1")) \
        .where((F.col("n1") >= fewest) & (F.col("n") - F.col("n1") >= fewest))
    gain = F.expr("sum1 * sum1 / n1 + (total - sum1) * (total - sum1)"
                  " / (n - n1) - total * total / n")
    error = F.expr("squares - total * total / n")
    best = (sums.withColumn("gain", gain).withColumn("error", error)
            .groupBy("DistrictName", "stretch").agg(
                F.min_by(F.struct("week", "gain", "error", "n"),
                         F.struct(-F.col("gain"), "week")).alias("b")))
    left = F.greatest(F.col("b.error") - F.col("b.gain"), F.lit(1e-9))
    return best.where(F.col("b.gain") * (F.col("b.n") - 2) > evidence * left) \
        .select(F.col("DistrictName").alias("_name"),
                F.col("stretch").alias("_stretch"), F.col("b.week").alias("cut"))


def volume_shifts(staged: DataFrame, fewest: int = 8,
                  evidence: float = 25.0) -> DataFrame:
    """One row per lasting shift: the week (Monday) from which a district had
    another number of tickets, and the mean per week of the stretches
    ``before`` and ``after`` it.

    Each stretch has ``fewest`` weeks or more.  ``evidence`` is how many times
    what a cut gains must exceed the variance within its halves.
    """
    checkpoint_root(staged.sparkSession)
    weeks = weekly_volume(staged).withColumn("stretch", F.lit(0)).checkpoint()
    while True:
        cuts = _cuts(weeks, fewest, evidence).checkpoint()
        if cuts.isEmpty():
            break
        # Few rows: a district has as many stretches as shifts.
        weeks = weeks.join(
            cuts, F.col("DistrictName").eqNullSafe(F.col("_name"))
            & (F.col("stretch") == F.col("_stretch")), "left").select(
            "DistrictName", "week", "tickets",
            F.when(F.col("week") >= F.col("cut"), F.col("cut"))
            .otherwise(F.col("stretch")).alias("stretch")).checkpoint()
    means = weeks.groupBy("DistrictName", "stretch").agg(
        F.avg("tickets").alias("after"))
    order = Window.partitionBy("DistrictName").orderBy("stretch")
    return (means.withColumn("before", F.lag("after").over(order))
            .where(F.col("stretch") > 0).select(
                "DistrictName", F.date_from_unix_date(F.col("stretch") * 7 - 3)
                .alias("from_week"), "before", "after"))
