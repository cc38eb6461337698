"""Alarms for months that were not fetched completely in time.

The stream keeps a few numbers per district and month: a running aggregation
in Spark's state store, rewritten by every batch.  A month is overdue once a
later fetch shows that its time is up, so an alarm never depends on the clock
of the machine.  Each batch stores the alarms that no earlier one gave; a
batch that is repeated after a restart stores the same ones again.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.api import audit_fetches
from ..sources.tables import matching_paths

log = logging.getLogger(__name__)

_SLICE_STATE = ("DistrictCd string, year int, month int, requests bigint, "
                "last_outcome string, completed_at timestamp, "
                "latest timestamp")
_ALARM = "DistrictCd string, year int, month int, due_at timestamp"


def _month_end(year: Column, month: Column, days: int = 0) -> Column:
    """``days`` after the end of a month, at 00:00 UTC."""
    next_month = F.add_months(F.make_date(year, month, F.lit(1)), 1)
    return F.timestamp_seconds((F.unix_date(next_month) + days)
                               .cast("long") * 86400)


def watch_slices(spark: SparkSession, source: DataFrame, root: str,
                 grace_days: int) -> None:
    """Read all of ``source`` that is new, and keep the state and the alarms
    below ``root``."""
    year, month = (F.col(c).try_cast("int") for c in ("Year", "Month"))
    due = _month_end(F.col("_year"), F.col("_month"), grace_days)
    in_time = F.col("fetched_at") < due
    complete = (F.col("outcome") == "ok") & (
        F.col("fetched_at") >= _month_end(F.col("_year"), F.col("_month")))
    state = (audit_fetches(source)
             .withColumns({"_year": year, "_month": month})
             .where("_month between 1 and 12 and _year between 1 and 9999")
             .groupBy("DistrictCd", F.col("_year").alias("year"),
                      F.col("_month").alias("month"))
             .agg(F.count_if(in_time).alias("requests"),
                  F.max_by("outcome", F.when(in_time, F.struct(
                      "fetched_at", "fetch_id"))).alias("last_outcome"),
                  F.min(F.when(complete, F.col("fetched_at")))
                  .alias("completed_at"),
                  F.max("fetched_at").alias("latest")))

    def store(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/state")
        given = [p for p in matching_paths(spark, f"{root}/alarms/batch=*")
                 if int(p.rsplit("=", 1)[1]) < number]
        found = overdue_slices(spark, root, grace_days).select(
            "DistrictCd", "year", "month", "due_at")
        if given:
            found = found.join(spark.read.schema(_ALARM).parquet(*given),
                               ["DistrictCd", "year", "month"], "left_anti")
        found.write.mode("overwrite").parquet(f"{root}/alarms/batch={number}")
        new = spark.read.schema(_ALARM).parquet(
            f"{root}/alarms/batch={number}").count()
        if new:
            log.warning("%d more months are overdue, see %s/alarms", new, root)

    (state.writeStream.outputMode("complete").foreachBatch(store)
     .option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def alarms(spark: SparkSession, root: str) -> DataFrame:
    """All alarms given so far, one per month of a district."""
    return spark.read.schema(_ALARM).parquet(f"{root}/alarms")


def overdue_slices(spark: SparkSession, root: str, grace_days: int) \
        -> DataFrame:
    """One row per district and month that is due and had no complete fetch by
    then: requests made in time and the outcome of the last one, and when the
    month was fetched completely at last.

    A district is followed from the first month ever requested for it.  A fetch
    is complete if it is usable and was made after the month's end.
    """
    if not matching_paths(spark, f"{root}/state/*.parquet"):
        state = spark.createDataFrame([], _SLICE_STATE)
    else:
        state = spark.read.schema(_SLICE_STATE).parquet(f"{root}/state")
    latest = state.agg(F.max("latest")).scalar()
    number = F.col("year") * 12 + F.col("month") - 1
    day = F.date_from_unix_date(F.expr(
        "cast(unix_seconds(latest) div 86400 as int)"))
    last = F.year(day) * 12 + F.month(day) - 1
    followed = (state.groupBy("DistrictCd").agg(F.min(number).alias("first"))
                .withColumn("latest", latest).where(F.col("first") <= last)
                .select("DistrictCd", "latest", F.explode(
                    F.sequence("first", last)).alias("number"))
                .select("DistrictCd", "latest",
                        F.expr("number div 12").cast("int").alias("year"),
                        (F.col("number") % 12 + 1).cast("int").alias("month"))
                .withColumn("due_at", _month_end(F.col("year"), F.col("month"),
                                                 grace_days))
                .where("due_at <= latest").drop("latest"))
    return (followed.join(state, ["DistrictCd", "year", "month"], "left")
            .where("completed_at is null or completed_at >= due_at")
            .select("DistrictCd", "year", "month", "due_at",
                    F.coalesce("requests", F.lit(0)).alias("requests"),
                    "last_outcome", F.col("completed_at").alias("resolved_at")))
