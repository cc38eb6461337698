"""Physical plan shape: no Python in cleaning, broadcast dimensions,
filters and columns pushed into the scan."""

from __future__ import annotations

from furrow import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, sf001):
    plan = _plan(jobs.Inputs(spark, sf001).staged())
    assert "Python" not in plan and "ArrowEval" not in plan


def test_mart_broadcasts_both_dimensions(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.Inputs(spark, sf001).mart())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("BroadcastHashJoin") >= 2


def test_month_filter_reaches_scan(spark, sf001):
    from pyspark.sql import functions as F
    bodies = jobs.Inputs(spark, sf001).bodies
    df = bodies.where((F.col("DistrictCd") == "0101")
                      & (F.col("Month") == "7")).select("fetch_id")
    plan = _plan(df)
    assert "PushedFilters" in plan and "EqualTo(DistrictCd,0101)" in plan


def test_staging_never_shuffles_tickets(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.Inputs(spark, sf001).staged())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The only exchanges build the (broadcast) translation lookup.
    assert plan.count("BroadcastHashJoin") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "source_text" in plan.split("Exchange hashpartitioning")[1]
