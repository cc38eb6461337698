"""Landing API months as monthly extract workbooks.

Each requested slice (DistrictCd, Year, Month) is landed from its good
fetch as one workbook ``DDDD/YYYY_Mextracts.xlsx``: a header row plus one
row per record, header only for a month without records.  Slices without
a good fetch, and those with more records than a sheet holds, are reported
instead of landed.  All slices are parsed and written in parallel; nothing but
small reports reaches the Spark driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.lookup import broadcast_if_small
from ..schemas import RAW_COLUMNS, RAW_SCHEMA, TICKET_FIELDS
from ..session import local_path, qualified
from ..sources.api import (SLICE, audit_fetches, fetch_records, good_fetch_ids,
                           good_fetches, requested_slices, workbook_name)
from ..sources.api_source import fetch_to_table
from ..sources.tables import matching_paths
from ..sources.workbook import MAX_RECORDS, read_workbooks, write_workbooks

log = logging.getLogger(__name__)


class NoGoodFetch(RuntimeError):
    """A requested slice has no usable fetch."""


@dataclass
class Landing:
    """What a landing run produced: the rows written (read back from the
    workbooks), the manifest, the slices left without a good fetch, and those
    whose records don't fit a workbook."""

    rows: DataFrame
    manifest: DataFrame
    missing: DataFrame
    oversized: DataFrame


def slice_extracts(bodies: DataFrame, slices: DataFrame,
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lazy (records, good slices, missing slices) for requested slices.

    ``records`` has RAW_COLUMNS; ``good`` lists (slice, workbook, records)
    for slices with a good fetch, empty ones included; ``missing`` lists
    requested slices without one.
    """
    req = slices.select(*SLICE).distinct()
    wanted = bodies.join(broadcast_if_small(req), SLICE, "left_semi")
    good = good_fetches(audit_fetches(wanted))
    records = fetch_records(good).select(*RAW_COLUMNS)
    good_slices = good.select(
        *SLICE, workbook_name(F.col("DistrictCd"), F.col("Year"),
                              F.col("Month")).alias("workbook"),
        F.col("records").alias("rows"))
    missing = req.join(good_slices.select(*SLICE), SLICE, "left_anti")
    return records, good_slices, missing


def land(spark: SparkSession, bodies: DataFrame, slices: DataFrame,
         folder: str, report_path: str, most: int = MAX_RECORDS) -> Landing:
    """Write one workbook per requested slice with a good fetch of at most
    ``most`` records.

    One pass over the bodies chooses each slice's fetch, and a second parses
    the chosen ones.  The manifest and the reports on other slices are saved under
    ``report_path`` (the manifest's computation performs the writes, so it
    runs exactly once).  Returns the landed rows read back from the
    workbooks.
    """
    asked = slices.select(*SLICE).distinct()
    wanted = bodies.join(broadcast_if_small(asked), SLICE, "left_semi")
    good_fetch_ids(audit_fetches(wanted)).write.mode("overwrite").parquet(
        f"{report_path}/fetches")
    good = spark.read.parquet(f"{report_path}/fetches")
    chosen = good.where(F.col("records") <= most)
    oversized = warn_if_oversized(good, most)
    used = bodies.join(broadcast_if_small(chosen.select("fetch_id")),
                       "fetch_id", "left_semi")
    names = chosen.select(workbook_name(
        F.col("DistrictCd"), F.col("Year"), F.col("Month")).alias("workbook"))
    manifest = write_workbooks(fetch_records(audit_fetches(used)), folder,
                               TICKET_FIELDS, names=names)
    missing = asked.join(good.select(*SLICE), SLICE, "left_anti")
    manifest.write.mode("overwrite").parquet(f"{report_path}/manifest")
    missing.write.mode("overwrite").parquet(f"{report_path}/missing")
    written = spark.read.parquet(f"{report_path}/manifest")
    missed = spark.read.parquet(f"{report_path}/missing")
    n_missing = missed.count()
    if n_missing:
        log.warning("%d requested slices have no good fetch", n_missing)
    rows = landed_rows(spark, folder, written)
    return Landing(rows, written, missed, oversized)


def warn_if_oversized(slices: DataFrame, most: int = MAX_RECORDS) -> DataFrame:
    """The slices with more than ``most`` records, each named in a warning."""
    over = slices.where(F.col("records") > most).select(*SLICE, "records")
    for row in over.collect():
        log.warning("not landed, as a workbook holds %d records: %s", most,
                    row.asDict())
    return over


def landed_rows(spark: SparkSession, folder: str,
                workbooks: DataFrame) -> DataFrame:
    """Rows of the named workbooks of a landing folder (other workbooks
    already in the folder are left out)."""
    if not matching_paths(spark, folder):
        return spark.createDataFrame([], RAW_SCHEMA)
    return read_workbooks(spark, folder, TICKET_FIELDS,
                          only=workbooks).select(*RAW_COLUMNS)


def month_slice(spark: SparkSession, district: str, year: str, month: str,
                ) -> DataFrame:
    return spark.createDataFrame([(district, year, month)],
                                 "DistrictCd string, Year string, Month string")


def require_good_fetch(bodies: DataFrame, district: str, year: str,
                       month: str) -> None:
    """Fail, naming the slice, when it has no usable fetch."""
    audited = audit_fetches(bodies.where(
        (F.col("DistrictCd") == district) & (F.col("Year") == year)
        & (F.col("Month") == month)))
    if audited.where(F.col("outcome") == "ok").limit(1).count() == 0:
        raise NoGoodFetch(f"no good fetch for slice DistrictCd={district} "
                          f"Year={year} Month={month}")


def backfill_slices(districts: DataFrame, start_month: int, end_month: int,
                    year: int) -> DataFrame:
    """Requested slices of a backfill: every district x month."""
    return requested_slices(districts, start_month, end_month, year)


def unlanded(slices: DataFrame, landed_workbooks: DataFrame) -> DataFrame:
    """Requested slices whose workbook name is not already landed."""
    named = slices.withColumn("workbook", workbook_name(
        F.col("DistrictCd"), F.col("Year"), F.col("Month")))
    done = landed_workbooks.select(F.col("workbook").alias("_wb")).distinct()
    return (named.join(done, named["workbook"] == done["_wb"], "left_anti")
            .select(*SLICE))


def landed_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook names already present in a landing folder (file listing
    only; contents are not read)."""
    folder = qualified(spark, folder)
    root = local_path(folder).rstrip("/")
    if not matching_paths(spark, folder):
        return spark.createDataFrame([], "workbook string")
    listing = (spark.read.format("binaryFile")
               .option("pathGlobFilter", "*.xlsx")
               .option("recursiveFileLookup", "true").load(folder)
               .select("path"))
    rel = F.regexp_replace(F.regexp_replace("path", r"^file:", ""),
                           "^" + _regex_quote(root) + "/", "")
    return listing.select(rel.alias("workbook"))


def _regex_quote(text: str) -> str:
    import re
    return re.escape(text)


def request_slices(slices: DataFrame, url_template: str, path: str,
                   timeout: float = 30, requests: int = 3) -> DataFrame:
    """Ask the API for the slices (StateCD, DistrictCd, Year, Month) on the
    executors and store every reply at ``path``.  There is one slice per
    district and month, so their list is small."""
    wanted = slices.select("StateCD", *SLICE).collect()
    return fetch_to_table(slices.sparkSession, [tuple(r) for r in wanted],
                          url_template, path, timeout, requests - 1)


def land_replies(spark: SparkSession, replies: DataFrame, slices: DataFrame,
                 folder: str, report_path: str, requests: int = 3,
                 most: int = MAX_RECORDS) -> DataFrame:
    """Land the first good reply of each slice as a workbook, if it has at most
    ``most`` records; a warning names the others.

    The n-th request for a slice got its n-th reply by time; there are at
    most ``requests`` of them and none after a good one, and a request
    without a reply timed out.  The replies used are stored once, failed ones
    included.  Returns a row per slice: requests made, the outcome of the
    last one and what was landed.
    """
    asked = slices.select(*SLICE).distinct()
    order = Window.partitionBy(*SLICE).orderBy("fetched_at", "fetch_id")
    numbers = (replies.select("fetch_id", "fetched_at", *SLICE)
               .join(asked, SLICE, "left_semi")
               .withColumn("request", F.row_number().over(order))
               .where(F.col("request") <= requests)
               .select("fetch_id", "request"))
    audited = audit_fetches(replies.join(numbers, "fetch_id"))
    audited.drop("envelope").write.parquet(f"{report_path}/replies")
    tried = spark.read.parquet(f"{report_path}/replies")

    good = tried.where(F.col("outcome") == "ok").groupBy(*SLICE).agg(
        F.min_by(F.struct("request", "fetch_id", "records"), "request")
        .alias("good"))
    last = tried.where(F.col("request") == requests).select(
        *SLICE, F.col("outcome").alias("last_outcome"))
    (asked.join(good, SLICE, "left").join(last, SLICE, "left").select(
        *SLICE, F.coalesce("good.request", F.lit(requests)).alias("requests"),
        F.when(F.col("good").isNotNull(), "ok")
        .otherwise(F.coalesce("last_outcome", F.lit("timeout")))
        .alias("outcome"), "good.fetch_id", "good.records")
     .write.parquet(f"{report_path}/slices"))
    report = spark.read.parquet(f"{report_path}/slices")

    warn_if_oversized(report, most)
    landed = report.where(F.col("records") <= most)
    bodies = tried.select(*replies.columns).join(landed.select("fetch_id"),
                                                 "fetch_id", "left_semi")
    names = landed.select(workbook_name(
        F.col("DistrictCd"), F.col("Year"), F.col("Month")).alias("workbook"))
    write_workbooks(fetch_records(audit_fetches(bodies)), folder,
                    TICKET_FIELDS, names=names).write.parquet(
        f"{report_path}/manifest")
    return report
