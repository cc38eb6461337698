"""Runnable jobs: one function of (spark, data_dir) per job or report.

``data_dir`` is the folder holding the helpline tables as Parquet
(ticket_rows, api_bodies, block_points, place_lookup, translation_memory,
district_codes).  Jobs that publish tables write them under a fresh folder
below the session's ``spark.checkpoint.dir`` and return what they wrote;
the lower-level functions in :mod:`furrow.plans` take explicit paths.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .functions.text import clean
from .operators import blocks as blk
from .operators import similarity, sketches
from .operators.calendar import DEFAULT_END, DEFAULT_START, days_between
from .operators.calendar import build_calendar as build_calendar_df
from .operators.lookup import broadcast_if_small
from .operators.lookup import translation_lookup as _translation_lookup
from .operators.quality import any_null, bag_difference, with_reasons
from .operators.quality import null_gate as _null_gate
from .plans import advice, extract, geo, models, periods, reports, shifts
from .plans import mart as mart_plan
from .plans import staging as staging_plan
from .plans import translate as translation
from .schemas import MART_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, TICKET_FIELDS
from .session import checkpoint_root, run_folder
from .sources import api
from .sources import files
from .sources.tables import (file_version, is_folder, matching_paths,
                             read_kept, read_table)
from .sources.workbook import read_workbooks, write_workbooks
from .streaming import landing, overdue

log = logging.getLogger(__name__)


class Inputs:
    """Lazy handles on the helpline tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def raw(self) -> DataFrame:
        return self.table("ticket_rows")

    @property
    def memory(self) -> DataFrame:
        return self.table("translation_memory")

    @property
    def points(self) -> DataFrame:
        return self.table("block_points")

    @property
    def places(self) -> DataFrame:
        return self.table("place_lookup")

    @property
    def districts(self) -> DataFrame:
        return self.table("district_codes")

    @property
    def bodies(self) -> DataFrame:
        return self.table("api_bodies")

    def lookup(self) -> DataFrame:
        return _translation_lookup(self.memory)

    def staged(self, raw: DataFrame | None = None) -> DataFrame:
        return staging_plan.stage(self.raw if raw is None else raw,
                                  self.lookup())

    def blocks(self) -> DataFrame:
        return blk.block_dimension(self.points)

    def calendar(self) -> DataFrame:
        return build_calendar_df(self.spark, DEFAULT_START, DEFAULT_END, "D")

    def mart(self, staged: DataFrame | None = None,
             keep: tuple[str, ...] = (),
             points: DataFrame | None = None) -> DataFrame:
        """Mart rows (computed whether or not the gate would pass), with the
        staged columns named in ``keep``.  ``points`` are the lines of another
        block file than the archived one."""
        return mart_plan.join_dimensions(
            self.staged() if staged is None else staged,
            self.blocks() if points is None else blk.block_dimension(points),
            self.calendar(), days_between(DEFAULT_START, DEFAULT_END), keep)


def _fixed_place(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job publishes the tables of ``data_dir`` unless told
    otherwise: the same folder in every run."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/furrow-published/{key}/{name}"


# ------------------------------------------------------------ dimensions

def translation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable English translation per cleaned answer line."""
    return Inputs(spark, data_dir).lookup()


def block_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived block file cleaned to one row per block key; warns
    when cleaning removed or merged lines."""
    inp = Inputs(spark, data_dir)
    blk.warn_on_audit(blk.dimension_audit(inp.points))
    return inp.blocks()


def dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning removed from the archived block file."""
    audit = blk.dimension_audit(Inputs(spark, data_dir).points)
    blk.warn_on_audit(audit)
    return audit


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default daily calendar dimension (2021-01-01 to 2024-12-31)."""
    return Inputs(spark, data_dir).calendar()


# ---------------------------------------------------------------- staging

def stage_tickets(spark: SparkSession, data_dir: str,
                  place: str | None = None) -> DataFrame:
    """Clean all extract rows, attach translations and replace the staging
    table at ``place`` (partitioned by createdMonth); returns the written
    table."""
    inp = Inputs(spark, data_dir)
    path = place or _fixed_place(spark, data_dir, "staging")
    staging_plan.write_staging(inp.staged(), path)
    return staging_plan.read_staging(spark, path)


def null_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of createdTime, BlockName, Crops and any of them."""
    return _null_gate(Inputs(spark, data_dir).staged())


def quarantine_bad_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged tickets into clean and quarantined tables; returns the
    quarantined rows with their reasons."""
    inp = Inputs(spark, data_dir)
    path = run_folder(spark, "quarantine")
    tagged = with_reasons(inp.staged())
    table = F.when(F.size("reasons") > 0, F.lit("quarantined")) \
        .otherwise(F.lit("clean"))
    # One pass over the staged rows writes both tables.
    (tagged.withColumn("table", table).write.partitionBy("table")
     .mode("overwrite").parquet(path))
    written = T.StructType(tagged.schema.fields).add("table", "string")
    return (spark.read.schema(written).parquet(path)
            .where(F.col("table") == "quarantined").drop("table"))


# ------------------------------------------------------------------- mart

def build_mart(spark: SparkSession, data_dir: str, place: str | None = None,
               strict: bool = False) -> DataFrame:
    """Stage, gate, join both dimensions and publish the mart at ``place``.

    The mart is written only when the null gate passes; otherwise the
    previous mart is kept and the rows the mart would hold are returned, or
    with ``strict`` the job fails.
    """
    inp = Inputs(spark, data_dir)
    return _gated_mart(inp, inp.staged(), run_folder(spark, "mart"), place,
                       strict)


def _gated_mart(inp: Inputs, staged: DataFrame, root: str,
                place: str | None, strict: bool) -> DataFrame:
    staging_plan.write_staging(staged, f"{root}/staging")
    staged = staging_plan.read_staging(inp.spark, f"{root}/staging")
    target = place or _fixed_place(inp.spark, inp.data_dir, "mart")
    rows = inp.mart(staged, ("workbook",))
    if mart_plan.publish_mart(staged, inp.points, rows, target, strict):
        return mart_plan.read_mart(inp.spark, target)
    return rows.select(*MART_COLUMNS)


def publish_mart(spark: SparkSession, data_dir: str,
                 place: str | None = None) -> DataFrame:
    """Publish all tickets that pass the null gate; the others are set aside
    with their reasons instead of stopping the run.

    Below ``place`` lie the tables ``staging``, ``set_aside`` and ``mart``,
    each replaced as a whole; returns the published mart.
    """
    inp = Inputs(spark, data_dir)
    root = place or _fixed_place(spark, data_dir, "gated")
    staging_plan.write_staging(inp.staged(), f"{root}/staging")
    _publish_passing(inp, staging_plan.read_staging(spark, f"{root}/staging"),
                     root)
    return mart_plan.read_mart(spark, f"{root}/mart")


def _publish_passing(inp: Inputs, staged: DataFrame, root: str,
                     points: DataFrame | None = None) -> None:
    points = inp.points if points is None else points
    passing, failing = mart_plan.split_by_gate(staged)
    mart_plan.write_set_aside(failing, f"{root}/set_aside")
    mart_plan.publish_mart(passing, points,
                           inp.mart(passing, ("workbook",), points),
                           f"{root}/mart")


def monthly_run(spark: SparkSession, data_dir: str, place: str | None = None,
                kept_before: str = "2024-01-01T00:00:00Z", translator=None,
                geocoder=None) -> DataFrame:
    """The whole monthly run: land new months as workbooks, translate new
    answers, geocode new blocks and publish the mart.

    Below ``place`` lie ``workbooks``, ``staging``, ``set_aside``, ``mart``,
    and the replies kept for later runs, failures included: ``translations``
    and ``block_points`` (lines added to the archived block file).  A second
    run with the same ``place`` asks for nothing again.  A failed step stops
    the run.

    ``translator`` and ``geocoder`` are functions as in
    :mod:`furrow.plans.translate` and :mod:`furrow.plans.geo`.  Without them,
    stored answers reply: the whole translation memory, of which only rows
    stored before ``kept_before`` count as kept, and the place lookup.
    """
    inp = Inputs(spark, data_dir)
    root = place or run_folder(spark, "monthly-run")
    extracts = _refreshed_extracts(inp, f"{root}/workbooks")

    memory = inp.memory
    if translator is None:
        memory = memory.where(F.col("stored_at")
                              < F.lit(kept_before).cast("timestamp"))

    def translate(texts: DataFrame) -> DataFrame:
        return translation.from_memory(texts, inp.lookup()) \
            if translator is None else translation.call_translator(
                texts, translator)

    def find_places(names: DataFrame) -> DataFrame:
        return inp.places if geocoder is None else geo.call_geocoder(
            names, geocoder)

    memory = translation.translate_new(
        staging_plan.clean_tickets(extracts), memory, f"{root}/translations",
        translate)
    points = geo.geocode_new(blk.extract_block_names(extracts), inp.points,
                             f"{root}/block_points", find_places)
    staging_plan.write_staging(
        staging_plan.stage(extracts, _translation_lookup(memory)),
        f"{root}/staging")
    _publish_passing(inp, staging_plan.read_staging(spark, f"{root}/staging"),
                     root, points)
    return mart_plan.read_mart(spark, f"{root}/mart")


def mart_as_of(spark: SparkSession, data_dir: str,
               moment: str = "2024-08-15T00:00:00Z") -> DataFrame:
    """The published mart as it would have stood at ``moment``, from the
    fetches, translations and places known by then.  Nothing is published.

    Extracts bear no times and all count, but a slice fetched by then replaces
    its workbook.  Blocks are geocoded anew from the places known by then.
    """
    inp = Inputs(spark, data_dir)

    def known(rows: DataFrame, time: str) -> DataFrame:
        return rows.where(F.col(time) <= F.lit(moment).cast("timestamp"))

    good = api.good_fetches(api.audit_fetches(known(inp.bodies, "fetched_at")))
    fetched = broadcast_if_small(good.select(api.workbook_name(
        F.col("DistrictCd"), F.col("Year"), F.col("Month")).alias("_wb")))
    extracts = inp.raw.join(fetched, F.col("workbook") == F.col("_wb"),
                            "left_anti").unionByName(
        api.fetch_records(good).select(*RAW_COLUMNS))
    staged = staging_plan.stage(extracts, _translation_lookup(
        known(inp.memory, "stored_at")))
    points = files.block_lines(blk.geocode_names(
        blk.extract_block_names(extracts),
        known(inp.places, "looked_up_at")))
    return inp.mart(staged.where(~any_null()), points=points)


def build_from_workbooks(spark: SparkSession, data_dir: str,
                         folder: str | None = None) -> DataFrame:
    """Set up everything from a folder of workbooks: block file, calendar,
    staging table and mart.  Returns the rows the mart would hold.

    Without ``folder`` the extracts of ``data_dir`` are first written as
    workbooks.  Tickets and block names then come from the workbooks alone.
    """
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "from-workbooks")
    if folder is None:
        folder = f"{root}/workbooks"
        write_workbooks(inp.raw, folder, TICKET_FIELDS).write.parquet(
            f"{root}/manifest")
    names = blk.extract_block_names(read_workbooks(spark, folder, ["J"]), "J")
    files.write_blocks_csv(blk.geocode_names(names, inp.places),
                           f"{root}/blocks_csv")
    files.write_calendar_avro(inp.calendar(), f"{root}/calendar")
    staging_plan.stage_folder(spark, folder, inp.lookup(), f"{root}/staging")
    return mart_plan.build_mart_from_files(
        spark, f"{root}/staging", f"{root}/blocks_csv", f"{root}/calendar",
        f"{root}/mart", strict=False)


# ---------------------------------------------------------------- reports

def block_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per block per month with the block's coordinates."""
    return reports.block_month_counts(Inputs(spark, data_dir).mart())


def district_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per state, district and month; how many were placed."""
    return reports.district_month_counts(Inputs(spark, data_dir).mart())


def state_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly tickets, districts, blocks and crops per state."""
    return reports.state_year_summary(Inputs(spark, data_dir).mart())


def query_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each query type within each district."""
    return reports.query_type_share(Inputs(spark, data_dir).mart())


def top_crops_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most asked-about crops per district."""
    return reports.top_crops_per_district(Inputs(spark, data_dir).mart())


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in tickets per district."""
    return reports.monthly_growth(Inputs(spark, data_dir).mart())


def crop_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per crop and month against the same month a year earlier."""
    return reports.crop_year_over_year(Inputs(spark, data_dir).mart())


def quarterly_sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket totals by year, quarter and sector with subtotals."""
    return reports.quarterly_sector_rollup(Inputs(spark, data_dir).mart())


def sector_querytype_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket counts for sector x query type with marginal totals."""
    return reports.sector_querytype_cube(Inputs(spark, data_dir).mart())


def block_month_matrix(spark: SparkSession, data_dir: str,
                       year: int = 2023) -> DataFrame:
    """Block-by-month ticket matrix for one year."""
    return reports.block_month_matrix(Inputs(spark, data_dir).mart(), year)


def block_top_crop_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed blocks with ticket totals and their top crop."""
    return reports.block_top_crop_map(Inputs(spark, data_dir).mart())


def mart_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (year, MonthName) partition of the mart."""
    return reports.mart_partition_counts(Inputs(spark, data_dir).mart())


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets on every calendar day, zero days included."""
    inp = Inputs(spark, data_dir)
    return reports.daily_volume(inp.mart(), inp.calendar())


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets by weekday and hour of day."""
    return reports.weekday_hour_profile(Inputs(spark, data_dir).staged())


def unmatched_blocks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged block names without coordinates, with the reason."""
    inp = Inputs(spark, data_dir)
    return reports.unmatched_blocks_report(inp.staged(), inp.blocks())


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: tickets, answered and translated."""
    return reports.translation_coverage(Inputs(spark, data_dir).staged())


def top_answers_per_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent answers per crop, with translations."""
    inp = Inputs(spark, data_dir)
    return reports.top_answers_per_crop(inp.staged(), inp.lookup())


def top_questions_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent questions per query type."""
    return reports.top_questions_per_type(Inputs(spark, data_dir).staged())


def calendar_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket dates the calendar does not cover."""
    inp = Inputs(spark, data_dir)
    return reports.calendar_gap_check(inp.staged(), inp.calendar())


def answer_script_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer first-lines per month by script."""
    return reports.answer_script_mix(Inputs(spark, data_dir).staged())


def placeholder_block_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets with placeholder or missing block per district and month."""
    return reports.placeholder_block_share(Inputs(spark, data_dir).staged())


def late_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook, tickets dated outside the workbook's month."""
    return reports.late_tickets(Inputs(spark, data_dir).staged())


def busiest_day_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest day(s) of each month."""
    return reports.busiest_day_per_month(Inputs(spark, data_dir).staged())


def rolling_7day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: daily tickets and the trailing seven-day total."""
    return reports.rolling_7day_volume(Inputs(spark, data_dir).staged())


def block_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """First/last date, tickets and active months per block name."""
    return reports.block_activity(Inputs(spark, data_dir).staged())


def duplicate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows entered more than once."""
    return reports.duplicate_tickets(Inputs(spark, data_dir).raw)


def timestamp_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation texts classified by what they yield."""
    return reports.timestamp_quality(Inputs(spark, data_dir).raw)


def district_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket names that differ from the district master."""
    inp = Inputs(spark, data_dir)
    return reports.district_name_check(inp.raw, inp.districts)


def translation_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned answers without a translation."""
    inp = Inputs(spark, data_dir)
    return reports.translation_misses(inp.raw, inp.lookup())


def geocode_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block names the geocoder could not place."""
    inp = Inputs(spark, data_dir)
    return reports.geocode_misses(inp.raw, inp.places)


# ------------------------------------------------------ API and workbooks

def _slice_grid(districts: DataFrame, first_year: int,
                last_year: int) -> DataFrame:
    months = F.explode(F.sequence(F.lit(first_year * 12),
                                  F.lit(last_year * 12 + 11)))
    grid = districts.select("DistrictCd", months.alias("_m"))
    return grid.select("DistrictCd", (F.col("_m") / 12).cast("int")
                       .alias("year"),
                       (F.col("_m") % 12 + 1).cast("int").alias("month"))


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every API request with its outcome, record count and whether it is
    its slice's good fetch."""
    audited = api.mark_good(api.audit_fetches(Inputs(spark, data_dir).bodies))
    return audited.select("fetch_id", "DistrictCd", "Year", "Month", "status",
                          "response", "outcome", "records", "is_good")


def api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every usable API response, numbered from 1."""
    audited = api.audit_fetches(Inputs(spark, data_dir).bodies)
    ok = audited.where(F.col("outcome") == "ok")
    return api.fetch_records(ok, position=True).select(
        "fetch_id", "record_no", "DistrictCd", "Year", "Month",
        *TICKET_FIELDS)


def extract_month(spark: SparkSession, data_dir: str, district: str = "0101",
                  year: str = "2024", month: str = "7") -> DataFrame:
    """Land one month of one district as a workbook; fails naming the slice
    when it has no good fetch.  Returns the landed rows."""
    inp = Inputs(spark, data_dir)
    extract.require_good_fetch(inp.bodies, district, year, month)
    root = run_folder(spark, "extract-month")
    slices = extract.month_slice(spark, district, year, month)
    return extract.land(spark, inp.bodies, slices, f"{root}/workbooks",
                        f"{root}/reports").rows


def _backfill(spark: SparkSession, data_dir: str, start_month=6, end_month=12,
              year=2024):
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "backfill")
    slices = extract.backfill_slices(inp.districts, start_month, end_month,
                                     year)
    return extract.land(spark, inp.bodies, slices, f"{root}/workbooks",
                        f"{root}/reports")


def extract_backfill(spark: SparkSession, data_dir: str, start_month: int = 6,
                     end_month: int = 12, year: int = 2024) -> DataFrame:
    """Land every district's months of a range, one workbook per slice."""
    return _backfill(spark, data_dir, start_month, end_month, year).rows


def workbook_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks a default backfill writes, with their row counts."""
    return _backfill(spark, data_dir).manifest


def land_from_api(spark: SparkSession, data_dir: str,
                  url_template: str | None = None, folder: str | None = None,
                  requests: int = 3, timeout: float = 30, start_month: int = 6,
                  end_month: int = 12, year: int = 2024) -> DataFrame:
    """Request every district's months from the API, repeat failed requests,
    land the first good reply of each slice as a workbook in ``folder`` and
    report every slice.

    ``url_template`` is the API's address, see
    :mod:`furrow.sources.api_source`.  Without it the stored fetches answer
    in the order in which they came.
    """
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "land")
    slices = extract.backfill_slices(inp.districts, start_month, end_month,
                                     year)
    replies = inp.bodies if url_template is None else extract.request_slices(
        slices.join(inp.districts.select("DistrictCd", "StateCD").distinct(),
                    "DistrictCd"),
        url_template, f"{root}/requests", timeout, requests)
    return extract.land_replies(spark, replies, slices,
                                folder or f"{root}/workbooks", root, requests)


def backfill_resume(spark: SparkSession, data_dir: str, start_month: int = 6,
                    end_month: int = 12, year: int = 2024,
                    folder: str | None = None) -> DataFrame:
    """Land only requested slices whose workbook is not landed yet (named
    in the extracts or already present in the landing folder)."""
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "resume")
    target = folder or f"{root}/workbooks"
    slices = extract.backfill_slices(inp.districts, start_month, end_month,
                                     year)
    landed = inp.raw.select("workbook").unionByName(
        extract.landed_in_folder(spark, target))
    todo = extract.unlanded(slices, landed)
    result = extract.land(spark, inp.bodies, todo, target, f"{root}/reports")
    return result.rows


def workbook_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every extract as a workbook, then read the folder back."""
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "roundtrip")
    raw = inp.raw
    manifest = write_workbooks(raw, f"{root}/workbooks", TICKET_FIELDS)
    manifest.write.mode("overwrite").parquet(f"{root}/manifest")
    return extract.landed_rows(spark, f"{root}/workbooks",
                               spark.read.parquet(f"{root}/manifest"))


def slice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every district and month 2021-01..2024-12: workbook rows, API
    records of the good fetch and which sources exist."""
    inp = Inputs(spark, data_dir)
    grid = _slice_grid(inp.districts, 2021, 2024)
    grid = grid.withColumn("_wb", api.workbook_name(
        F.col("DistrictCd"), F.col("year").cast("string"),
        F.col("month").cast("string")))
    wb_counts = (inp.raw.groupBy(F.col("workbook").alias("_name"))
                 .agg(F.count(F.lit(1)).alias("workbook_rows")))
    audited = api.audit_fetches(inp.bodies)
    good = api.good_fetches(audited).select(
        F.col("DistrictCd").alias("_cd"),
        F.col("Year").try_cast("int").alias("_y"),
        F.col("Month").try_cast("int").alias("_mo"),
        F.col("records").alias("api_records"))
    joined = (grid.join(wb_counts, grid["_wb"] == wb_counts["_name"], "left")
              .join(good, (grid["DistrictCd"] == good["_cd"])
                    & (grid["year"] == good["_y"])
                    & (grid["month"] == good["_mo"]), "left"))
    rows = F.coalesce("workbook_rows", F.lit(0)).cast("long")
    has_wb = rows > 0
    has_api = F.col("_cd").isNotNull()
    source = (F.when(has_wb & has_api, F.lit("both"))
              .when(has_wb, F.lit("workbook"))
              .when(has_api, F.lit("api")).otherwise(F.lit("missing")))
    return joined.select("DistrictCd", "year", "month",
                         rows.alias("workbook_rows"), "api_records",
                         source.alias("source"))


def slice_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed workbook rows against the API's good fetch of the same slice,
    compared as bags; only differing tuples are returned."""
    inp = Inputs(spark, data_dir)
    good = api.good_fetches(api.audit_fetches(inp.bodies))
    records = api.fetch_records(good)
    raw = inp.raw
    # Slices with a good fetch, including fetches without records.
    api_names = broadcast_if_small(good.select(api.workbook_name(
        F.col("DistrictCd"), F.col("Year"), F.col("Month")).alias("_n")))
    wb_names = broadcast_if_small(
        raw.select(F.col("workbook").alias("_n")).distinct())
    left = raw.join(api_names, raw["workbook"] == api_names["_n"],
                    "left_semi")
    right = records.join(wb_names, records["workbook"] == wb_names["_n"],
                         "left_semi")
    return bag_difference(left, right, TICKET_FIELDS, "workbook_only",
                          "api_only", group=["workbook"])


def _new_extracts(inp: Inputs, start_month=6, end_month=12, year=2024):
    slices = extract.backfill_slices(inp.districts, start_month, end_month,
                                     year)
    records, good, _ = extract.slice_extracts(inp.bodies, slices)
    return records, good.select("workbook")


def staging_slice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge re-landed API slices into staging: every staged row of those
    slices is replaced; other rows stay.  Only the new rows are written."""
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "upsert")
    path = f"{root}/staging"
    staging_plan.write_staging(inp.staged(), path)
    records, names = _new_extracts(inp)
    staging_plan.upsert_slices(path, inp.staged(records), names)
    return staging_plan.read_staging(spark, path)


def refresh_mart(spark: SparkSession, data_dir: str,
                 folder: str | None = None, place: str | None = None,
                 strict: bool = False) -> DataFrame:
    """Land the default backfill, restage all extracts (re-landed slices
    replace their old workbooks), reuse the archived block file and rebuild
    the mart.  Returns the mart rows under the gate rule of build_mart.

    With ``folder`` (a landing folder kept between runs) a rerun after a
    stop lands only the requested slices not yet in the folder and reuses
    the workbooks already there."""
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "refresh")
    extracts = _refreshed_extracts(inp, folder or f"{root}/workbooks")
    return _gated_mart(inp, inp.staged(extracts), root, place, strict)


def _refreshed_extracts(inp: Inputs, target: str) -> DataFrame:
    """All extracts after landing the default backfill in the folder
    ``target``, where landed slices replace their old workbooks."""
    spark, root = inp.spark, run_folder(inp.spark, "landed")
    slices = extract.backfill_slices(inp.districts, 6, 12, 2024)
    present = extract.landed_in_folder(spark, target)
    todo = extract.unlanded(slices, present)
    landed = extract.land(spark, inp.bodies, todo, target, f"{root}/reports")
    requested = slices.select(api.workbook_name(
        F.col("DistrictCd"), F.col("Year"), F.col("Month")).alias("workbook"))
    landed_names = (present.join(requested, "workbook", "left_semi")
                    .unionByName(landed.manifest.select("workbook")))
    # Decoded once, however often the extracts are read.
    extract.landed_rows(spark, target, landed_names).write.parquet(
        f"{root}/rows")
    rows = spark.read.schema(RAW_SCHEMA).parquet(f"{root}/rows")
    names = broadcast_if_small(
        landed_names.select(F.col("workbook").alias("_wb")))
    kept = inp.raw.join(names, F.col("workbook") == F.col("_wb"), "left_anti")
    return kept.unionByName(rows)


def mart_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a refresh adds to or removes from the mart, as bags.

    Rows of slices the refresh does not touch are identical in the old and
    the new mart and cancel out, so only the old rows of re-landed slices
    and the new rows are compared: the shuffle grows with the refreshed
    slices, not with the whole mart.
    """
    inp = Inputs(spark, data_dir)
    records, names = _new_extracts(inp)
    replaced = broadcast_if_small(names.select(F.col("workbook").alias("_wb")))
    raw = inp.raw
    old_rows = raw.join(replaced, raw["workbook"] == replaced["_wb"],
                        "left_semi")
    old = inp.mart(inp.staged(old_rows))
    new = inp.mart(inp.staged(records.select(*RAW_COLUMNS)))
    return bag_difference(new, old, MART_COLUMNS, "added", "removed")


def build_blocks(spark: SparkSession, data_dir: str,
                 path: str | None = None) -> DataFrame:
    """Distinct block names of the extracts geocoded through the place
    lookup, written create-only as CSV (N.A for missing coordinates)."""
    inp = Inputs(spark, data_dir)
    names = blk.extract_block_names(inp.raw)
    root = run_folder(spark, "blocks")
    target = path or f"{root}/blocks_csv"
    sent = files.write_blocks_csv(blk.geocode_names(names, inp.places),
                                  target)
    log.info("block names sent to the geocoder: %d", sent)
    spark.createDataFrame([(target, sent)], "csv string, names_sent long") \
        .write.mode("overwrite").parquet(f"{root}/report")
    return files.read_blocks_csv(spark, target)


# ------------------------------------------------ clusters and sketches

def block_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of staged block names that differ by spelling slips,
    punctuation or spacing (equal letter forms or one edit apart)."""
    staged = Inputs(spark, data_dir).staged()
    counts = (staged.where(F.col("BlockName").isNotNull()
                           & ~F.col("BlockName").isin("", "0"))
              .groupBy("BlockName").agg(F.count(F.lit(1)).alias("tickets")))
    clusters = similarity.name_clusters(
        counts.select(F.col("BlockName").alias("name")))
    return (counts.join(clusters, counts["BlockName"] == clusters["name"])
            .select("BlockName", "cluster_id", "tickets"))


def near_duplicate_answers(spark: SparkSession, data_dir: str,
                           threshold: float = 0.8) -> DataFrame:
    """Clusters of answer first-lines whose word sets have Jaccard
    similarity of at least 0.8 (three words or more)."""
    staged = Inputs(spark, data_dir).staged()
    counts = (staged.where(F.col("kcc").isNotNull())
              .groupBy("kcc").agg(F.count(F.lit(1)).alias("tickets")))
    clusters = similarity.jaccard_clusters(
        counts.select(F.col("kcc").alias("text")), threshold)
    return (counts.join(clusters, counts["kcc"] == clusters["text"])
            .select("kcc", "cluster_id", "tickets"))


def heavy_hitter_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer first-lines given to at least 0.5% of answered tickets, found
    in one pass with bounded memory."""
    staged = Inputs(spark, data_dir).staged()
    answered = staged.where(F.col("kcc").isNotNull() & (F.col("kcc") != ""))
    return (sketches.frequent_items(answered, "kcc", 0.005, 0.001)
            .select(F.col("item").alias("kcc"), "tickets"))


def approx_distinct_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cleaned questions per district."""
    staged = Inputs(spark, data_dir).staged()
    return (staged.groupBy("DistrictName")
            .agg(sketches.approx_distinct("QueryText")
                 .alias("distinct_questions")))


def distinct_questions_by_period(spark: SparkSession, data_dir: str,
                                 place: str | None = None) -> DataFrame:
    """Estimated distinct questions per district in every month, quarter and
    year, merged from daily sketches, which stay at ``place`` for other
    periods."""
    path = place or _fixed_place(spark, data_dir, "question-sketches")
    periods.publish_question_sketches(Inputs(spark, data_dir).staged(), path)
    return periods.questions_by_period(
        periods.read_question_sketches(spark, path))


def approx_distinct_answers_per_month(spark: SparkSession,
                                      data_dir: str) -> DataFrame:
    """Estimated distinct answer first-lines per month."""
    staged = Inputs(spark, data_dir).staged()
    d = F.col("convertedDate")
    kcc = F.when(F.col("kcc") != "", F.col("kcc"))
    return (staged.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
            .agg(sketches.approx_distinct(kcc).alias("distinct_answers")))


def approx_daily_volume_quantiles(spark: SparkSession,
                                  data_dir: str) -> DataFrame:
    """Median and 90th percentile of daily ticket counts per district."""
    staged = Inputs(spark, data_dir).staged()
    daily = (staged.where(F.col("convertedDate").isNotNull())
             .groupBy("DistrictName", "convertedDate")
             .agg(F.count(F.lit(1)).alias("n")))
    q = (daily.groupBy("DistrictName")
         .agg(F.count(F.lit(1)).alias("days"),
              sketches.approx_quantiles("n", [0.5, 0.9]).alias("_q")))
    return q.select("DistrictName", "days",
                    F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"))


# --------------------------------------------------------------- streams

def _stream_root(spark, data_dir: str) -> str:
    """The landing area of one data folder for this Spark application.

    The stream jobs share it: each call resumes the checkpointed stream,
    which lands only fetches not seen before, and then reads its view.  A
    table that is one file gets a new area when the file is replaced.
    """
    app = spark.sparkContext.applicationId
    version = file_version(spark, f"{data_dir.rstrip('/')}/api_bodies.parquet")
    key = hashlib.sha1(f"{app}|{data_dir}|{version}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/furrow-streams/{key}"


def _fetch_stream(inp: Inputs) -> DataFrame:
    # The table is a folder of files that keep arriving, or one file.
    table = f"{inp.data_dir.rstrip('/')}/api_bodies.parquet"
    if is_folder(inp.spark, table):
        return landing.read_fetch_stream(inp.spark, table, inp.bodies.schema)
    return landing.read_fetch_stream(inp.spark, inp.data_dir,
                                     inp.bodies.schema,
                                     glob="api_bodies.parquet")


def _known_blocks(inp: Inputs) -> DataFrame:
    return inp.raw.select(clean("BlockName").alias("BlockName")).distinct()


def _run_streams(spark: SparkSession, data_dir: str,
                 health: bool = False) -> str:
    inp = Inputs(spark, data_dir)
    root = _stream_root(spark, data_dir)
    if health:
        landing.run_fetch_health(spark, _fetch_stream(inp), root)
    else:
        landing.run_landing(spark, _fetch_stream(inp), root, inp.lookup(),
                            _known_blocks(inp))
    return root


def stream_land_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land API fetches continuously; each slice holds its latest good
    fetch's records.  Returns the landed rows once the stream is drained."""
    return landing.landed_rows(spark, _run_streams(spark, data_dir))


def stream_stage_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged tickets kept current from the API stream."""
    return landing.staged_rows(spark, _run_streams(spark, data_dir))


def stream_hourly_block_counts(spark: SparkSession,
                               data_dir: str) -> DataFrame:
    """Live tickets per block and creation hour from the API stream."""
    return landing.current_hourly_counts(spark, _run_streams(spark, data_dir))


def stream_daily_query_type_counts(spark: SparkSession,
                                   data_dir: str) -> DataFrame:
    """Daily tickets per query type kept current from the API stream."""
    return landing.current_daily_counts(spark, _run_streams(spark, data_dir))


def stream_new_block_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block names in the API stream never seen in the extracts."""
    return landing.alerts(spark, _run_streams(spark, data_dir))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running API request outcomes per district."""
    return landing.fetch_health(spark, _run_streams(spark, data_dir,
                                                    health=True))


def stream_overdue_slices(spark: SparkSession, data_dir: str,
                          grace_days: int = 5) -> DataFrame:
    """Months of a district that were not fetched completely ``grace_days``
    after their end, requested or not, as of the latest fetch in the stream."""
    inp = Inputs(spark, data_dir)
    root = f"{_stream_root(spark, data_dir)}/overdue-{grace_days}"
    overdue.watch_slices(spark, _fetch_stream(inp), root, grace_days)
    return overdue.overdue_slices(spark, root, grace_days)


def stream_publish_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a published mart current from the API stream.

    The mart starts with the extracts; each newer good fetch then replaces
    its slice in the mart and among the tickets set aside.  Returns the mart
    once the stream is drained.
    """
    inp = Inputs(spark, data_dir)
    root = f"{_stream_root(spark, data_dir)}/published"
    if not matching_paths(spark, f"{root}/_checkpoints/landing/offsets/*"):
        _publish_passing(inp, inp.staged(), root)

    def publish(staged: DataFrame, slices: DataFrame) -> None:
        passing, failing = mart_plan.split_by_gate(staged)
        mart_plan.write_set_aside(failing, f"{root}/set_aside", slices)
        mart_plan.write_mart(inp.mart(passing, ("workbook",)), f"{root}/mart",
                             slices)

    landing.run_landing(spark, _fetch_stream(inp), root, inp.lookup(),
                        _known_blocks(inp), publish=publish)
    return mart_plan.read_mart(spark, f"{root}/mart")


# ------------------------------------------------- models and geography

def query_type_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the query type of staged tickets that lack one, from the
    question text and crop; the model and its held-out accuracy are
    stored with the labels it knows."""
    staged = Inputs(spark, data_dir).staged()
    # Training reads the rows several times (label index, IDF, iterations,
    # evaluation); keep the three columns it needs instead of restaging.
    base = staged.select("QueryType", "QueryText", "Crops").persist()
    root = run_folder(spark, "query-type-model")
    model = models.train_query_type(base, root)
    filled = models.fill_query_type(base, model)
    filled.write.mode("overwrite").parquet(f"{root}/filled")
    base.unpersist()
    return spark.read.parquet(f"{root}/filled")


def ticket_volume_forecast(spark: SparkSession, data_dir: str,
                           horizon: int = 3) -> DataFrame:
    """Next months' tickets per district from the monthly history."""
    return models.forecast_volume(Inputs(spark, data_dir).staged(), horizon)


def block_geo_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived block coordinates far (>100 km) from their district's
    other blocks: likely wrong geocoder matches."""
    inp = Inputs(spark, data_dir)
    return geo.geo_outliers(inp.staged(), inp.blocks())


def geocode_candidate_resolution(spark: SparkSession,
                                 data_dir: str) -> DataFrame:
    """Per block, the geocoder candidate most consistent with its
    district's other blocks, iterated until the choices settle."""
    inp = Inputs(spark, data_dir)
    return geo.resolve_candidates(inp.staged(), inp.places)


def translate_answers_live(spark: SparkSession, data_dir: str,
                           translator=None,
                           place: str | None = None) -> DataFrame:
    """Send answers without a stored translation to a translator and add the
    replies, failures included, to the table at ``place``; what it holds is
    never sent again.  Without a translator, ASCII text maps to itself and the
    rest is recorded as not translated.  Returns all rows at ``place``."""
    inp = Inputs(spark, data_dir)
    place = place or f"{run_folder(spark, 'translate')}/translations"
    translation.translate_new(
        reports.translation_misses(inp.raw, inp.lookup()),
        inp.memory.limit(0), place,
        lambda texts: translation.call_translator(
            texts, translator or translation.latin_passthrough))
    return read_kept(spark, place, translation.MEMORY_SCHEMA)


def geocode_blocks_live(spark: SparkSession, data_dir: str, geocoder=None,
                        place: str | None = None) -> DataFrame:
    """Send block names without coordinates to a geocoder and add the places
    it returns to the table at ``place``, with a row without coordinates for
    each name it doesn't know; names in that table are never sent again.
    Without a geocoder the archived block file serves as the gazetteer.
    Returns the located places at ``place``."""
    inp = Inputs(spark, data_dir)
    place = place or f"{run_folder(spark, 'geocode')}/places"
    asked = read_kept(spark, place, geo.PLACE_SCHEMA).select("query_name")
    names = reports.geocode_misses(inp.raw, inp.places).select("BlockName")
    names = names.join(asked, names["BlockName"] == asked["query_name"],
                       "left_anti")
    found = geo.call_geocoder(names, geocoder) if geocoder else \
        geo.gazetteer_places(names, inp.blocks().select(
            F.col("blocks").alias("BlockName"), "latitude", "longitude"))
    geo.answered(names, found).write.mode("append").parquet(place)
    return read_kept(spark, place, geo.PLACE_SCHEMA).where(
        "latitude is not null and longitude is not null")


def build_calendar(spark: SparkSession, data_dir: str,
                   start: str = DEFAULT_START, end: str = DEFAULT_END,
                   freq: str = "D") -> DataFrame:
    """Build the calendar dimension and store it as Avro; returns the
    stored rows."""
    path = f"{run_folder(spark, 'calendar')}/calendar_avro"
    files.write_calendar_avro(build_calendar_df(spark, start, end, freq),
                                  path)
    return files.read_calendar_avro(spark, path)


# ------------------------------------------------------- further reports

def crop_advice_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crop and question, how many different answers were given."""
    return advice.advice_consistency(Inputs(spark, data_dir).staged())


def crop_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a district asked unusually much about one crop, as in
    an outbreak of a pest or disease."""
    return advice.crop_surges(Inputs(spark, data_dir).staged())


def crop_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each surge of questions on a crop in a district began and ended,
    how large it grew and what was asked most."""
    return advice.outbreaks(Inputs(spark, data_dir).staged())


def suggest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """An answer for every open question, taken from the most similar
    answered question on the same crop."""
    return advice.suggest_answers(Inputs(spark, data_dir).staged())


def season_crop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per season, crop and year."""
    return reports.season_crop_profile(Inputs(spark, data_dir).raw)


def district_block_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: named blocks, blocks with coordinates and the share of
    tickets that can be placed on the map."""
    inp = Inputs(spark, data_dir)
    return reports.district_block_coverage(inp.staged(), inp.blocks())


def translation_memory_conflicts(spark: SparkSession,
                                 data_dir: str) -> DataFrame:
    """Answer keys whose stored translations disagree over time."""
    inp = Inputs(spark, data_dir)
    return reports.translation_memory_conflicts(inp.memory, inp.lookup())


def changed_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers whose tickets were reported with another translation than
    today's, or with none."""
    inp = Inputs(spark, data_dir)
    return translation.changed_translations(inp.staged(), inp.memory)


def district_volume_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks from which a district lastingly had more or fewer tickets."""
    return shifts.volume_shifts(Inputs(spark, data_dir).staged())


# ----------------------------------------------- single-operation jobs

def api_month_scan(spark: SparkSession, data_dir: str, district: str = "0101",
                   year: str = "2024", month: str = "6") -> DataFrame:
    """Records of one slice's good fetch, as rows (no workbook written)."""
    bodies = Inputs(spark, data_dir).bodies.where(
        (F.col("DistrictCd") == district) & (F.col("Year") == year)
        & (F.col("Month") == month))
    good = api.good_fetches(api.audit_fetches(bodies))
    return api.fetch_records(good).select(*RAW_COLUMNS)


def api_range_scan(spark: SparkSession, data_dir: str, district: str = "0101",
                   start_month: int = 6, end_month: int = 12,
                   year: int = 2024) -> DataFrame:
    """Good-fetch records of one district for a range of months of a year;
    rows carry their request year and month.  A start after the end scans
    nothing."""
    months = [str(m) for m in range(int(start_month), int(end_month) + 1)]
    bodies = Inputs(spark, data_dir).bodies.where(
        (F.col("DistrictCd") == district) & (F.col("Year") == str(year))
        & F.col("Month").isin(months))
    good = api.good_fetches(api.audit_fetches(bodies))
    return api.fetch_records(good).select("Year", "Month", *RAW_COLUMNS)


def api_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: URL, HTTP status and the envelope's Response text."""
    audited = api.audit_fetches(Inputs(spark, data_dir).bodies)
    return audited.select("fetch_id", "url", "status", "response")


def filter_any_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged tickets that lack a time, block or crop (the rows the null
    gate counts)."""
    return Inputs(spark, data_dir).staged().where(any_null())


def distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct block names of all extracts, white space stripped, without
    NULL, empty and placeholder names (case kept)."""
    return blk.extract_block_names(Inputs(spark, data_dir).raw)
