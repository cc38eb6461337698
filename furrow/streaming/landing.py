"""Continuous landing of API fetches.

Fetches arrive as files of api_bodies rows.  Each micro-batch:

* parses the fetches and writes them record by record (``fetched/batch=N``),
  so that no later step holds whole responses;
* reports failed fetches (``failures/batch=N``);
* finds, per slice, the batch's latest usable fetch and keeps it only if it
  is newer (by fetched_at, then fetch_id) than the slice's landed fetch;
* for those winners writes the slice workbook (header only when empty),
  the staged rows and the per-slice partial counts, each row with its
  ``fetch_id`` (``staged/batch=N``);
* writes the new slice state, a small table of (slice, landed fetch),
  as version ``state/v=N``;
* records block names never seen before (``alerts/batch=N``).

Readers see a slice's rows only through the current state, so a newer
fetch replaces all earlier rows of its slice, also when it has no
records.  Every write of batch N goes to a folder of its own and
overwrites, so replaying a batch after a failure gives the same tables:
together with the stream checkpoint this makes landing exactly-once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean
from ..operators.lookup import broadcast_if_small
from ..plans.extract import warn_if_oversized
from ..plans.staging import stage
from ..schemas import (RAW_COLUMNS, RAW_SCHEMA, STAGED_COLUMNS, STAGED_SCHEMA,
                       TICKET_FIELDS)
from ..sources.api import (SLICE, audit_fetches, good_fetch_ids,
                           workbook_name)
from ..sources import storage
from ..sources.workbook import MAX_RECORDS, read_workbooks, write_workbooks

log = logging.getLogger(__name__)

STATE_SCHEMA = T.StructType([
    T.StructField("DistrictCd", T.StringType()),
    T.StructField("Year", T.StringType()),
    T.StructField("Month", T.StringType()),
    T.StructField("workbook", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])


#: Takes the staged rows and the workbook names of newly landed slices.
Publish = Callable[[DataFrame, DataFrame], None]


def read_fetch_stream(spark: SparkSession, folder: str, schema: T.StructType,
                      glob: str = "*.parquet", files_per_trigger: int = 64,
                      ) -> DataFrame:
    """api_bodies rows from Parquet files arriving in ``folder`` (a folder
    or a glob such as ``landing/*``); ``glob`` filters file names."""
    return (spark.readStream.schema(schema)
            .option("pathGlobFilter", glob)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def _exists(path: str) -> bool:
    return storage.exists(path)


def _latest_version(path: str, before: int | None = None) -> int | None:
    """Largest committed ``batch=N`` folder below ``path`` (with N <
    before), found by listing the folder; versions are only ever added."""
    found = []
    for entry in storage.list_names(path):
        if entry.startswith("batch=") and storage.exists(
                storage.join(path, entry, "_SUCCESS")):
            n = int(entry.split("=", 1)[1])
            if before is None or n < before:
                found.append(n)
    return max(found) if found else None


def _versions(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    """Rows that batches before ``before`` wrote; None if there are none."""
    if _latest_version(path, before) is None:
        return None
    return spark.read.parquet(path).where(F.col("batch") < before)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` and read them back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class SliceLander:
    """foreachBatch handler keeping landed slices, staged rows and partial
    counts current.  ``known_blocks`` holds cleaned block names that are
    not new (for alerts); the first batch stores them, later ones, also after
    a restart, read what it stored; ``lookup`` is the translation lookup.  ``publish``
    is called with the staged rows and the workbook names of newly landed
    slices; after a failure it may see the same slices again."""

    def __init__(self, root: str, lookup: DataFrame, known_blocks: DataFrame,
                 publish: Publish | None = None):
        self.root = root.rstrip("/")
        self.publish = publish
        self.lookup = lookup
        self.known = known_blocks

    # -- state -------------------------------------------------------
    def state(self, spark: SparkSession, before: int) -> DataFrame:
        """The slice state written by the latest batch before ``before``;
        only that one small version is read."""
        version = _latest_version(f"{self.root}/state", before)
        if version is None:
            return spark.createDataFrame([], STATE_SCHEMA)
        return (spark.read.schema(STATE_SCHEMA)
                .parquet(f"{self.root}/state/batch={version}"))

    # -- batch -------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fetches, records = self._parse(batch, batch_id)
        self._failures(fetches, batch_id)
        self._land(spark, fetches, records, batch_id)
        self._alerts(spark, records, batch_id)

    def _parse(self, batch: DataFrame, batch_id: int,
               ) -> tuple[DataFrame, DataFrame]:
        """A row per fetch without its body, and a row per record."""
        rows = _stored(audit_fetches(batch).select(
            "fetch_id", *SLICE, "status", "outcome", "fetched_at", "records",
            F.posexplode_outer("envelope.data").alias("position", "record")),
            f"{self.root}/fetched/batch={batch_id}")
        first = F.coalesce("position", F.lit(0)) == 0
        records = rows.where(F.col("position").isNotNull()).select(
            "fetch_id", "DistrictCd", "fetched_at", "records",
            workbook_name(F.col("DistrictCd"), F.col("Year"), F.col("Month"))
            .alias("workbook"),
            *[F.col(f"record.{c}").alias(c) for c in TICKET_FIELDS])
        return rows.where(first).drop("position", "record"), records

    def _failures(self, fetches: DataFrame, batch_id: int) -> None:
        failed = fetches.where(F.col("outcome") != "ok").select(
            "fetch_id", *SLICE, "status", "outcome", "fetched_at")
        (failed.write.mode("overwrite")
         .parquet(f"{self.root}/failures/batch={batch_id}"))

    def _land(self, spark: SparkSession, fetches: DataFrame,
              records: DataFrame, batch_id: int) -> None:
        old = self.state(spark, batch_id)
        best = good_fetch_ids(fetches)
        cur = old.select(*SLICE, F.col("fetch_id").alias("_oid"),
                         F.col("fetched_at").alias("_oat"))
        joined = best.join(cur, SLICE, "left")
        newer = (F.col("_oid").isNull()
                 | (F.col("fetched_at") > F.col("_oat"))
                 | ((F.col("fetched_at") == F.col("_oat"))
                    & (F.col("fetch_id") > F.col("_oid"))))
        winners = (joined.where(newer)
                   .select(*SLICE, workbook_name(F.col("DistrictCd"),
                                                 F.col("Year"),
                                                 F.col("Month"))
                           .alias("workbook"), "fetch_id", "fetched_at",
                           "records"))
        winners = winners.persist()
        try:
            if winners.limit(1).count() == 0:
                return
            ids = winners.select(F.col("fetch_id").alias("_wid"))
            chosen = records.join(ids, records["fetch_id"] == ids["_wid"],
                                  "left_semi")
            # A slice too long for a workbook is staged all the same.
            warn_if_oversized(winners)
            fits = F.col("records") <= MAX_RECORDS
            manifest = write_workbooks(
                chosen.where(fits), f"{self.root}/workbooks",
                TICKET_FIELDS, names=winners.where(fits).select("workbook"))
            (manifest.write.mode("overwrite")
             .parquet(f"{self.root}/manifests/batch={batch_id}"))
            staged = _stored(
                stage(chosen.select("fetch_id", *RAW_COLUMNS), self.lookup,
                      keep=["fetch_id"]),
                f"{self.root}/staged/batch={batch_id}")
            for name, rows in (
                    ("hourly", hourly_block_counts(staged, ["fetch_id"])),
                    ("daily", daily_query_type_counts(staged, ["fetch_id"]))):
                (rows.write.mode("overwrite")
                 .parquet(f"{self.root}/{name}/batch={batch_id}"))
            if self.publish:
                self.publish(staged.select(*STAGED_COLUMNS),
                             winners.select("workbook"))
            new_state = (old.join(winners.select(*SLICE), SLICE, "left_anti")
                         .unionByName(winners.select(
                             *STATE_SCHEMA.fieldNames())))
            (new_state.write.mode("overwrite")
             .parquet(f"{self.root}/state/batch={batch_id}"))
        finally:
            winners.unpersist()

    def _known(self, spark: SparkSession) -> DataFrame:
        path = f"{self.root}/known"
        if not storage.exists(f"{path}/_SUCCESS"):
            (self.known.select("BlockName").distinct()
             .write.mode("overwrite").parquet(path))
        return spark.read.schema("BlockName string").parquet(path)

    def _alerts(self, spark: SparkSession, records: DataFrame,
                batch_id: int) -> None:
        names = records.select("fetch_id", "fetched_at", "DistrictCd",
                               clean("BlockName").alias("BlockName"))
        names = names.where(F.col("BlockName").isNotNull()
                            & ~F.col("BlockName").isin("", "0"))
        known = self._known(spark).select(F.col("BlockName").alias("_k"))
        fresh = names.join(known, names["BlockName"] == known["_k"],
                           "left_anti")
        earlier = _versions(spark, f"{self.root}/alerts", batch_id)
        if earlier is not None:
            seen = earlier.select(F.col("BlockName").alias("_s"))
            fresh = fresh.join(seen, fresh["BlockName"] == seen["_s"],
                               "left_anti")
        order = F.struct(F.col("fetched_at"), F.col("fetch_id"))
        first = (fresh.groupBy("BlockName")
                 .agg(F.min_by(F.struct("fetch_id", "fetched_at",
                                        "DistrictCd"), order).alias("_f")))
        out = first.select("BlockName",
                           F.col("_f.fetch_id").alias("first_fetch_id"),
                           F.col("_f.fetched_at").alias("first_seen"),
                           F.col("_f.DistrictCd").alias("DistrictCd"))
        (out.write.mode("overwrite")
         .parquet(f"{self.root}/alerts/batch={batch_id}"))


def run_landing(spark: SparkSession, source: DataFrame, root: str,
                lookup: DataFrame, known_blocks: DataFrame,
                available_now: bool = True, publish: Publish | None = None):
    """Start (and, with ``available_now``, finish) the landing stream."""
    lander = SliceLander(root, lookup, known_blocks, publish)
    writer = (source.writeStream.foreachBatch(lander)
              .option("checkpointLocation", f"{root}/_checkpoints/landing"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_fetch_health(spark: SparkSession, source: DataFrame, root: str,
                     available_now: bool = True):
    """Running request outcomes per district: a stateful streaming
    aggregation; each trigger replaces the health table."""
    audited = audit_fetches(source)
    health = (audited.groupBy("DistrictCd", "outcome")
              .agg(F.count(F.lit(1)).alias("fetches"),
                   F.max("fetched_at").alias("last_at")))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/health")

    writer = (health.writeStream.outputMode("complete")
              .foreachBatch(publish)
              .option("checkpointLocation", f"{root}/_checkpoints/health"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------ current views

ALERT_SCHEMA = ("BlockName string, first_fetch_id bigint, first_seen timestamp, "
                "DistrictCd string")


def current_state(spark: SparkSession, root: str) -> DataFrame:
    version = _latest_version(f"{root}/state")
    if version is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(
        f"{root}/state/batch={version}")


def _current(spark: SparkSession, root: str, table: str,
             schema: str) -> DataFrame:
    if not _exists(f"{root}/{table}"):
        return spark.createDataFrame([], schema)
    ids = broadcast_if_small(current_state(spark, root)
                             .select(F.col("fetch_id").alias("_cid")))
    rows = spark.read.parquet(f"{root}/{table}")
    return rows.join(ids, rows["fetch_id"] == ids["_cid"], "left_semi")


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records of every slice's latest good fetch (from the workbooks)."""
    if not _exists(f"{root}/workbooks"):
        return spark.createDataFrame([], RAW_SCHEMA)
    return read_workbooks(spark, f"{root}/workbooks").select(*RAW_COLUMNS)


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root, "staged",
                    STAGED_SCHEMA + ", fetch_id bigint").select(*STAGED_COLUMNS)


def alerts(spark: SparkSession, root: str) -> DataFrame:
    if not _exists(f"{root}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.parquet(f"{root}/alerts").select(
        "BlockName", "first_fetch_id", "first_seen", "DistrictCd")


def fetch_health(spark: SparkSession, root: str) -> DataFrame:
    if not _exists(f"{root}/health"):
        return spark.createDataFrame(
            [], "DistrictCd string, outcome string, fetches bigint, "
                "last_at timestamp")
    return spark.read.parquet(f"{root}/health")


def hourly_block_counts(staged: DataFrame, by: list[str] | None = None,
                        ) -> DataFrame:
    """Tickets per block and creation hour (window start, no time zone)."""
    start = F.timestamp_add("HOUR", F.col("createdHour"),
                            F.col("convertedDate").cast("timestamp_ntz"))
    return (staged.where(F.col("convertedDate").isNotNull()
                         & F.col("createdHour").isNotNull())
            .groupBy(*(by or []), "BlockName", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("tickets")))


def daily_query_type_counts(staged: DataFrame, by: list[str] | None = None,
                            ) -> DataFrame:
    """Tickets per ticket date and query type."""
    return (staged.groupBy(*(by or []), "convertedDate", "QueryType")
            .agg(F.count(F.lit(1)).alias("tickets")))


def current_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard view: per-fetch partial counts of the landed fetches,
    summed; a replaced slice contributes only its latest fetch."""
    parts = _current(spark, root, "hourly",
                     "fetch_id bigint, BlockName string, "
                     "window_start timestamp_ntz, tickets bigint")
    return (parts.groupBy("BlockName", "window_start")
            .agg(F.sum("tickets").cast("long").alias("tickets")))


def current_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    parts = _current(spark, root, "daily",
                     "fetch_id bigint, convertedDate date, QueryType string, "
                     "tickets bigint")
    return (parts.groupBy("convertedDate", "QueryType")
            .agg(F.sum("tickets").cast("long").alias("tickets")))
