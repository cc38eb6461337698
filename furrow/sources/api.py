"""The helpline API: fetch bodies, envelope parsing and slice selection.

A slice is (DistrictCd, Year, Month).  A fetch is usable ('ok') when its
HTTP status is 200 and its body is a JSON object with a ``Response`` key.
The good fetch of a slice is its latest usable fetch (by fetched_at, then
fetch_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.dedupe import desc_long, desc_time, pick_first
from ..operators.lookup import broadcast_if_small
from ..schemas import ENVELOPE_SCHEMA, TICKET_FIELDS

SLICE = ["DistrictCd", "Year", "Month"]


def workbook_name(district: Column, year: Column, month: Column) -> Column:
    """``DDDD/YYYY_Mextracts.xlsx`` from the slice's request parameters."""
    return F.concat(district, F.lit("/"), year, F.lit("_"), month,
                    F.lit("extracts.xlsx"))


def is_envelope(body: Column) -> Column:
    """True when the body is a JSON object with a top-level Response key and
    nothing after it."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(F.array_contains(F.json_object_keys(body), "Response")
                      & alone, F.lit(False))


def audit_fetches(bodies: DataFrame) -> DataFrame:
    """Classify every request and parse usable envelopes.

    Adds ``outcome`` ('timeout', 'http_error', 'bad_json', 'ok'),
    ``response`` (the envelope's Response text), ``envelope`` (parsed, only
    for usable fetches) and ``records`` (length of data; 0 when absent).
    The body is parsed only when the status is 200.
    """
    status = F.col("status")
    envelope_ok = F.when(status == 200, is_envelope(F.col("body")))
    outcome = (F.when(status.isNull(), F.lit("timeout"))
               .when(status != 200, F.lit("http_error"))
               .when(~envelope_ok, F.lit("bad_json"))
               .otherwise(F.lit("ok")))
    staged = bodies.withColumn("outcome", outcome)
    parsed = F.when(F.col("outcome") == "ok",
                    F.from_json("body", ENVELOPE_SCHEMA))
    staged = staged.withColumn("envelope", parsed)
    data = F.col("envelope.data")
    return staged.select(
        "*",
        F.col("envelope.Response").alias("response"),
        F.when(F.col("outcome") == "ok",
               F.coalesce(F.when(data.isNotNull(), F.size(data)), F.lit(0))
               .cast("long")).alias("records"))


def good_fetch_ids(audited: DataFrame) -> DataFrame:
    """(slice, fetch_id, fetched_at, records) of each slice's good fetch."""
    ok = (audited.where(F.col("outcome") == "ok")
          .select(*SLICE, "fetch_id", "fetched_at", "records"))
    return pick_first(ok, SLICE,
                      [desc_time("fetched_at"), desc_long("fetch_id")])


def mark_good(audited: DataFrame) -> DataFrame:
    """Add ``is_good``: whether a row is its slice's good fetch."""
    # One id per slice: bounded by the number of slices, so broadcast
    # after a size check rather than shuffling the fetches.
    good = broadcast_if_small(good_fetch_ids(audited).select(
        F.col("fetch_id").alias("_good_id"), F.lit(True).alias("_is_good")))
    return (audited.join(good, audited["fetch_id"] == good["_good_id"], "left")
            .withColumn("is_good", F.coalesce("_is_good", F.lit(False)))
            .drop("_good_id", "_is_good"))


def good_fetches(audited: DataFrame) -> DataFrame:
    """The good fetch rows themselves (with their parsed envelope)."""
    ids = broadcast_if_small(
        good_fetch_ids(audited).select(F.col("fetch_id").alias("_gid")))
    return (audited.join(ids, audited["fetch_id"] == ids["_gid"], "left_semi"))


def fetch_records(fetches: DataFrame, position: bool = False) -> DataFrame:
    """One row per element of each fetch's data list, with the eleven
    ticket fields as text (strings as sent, numbers as decimal text).
    Columns: fetch_id, slice columns, workbook, [record_no], fields."""
    base = fetches.select(
        "fetch_id", *SLICE,
        workbook_name(F.col("DistrictCd"), F.col("Year"), F.col("Month"))
        .alias("workbook"),
        F.col("envelope.data").alias("data"))
    if position:
        exploded = base.select(
            "fetch_id", *SLICE, "workbook",
            F.posexplode("data").alias("pos", "rec"))
        return exploded.select(
            "fetch_id", *SLICE, "workbook",
            (F.col("pos") + 1).cast("int").alias("record_no"),
            *[F.col(f"rec.{c}").alias(c) for c in TICKET_FIELDS])
    exploded = base.select("fetch_id", *SLICE, "workbook",
                           F.explode("data").alias("rec"))
    return exploded.select("fetch_id", *SLICE, "workbook",
                           *[F.col(f"rec.{c}").alias(c) for c in TICKET_FIELDS])


def requested_slices(districts: DataFrame, start_month: int, end_month: int,
                     year: int) -> DataFrame:
    """Every district code with every month start..end of a year, as text
    request parameters.  A start after the end requests nothing."""
    months = list(range(int(start_month), int(end_month) + 1))
    month_col = (F.explode(F.array(*[F.lit(str(m)) for m in months]))
                 if months else None)
    codes = districts.select("DistrictCd").distinct()
    if month_col is None:
        return codes.where(F.lit(False)).select(
            "DistrictCd", F.lit(str(year)).alias("Year"),
            F.lit("").alias("Month"))
    return codes.select("DistrictCd", F.lit(str(year)).alias("Year"),
                        month_col.alias("Month"))
