"""The denormalised reporting table (mart): validation, dimension joins
and publishing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.blocks import dimension_audit, warn_on_audit
from ..operators.calendar import calendar_days
from ..operators.quality import (GateFailed, any_null, enforce_gate,
                                 null_gate, with_reasons)
from ..schemas import MART_COLUMNS, MART_SCHEMA, STAGED_SCHEMA
from ..sources.published import publish, read_published

log = logging.getLogger(__name__)

# Largest calendar, in days, that is broadcast (about 270 years, daily).
CALENDAR_BROADCAST_DAYS = 100_000


def join_dimensions(staged: DataFrame, blocks: DataFrame, calendar: DataFrame,
                    calendar_rows: int | None = None,
                    extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Mart rows: one per staged ticket, repeats kept.

    Block attributes come from the dimension row whose ``block_key`` equals
    the staged BlockName; calendar attributes from the calendar day equal
    to ``convertedDate``.  Misses give NULLs.  ``extra_columns`` names
    staged columns to carry after the mart columns (for example the
    ticket's own BlockName or createdTime).  Both dimensions are small
    (blocks by the number of districts, the calendar by its date range), so
    Spark broadcasts them and never shuffles the tickets.
    """
    dim = blocks.select("block_key", "blocks", "latitude", "longitude")
    days = calendar_days(calendar).select(
        "day_date", "day", "month", "MonthName", "quarter", "weekName",
        F.col("weekday").alias("weekDay"), "year")
    if calendar_rows is not None and calendar_rows <= CALENDAR_BROADCAST_DAYS:
        days = F.broadcast(days)
    joined = (staged
              .join(dim, staged["BlockName"] == dim["block_key"], "left")
              .join(days, staged["convertedDate"] == days["day_date"], "left"))
    extras = [staged[c].alias(f"ticket_{c}") if c in MART_COLUMNS
              else staged[c] for c in extra_columns]
    return joined.select(*MART_COLUMNS, *extras)


def write_mart(mart: DataFrame, path: str,
               workbooks: DataFrame | None = None) -> None:
    """Replace the mart, or the rows of the named ``workbooks`` in it: Parquet,
    partitioned by the workbook a row came from (a column of ``mart``), year
    and month name."""
    publish(mart, path, ["year", "MonthName"], workbooks)


def read_mart(spark, path: str) -> DataFrame:
    """The mart with its columns in order."""
    return read_published(spark, path, f"workbook string, {MART_SCHEMA}") \
        .select(*MART_COLUMNS)


def write_set_aside(failing: DataFrame, path: str,
                    workbooks: DataFrame | None = None) -> None:
    """Replace the staged tickets kept out of the mart, each with its
    ``reasons``, or those of the named ``workbooks``."""
    publish(failing, path, ["createdMonth"], workbooks)


def read_set_aside(spark, path: str) -> DataFrame:
    return read_published(spark, path,
                          f"{STAGED_SCHEMA}, reasons array<string>")


def split_by_gate(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tickets that pass the null gate, the others with their reasons)."""
    return (staged.where(~any_null()),
            with_reasons(staged).where(any_null()))


def publish_mart(staged: DataFrame, points: DataFrame, mart: DataFrame,
                 path: str, strict: bool = True) -> bool:
    """Gate, audit and write the mart, whose rows name their ``workbook``.

    The null gate is its own action before anything is written, so a
    failing gate leaves the previous mart untouched.  With ``strict`` a
    failing gate raises :class:`GateFailed`; otherwise it is logged and
    False is returned.  The block-file audit only warns.
    """
    try:
        enforce_gate(null_gate(staged))
    except GateFailed as err:
        if strict:
            raise
        log.warning("mart not written: %s", err)
        return False
    warn_on_audit(dimension_audit(points))
    write_mart(mart, path)
    return True


def build_mart_from_files(spark, staging_path: str, blocks_csv_path: str,
                          calendar_path: str, mart_path: str,
                          strict: bool = True) -> DataFrame:
    """The mart from stored inputs: the staging Parquet table, the block
    coordinate CSV (read as text, so repeated header lines and ``N.A`` are
    cleaned by the block dimension) and the calendar Avro file.  Gated and
    written as :func:`publish_mart`; returns the mart rows."""
    from ..operators.blocks import block_dimension
    from ..sources.files import read_blocks_text, read_calendar_avro
    from .staging import read_staging
    staged = read_staging(spark, staging_path)
    points = read_blocks_text(spark, blocks_csv_path)
    calendar = read_calendar_avro(spark, calendar_path)
    rows = join_dimensions(staged, block_dimension(points), calendar,
                           extra_columns=("workbook",))
    if publish_mart(staged, points, rows, mart_path, strict=strict):
        return read_mart(spark, mart_path)
    return rows.select(*MART_COLUMNS)
