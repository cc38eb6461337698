"""Cleaning and staging extract rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import hour_of, parse_day, split_created
from ..functions.text import before_parenthesis, clean, first_line
from ..operators.lookup import attach_translation
from ..schemas import CLEANED_TEXT_COLUMNS, STAGED_COLUMNS, STAGED_SCHEMA
from ..sources.published import publish, read_published


def clean_tickets(raw: DataFrame, keep: list[str] | None = None,
                  ) -> DataFrame:
    """Cleaned text columns and date parts of raw extract rows, one output
    row per input row, in a single projection (no Python, no shuffle).

    Text columns are lower-cased and stripped of outer spaces; ``kcc`` is
    the first line of the answer and ``Crops`` the crop label before any
    parenthesis.  The creation text is split at 't' into a date part and a
    time part; ``convertedDate`` is NULL unless the date part is a valid
    ``yyyy-MM-dd`` (optionally followed by a space) and ``createdHour`` is
    NULL unless the time starts with an hour 00..23 and ':'.
    """
    date_part, time_part = split_created(clean("CreatedOn"))
    day = parse_day(date_part)
    hour = hour_of(time_part)
    return raw.select(
        "workbook", *(keep or []),
        *[clean(c).alias(c) for c in CLEANED_TEXT_COLUMNS],
        clean(first_line("KccAns")).alias("kcc"),
        clean(before_parenthesis("Crop")).alias("Crops"),
        time_part.alias("createdTime"),
        day.alias("convertedDate"),
        F.month(day).alias("createdMonth"),
        F.dayofmonth(day).alias("createdDay"),
        hour.alias("createdHour"))


def stage(raw: DataFrame, lookup: DataFrame, keep: list[str] | None = None,
          ) -> DataFrame:
    """Staged tickets: cleaned rows plus ``kccEng`` from the translation
    lookup (see :func:`furrow.operators.lookup.translation_lookup`).
    ``keep`` names extra input columns carried through unchanged."""
    cleaned = clean_tickets(raw, keep)
    return attach_translation(cleaned, lookup).select(*STAGED_COLUMNS,
                                                      *(keep or []))


def write_staging(staged: DataFrame, path: str) -> None:
    """Replace the staging table: Parquet, partitioned by workbook and
    ``createdMonth``."""
    publish(staged, path, ["createdMonth"])


def read_staging(spark, path: str) -> DataFrame:
    """The staging table with its columns in order."""
    return read_published(spark, path, STAGED_SCHEMA).select(*STAGED_COLUMNS)


def upsert_slices(path: str, new_staged: DataFrame,
                  new_workbooks: DataFrame) -> None:
    """Replace, in the staging table at ``path``, every row of the slices
    named in ``new_workbooks`` by ``new_staged`` (also by fewer rows or
    none).  Only the new rows are written, and re-applying the same slices
    gives the same table."""
    publish(new_staged.select(*STAGED_COLUMNS), path, ["createdMonth"],
            new_workbooks)


def stage_folder(spark, workbook_folder: str, lookup: DataFrame,
                 path: str) -> DataFrame:
    """Read every workbook below ``workbook_folder`` as one table, stage it
    and replace the staging table at ``path``; returns the written table."""
    from ..sources.workbook import read_workbooks
    write_staging(stage(read_workbooks(spark, workbook_folder), lookup), path)
    return read_staging(spark, path)
