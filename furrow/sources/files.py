"""CSV, Avro and Parquet sinks and sources of the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CALENDAR_AVRO_SCHEMA
from .tables import matching_paths

MISSING_TEXT = "N.A"
BLOCK_LINES = "BlockName string, latitude string, longitude string"
# Spark's built-in Avro data source, addressed by class name.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Quoted as in RFC 4180, so names keep line breaks, quotes and backslashes.
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
                "multiLine": "true", "quoteAll": "true",
                "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def write_blocks_csv(blocks: DataFrame, path: str,
                     if_exists: str = "skip") -> int:
    """Write the block dimension as CSV with a header, missing coordinates
    as ``N.A``.  Create-only: when ``path`` exists nothing is written (and
    nothing is geocoded) and the job is skipped, or with
    ``if_exists="error"`` it fails.  What a stopped writer left there does
    not count and is replaced.

    Returns the number of names written (0 when skipped).
    """
    if if_exists not in ("skip", "error"):
        raise ValueError("if_exists must be 'skip' or 'error'")
    spark = blocks.sparkSession
    stopped = (matching_paths(spark, f"{path}/_temporary")
               and not matching_paths(spark, f"{path}/_SUCCESS"))
    if matching_paths(spark, path) and not stopped:
        if if_exists == "error":
            raise FileExistsError(f"block file already exists: {path}")
        return 0
    (block_lines(blocks).write
     .mode("overwrite" if stopped else "errorifexists")
     .options(**_CSV_OPTIONS).csv(path))
    return read_blocks_text(spark, path).count()


def block_lines(blocks: DataFrame) -> DataFrame:
    """Blocks as the text of a block file's lines, with ``N.A`` for missing
    coordinates."""
    return blocks.select("BlockName", *[
        F.coalesce(F.col(c).cast("string"), F.lit(MISSING_TEXT)).alias(c)
        for c in ("latitude", "longitude")])


def read_blocks_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a block CSV as text, ``N.A`` included."""
    return (spark.read.options(**_CSV_OPTIONS).schema(BLOCK_LINES)
            .csv(path))


def read_blocks_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a block CSV; coordinates that are no numbers (``N.A``) are NULL."""
    return read_blocks_text(spark, path).select(
        "BlockName", F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"))


def write_calendar_avro(calendar: DataFrame, path: str) -> None:
    """Replace the calendar file, written as Avro under its record schema."""
    (calendar.write.format(AVRO_FORMAT)
     .option("avroSchema", CALENDAR_AVRO_SCHEMA).mode("overwrite").save(path))


def read_calendar_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)
