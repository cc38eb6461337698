"""Published tables: plain Parquet that any tool can read, partitioned by
workbook first, so that the rows of single workbooks can be replaced.

    <path>/workbook=<name>/<further partitions>/part-*.parquet

Spark computes all new rows before it touches the table and then exchanges
the partitions that have some.  Partitions that were to be replaced but got no
rows are emptied last.  A run that stops while it computes leaves the table as
it was; one that stops later is repeated and gives the same table.  One writer
at a time.  Each partition changes at once, but a reader who lists the files
during the exchange may see some partitions new and others old.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import matching_paths

KEY = "workbook"


def read_published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows at ``path``; types are given, not inferred, so a table without
    rows or with nulls only reads like any other."""
    return spark.read.schema(schema).parquet(path)


def publish(rows: DataFrame, path: str, partitions: Sequence[str],
            workbooks: DataFrame | None = None) -> None:
    """Write ``rows``, which have a column ``workbook``, in place of all that
    the table holds, or of the rows of the named ``workbooks`` (also by none).

    ``partitions`` are the partition columns after ``workbook``.  There is one
    workbook per district and month, so their names fit the driver.
    """
    spark, keys = rows.sparkSession, [KEY, *partitions]
    names = None if workbooks is None else [
        r[0] for r in workbooks.select(KEY).distinct().collect()]
    old = _files(spark, path, rows, names)
    # The hint lets Spark split a large partition into several files without
    # opening a file per task and partition.
    (rows.hint("rebalance", *keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))
    left = old & _files(spark, path, rows, names) if old else old
    nothing = rows.drop(*keys).limit(0)
    for folder in sorted({file.rsplit("/", 1)[0] for file in left}):
        nothing.write.mode("overwrite").parquet(folder)


def _files(spark: SparkSession, path: str, rows: DataFrame,
           names: list[str] | None) -> set[str]:
    """Files that hold rows (of the named workbooks)."""
    if not matching_paths(spark, f"{path}/{KEY}=*"):
        return set()
    table = spark.read.schema(rows.schema).parquet(path)
    if names is not None:
        table = table.where(F.col(KEY).isin(names))
    return {unquote(r[0]) for r in
            table.select("_metadata.file_path").distinct().collect()}
