"""Reading the helpline tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``).

    Every job starts here, so this also sends the package to the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_kept(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows that earlier runs added at ``path``; none before the first."""
    if not matching_paths(spark, f"{path}/*.parquet"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _status(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(
        spark._jsc.hadoopConfiguration()).getFileStatus(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any storage that Spark can read."""
    return _status(spark, path).isDirectory()


def file_version(spark: SparkSession, path: str) -> str:
    """Text that differs once the file at ``path`` is replaced; '' for a
    folder, to which files are added."""
    status = _status(spark, path)
    return "" if status.isDirectory() else \
        f"{status.getModificationTime()}-{status.getLen()}"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob, in any storage that Spark can read; none if
    a parent folder is missing."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().toString() for s in store.globStatus(place) or []]
