"""Small helpers that several of the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder

#: Words are runs of characters other than ASCII white space.
WORD = r"[^ \t\n\x0B\f\r]+"
_BITS_PER_MAP = 32768


def fold(doc_id: Column) -> Column:
    """A stable number from 0 to 4 for a document; a null id counts as ''."""
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5) \
        .cast("int")


def text_key(text: Column) -> Column:
    """Key that is equal for equal texts only (null counts as empty)."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def whole_texts(docs: DataFrame) -> DataFrame:
    """``docs``, for functions that take whole texts in Python.

    Spark hands rows to Python 10,000 at a time, which is too much memory for
    long texts; this lowers the session's number to 1,000 if it is higher.
    """
    conf, name = docs.sparkSession.conf, \
        "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= 1000:
        conf.set(name, "1000")
    return docs


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back, so that
    later steps neither repeat its work nor depend on the executors that did
    it."""
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_likely(df: DataFrame, keys: DataFrame, key: str, name: str,
                bits: int = 1 << 24) -> DataFrame:
    """Add the boolean ``name``: false if a row's ``key`` surely isn't in
    ``keys``.

    The keys are marked in a bitmap of at most ``bits`` bits (2 MB), which is
    small enough to broadcast whatever the size of ``keys``.  Some other keys
    are marked too, so a join still has to follow; it then moves far fewer
    texts.
    """
    def place(frame: DataFrame) -> Column:
        return F.pmod(F.xxhash64(frame[key]), F.lit(bits))
    maps = (keys.select(place(keys).alias("_at"))
            .groupBy((F.col("_at") / _BITS_PER_MAP).cast("long").alias("_map"))
            .agg(F.bitmap_construct_agg(F.col("_at") % _BITS_PER_MAP)
                 .alias("_bits")))
    marked = df.withColumn("_at", place(df)).withColumn(
        "_own", (F.col("_at") / _BITS_PER_MAP).cast("long"))
    byte = F.conv(F.hex(F.expr(
        f"substring(_bits, cast((_at % {_BITS_PER_MAP}) div 8 as int) + 1, 1)"
    )), 16, 10).cast("int")
    hit = F.getbit(byte, F.expr("cast(_at % 8 as int)")) == 1
    return marked.join(F.broadcast(maps), F.col("_own") == F.col("_map"),
                       "left").select(
        *df.columns, F.coalesce(hit, F.lit(False)).alias(name))


def likely_in(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Drop rows of ``df`` whose ``key`` surely isn't in ``keys``; see
    :func:`mark_likely`."""
    return mark_likely(df, keys, key, "_likely").where("_likely") \
        .drop("_likely")
