"""Calls to an external translator for answers the memory lacks.

Replies are kept at a path, failures included, so no text is sent twice."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import space_trim
from ..operators.lookup import translation_history
from ..sources.tables import read_kept

MEMORY_SCHEMA = ("source_text string, target_text string, "
                 "source_lang string, target_lang string, stored_at timestamp")

Translator = Callable[[list[str]], list[str | None]]


def latin_passthrough(texts: list[str]) -> list[str | None]:
    """Offline translator: text already in ASCII (English advice) maps to
    itself; anything else is reported as not translated (None)."""
    return [t if t.isascii() else None for t in texts]


def call_translator(texts: DataFrame, translator: Translator,
                    source_lang: str = "te", target_lang: str = "en",
                    batch_size: int = 50) -> DataFrame:
    """Translate each distinct text of column ``kcc`` once, from the
    executors, in batches; returns translation-memory rows (a NULL target
    records a failed translation).  Errors raised by the translator fail
    the job."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            batch = pdf["kcc"].tolist()
            for start in range(0, len(batch), batch_size):
                chunk = batch[start:start + batch_size]
                out = translator(chunk)
                now = pd.Timestamp.now(tz="UTC")
                yield pd.DataFrame({
                    "source_text": chunk, "target_text": out,
                    "source_lang": source_lang, "target_lang": target_lang,
                    "stored_at": [now] * len(chunk)})
    return texts.select("kcc").distinct().mapInPandas(run, MEMORY_SCHEMA)


def changed_translations(staged: DataFrame, memory: DataFrame) -> DataFrame:
    """Answers that were reported with another translation than today's, or
    with none: per answer and translation ``shown``, the number of tickets and
    the days of the first and last.

    What was shown is the translation known at the end (UTC) of a ticket's day.
    Tickets without a day or an answer are left out.
    """
    # One row per answer and day, however common the answer is.
    days = (staged.where(F.col("convertedDate").isNotNull()
                         & (F.col("kcc") != ""))
            .groupBy("kcc", "convertedDate", F.col("kccEng").alias("current"))
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("day_end", F.timestamp_seconds(
                (F.unix_date("convertedDate") + 1).cast("long") * 86400)))
    known = translation_history(memory)
    shown = days.join(
        known, (days["kcc"] == known["source_key"])
        & (known["known_from"] < days["day_end"])
        & (known["known_until"].isNull()
           | (known["known_until"] >= days["day_end"])), "left")
    return (shown.where(~F.col("target_text").eqNullSafe(F.col("current")))
            .groupBy("kcc", F.col("target_text").alias("shown"), "current")
            .agg(F.sum("n").alias("tickets"),
                 F.min("convertedDate").alias("first_day"),
                 F.max("convertedDate").alias("last_day")))


def from_memory(texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replies taken from a translation lookup instead of a translator."""
    known = lookup.select("source_key", "target_text")
    return (texts.join(known, texts["kcc"] == known["source_key"], "left")
            .select(F.col("kcc").alias("source_text"), "target_text",
                    F.lit("te").alias("source_lang"),
                    F.lit("en").alias("target_lang"),
                    F.current_timestamp().alias("stored_at")))


def translate_new(texts: DataFrame, memory: DataFrame, path: str,
                  translate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Have each distinct ``kcc`` of ``texts`` translated once that is neither
    empty nor a source text of ``memory`` or of the replies kept at ``path``,
    and add the replies there.  Returns the memory with all replies.

    ``translate`` takes new texts and returns translation-memory rows.
    """
    spark = texts.sparkSession
    known = memory.unionByName(read_kept(spark, path, MEMORY_SCHEMA)).select(
        space_trim("source_text").alias("_known"))
    new = texts.where("kcc != ''").select("kcc").distinct()
    translate(new.join(known, new["kcc"] == known["_known"], "left_anti")) \
        .write.mode("append").parquet(path)
    return memory.unionByName(read_kept(spark, path, MEMORY_SCHEMA))
