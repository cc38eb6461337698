"""Lookup tables and size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import space_trim
from .dedupe import desc_time, pick_first

# Largest dimension, in rows, that is ever broadcast to every executor
# (block and calendar rows are well under 100 bytes each).
BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       ) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most
    ``max_rows`` rows; otherwise leave it to a shuffle join (and AQE)."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def translation_lookup(memory: DataFrame) -> DataFrame:
    """One usable English translation per cleaned answer line.

    source_key is the stored source text with outer U+0020 spaces removed.
    Among rows with a non-null target, the latest ``stored_at`` wins, ties
    going to the smallest target text.  Keys with only failed (NULL)
    translations get no row.
    """
    rows = (memory
            .where(F.col("target_text").isNotNull())
            .select(space_trim("source_text").alias("source_key"),
                    "target_text", "stored_at"))
    return pick_first(rows, ["source_key"],
                      [desc_time("stored_at"), F.col("target_text")])


def translation_history(memory: DataFrame) -> DataFrame:
    """When each translation was in use: ``source_key``, ``target_text``,
    ``known_from`` and ``known_until`` (null for the present one).

    The rules are those of :func:`translation_lookup`, applied to what was
    stored up to a moment.
    """
    rows = (memory.where(F.col("target_text").isNotNull())
            .groupBy(space_trim("source_text").alias("source_key"),
                     F.col("stored_at").alias("known_from"))
            .agg(F.min("target_text").alias("target_text")))
    by_time = Window.partitionBy("source_key").orderBy("known_from")
    return rows.select("source_key", "target_text", "known_from",
                       F.lead("known_from").over(by_time).alias("known_until"))


def attach_translation(tickets: DataFrame, lookup: DataFrame,
                       text_col: str = "kcc", out_col: str = "kccEng",
                       ) -> DataFrame:
    """Left-join the translation of ``text_col`` as ``out_col``.

    The lookup grows with the variety of answers, not with tickets.  Spark
    broadcasts it up to its size limit, and then never shuffles the tickets;
    beyond that it splits the partitions of very common answers.
    """
    lk = lookup.select(F.col("source_key").alias("_tkey"),
                       F.col("target_text").alias(out_col))
    return (tickets.join(lk, tickets[text_col] == lk["_tkey"], "left")
            .drop("_tkey"))
