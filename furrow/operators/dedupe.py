"""Deterministic one-row-per-key selection.

``groupBy(key).agg(min_by(row, order))`` is an aggregate with map-side
partial aggregation (sort-based, since its buffer is a struct), so a hot key
is reduced inside each task before the shuffle; a window with
``row_number`` would instead ship every row of the key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               ) -> DataFrame:
    """Keep, per key, the row whose ``order`` tuple is smallest.

    ``order`` is compared as a struct, field by field, NULL before any value.
    Use :func:`desc_time` / :func:`desc_long` for descending fields.
    """
    others = [c for c in df.columns if c not in keys]
    chosen = F.min_by(F.struct(*[F.col(c) for c in others]),
                      F.struct(*order)).alias("_chosen")
    return (df.groupBy(*keys).agg(chosen)
            .select(*keys, *[F.col(f"_chosen.{c}").alias(c) for c in others]))


def desc_time(c: str | Column) -> Column:
    """Ordering key that sorts a timestamp latest first (NULL last)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(-F.unix_micros(col), F.lit(2**62))


def desc_long(c: str | Column) -> Column:
    """Ordering key that sorts a number largest first (NULL last)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(-col.cast("long"), F.lit(2**62))
