"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(counts: DataFrame, group: Sequence[str], item: str,
                    count_col: str, k: int) -> DataFrame:
    """Rank items within each group by count descending, ties by item
    ascending (binary order), and keep ranks 1..k as ``rank``.

    Filtering ``row_number() <= k`` lets Spark insert a per-partition
    group limit before the shuffle, so at most k rows per group and input
    partition are exchanged.
    """
    w = Window.partitionBy(*group).orderBy(F.col(count_col).desc(),
                                           F.col(item).asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))
