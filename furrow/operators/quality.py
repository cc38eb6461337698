"""Data-quality checks: the null gate, quarantine and bag comparison."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GATE_COLUMNS = ("createdTime", "BlockName", "Crops")


class GateFailed(RuntimeError):
    """Raised when staged tickets fail the null gate."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        detail = ", ".join(f"{k}={v}" for k, v in counts.items())
        super().__init__(f"null gate failed: {detail}")


def any_null(names: Sequence[str] = GATE_COLUMNS) -> Column:
    """True where any of the named columns is NULL."""
    return reduce(lambda a, b: a | b, [F.col(n).isNull() for n in names])


def null_gate(staged: DataFrame, columns: Sequence[str] = GATE_COLUMNS,
              ) -> DataFrame:
    """One row per checked column plus 'any': NULL counts and pass flags.

    All counts come from one aggregation over a pruned scan.  Empty strings
    are not NULL.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    aggs.append(F.count_if(any_null(columns)).alias("_any"))
    counts = staged.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls"))
               for c in columns]
    entries.append(F.struct(F.lit("any").alias("column"),
                            F.col("_any").alias("nulls")))
    return (counts.select(F.inline(F.array(*entries)))
            .withColumn("passed", F.col("nulls") == 0))


def enforce_gate(report: DataFrame) -> dict[str, int]:
    """Raise :class:`GateFailed` (with the counts) unless 'any' passed.

    The report is a handful of rows, so it is collected.
    """
    counts = {r["column"]: int(r["nulls"]) for r in report.collect()}
    if counts.get("any", 0):
        raise GateFailed(counts)
    return counts


def quarantine_reasons() -> list:
    """Quarantine reasons and their conditions, in the order listed."""
    return [
        ("null_time", F.col("createdTime").isNull()),
        ("null_block", F.col("BlockName").isNull()),
        ("null_crop", F.col("Crops").isNull()),
        ("bad_date", F.col("convertedDate").isNull()),
        ("placeholder_block", F.col("BlockName") == F.lit("0")),
    ]


def with_reasons(staged: DataFrame) -> DataFrame:
    """Add ``reasons``: the quarantine reasons that apply, in order."""
    tagged = F.array(*[F.when(cond, F.lit(name))
                       for name, cond in quarantine_reasons()])
    return staged.withColumn("reasons",
                             F.filter(tagged, lambda r: r.isNotNull()))


def bag_difference(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   left_label: str, right_label: str,
                   group: Sequence[str] = ()) -> DataFrame:
    """Rows that occur more often on one side, with the excess count.

    Both sides are tagged and unioned, then one aggregation counts each
    distinct tuple per side (NULLs group together; partial aggregation
    absorbs hot tuples).  Output: group columns, ``side``, keys, ``copies``.
    """
    cols = list(group) + list(keys)
    both = (left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
            .unionByName(right.select(*cols, F.lit(0).alias("_l"),
                                      F.lit(1).alias("_r"))))
    counted = both.groupBy(*cols).agg(F.sum("_l").alias("_nl"),
                                      F.sum("_r").alias("_nr"))
    diff = counted.where(F.col("_nl") != F.col("_nr"))
    side = F.when(F.col("_nl") > F.col("_nr"), F.lit(left_label)) \
        .otherwise(F.lit(right_label))
    return diff.select(*group, side.alias("side"), *keys,
                       F.abs(F.col("_nl") - F.col("_nr")).cast("long")
                       .alias("copies"))
