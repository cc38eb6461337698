"""Small document tables with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("doc_id long, text string, lang string, source string, "
          "n_chars long, score string, text_key string, row string")


def prose(seed: int, words: int = 120) -> str:
    """Invented words in sentences."""
    rng = random.Random(seed)
    out = []
    for i in range(words):
        out.append("".join(rng.choice("bdfklmnprst") + rng.choice("aeiou")
                           for _ in range(rng.randint(1, 4))))
        if i % 12 == 11:
            out[-1] += "."
    return " ".join(out)


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Documents numbered from 0 with columns whose names clash with those of
    the operators; then a repeated row, nulls, and empty and blank texts."""
    rows = [(i, t, "xx", f"s{i % 3}", len(t), "a", "b", "c")
            for i, t in enumerate(texts)]
    rows += rows[:1]
    rows += [(900, None, None, None, None, None, None, None),
             (901, "", "xx", "s0", 0, "a", "b", "c"),
             (902, " \n\t ", "xx", "s0", 4, "a", "b", "c"),
             (None, "un seul", "xx", None, 7, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
