"""Rules for text quality, judged per document and per host.

A document fails by itself if it is very short or mostly repeats itself.  A
host fails if too many of its documents break a rule; its failure rate is
shrunk towards the rate of all hosts with a beta prior fitted to them, so that
a host with few documents isn't condemned by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bytehash import Words, mix, pieces
from .common import stored, whole_texts

_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines",
           "n_repeat_words")
RULES = ("few_words", "repetition", "symbols", "repeated_lines")


def _repeated_words(words: np.ndarray) -> int:
    """Words inside a run of three words that the text has twice or more."""
    if words.size < 4:
        return 0
    runs = mix(words[:-2] + mix(words[1:-1] + mix(words[2:])))
    _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[which] > 1)
    inside = np.zeros(words.size, bool)
    for shift in range(3):
        inside[again + shift] = True
    return int(inside.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


def _counts(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for raw in pieces(texts):
        batch = Words(raw)
        # Characters are the bytes that don't continue one.
        chars = np.concatenate(
            [[0], np.cumsum((batch.data & 0xC0) != 0x80)])
        symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[batch.data])])
        in_words = np.concatenate(
            [[0], np.cumsum(chars[batch.end] - chars[batch.start])])
        for i in range(len(raw)):
            a, b = batch.first[i], batch.first[i + 1]
            rows.append((
                b - a, in_words[b] - in_words[a],
                symbols[batch.offset[i + 1] - 1] - symbols[batch.offset[i]],
                _repeated_lines(raw[i]), _repeated_words(batch.of(i))))
    return pd.DataFrame(rows, columns=_COUNTS, dtype="int64")


def text_statistics(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id, host`` and the counts that the rules need, per document."""
    count = F.pandas_udf(_counts, ", ".join(f"{c} long" for c in _COUNTS))
    return whole_texts(docs).select("doc_id", F.col(host).cast("string").alias("host"),
                       count("text").alias("counts")).select(
        "doc_id", "host", *(f"counts.{c}" for c in _COUNTS))


def fit_beta_prior(mean: float, variance: float, noise: float) \
        -> tuple[float, float]:
    """Beta parameters from the mean and variance of the hosts' rates, less
    the variance that comes from counting few documents."""
    mean = min(max(mean, 1e-6), 1 - 1e-6)
    between = max(variance - noise, mean * (1 - mean) / 1000)
    size = max(mean * (1 - mean) / between - 1, 1.0)
    return mean * size, (1 - mean) * size


def judge_hosts(stats: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """One row per host: its documents, the shrunk failure rate of each rule
    and ``host_ok``.  ``stats`` has the rules as boolean columns."""
    hosts = stats.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("host_docs"),
        *(F.sum(F.col(r).cast("int")).alias(r) for r in RULES))
    n = F.col("host_docs")
    totals = hosts.agg(*(x for r in RULES for x in (
        (F.sum(r) / F.sum(n)).alias(f"{r}_mean"),
        F.var_samp(F.col(r) / n).alias(f"{r}_var"),
        F.avg(1 / n).alias(f"{r}_few")))).first()
    rates = []
    for r in RULES:
        mean = totals[f"{r}_mean"] or 0.0
        a, b = fit_beta_prior(mean, totals[f"{r}_var"] or 0.0,
                              mean * (1 - mean) * (totals[f"{r}_few"] or 0.0))
        rates.append(((F.col(r) + a) / (n + a + b)).alias(f"{r}_rate"))
    hosts = hosts.select("host", "host_docs", *rates)
    worst = F.greatest(*(F.col(f"{r}_rate") for r in RULES))
    return hosts.withColumn("host_ok", worst <= max_rate)


def apply_quality_rules(docs: DataFrame, host: str = "source",
                        min_words: int = 50, max_rate: float = 0.5) \
        -> DataFrame:
    """Counts, rule verdicts and ``kept`` for every row of ``docs``.

    A document is dropped if it has fewer than ``min_words`` words, if more
    than half of its words are in repeated three-word runs, or if its host
    breaks a rule in more than ``max_rate`` of its documents.  Null texts are
    empty; documents without a host are judged by themselves only.
    """
    words = F.col("n_words")
    stats = text_statistics(docs, host).withColumns({
        "few_words": words < min_words,
        "repetition": 100 * F.col("n_repeat_words") > 50 * words,
        "symbols": 10 * F.col("n_symbols") > words,
        "repeated_lines": 3 * F.col("n_dup_lines") > words})
    stats = stored(stats, "quality-counts")
    hosts = judge_hosts(stats, max_rate)
    failed = F.col("few_words") | F.col("repetition")
    return stats.join(hosts, "host", "left").select(
        "doc_id", *_COUNTS, failed.alias("base_failed"),
        (~failed & F.coalesce("host_ok", F.lit(True))).alias("kept"),
        "host", *RULES, "host_docs", *(f"{r}_rate" for r in RULES))
