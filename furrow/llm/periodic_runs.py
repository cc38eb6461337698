"""Periodic runs: stretches of text that repeat a few words again and again.

The suffixes of a text are sorted, and the classes of suffixes that begin alike
are united by decreasing common length, as Kruskal's algorithm unites trees.
Each class keeps its positions in order.  Where two classes meet, positions
that become neighbours, and lie no further apart than their common length,
are a repetition; its leftmost pair gives the whole run at once.

Everything happens inside one text, so Spark never moves a text between tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bytehash import Words, mix, pieces
from .common import whole_texts

Run = tuple[int, int, int]  # first word, length, period
_STEP = 0x9E3779B97F4A7C15


def shortest_overlap(length: int, repeats: int) -> int:
    """Words that a run of at least ``length`` words and ``repeats`` periods
    surely has in common with itself, one period further on."""
    return min(max(length - q, (repeats - 1) * q) for q in range(1, length + 1))


def _repeating(words: np.ndarray, text: np.ndarray, window: int) -> np.ndarray:
    """Texts that hold some ``window`` words (a power of 2) twice.  No other
    text has a run, and most have none."""
    size, value = 1, words
    while size < window and value.size > size:
        factor = np.uint64(pow(_STEP, size, 1 << 64))
        value = value[:-size] * factor + value[size:]
        size *= 2
    if size < window:
        return np.empty(0, np.int64)
    whole = text[:value.size] == text[window - 1:]
    own = text[:value.size][whole]
    value = mix(value[whole] + own.astype(np.uint64) * np.uint64(_STEP))
    ordered = np.sort(value)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not twice.size:
        return np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(twice, value), twice.size - 1)
    return np.unique(own[twice[at] == value])


def _suffix_classes(words: np.ndarray, end: np.ndarray, text: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, the number of words that each has in common with the
    next, and a code per word.  A suffix ends with its text (``end``), and
    suffixes of different texts have nothing in common."""
    n = words.size
    order = np.lexsort((words, text))
    new = np.ones(n, bool)
    new[1:] = (words[order[1:]] != words[order[:-1]]) \
        | (text[order[1:]] != text[order[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(new)
    levels, step, place = [rank], 1, np.arange(n)
    while rank.max() < n:
        ahead = place + step
        follows = np.where(ahead < end, rank[np.minimum(ahead, n - 1)], 0)
        key = rank * (n + 1) + follows
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[True, np.diff(key[order]) != 0])
        levels.append(rank)
        step *= 2
    order = np.argsort(rank)
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = order[:-1] + common, order[1:] + common
        inside = (a < end[order[:-1]]) & (b < end[order[1:]])
        alike = inside & (levels[k][np.minimum(a, n - 1)]
                          == levels[k][np.minimum(b, n - 1)])
        common += alike.astype(np.int64) << k
    return order, common, levels[0]


def _meetings(left: list[int], right: list[int], common: list[int]) \
        -> Iterator[tuple[int, int, int]]:
    """Unite the classes of suffixes ``left`` and ``right``, given by
    decreasing ``common`` length; yields positions that become neighbours and
    their common length.  The smaller class moves into the larger."""
    classes: dict[int, list[int]] = {}
    for x, y, shared in zip(left, right, common):
        into, other = classes.get(x) or [x], classes.get(y) or [y]
        if len(into) < len(other):
            into, other = other, into
        before = -1
        for i, at in enumerate(other):
            k = bisect_left(into, at)
            if k and into[k - 1] != before:
                yield into[k - 1], at, shared
            if k < len(into) and (i + 1 == len(other)
                                  or into[k] < other[i + 1]):
                yield at, into[k], shared
            into.insert(k, at)
            before = at
        for at in other:
            classes[at] = into
        classes[into[0]] = into
        classes[x] = classes[y] = into


def periodic_runs(texts: list[bytes], length: int = 24, repeats: int = 3) \
        -> list[list[Run]]:
    """The runs of every text, by first word and period; see
    :func:`find_periodic_runs`."""
    found: list[list[Run]] = [[] for _ in texts]
    batch = Words(texts)
    overlap = shortest_overlap(length, repeats)
    text = np.repeat(np.arange(len(texts)), np.diff(batch.first))
    some = _repeating(batch.words, text, 1 << (overlap.bit_length() - 1))
    if not some.size:
        return found
    kept = np.isin(text, some)
    words, text = batch.words[kept], text[kept]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    order, common, code = _suffix_classes(words, first[text + 1], text)
    pairs = np.flatnonzero(common >= overlap)
    pairs = pairs[np.argsort(-common[pairs], kind="stable")]
    codes = code.tolist()
    for i, j, shared in _meetings(order[pairs].tolist(),
                                  order[pairs + 1].tolist(),
                                  common[pairs].tolist()):
        period = j - i
        if period + shared >= max(length, repeats * period) \
                and (i == 0 or codes[i - 1] != codes[j - 1]):
            own = int(text[i])
            found[own].append((i - int(first[own]), period + shared, period))
    for runs in found:
        runs.sort(key=lambda r: (r[0], r[2]))
    return found


def _collapsed(text: bytes, runs: list[Run]) -> str:
    words = text.split()
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, n in zip(words, np.cumsum(change).tolist()) if not n]
    return b" ".join(words).decode("utf-8", "replace")


def find_periodic_runs(docs: DataFrame, length: int = 24, repeats: int = 3) \
        -> DataFrame:
    """One row per row of ``docs``: ``doc_id``; ``runs``, an array of (start,
    length, period) by start and period; ``strongest``, the run that holds its
    period most often (the first of equal ones, null without runs); and
    ``collapsed``, the text with each run cut to its first period and one space
    between words.

    Words are separated by ASCII white space.  A run is a stretch of at least
    ``length`` words and ``repeats`` periods in which words one period apart
    are identical, and which can't be longer; ``start`` counts words from 0.
    Null, empty and blank texts have no runs, and '' is left of them.
    """
    names = ["starts", "lengths", "periods"]

    @F.pandas_udf("starts array<long>, lengths array<long>, "
                  "periods array<long>, strongest int, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for raw in pieces(texts):
            for one, runs in zip(raw, periodic_runs(raw, length, repeats)):
                best = max(range(len(runs)), default=-1, key=lambda i: (
                    Fraction(runs[i][1], runs[i][2]), -i))
                rows.append((*([r[k] for r in runs] for k in range(3)), best,
                             _collapsed(one, runs)))
        return pd.DataFrame(rows, columns=[*names, "strongest", "collapsed"])
    runs = F.transform(
        F.arrays_zip(*(f"found.{n}" for n in names)),
        lambda r: F.struct(*(r[n].alias(n[:-1]) for n in names)))
    return whole_texts(docs).select("doc_id", find("text").alias("found")) \
        .select("doc_id", runs.alias("runs"),
                F.when(F.col("found.strongest") >= 0, F.get(
                    runs, F.col("found.strongest"))).alias("strongest"),
                F.col("found.collapsed").alias("collapsed"))
