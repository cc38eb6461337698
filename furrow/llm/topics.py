"""Topics learned from the words of a corpus.

A text is a vector of its words, weighted by how rare they are and hashed to a
fixed number of places.  Languages share few words, so the texts of each are
clustered by themselves; the topic of a text is the nearest cluster of its
language.

Clusters are found by k-means over all texts.  The texts stay where they are:
in every round each task adds up those it has, by cluster, and only these sums
are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bytehash import Words, pieces
from .common import stored, whole_texts
from .language_id import cluster

PLACES = 2048
NO_WORDS = "none"
_FEWEST = 20   # texts per topic
_FIRST = 100   # texts per topic among which the first centres are sought
_UNIT = 2.0 ** 16  # sums of whole numbers are the same in any order


@dataclass
class TopicModel:
    rarity: np.ndarray              # per place
    centres: dict[str, np.ndarray]  # one row per topic, where there are several


def _word_vectors(texts: pd.Series) -> np.ndarray:
    """A row per text: 1 + log of how often each place occurs, or 0."""
    rows, at = np.zeros((len(texts), PLACES), np.float32), 0
    for raw in pieces(texts):
        batch = Words(raw, lower=True, letters_only=True)
        for i in range(len(raw)):
            rows[at] = np.log1p(np.bincount(
                (batch.of(i) >> np.uint64(53)).astype(np.int64),
                minlength=PLACES))
            at += 1
    return rows


def _weighted(vectors: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    v = vectors * rarity
    return v / np.maximum(np.linalg.norm(v, axis=-1, keepdims=True), 1e-9)


def _packed(vector: np.ndarray) -> bytes:
    """The places of a word vector that aren't 0, then their values."""
    at = np.flatnonzero(vector)
    return at.astype("<u2").tobytes() + vector[at].astype("<f2").tobytes()


def _unpacked(words: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text begins, and place and value of all its words."""
    pairs = [np.frombuffer(w, "<u2").reshape(2, -1) for w in words]
    place, value = np.concatenate(pairs, 1)
    first = np.cumsum([0] + [p.shape[1] for p in pairs[:-1]])
    return first, place.astype(np.int64), value.view("<f2").astype(np.float32)


def _count_texts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = np.zeros(PLACES, np.int64)
    for part in parts:
        if len(part):
            seen += np.bincount(_unpacked(part["words"])[1], minlength=PLACES)
    yield pd.DataFrame({"place": np.arange(PLACES), "seen": seen})


def _sums(words: pd.Series, rarity: np.ndarray, centres: np.ndarray) \
        -> np.ndarray:
    """The sum of the texts that are nearest to each centre."""
    first, place, value = _unpacked(words)
    value = value * rarity[place]
    size = np.diff(np.append(first, place.size))
    length = np.sqrt(np.add.reduceat(value * value, first))
    value /= np.repeat(np.maximum(length, 1e-9), size)
    near = [np.add.reduceat(value * c[place], first) for c in centres]
    at = np.repeat(np.argmax(near, 0), size) * PLACES + place
    return np.bincount(at, np.rint(value * _UNIT), len(centres) * PLACES) \
        .reshape(-1, PLACES)


def _total(sums: pd.Series) -> bytes:
    total = np.zeros(PLACES)
    for s in sums:
        total += np.frombuffer(s)
    return total.tobytes()


def _first_centres(texts: DataFrame, rarity: np.ndarray, topics: int) \
        -> dict[str, np.ndarray]:
    """Centres to start from, found among a few texts of each language."""
    def find(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("words")
        vectors = np.zeros((len(part), PLACES), np.float32)
        first, place, value = _unpacked(part["words"])
        size = np.diff(np.append(first, place.size))
        vectors[np.repeat(np.arange(len(part)), size), place] = value
        k = min(topics, int(part["n"].iloc[0]) // _FEWEST)
        return pd.DataFrame({"lang": part["lang"].iloc[:1], "centres": [
            cluster(_weighted(vectors, rarity), k).tobytes()]})
    got = texts.groupBy("lang").applyInPandas(
        find, "lang string, centres binary").toPandas()
    return {lang: np.frombuffer(c, np.float32).reshape(-1, PLACES)
            for lang, c in zip(got["lang"], got["centres"])}


def _distinct_words(docs: DataFrame) -> DataFrame:
    """``lang`` and packed ``words`` of all texts with words, without copies."""
    @F.pandas_udf("binary")
    def words(text: pd.Series) -> pd.Series:
        return pd.Series([_packed(v) for v in _word_vectors(text)],
                         dtype=object)
    # Spark would call a deterministic function once more for the filter.
    return whole_texts(docs).where("text != ''").select(
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        words.asNondeterministic()("text").alias("words")) \
        .where("words != X''").distinct()


def fit_topics(docs: DataFrame, topics: int = 6, rounds: int = 12) \
        -> TopicModel:
    """Learn up to ``topics`` topics for each language (a column ``lang``;
    null counts as '') from all texts.

    Texts with the same words count once.  A language has at most one topic per
    20 texts.  The centres of the topics move until they hold still, for at
    most ``rounds`` rounds.
    """
    texts = stored(_distinct_words(docs), "topic-words")
    seen = texts.select("words").mapInPandas(
        _count_texts, "place long, seen long").groupBy("place").agg(
        F.sum("seen").alias("seen")).toPandas()
    frequency = np.zeros(PLACES)
    frequency[seen["place"]] = seen["seen"]
    sizes = stored(texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")),
                   "topic-languages")
    n = sizes.agg(F.sum("n")).first()[0] or 0
    rarity = np.log((1 + n) / (1 + frequency)).astype(np.float32)

    several = sizes.where(F.col("n") >= 2 * _FEWEST)
    few = (F.xxhash64("words") / 2.0 ** 64 + 0.5) * F.col("n") \
        <= _FIRST * topics
    centres = _first_centres(texts.join(several, "lang").where(few), rarity,
                             topics)

    def add_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for part in parts:
            for lang, own in part.groupby("lang")["words"]:
                if lang in centres:
                    sums[lang] = sums.get(lang, 0) + _sums(own, rarity,
                                                           centres[lang])
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "topic": range(len(total)),
                                "sums": [t.tobytes() for t in total]})
    total_of = F.pandas_udf(_total, "binary")
    for _ in range(rounds if centres else 0):
        moved = {lang: c.copy() for lang, c in centres.items()}
        for lang, topic, total in texts.mapInPandas(
                add_up, "lang string, topic int, sums binary").groupBy(
                "lang", "topic").agg(total_of("sums")).collect():
            total = np.frombuffer(total)
            if total.any():
                moved[lang][topic] = total / np.linalg.norm(total)
        still = all((c * moved[lang]).sum(1).min() > 1 - 1e-4
                    for lang, c in centres.items())
        centres = moved
        if still:
            break
    return TopicModel(rarity, centres)


def topic_of(text: Column, lang: Column, model: TopicModel) -> Column:
    """The topic of a text, such as ``en-2``, or ``none`` if it has no words.
    A language that the model doesn't know has one topic."""
    @F.pandas_udf("string")
    def name(texts: pd.Series, langs: pd.Series) -> pd.Series:
        out = []
        for v, own in zip(_word_vectors(texts), langs.fillna("")):
            centres = model.centres.get(own)
            best = 0 if centres is None else int(
                (centres @ _weighted(v, model.rarity)).argmax())
            out.append(f"{own}-{best}" if v.any() else NO_WORDS)
        return pd.Series(out, dtype=object)
    return name(text, lang)
