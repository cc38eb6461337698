"""Language identification by the nearest centroid.

A text is a normalised TF-IDF vector of its letter trigrams (hashed to a fixed
number of places).  Each language has several centroids, found by clustering
its sample, and a text gets the language of the centroid with the highest
cosine.  It is rejected if even that one is much farther away than the texts
which the centroids were made of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored, whole_texts

UNKNOWN = "und"
PLACES = 4096
_FULL_LENGTH = 400  # distinct trigrams of a text that is judged in full
#: Languages whose few numbers are sent to every task.
_MOST_SENT = 100_000
_SPACED = np.arange(256, dtype=np.uint32)
_SPACED[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass
class LanguageModel:
    idf: np.ndarray        # per place
    centroids: np.ndarray  # one row per centroid
    languages: list[str]   # of each centroid
    farthest: np.ndarray   # lowest cosine accepted, per centroid


def trigram_counts(text: str, most: int = 1 << 20) -> np.ndarray:
    """How often each place occurs; UTF-8 bytes stand for characters, and
    everything in ASCII but letters is a space."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"),
                         np.uint8)
    total = np.zeros(PLACES, np.int64)
    for at in range(0, max(data.size - 2, 0), most):
        b = _SPACED[data[at:at + most + 2]]
        code = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        code = code[code != 0x202020] * np.uint32(2654435761)
        total += np.bincount(code >> np.uint32(20), minlength=PLACES)
    return total


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.sqrt(counts, dtype=np.float32) * idf
    return v / np.maximum(np.linalg.norm(v, axis=-1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from vectors that are far from each other."""
    chosen = [vectors.mean(0)]
    for _ in range(min(k, len(vectors)) - 1):
        nearest = (vectors @ np.array(chosen).T).max(1)
        chosen.append(vectors[nearest.argmin()])
    centres = np.array(chosen, np.float32)
    for _ in range(rounds):
        member = (vectors @ centres.T).argmax(1)
        for j in range(len(centres)):
            if (member == j).any():
                centres[j] = vectors[member == j].mean(0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True),
                              1e-9)
    return centres


def fit_languages(labelled: DataFrame, per_language: int = 400,
                  k: int = 3, slack: float = 0.3) -> LanguageModel:
    """Fit centroids to (text, lang) rows.

    Every language is learned.  Up to ``per_language`` different texts of each
    are used, fewer if there are more than 20 languages but at least one, those
    with the smallest hashes; so the sample doesn't grow with the input.  Rows
    without a language or a letter are not used.  A text is accepted down to
    ``slack`` times the cosine that 99% of the sample reach.
    """
    rows = labelled.select("text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")) \
        .withColumn("hash", F.xxhash64("text"))

    def per_language_join(frame: DataFrame, numbers: DataFrame, n: int):
        return frame.join(F.broadcast(numbers) if n <= _MOST_SENT else numbers,
                          "lang")

    # A hash limit leaves about twice the texts needed, so ranking them is
    # little work however many a language has.
    many = stored(rows.groupBy("lang").agg(
        F.approx_count_distinct("hash").alias("n")).select("lang", (
            F.least(F.lit(1.0), (2 * per_language + 100) / F.col("n"))
            * 2.0 ** 64 - 2.0 ** 63).alias("highest")), "language-sizes")
    smallest = stored(
        per_language_join(rows, many, many.count())
        .where(F.col("hash").cast("double") <= F.col("highest"))
        .select("lang", "hash").distinct().withColumn(
            "n", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
        .where(F.col("n") <= per_language), "language-texts")
    found = smallest.where("n = 1").count()
    if not found:
        return LanguageModel(np.ones(PLACES, np.float32),
                             np.zeros((0, PLACES), np.float32), [],
                             np.zeros(0))
    share = max(1, min(per_language, 20 * per_language // found))
    limits = smallest.where(F.col("n") <= share).groupBy("lang").agg(
        F.max("hash").alias("limit"))
    sample = per_language_join(rows, limits, found).where("hash <= limit") \
        .select("text", "lang")

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"lang": part["lang"], "counts": [
                trigram_counts(t).astype("<u4").tobytes()
                for t in part["text"]]})
    # Copies of one text are one example.
    got = sample.dropDuplicates().mapInPandas(
        count, "lang string, counts binary").toPandas() \
        .sort_values(["lang", "counts"])
    counts = np.stack([np.frombuffer(c, "<u4") for c in got["counts"]])
    seen = (counts > 0).sum(0)
    idf = (np.log((1 + len(counts)) / (1 + seen)) + 0.1).astype(np.float32)
    vectors = _vectors(counts, idf)
    centroids, languages, farthest = [], [], []
    for lang, at in got.reset_index(drop=True).groupby("lang").groups.items():
        own = vectors[np.asarray(at)]
        centres = cluster(own, k)
        reached = np.quantile((own @ centres.T).max(1), 0.01)
        centroids.append(centres)
        languages += [lang] * len(centres)
        farthest += [slack * reached] * len(centres)
    return LanguageModel(idf, np.concatenate(centroids), languages,
                         np.array(farthest))


def predict(text: str | None, model: LanguageModel) -> tuple[str, float, bool]:
    """Language, cosine and whether the text is too far from every language."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, True
    counts = trigram_counts(text)
    near = model.centroids @ _vectors(counts, model.idf)
    best = int(near.argmax())
    score = float(min(max(near[best], 0.0), 1.0))
    # The cosine of a short text is low whatever its language.
    length = min(1.0, np.count_nonzero(counts) / _FULL_LENGTH)
    return (model.languages[best], score,
            bool(score < model.farthest[best] * length ** 0.5))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred``, ``score`` and
    ``rejected`` (existing columns of these names are replaced).  A text that
    is null or has no letter is ``und``, scores 0 and is rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t, shared.value) for t in texts],
                            columns=["lang_pred", "score", "rejected"])
    names = ("lang_pred", "score", "rejected")
    # Spark would call a deterministic function once more for a filter on what
    # it returns.
    guess = guess.asNondeterministic()
    return (whole_texts(docs).drop(*names).withColumn("_guess", guess("text"))
            .select(*(c for c in docs.columns if c not in names),
                    *(f"_guess.{n}" for n in names)))
