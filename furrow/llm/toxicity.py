"""Toxicity by multiple-instance learning.

Only whole documents are labelled.  A document is a bag of sentences: each has
a logistic score from its words, and the document is toxic if any sentence is
(noisy-or).  Training fits the sentence scores to the document labels, and the
scores then tell which sentences offend.  The features of a sentence are its
words and their first four bytes, which insults with varying endings share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bytehash import Words, pieces
from .common import whole_texts

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


@dataclass
class ToxicityModel:
    words: np.ndarray    # fingerprints of words and prefixes, ascending
    weights: np.ndarray
    bias: float


def _sentences(batch: Words) -> np.ndarray:
    """The sentence of every word, numbered over all texts of the batch."""
    ends = np.cumsum(_ENDS[batch.data])
    return ends[batch.start]


def _dedupe(sentence: np.ndarray, words: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((words, sentence))
    s, w = sentence[order], words[order]
    keep = np.ones(s.size, bool)
    keep[1:] = (s[1:] != s[:-1]) | (w[1:] != w[:-1])
    return s[keep], w[keep]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_noisy_or(doc: np.ndarray, sentence: np.ndarray, words: np.ndarray,
                 toxic: np.ndarray, weight: np.ndarray,
                 rounds: int = 400) -> ToxicityModel:
    """Maximum likelihood of the document labels with an L1 penalty.

    ``doc``, ``sentence`` and ``words`` have a row per distinct word of a
    sentence; ``toxic`` and ``weight`` have one per document.  Words must be
    in three documents or more; all are used whose share differs between the two
    labels by more than two standard errors.
    """
    n = len(toxic)
    rate = float(np.average(toxic, weights=weight)) if n else 0.0
    if not n or rate in (0.0, 1.0):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0),
                             20.0 if rate == 1.0 else -20.0)
    vocabulary, which = np.unique(words, return_inverse=True)
    d, w = _dedupe(doc, which)
    inside = np.bincount(w, minlength=vocabulary.size)
    hits = np.bincount(w, toxic[d], minlength=vocabulary.size)
    share = toxic.mean()
    surprise = (hits - inside * share) / np.sqrt(
        inside * share * (1 - share) + 1)
    surprise[inside < 3] = 0
    chosen = np.flatnonzero(np.abs(surprise) > 2)
    place = np.full(vocabulary.size, -1)
    place[chosen] = np.arange(chosen.size)
    sentences, bag = np.unique(sentence, return_inverse=True)
    of_doc = np.zeros(sentences.size, np.int64)
    of_doc[bag] = doc
    used = place[which] >= 0
    row, col = bag[used], place[which][used]
    x, bias = np.zeros(chosen.size), -6.0
    first, second, b1, b2 = np.zeros(x.size + 1), np.zeros(x.size + 1), .9, .99
    scale = weight / weight.sum()
    for step in range(1, rounds + 1):
        p = _sigmoid(bias + np.bincount(row, x[col], sentences.size))
        none = np.bincount(of_doc, np.log1p(-np.minimum(p, 1 - 1e-9)), n)
        whole = -np.expm1(none)
        # d log-likelihood / d sentence score is p * (y - q) / q, q = noisy-or
        pull = scale * (toxic - whole) / np.maximum(whole, 1e-9)
        at = pull[of_doc] * p
        slope = np.append(np.bincount(col, at[row], x.size)
                          - 2e-5 * np.sign(x), at.sum())
        first = b1 * first + (1 - b1) * slope
        second = b2 * second + (1 - b2) * slope ** 2
        move = 0.1 * (first / (1 - b1 ** step)) / (
            np.sqrt(second / (1 - b2 ** step)) + 1e-8)
        x, bias = x + move[:-1], bias + move[-1]
    return ToxicityModel(vocabulary[chosen], x, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 most_docs: int = 4000) -> ToxicityModel:
    """Fit to the texts of ``docs`` that (doc_id, toxic) ``labels`` mark.

    About ``most_docs`` labels at most are used, half of them toxic where there
    are enough, chosen by a hash of the doc_id; the rarer label's share is
    restored by weights.  Rows without a label are not used, and a doc_id with
    several labels is toxic if one says so.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    found = {r["toxic"]: r["n"] for r in marks.groupBy("toxic").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    part = {t: min(1.0, most_docs / 2 / n) for t, n in found.items()}
    limit = F.when(F.col("toxic") == 1, int(part.get(1, 0) * (1 << 30))) \
        .otherwise(int(part.get(0, 0) * (1 << 30)))
    # At most about `most_docs` rows, so the texts need not move to them.
    chosen = F.broadcast(marks.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < limit))
    rows = whole_texts(docs).select("doc_id", "text").join(chosen, "doc_id") \
        .select("text", "toxic")

    @F.pandas_udf("words binary, sentence binary")
    def bags(texts: pd.Series) -> pd.DataFrame:
        out = []
        for raw in pieces(texts):
            batch = Words(raw, lower=True, letters_only=True)
            number, heads = _sentences(batch), batch.prefixes(4)
            for i in range(len(raw)):
                a, b = batch.first[i], batch.first[i + 1]
                s, w = _dedupe(np.tile(number[a:b], 2), np.concatenate(
                    [batch.words[a:b], heads[a:b]]))
                s = s - s[0] if s.size else s
                out.append((w.tobytes(), s.astype("<i4").tobytes()))
        return pd.DataFrame(out, columns=["words", "sentence"])
    got = (rows.dropDuplicates().select("toxic", bags("text").alias("b"))
           .select("toxic", "b.words", "b.sentence").toPandas()
           .sort_values(["toxic", "words"]))
    words = [np.frombuffer(x, np.uint64) for x in got["words"]]
    numbers = [np.frombuffer(x, "<i4") for x in got["sentence"]]
    size = [x.size for x in words]
    doc = np.repeat(np.arange(len(words)), size)
    shift = np.cumsum([0, *(x[-1] + 1 if x.size else 0 for x in numbers)])
    toxic = got["toxic"].to_numpy(float)
    weight = np.array([1 / part[int(t)] for t in toxic])
    if not doc.size:
        return fit_noisy_or(doc, doc, doc.astype(np.uint64), toxic[:0],
                            weight[:0])
    return fit_noisy_or(doc, np.concatenate(numbers) + shift[doc],
                        np.concatenate(words), toxic, weight)


def _score(texts: pd.Series, model: ToxicityModel) -> list[tuple]:
    rows = []
    for raw in pieces(texts):
        batch = Words(raw, lower=True, letters_only=True)
        number = _sentences(batch)
        new = np.ones(number.size, bool)
        new[1:] = number[1:] != number[:-1]
        new[batch.first[:-1][batch.first[:-1] < number.size]] = True
        begins = np.flatnonzero(new)
        sentence = np.cumsum(new) - 1
        total = np.full(begins.size, model.bias)
        if model.words.size:
            found = np.concatenate([batch.words, batch.prefixes(4)])
            at = np.minimum(np.searchsorted(model.words, found),
                            model.words.size - 1)
            hit = np.flatnonzero(model.words[at] == found)
            s, w = _dedupe(np.tile(sentence, 2)[hit], at[hit])
            np.add.at(total, s, model.weights[w])
        p = _sigmoid(total)
        bounds = np.searchsorted(begins, batch.first)
        for i in range(len(raw)):
            own = p[bounds[i]:bounds[i + 1]]
            if not own.size:
                rows.append((0.0, 0, None))
                continue
            worst = begins[bounds[i] + int(own.argmax())]
            offset = batch.offset[i]
            stop = np.searchsorted(number, number[worst], "right") - 1
            stop = min(stop, batch.first[i + 1] - 1)
            span = raw[i][batch.start[worst] - offset:
                               batch.end[stop] - offset]
            rows.append((
                float(-np.expm1(np.log1p(-np.minimum(own, 1 - 1e-9)).sum())),
                int((own >= 0.5).sum()), span.decode("utf-8", "replace")
                if own.max() >= 0.5 else None))
    return rows


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``score`` (0 to 1), ``predicted``
    (1 from 0.5), ``n_offending`` sentences and the ``worst_sentence`` if one
    offends.  Texts without a word score 0.  Existing columns of these names
    are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, n_offending long, worst_sentence string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            _score(texts, shared.value),
            columns=["score", "n_offending", "worst_sentence"])
    names = ("score", "predicted", "n_offending", "worst_sentence")
    return (whole_texts(docs).drop(*names).withColumn("_t", judge("text"))
            .select(*(c for c in docs.columns if c not in names),
                    F.col("_t.score").alias("score"),
                    (F.col("_t.score") >= 0.5).cast("int").alias("predicted"),
                    "_t.n_offending", "_t.worst_sentence"))
