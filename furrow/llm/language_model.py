"""Scores of documents under a bigram model with deleted interpolation.

The probability of a word mixes its frequency after the word before, its
frequency anywhere, and an equal share for every word:

    a * c(before, word) / c(before) + b * c(word) / N + (1 - a - b) / (V + 1)

The weights a and b depend on how often the word before was seen.  They are
learned by expectation-maximisation on part of the training documents, each
with its own words deleted from the counts.

Texts are packed into blocks of some megabytes.  A block asks for the counts of
its distinct words and word pairs, sorted by fingerprint and cut into ranges;
each range is counted in one task, over all blocks, and the answers are joined
back to the blocks.  So a frequent word costs one number per block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bytehash import Words, encoded, mix, pieces
from .common import stored, whole_texts

_BLOCK_BYTES = 12 << 20
_RANGE_BYTES = 16 << 20   # text per range of fingerprints
_END = np.uint64(0x1F83D9ABFB41BD6B)
_PAIR = np.uint64(0x9FB21C651E98DF25)
_STEPS = 4                # probabilities are binned to 2**(1/4) for EM
_LEAST = 40 * _STEPS


def _pack(docs: DataFrame) -> DataFrame:
    """Blocks of texts; ``tuning`` documents are in blocks of their own."""
    def block(tuning: bool, number: int, rows: list) -> pd.DataFrame:
        ids, train, texts = zip(*rows)
        name = f"{TaskContext.get().partitionId()}-{number}"
        return pd.DataFrame({
            "block": [name], "tuning": [tuning], "doc_ids": [list(ids)],
            "train": [list(train)], "sizes": [[len(t) for t in texts]],
            "texts": [zlib.compress(b"".join(texts), 1)]})

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: dict[bool, list] = {False: [], True: []}
        held = {False: 0, True: 0}
        number = 0
        for part in parts:
            for doc_id, train, tuning, text in zip(
                    part["doc_id"], part["train"], part["tuning"],
                    map(encoded, part["text"])):
                rows[tuning].append((doc_id, bool(train), text))
                held[tuning] += len(text)
                if held[tuning] >= _BLOCK_BYTES:
                    yield block(tuning, number, rows[tuning])
                    rows[tuning], held[tuning] = [], 0
                    number += 1
        for tuning in (False, True):
            if rows[tuning]:
                yield block(tuning, number, rows[tuning])
                number += 1
    return docs.mapInPandas(
        run, "block string, tuning boolean, doc_ids array<string>, "
        "train array<boolean>, sizes array<long>, texts binary")


def _tokens(sizes: np.ndarray, texts: bytes) \
        -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all tokens of a block, each text closed by an end
    token, and the number of tokens of each text."""
    whole = zlib.decompress(texts)
    at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    found, counts = [], []
    for raw in pieces(whole[a:b] for a, b in zip(at[:-1], at[1:])):
        batch = Words(raw, lower=True)
        found.append(np.insert(batch.words, batch.first[1:], _END))
        counts.append(np.diff(batch.first) + 1)
    return np.concatenate(found), np.concatenate(counts)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Every token with the one before; a text begins after an end."""
    before = np.concatenate([[_END], tokens[:-1]])
    return mix(before * _PAIR + tokens)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the place of each key among them."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    place = np.empty(keys.size, np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place


def _small(numbers: np.ndarray) -> bytes:
    """Integers in as few bytes each as the largest needs, behind a byte that
    says how many."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def _requests(blocks: DataFrame, ranges: int) -> DataFrame:
    """The distinct keys of every block by fingerprint range, with how often
    the block's training documents have them."""
    edges = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                tokens, counts = _tokens(row.sizes, row.texts)
                train = np.repeat(np.asarray(row.train, bool), counts)
                for order, keys in ((1, tokens), (2, _pairs(tokens))):
                    found, place = _distinct(keys)
                    seen = np.bincount(place[train], minlength=found.size)
                    cut = np.append(np.searchsorted(found, edges), found.size)
                    some = np.flatnonzero(np.diff(cut))
                    yield pd.DataFrame({
                        "order": order, "range": some, "block": row.block,
                        "keys": [found[cut[i]:cut[i + 1]].tobytes()
                                 for i in some],
                        "seen": [_small(seen[cut[i]:cut[i + 1]])
                                 for i in some]})
    return blocks.select("block", "train", "sizes", "texts").mapInPandas(
        run, "order int, range int, block string, keys binary, seen binary")


def _answer(group: pd.DataFrame) -> pd.DataFrame:
    """Counts over all blocks for each block's keys of one range; the row
    without a block has the number of tokens and of distinct tokens."""
    keys = np.concatenate([np.frombuffer(k, np.uint64) for k in group["keys"]])
    seen = np.concatenate([_numbers(s) for s in group["seen"]])
    found, place = _distinct(keys)
    total = np.zeros(found.size, np.int64)
    np.add.at(total, place, seen)
    answers = np.split(total[place], np.cumsum(
        [len(k) // 8 for k in group["keys"]])[:-1])
    order, part = int(group["order"].iloc[0]), int(group["range"].iloc[0])
    return pd.DataFrame({
        "block": [*group["block"], None], "order": order, "range": part,
        "counts": [*map(_small, answers), b""], "tokens": int(total.sum()),
        "distinct": int(np.count_nonzero(total))})


class _Counted:
    """A block's tokens with their counts in the training documents."""

    def __init__(self, block: pd.DataFrame, answers: pd.DataFrame):
        row = block.iloc[0]
        self.doc_ids, self.train = row["doc_ids"], row["train"]
        tokens, self.n = _tokens(row["sizes"], row["texts"])
        answers = answers.sort_values(["order", "range"])
        self.doc = np.repeat(np.arange(self.n.size), self.n)

        def counts(order: int, keys: np.ndarray) \
                -> tuple[np.ndarray, np.ndarray]:
            _, place = _distinct(keys)
            return np.concatenate([_numbers(c) for c in answers.loc[
                answers["order"] == order, "counts"]])[place], place
        self.word, self._word = counts(1, tokens)
        self.pair, self._pair = counts(2, _pairs(tokens))
        self.before = self._shift(self.word)

    def _shift(self, of_token: np.ndarray) -> np.ndarray:
        """What belongs to the token before.  The first one of a text follows
        an end token, and the last one of each text is one."""
        return np.concatenate([of_token[-1:], of_token[:-1]])

    def delete_own(self) -> None:
        """Take every text's own tokens out of its counts."""
        def own(place: np.ndarray) -> np.ndarray:
            key = self.doc * np.int64(place.max() + 1) + place
            _, at = _distinct(key.view(np.uint64))
            return np.bincount(at)[at]
        word = own(self._word)
        self.pair = self.pair - own(self._pair)
        self.word = self.word - word
        # As a context, every text has one end token before its first word.
        self.before = self.before - self._shift(word)


def _bucket(before: np.ndarray) -> np.ndarray:
    """Contexts by frequency: unseen, 1, 2-3, 4-7 and so on."""
    return np.frexp(before.astype(float))[1]


def _parts(c: _Counted, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    return (c.pair / np.maximum(c.before, 1), c.word / max(tokens, 1))


def _binned(p: np.ndarray) -> np.ndarray:
    """Logarithmic bins of probabilities; 0 has the last one."""
    with np.errstate(divide="ignore"):
        return np.where(p > 0, np.minimum(np.round(
            -_STEPS * np.log2(p)), _LEAST - 1), _LEAST).astype(np.int64)


def learn_weights(cells: pd.DataFrame, distinct: int, rounds: int = 200) \
        -> np.ndarray:
    """Weights of the pair, word and equal-share estimates per context bucket,
    by expectation-maximisation.

    ``cells`` has ``bucket``, the binned estimates ``pair`` and ``word``, and
    the number ``n`` of tokens.  Buckets without tokens use those of the
    nearest bucket with some.
    """
    weights = np.tile([0.0, 0.9, 0.1], (65, 1))
    weights[1:] = 0.3, 0.6, 0.1
    known = []
    for bucket, own in cells.groupby("bucket"):
        p = np.stack([np.where(own[c] < _LEAST, 2.0 ** (-own[c] / _STEPS), 0)
                      for c in ("pair", "word")]
                     + [np.full(len(own), 1 / (distinct + 1))], 1)
        w, n = weights[int(bucket)], own["n"].to_numpy(float)
        for _ in range(rounds):
            share = w * p
            share /= share.sum(1, keepdims=True)
            w = n @ share / n.sum()
        # Every word keeps some probability.
        weights[int(bucket)] = np.maximum(w, [0, 0, 1e-4])
        weights[int(bucket)] /= weights[int(bucket)].sum()
        known.append(int(bucket))
    seen = [b for b in known if b]
    for bucket in range(1, 65):
        if seen and bucket not in seen:
            weights[bucket] = weights[min(
                seen, key=lambda b: (abs(b - bucket), b))]
    return weights


def score_documents(docs: DataFrame, train: Column, tuning: Column) \
        -> DataFrame:
    """Score every row of ``docs`` with counts from the ``train`` rows.

    ``train`` and ``tuning`` are conditions on a row; weights are learned from
    the training rows that are also ``tuning``.  Returns ``doc_id, n_tokens,
    n_known, train_tokens, base_score, score``: ``n_known`` tokens occur in
    training rows, ``base_score`` is the log10 probability under single words
    with 0.5 added to each count, and ``score`` that of the mixed model.

    Words are separated by ASCII white space and compared in lower case; every
    text ends with an end token, which is all that a null or empty text has.
    """
    kind = docs.schema["doc_id"].dataType
    train = F.coalesce(train, F.lit(False))
    rows = whole_texts(docs).select(
        F.col("doc_id").cast("string").alias("doc_id"), train.alias("train"),
        (train & F.coalesce(tuning, F.lit(False))).alias("tuning"), "text")
    blocks = stored(_pack(rows), "text-blocks")
    size = blocks.agg(F.sum(F.aggregate(
        "sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    ranges = math.ceil((size + 1) / _RANGE_BYTES)
    answers = stored(_requests(blocks, ranges).groupBy("order", "range")
                     .applyInPandas(
        _answer, "block string, order int, range int, counts binary, "
        "tokens long, distinct long"), "word-counts")
    totals = answers.where("block is null and order = 1").agg(
        F.sum("tokens"), F.sum("distinct")).first()
    tokens, distinct = totals[0] or 0, totals[1] or 0
    answers = answers.where("block is not null").select(
        "block", "order", "range", "counts")

    def cells(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame(columns=["bucket", "pair", "word", "n"])
        c = _Counted(block, found)
        c.delete_own()
        pair, word = _parts(c, tokens)
        key = (_bucket(c.before) * (_LEAST + 1) + _binned(pair)) \
            * (_LEAST + 1) + _binned(word)
        key, n = np.unique(key, return_counts=True)
        return pd.DataFrame({
            "bucket": key // (_LEAST + 1) ** 2,
            "pair": key // (_LEAST + 1) % (_LEAST + 1),
            "word": key % (_LEAST + 1), "n": n})
    tuned = blocks.where("tuning")
    seen = (tuned.groupBy("block").cogroup(
        answers.join(tuned.select("block"), "block", "left_semi")
        .groupBy("block")).applyInPandas(
            cells, "bucket long, pair long, word long, n long")
        .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n"))
        .toPandas().sort_values(["bucket", "pair", "word"]))
    weights = learn_weights(seen, distinct)

    def score(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        c = _Counted(block, found)
        pair, word = _parts(c, tokens)
        w = weights[_bucket(c.before)]
        p = w[:, 0] * pair + w[:, 1] * word + w[:, 2] / (distinct + 1)
        base = (c.word + 0.5) / (tokens + 0.5 * (distinct + 1))
        return pd.DataFrame({
            "doc_id": c.doc_ids, "n_tokens": c.n,
            "n_known": np.bincount(c.doc, c.word > 0, c.n.size).astype(int),
            "train_tokens": tokens,
            "base_score": np.bincount(c.doc, np.log10(base), c.n.size),
            "score": np.bincount(c.doc, np.log10(p), c.n.size)})
    return blocks.groupBy("block").cogroup(answers.groupBy("block")) \
        .applyInPandas(
            score, "doc_id string, n_tokens long, n_known long, "
            "train_tokens long, base_score double, score double") \
        .withColumn("doc_id", F.col("doc_id").cast(kind))
