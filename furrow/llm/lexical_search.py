"""Ranked search for many queries at once: MaxScore with bounds on word pairs.

The words of every query are taken two by two, common ones first.  A first
pass over the documents builds the intersection list of each pair: the highest
impact that the pair has in one document, and for every query the best such
impacts, which its best documents surely reach.  The second pass adds up the
scores.  Pairs whose highest impacts together stay below the score that is
needed can't bring a document into the result; their long lists of documents
are skipped, and looked up only for documents that other words brought up.
Two words rarely peak in the same document, so pairs allow more skipping than
single words do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bytehash import Words, pieces
from .common import stored, whole_texts

#: Words of queries, repeats counted, that are searched for in one go; it
#: bounds what every task holds.  More queries are searched in several goes.
_WORDS_AT_ONCE = 200_000
_NO_ID = (1 << 63) - 1
_GROUPS = 64


def _query_words(queries: DataFrame) -> DataFrame:
    """(item_id, word), without repeats; words are fingerprints."""
    @F.pandas_udf("array<long>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([
            np.unique(Words([one], lower=True, letters_only=True).words)
            .view(np.int64) for raw in pieces(texts) for one in raw],
            dtype=object)
    return whole_texts(queries).select(
        "item_id", F.explode(words("text")).alias("word")).distinct()


def _counted(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """Per document its number of words, and which of ``words`` (sorted) it
    holds how often."""
    @F.pandas_udf("n long, held array<int>, times array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for raw in pieces(texts):
            batch = Words(raw, lower=True, letters_only=True)
            size = np.diff(batch.first)
            at = np.minimum(np.searchsorted(words, batch.words),
                            words.size - 1)
            hit = words[at] == batch.words
            own = np.repeat(np.arange(len(raw)), size)[hit]
            place, times = np.unique(own * words.size + at[hit],
                                     return_counts=True)
            cut = np.searchsorted(place, np.arange(len(raw) + 1) * words.size)
            held = (place % words.size).astype(np.int32)
            rows += [(int(size[i]), held[cut[i]:cut[i + 1]],
                      times[cut[i]:cut[i + 1]].astype(np.int32))
                     for i in range(len(raw))]
        return pd.DataFrame(rows, columns=["n", "held", "times"])
    return whole_texts(docs).select(
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"),
        count("text").alias("c")).select("doc_id", "c.*").where("n > 0")


@dataclass
class _Queries:
    """The queries of one go.  ``pairs`` holds the distinct pairs of word
    numbers (a word without partner is paired with itself), ``of[i]`` those of
    query i."""
    items: list
    pairs: np.ndarray
    of: list[np.ndarray]
    weight: np.ndarray   # of every word
    n_docs: int
    n_words: int


def _pair_up(items: list, words: list[np.ndarray], weight: np.ndarray,
             n_docs: int, n_words: int) -> _Queries:
    numbers: dict[tuple[int, int], int] = {}
    of = []
    for own in words:
        own = own[np.lexsort((own, weight[own]))].tolist()
        of.append(np.array([numbers.setdefault(
            (a, b), len(numbers)) for a, b in zip(
            own[::2], own[1::2] + own[-1:] * (len(own) % 2))], np.int64))
    pairs = np.array(list(numbers), np.int64).reshape(-1, 2)
    return _Queries(items, pairs, of, weight, n_docs, n_words)


class _Lists:
    """The documents of a batch by word, with the word's impact in each."""

    def __init__(self, rows: pd.DataFrame, q: _Queries):
        size = rows["held"].map(len).to_numpy()
        word = np.concatenate(rows["held"].to_list()).astype(np.int64)
        times = np.concatenate(rows["times"].to_list()).astype(np.int64)
        length = 50 + 50 * rows["n"].to_numpy(np.int64) * q.n_docs // q.n_words
        doc = np.repeat(np.arange(len(rows)), size)
        impact = q.weight[word] * (1_000_000_000 * times // (
            1000 * times + 20 * length[doc]))
        order = np.argsort(word, kind="stable")
        self.doc, self.impact = doc[order], impact[order]
        self.first = np.searchsorted(word[order],
                                     np.arange(q.weight.size + 1))
        self.n = len(rows)

    def of(self, word: int) -> tuple[np.ndarray, np.ndarray]:
        place = slice(self.first[word], self.first[word + 1])
        return self.doc[place], self.impact[place]

    def add(self, pair: np.ndarray, score: np.ndarray) -> None:
        """Add the impacts of a pair's words to the documents' scores."""
        for word in set(pair.tolist()):
            doc, impact = self.of(word)
            score[doc] += impact

    def look_up(self, pair: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The impact of a pair in some documents (sorted)."""
        total = np.zeros(docs.size, np.int64)
        for word in set(pair.tolist()):
            doc, impact = self.of(word)
            if doc.size:
                at = np.minimum(np.searchsorted(doc, docs), doc.size - 1)
                total += np.where(doc[at] == docs, impact[at], 0)
        return total


def _best(values: np.ndarray, most: int) -> np.ndarray:
    return values if values.size <= most else np.partition(
        values, values.size - most)[-most:]


def _intersections(q: _Queries, most: int):
    """Per task: each pair's highest impact (``pair`` >= 0), and for query i
    the ``most`` best impacts of a pair in different documents (-1 - i)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        highest = np.zeros(len(q.pairs), np.int64)
        reached = [np.empty(0, np.int64) for _ in q.items]
        for rows in batches:
            lists = _Lists(rows, q)
            joint = {}
            for i, pair in enumerate(q.pairs):
                score = np.zeros(lists.n, np.int64)
                lists.add(pair, score)
                highest[i] = max(highest[i], score.max(initial=0))
                doc = np.flatnonzero(score)
                joint[i] = doc, score[doc]
            for i, own in enumerate(q.of):
                best = np.zeros(lists.n, np.int64)
                for k in own:
                    doc, score = joint[k]
                    best[doc] = np.maximum(best[doc], score)
                reached[i] = _best(np.r_[reached[i], best[best > 0]], most)
        yield pd.DataFrame({"pair": np.arange(len(highest)),
                            "impact": highest})
        for i, impacts in enumerate(reached):
            yield pd.DataFrame({"pair": np.full(impacts.size, -1 - i),
                                "impact": impacts})
    return run


def _rank(q: _Queries, highest: np.ndarray, needed: np.ndarray, most: int):
    """Per task the ``most`` best documents of each query."""
    plans = []
    for own in q.of:  # by rising bound, with the sum of all bounds so far
        own = own[np.argsort(highest[own], kind="stable")]
        plans.append((own, np.cumsum(highest[own])))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        need = needed.copy()
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))
                 for _ in q.items]
        for rows in batches:
            lists, ids = _Lists(rows, q), rows["doc_id"].to_numpy(np.int64)
            for i, (own, bound) in enumerate(plans):
                skip = int(np.searchsorted(bound, need[i]))
                score = np.zeros(lists.n, np.int64)
                for k in own[skip:]:
                    lists.add(q.pairs[k], score)
                rest = int(bound[skip - 1]) if skip else 0
                docs = np.flatnonzero((score > 0) & (score + rest >= need[i]))
                score = score[docs]
                for k in own[:skip][::-1]:
                    score += lists.look_up(q.pairs[k], docs)
                    rest -= int(highest[k])
                    stays = score + rest >= need[i]
                    docs, score = docs[stays], score[stays]
                if docs.size:
                    score = np.r_[found[i][0], score]
                    doc_id = np.r_[found[i][1], ids[docs]]
                    top = np.lexsort((doc_id, -score))[:most]
                    found[i] = score[top], doc_id[top]
                    if top.size == most:
                        need[i] = max(need[i], score[top[-1]])
        for i, (score, doc_id) in enumerate(found):
            yield pd.DataFrame({"query": np.full(score.size, i, np.int64),
                                "doc_id": doc_id, "score": score})
    return run


def _top(rows: DataFrame, key: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= most)


def _search(docs: DataFrame, queries: pd.DataFrame, most: int) -> DataFrame:
    """Search for (item_id, word) rows that fit the driver."""
    words = np.unique(queries["word"].to_numpy(np.int64).view(np.uint64))
    queries = queries.assign(place=np.searchsorted(
        words, queries["word"].to_numpy(np.int64).view(np.uint64)))
    groups = queries.groupby("item_id", dropna=False)["place"]
    items, own = zip(*((None if pd.isna(k) else int(k), v.to_numpy())
                       for k, v in groups))
    rows = stored(_counted(docs, words), "search-words")
    n_docs, n_words = rows.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = np.zeros(words.size)
    for word, n in rows.select(F.explode("held").alias("word")) \
            .groupBy("word").count().collect():
        holding[word] = n
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))) \
        .astype(np.int64)
    q = _pair_up(list(items), list(own), weight, n_docs, n_words or 1)

    lists = stored(rows.mapInPandas(_intersections(q, most),
                                    "pair long, impact long"), "search-pairs")
    highest = np.zeros(len(q.pairs), np.int64)
    for pair, impact in lists.where("pair >= 0").groupBy("pair") \
            .agg(F.max("impact")).collect():
        highest[pair] = impact
    needed = np.zeros(len(q.items), np.int64)
    best = Window.partitionBy("pair").orderBy(F.desc("impact"))
    for pair, impact in lists.where("pair < 0").withColumn(
            "rank", F.row_number().over(best)).where(F.col("rank") <= most) \
            .where(F.col("rank") == most).select("pair", "impact").collect():
        needed[-1 - pair] = impact

    found = rows.mapInPandas(_rank(q, highest, needed, most),
                             "query long, doc_id long, score long")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(_GROUPS)).alias("part")
    found = _top(found.select("*", part), ["query", "part"], most)
    names = docs.sparkSession.createDataFrame(
        list(enumerate(q.items)), "query long, item_id long")
    return _top(found, ["query"], most).join(names, "query").select(
        "item_id", "rank",
        F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"),
        "score")


def search_documents(docs: DataFrame, queries: DataFrame, most: int = 50) \
        -> DataFrame:
    """The ``most`` highest-scoring rows of ``docs`` (doc_id, text) for every
    item_id of ``queries`` (item_id, text): ``item_id, rank, doc_id, score``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  A query's words count once each, and rows with the same
    item_id are one query.  A rare word weighs more, and each further
    occurrence in a document adds less, the more so the longer the document is
    (BM25 in whole numbers).  Equal scores rank by doc_id, null last; documents
    and queries without words don't occur in the result.
    """
    words = stored(_query_words(queries), "query-words")
    parts = -(-words.count() // _WORDS_AT_ONCE)
    found = None
    for part in range(parts):
        own = words.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        rows = own.toPandas()
        if len(rows):
            more = _search(docs, rows, most)
            found = more if found is None else found.union(more)
    return found if found is not None else docs.sparkSession.createDataFrame(
        [], "item_id long, rank int, doc_id long, score long")
