"""Near-duplicate documents: a Jaccard similarity join on word n-grams.

MinHash signatures are cut into bands; documents that agree on a band are
candidates, and connected candidates are compared on their full n-gram sets.
Documents with the same n-gram set are one node, so copies cost nothing.

A large group of candidates is split into blocks.  A document is compared with
its own block and, in other blocks, with documents that have a candidate in its
block.  So the work follows the number of candidates, and a long chain of texts,
each near the next only, costs no comparison of its far ends.  A task returns a
row per document: how many documents of the other block it is linked to, and the
smallest one that its links lead to.  Pairs are never written out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .bytehash import Words, mix, pieces, shingles
from .common import likely_in, stored, text_key, whole_texts

SHINGLE = 5
_BLOCK = 512           # documents of a block
_BLOCK_WORDS = 1 << 20  # words of a block, about
_ORDER = np.random.default_rng(11).integers(
    1, 1 << 31, (2, 512), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def choose_bands(threshold: float, recall: float, most_hashes: int = 160) \
        -> tuple[int, int]:
    """(bands, rows) that find a pair of similarity ``threshold`` with
    probability ``recall``, with as many rows per band as ``most_hashes``
    allow, as more rows bring fewer false candidates."""
    best = (1, 1)
    for rows in range(1, 33):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-threshold ** rows)))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def min_hashes(runs: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of a set under ``count`` orders."""
    x = (runs >> np.uint64(32)).astype(np.uint32)
    factor, shift = _ORDER[0, :count], _ORDER[1, :count]
    low = np.full(count, np.uint32(0xFFFFFFFF))
    for at in range(0, x.size, 4096):
        part = x[at:at + 4096, None] ^ shift
        part *= factor
        np.minimum(low, part.min(0), out=low)
    return low


def _sketches(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``text_key``, the key of the n-gram set and its band hashes."""
    @F.pandas_udf("node string, n long, bands array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        out = []
        for raw in pieces(texts):
            batch = Words(raw, lower=True)
            for i in range(len(raw)):
                runs = np.unique(shingles(batch.of(i), SHINGLE))
                low = min_hashes(runs, bands * rows).astype(np.uint64)
                band = np.zeros(bands, np.uint64)
                for r in range(rows):
                    band = mix(band + low[r::rows])
                whole = f"{int(runs.sum()):016x}{int(mix(runs).sum()):016x}"
                out.append((whole if runs.size else None, runs.size,
                            band.view(np.int64) if runs.size else []))
        return pd.DataFrame(out, columns=["node", "n", "bands"])
    return whole_texts(docs).select(
        "doc_id", text_key(F.col("text")).alias("text_key"),
        sketch("text").alias("s")).select(
        "doc_id", "text_key", "s.node", "s.n", "s.bands")


def _overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set with every other."""
    left, right = np.concatenate(sets), np.concatenate(others)
    row = np.repeat(np.arange(len(sets)), [s.size for s in sets])
    col = np.repeat(np.arange(len(others)), [s.size for s in others])
    both = np.intersect1d(left, right)
    keep = np.isin(left, both), np.isin(right, both)
    left, row = np.searchsorted(both, left[keep[0]]), row[keep[0]]
    right, col = np.searchsorted(both, right[keep[1]]), col[keep[1]]
    shared = np.zeros((len(sets), len(others)), np.float32)
    order, order2 = np.argsort(left, kind="stable"), np.argsort(
        right, kind="stable")
    left, row, right, col = left[order], row[order], right[order2], col[order2]
    step = 4096
    for at in range(0, both.size, step):
        a = np.zeros((len(sets), step), np.float32)
        b = np.zeros((len(others), step), np.float32)
        i = slice(*np.searchsorted(left, [at, at + step]))
        j = slice(*np.searchsorted(right, [at, at + step]))
        a[row[i], left[i] - at] = 1
        b[col[j], right[j] - at] = 1
        shared += a @ b.T
    return shared


def _groups(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each index is connected to."""
    label = np.arange(len(linked))
    while True:
        low = np.where(linked, label, len(label)).min(1)
        low = np.minimum(low, label)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _compare_blocks(threshold: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node").drop_duplicates("node")
        sets = []
        for raw in pieces(group["text"]):
            batch = Words(raw, lower=True)
            sets += [np.unique(shingles(batch.of(i), SHINGLE))
                     for i in range(len(raw))]
        block = group["block"].to_numpy()
        one, two = np.flatnonzero(block == block.min()), np.flatnonzero(
            block == block.max())
        alone = group["first"].iloc[0] == group["second"].iloc[0]
        linked = np.zeros((len(sets), len(sets)), bool)
        if alone or block.min() != block.max():
            size = np.array([s.size for s in sets])
            shared = _overlaps([sets[i] for i in one], [sets[i] for i in two])
            union = size[one][:, None] + size[two][None, :] - shared
            near = shared >= threshold * union - 1e-6 * union
            linked[np.ix_(one, two)] = near
            linked |= linked.T
            np.fill_diagonal(linked, False)
        node = group["node"].to_numpy()
        return pd.DataFrame({
            "node": node, "linked_to": node[_groups(linked)],
            "n_links": linked @ group["copies"].to_numpy()})
    return run


def _placed(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """The comparisons that each node of the candidate ``groups`` takes part in:
    a row for its own block, and one per block that shares a band hash with it.

    ``nodes`` has the band hashes (``node, bands``).
    """
    sizes = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / _BLOCK),
        F.ceil(F.sum("n") / _BLOCK_WORDS)).cast("int").alias("blocks"))
    blocked = groups.join(sizes, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    agreed = nodes.select("node", "bands").join(
        blocked.where("blocks > 1").select("node", "block"), "node").select(
        "node", "block", F.posexplode("bands").alias("band", "hash"))
    # A set of block numbers per hash stands for all of its pairs of nodes.
    met = agreed.groupBy("band", "hash").agg(
        F.collect_set("block").alias("met")).where(F.size("met") > 1)
    others = agreed.join(met, ["band", "hash"]).groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_set("met"))).alias("others"))
    own = F.array("block")
    return (blocked.join(others, "node", "left")
            .withColumn("_other", F.explode(F.array_union(
                own, F.coalesce("others", own))))
            .select("component", "node", "copies", "text_key", "block",
                    F.least("block", "_other").alias("first"),
                    F.greatest("block", "_other").alias("second")))


def find_near_duplicates(docs: DataFrame, threshold: float = 0.8,
                         recall: float = 0.999) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, class_id, n_links``, and
    ``class_key`` and ``text_key``, which tell classes and texts apart even if
    doc_ids repeat (``class_key`` is null for texts without words).

    Documents are linked if the Jaccard similarity of their sets of five-word
    runs is at least ``threshold``; a class is a connected group of links, and
    ``class_id`` its smallest doc_id.  ``n_links`` counts the other rows that
    the document is linked to, copies included.  A pair at the threshold is
    found with probability ``recall``, closer pairs nearly always.

    Words are separated by ASCII white space and compared in lower case.  A
    text of fewer than five words has one run, all its words.  Texts without
    words, null ones included, aren't linked; their class is their own doc_id.
    """
    bands, rows = choose_bands(threshold, recall)
    sketches = stored(_sketches(docs, bands, rows), "sketches")
    nodes = stored(
        sketches.where(F.col("node").isNotNull()).groupBy("node").agg(
            F.count(F.lit(1)).alias("copies"), F.max("n").alias("n"),
            F.min("text_key").alias("text_key"), F.first("bands")
            .alias("bands")), "sketch-nodes")
    agreed = nodes.select("node", F.posexplode("bands").alias("band", "hash"))
    # Everybody in a band bucket is tied to its smallest member only.
    heads = agreed.groupBy("band", "hash").agg(
        F.min("node").alias("head"), F.count(F.lit(1)).alias("members")) \
        .where("members > 1").drop("members")
    ties = stored(agreed.join(heads, ["band", "hash"])
                  .where("node != head").select(
                      F.col("node").alias("u"), F.col("head").alias("v"))
                  .distinct(), "candidate-ties")
    tied = ties.select(F.col("u").alias("node")).union(
        ties.select(F.col("v").alias("node"))).distinct()
    groups = stored(connected_components(tied, ties).join(
        nodes.select("node", "copies", "n", "text_key"), "node"),
        "candidate-groups")
    placed = _placed(nodes, groups)
    texts = likely_in(
        docs.select(text_key(F.col("text")).alias("text_key"), "text"),
        groups, "text_key").join(groups.select("text_key"), "text_key",
                                 "left_semi").dropDuplicates(["text_key"])
    links = stored(
        placed.join(texts, "text_key")
        .groupBy("component", "first", "second").applyInPandas(
            _compare_blocks(threshold),
            "node string, linked_to string, n_links long"), "links")
    edges = links.where("node != linked_to").select(
        F.col("node").alias("u"), F.col("linked_to").alias("v"))
    classes = connected_components(nodes.select("node"), edges)
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = (sketches.drop("bands", "n")
                .join(nodes.select("node", "copies"), "node", "left")
                .join(classes, "node", "left").join(counts, "node", "left"))
    named = labelled.where(F.col("component").isNotNull()).groupBy(
        "component").agg(F.min("doc_id").alias("class_id"))
    return labelled.join(named, "component", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce(F.col("copies") - 1, F.lit(0))
         + F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.col("component").alias("class_key"), "text_key")
