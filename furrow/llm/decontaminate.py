"""Benchmark items inside training documents.

MinHash containment search, partitioned by size.  An item's signature is the
few smallest hashes of its word runs.  Comparing it with a long document's own
signature would hardly ever match, so documents are cut into overlapping
windows twice as long as the items of a size class, and the items of a class
are compared with the windows of that class only.  Only documents that hold a
hash of some signature are cut, as no window of the others can match.
Candidates are then verified with the exact share of the item's word runs that
the whole document holds.

Everything is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WORD, likely_in, stored, text_key

SHINGLE = 5


def _with_words(df: DataFrame) -> DataFrame:
    words = F.filter(F.split(F.lower("text"), r"[ \t\n\x0B\f\r]+"),
                     lambda w: w != "")
    return df.withColumn("_words", words)


def _starts(size: int) -> Column:
    """Where the runs of a text with words start, from 1."""
    return F.sequence(F.lit(1), F.greatest(F.size("_words") - size + 1,
                                           F.lit(1)))


def _run(start: Column, size: int) -> Column:
    return F.xxhash64(F.slice("_words", start, size))


def with_shingles(df: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``df`` with ``shingles``: hashes of its runs of ``size`` lower-case
    words, in order.  A shorter text has one run, all its words; a text
    without words has null."""
    return _with_words(df).withColumn(
        "shingles", F.when(F.size("_words") > 0, F.transform(
            _starts(size), lambda i: _run(i, size)))).drop("_words")


def _holding(docs: DataFrame, hashes: DataFrame, size: int = SHINGLE) \
        -> DataFrame:
    """Distinct ``text_key`` of the texts with a run whose hash is in
    ``hashes``.  Every text must have words.

    One row per run is hashed and looked up in generated code, without an array
    of all hashes of a text.
    """
    runs = _with_words(docs).select("text_key", "_words",
                                    F.explode(_starts(size)).alias("start"))
    return (runs.select("text_key", _run(F.col("start"), size).alias("hash"))
            .join(hashes, "hash", "left_semi").select("text_key").distinct())


def signature_sizes(threshold: float, recall: float) -> tuple[int, int]:
    """How many smallest hashes to take of an item and of a window.

    An item that shares ``threshold`` of its runs with a window is missed if
    the window lacks all of the item's hashes, or if so many other runs of
    the window (at most three for each of the item's) have smaller hashes.
    Each happens in at most half of 1 - ``recall``.
    """
    miss = (1 - recall) / 2
    of_item = math.ceil(math.log(miss) / math.log(max(1 - threshold, 1e-3)))
    return of_item, of_item - 1 + math.ceil(math.log(miss) / math.log(0.75))


def find_contamination(docs: DataFrame, items: DataFrame,
                       threshold: float = 0.8, recall: float = 0.99) \
        -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``doc_id, text_key,
    item_id, containment, n_shingles``.

    ``containment`` is the share of the item's distinct word runs found in the
    document, at least ``threshold``.  Repeated rows of a document or an item
    give one pair.  Null texts and texts without words hold nothing and are
    held by nothing.  Other columns are ignored.
    """
    of_item, of_window = signature_sizes(threshold, recall)
    items = with_shingles(items.select("item_id", "text")).where(
        F.col("shingles").isNotNull()).select(
        "item_id", F.array_distinct("shingles").alias("item"))
    # Class c holds items with more than 2**(c-1) runs and at most 2**c.
    items = stored(items.dropDuplicates().withColumn(
        "class", F.ceil(F.log2(F.size("item"))).cast("int")), "test-items")
    classes = [r[0] for r in items.select("class").distinct()
               .orderBy("class").collect()]
    signatures = stored(items.select("item_id", "class", F.explode(F.slice(
        F.array_sort("item"), 1, of_item)).alias("hash")), "item-signatures")

    def windows(c: int) -> Column:
        step = 2 ** c
        last = F.greatest(F.size("shingles") - step - 1, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last, F.lit(step)),
            # Distinct, or copies of one small hash could take all places.
            lambda s: F.struct(F.lit(c).alias("class"), F.slice(F.sort_array(
                F.array_distinct(F.slice("shingles", s + 1, 2 * step))),
                1, of_window).alias("smallest")))
    keyed = docs.where(F.col("text").rlike(WORD)).select(
        "doc_id", "text", text_key(F.col("text")).alias("text_key"))
    holding = stored(_holding(keyed, signatures.select("hash").distinct()),
                     "item-hash-holders")
    keyed = stored(likely_in(keyed, holding, "text_key"), "item-texts")
    cut = F.concat(*map(windows, classes)) if classes else F.lit(None).cast(
        "array<struct<class:int,smallest:array<bigint>>>")
    found = (with_shingles(keyed)
             .select("text_key", F.explode(cut).alias("w"))
             .select("text_key", "w.class",
                     F.explode("w.smallest").alias("hash"))
             .join(signatures, ["class", "hash"])
             .select("text_key", "item_id").distinct())
    found = stored(found, "item-candidates")
    near = likely_in(keyed, found, "text_key").join(found, "text_key")
    shared = F.size(F.array_intersect("shingles", "item"))
    return (with_shingles(near).join(items, near["item_id"].eqNullSafe(
                items["item_id"])).drop(items["item_id"])
            .select("doc_id", "text_key", "item_id",
                    (shared / F.size("item")).alias("containment"),
                    F.size("item").cast("long").alias("n_shingles"))
            .where(F.col("containment") >= threshold)
            .groupBy("doc_id", "text_key", "item_id")
            .agg(F.max("containment").alias("containment"),
                 F.max("n_shingles").alias("n_shingles")))
