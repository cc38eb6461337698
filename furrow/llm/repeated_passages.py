"""Remove passages that occur more than once, whatever their boundaries.

Every position of a text begins a suffix; two suffixes that agree in their
first ``length`` bytes are a repeated passage.  Suffixes are put into groups
that agree on ever more of these bytes, most significant digit first, and never
looked at beyond them, so the groups left at the end are exactly the repeats:

1. The first digit is a 200-byte piece inside the window, chosen by the
   window's content alone (its smallest hash), so equal windows have equal
   pieces.  Neighbouring windows share their piece, so one row stands for a
   block of about a hundred suffixes.  Pieces that occur once end here.
2. The second digit is the whole block: blocks that occur twice are repeats
   throughout.
3. Only where different blocks share a piece are their suffixes told apart one
   by one, by all their bytes.

Digits are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bytehash import encoded, mix, prefix_sums, range_hash
from .common import likely_in, mark_likely, stored, whole_texts

_PART = 1 << 19  # suffixes handled at a time; a position fits in 20 bits


def _blocks(data: np.ndarray, length: int) \
        -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(start, suffixes, piece, block) per block of suffixes of one text."""
    piece = length // 2
    span = length - piece + 1
    for begin in range(0, data.size - length + 1, _PART):
        part = data[begin:begin + _PART + length - 1]
        sums = prefix_sums(part)
        at = np.arange(part.size - piece + 1)
        hashes = range_hash(sums, at, at + piece)
        # The least hash of every window; the position breaks ties.
        key = hashes >> np.uint64(20) << np.uint64(20) | at.astype(np.uint64)
        rows = np.concatenate([key, np.full(
            -key.size % span, np.iinfo(np.uint64).max)]).reshape(-1, span)
        ahead = np.minimum.accumulate(rows, 1).ravel()
        back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        n = part.size - length + 1
        least = np.minimum(back[:n], ahead[span - 1:span - 1 + n])
        chosen = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        start = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
        size = np.diff(np.append(start, n))
        chosen = chosen[start]
        whole = range_hash(sums, start, start + size + length - 1)
        yield (start + begin, size, hashes[chosen],
               mix(whole + (chosen - start).astype(np.uint64)))


def _block_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out: list[tuple] = []
            held = 0
            for key, text in zip(part["text_key"],
                                 map(encoded, part["text"])):
                for start, size, piece, block in _blocks(
                        np.frombuffer(text, np.uint8), length):
                    out.append((np.full(start.size, key), start, size,
                                piece.view(np.int64), block.view(np.int64)))
                    held += start.size
                if held > 1 << 18:
                    yield frame(out)
                    out, held = [], 0
            if out:
                yield frame(out)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(
            ("text_key", "start", "size", "piece", "block"),
            map(np.concatenate, zip(*rows)))))
    return docs.where(F.octet_length("text") >= length).mapInPandas(
        run, "text_key long, start long, size long, piece long, block long")


def _suffix_rows(texts: DataFrame, length: int) -> DataFrame:
    """A row for each suffix of the listed blocks of each text."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for key, text, blocks in zip(
                    part["text_key"], map(encoded, part["text"]),
                    part["blocks"]):
                data = np.frombuffer(text, np.uint8)
                sums = prefix_sums(data)
                start = np.array([b["start"] for b in blocks])
                size = np.array([b["size"] for b in blocks])
                at = np.repeat(start - np.cumsum(size) + size, size) \
                    + np.arange(size.sum())
                yield pd.DataFrame({
                    "suffix": range_hash(sums, at, at + length).view(np.int64),
                    "text_key": key, "start": at,
                    "open": np.repeat([b["open"] for b in blocks], size)})
    return texts.mapInPandas(
        run, "suffix long, text_key long, start long, open boolean")


def _covered(size: int, starts: list, length: int) -> np.ndarray:
    """Which bytes the repeated windows cover."""
    change = np.zeros(size + 1, np.int64)
    at = np.array([s["start"] for s in starts])
    np.add.at(change, at, 1)
    np.add.at(change, at + np.array([s["size"] for s in starts])
              + length - 1, -1)
    return np.cumsum(change[:-1]) > 0


def find_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``text_key`` (xxhash64 of the text) and ``repeats``, the (start, size)
    ranges of suffixes whose first ``length`` bytes also start anywhere else,
    for texts that have any."""
    texts = whole_texts(docs).select(F.xxhash64("text").alias("text_key"), "text")
    rows = stored(_block_rows(texts, length), "suffix-blocks")
    shared = rows.groupBy("piece").count().where("count > 1").select("piece")
    # Copies of a text are one text from here on, with their number.
    rows = stored(rows.join(shared, "piece").groupBy(*rows.columns).agg(
        F.count(F.lit(1)).alias("copies")), "shared-pieces")
    blocks = stored(rows.groupBy("piece", "block").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("text_key", "start", "size")).alias("one")),
        "distinct-blocks")
    whole = rows.join(blocks.where("copies > 1").select("piece", "block"),
                      ["piece", "block"]).select("text_key", "start", "size")
    differing = blocks.groupBy("piece").count().where("count > 1") \
        .select("piece")
    compared = stored(blocks.join(differing, "piece").select(
        "one.*", (F.col("copies") == 1).alias("open")).groupBy("text_key").agg(
        F.collect_list(F.struct("start", "size", "open")).alias("blocks")),
        "compared-blocks")
    suffixes = stored(_suffix_rows(
        likely_in(texts, compared, "text_key").join(compared, "text_key"),
        length), "suffixes")
    again = suffixes.groupBy("suffix").count().where("count > 1") \
        .select("suffix")
    single = suffixes.where("open").join(again, "suffix").select(
        "text_key", "start", F.lit(1).cast("long").alias("size"))
    return whole.union(single).groupBy("text_key").agg(
        F.collect_set(F.struct("start", "size")).alias("repeats"))


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    A string is repeated if it also starts anywhere else in any row, the same
    text included; overlaps count, and all copies are removed.  Returns a row
    per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans`` (runs of
    removed bytes) and ``kept``, the other bytes in order as binary, since a
    cut may fall inside a character.  Null texts are empty.
    """
    repeats = stored(find_repeats(docs, length), "repeats")
    rows = mark_likely(docs.select("doc_id", "text", F.xxhash64("text")
                                   .alias("text_key")),
                       repeats, "text_key", "likely")
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long").alias("n_bytes")
    none = F.lit(0).cast("long")
    clean = rows.where("not likely").select(
        "doc_id", size, none.alias("n_removed"), none.alias("n_spans"),
        text.cast("binary").alias("kept"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        out = []
        for raw, starts in zip(map(encoded, texts), repeats):
            if starts is None or not len(starts):
                out.append((0, 0, raw))
                continue
            gone = _covered(len(raw), starts, length)
            runs = np.count_nonzero(np.diff(gone.astype(np.int8)) == 1)
            out.append((int(gone.sum()), int(runs + gone[0]),
                        np.frombuffer(raw, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])
    touched = rows.where("likely").join(repeats, "text_key", "left").select(
        "doc_id", size, cut("text", "repeats").alias("c")).select(
        "doc_id", "n_bytes", "c.n_removed", "c.n_spans", "c.kept")
    return clean.unionByName(touched)
