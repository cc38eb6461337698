"""Mixing documents to target shares of source, language and topic.

Iterative proportional fitting (raking): the tokens of every combination of
source, language and topic get a weight, and the weights are scaled to the
target shares of one property after the other until all hold.  Documents are
then sampled with probabilities in proportion to their weight.  Combinations
too rare for that are kept whole, and the others are weighted again to make up
for what is missing, so rare documents don't decide how many others stay.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WORD, stored, whole_texts
from .topics import fit_topics, topic_of

log = logging.getLogger(__name__)

MARGINS = ("source", "lang", "topic")

#: Up to so many combinations of source, lang and topic are weighted in the
#: driver (some 20 MB); more are weighted by Spark, with the same result.
CELLS_IN_DRIVER = 200_000


def _share_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Present shares raised to ``power``: below 1 large values give way to
    small ones."""
    own = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    total = own.agg(F.sum(F.pow("tokens", F.lit(power)))).first()[0] or 1.0
    return own.select(margin, (F.pow("tokens", F.lit(power)) / total)
                      .alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame],
         tolerance: float = 0.005, most_rounds: int = 200) -> DataFrame:
    """Add ``weight`` to (margins, tokens) cells so that the weighted tokens
    have the target shares.  A ``weight`` that is there is where it starts.

    ``targets`` holds (margin, target) rows per margin, in shares of 1; cells
    whose value has no target get weight 0.  Stops when every share is within
    ``tolerance`` of its target, relative to it.  Targets that can't hold
    together stop getting closer; then the last margin's hold, and a warning
    names those that don't.
    """
    before = float("inf")
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    if "weight" not in cells.columns:
        cells = cells.withColumn("weight", F.lit(1.0))
    for _ in range(most_rounds):
        worst = F.lit(0.0)
        for margin, target in targets.items():
            share = cells.groupBy(margin).agg(
                (F.sum(F.col("tokens") * F.col("weight")) / total)
                .alias("_share"))
            factor = share.join(target, margin).select(
                margin, F.when(F.col("_share") > 0, F.col("target")
                               / F.col("_share")).otherwise(0.0)
                .alias(f"_{margin}"))
            cells = cells.join(factor, margin, "left").withColumn(
                "weight", F.col("weight")
                * F.coalesce(f"_{margin}", F.lit(0.0)))
            worst = F.greatest(worst, F.abs(F.col(f"_{margin}") - 1))
        cells = stored(cells.withColumn("_worst", worst), "raked-cells")
        off = cells.agg(F.max("_worst")).first()[0] or 0.0
        cells = cells.drop("_worst", *(f"_{m}" for m in targets))
        if off <= tolerance:
            return cells
        if off > 0.999 * before:
            break
        before = off
    for margin, target in targets.items():
        share = cells.groupBy(margin).agg(
            (F.sum(F.col("tokens") * F.col("weight")) / total).alias("share"))
        _warn_off_target(margin, share.join(target, margin).where(
            F.abs(F.col("share") - F.col("target"))
            > tolerance * F.col("target")).limit(20).collect())
    return cells


def _warn_off_target(margin: str, rows: list) -> None:
    for value, share, target in rows:
        log.warning("%s %r has a share of %.4f instead of %.4f", margin, value,
                    share, target)


def rake_in_driver(cells: pd.DataFrame, targets: Mapping[str, pd.Series],
                   start: np.ndarray, tolerance: float = 0.005,
                   most_rounds: int = 1000) -> np.ndarray:
    """Weights as :func:`rake` gives them, for cells that fit the driver.
    ``targets`` holds a share per value of each margin."""
    tokens = cells["tokens"].to_numpy(float)
    total, weight = tokens.sum() or 1.0, start.astype(float)
    margins, before = [], np.inf
    for name, target in targets.items():
        code, values = pd.factorize(cells[name])
        margins.append((code, target.reindex(values).fillna(0.0).to_numpy(),
                        name, values))
    for _ in range(most_rounds):
        off = 0.0
        for code, target, *_ in margins:
            share = np.bincount(code, tokens * weight, len(target)) / total
            factor = np.divide(target, share, np.zeros_like(share),
                               where=share > 0)
            weight *= factor[code]
            off = max(off, np.abs(factor - 1)[(share > 0) & (target > 0)]
                      .max(initial=0.0))
        if off <= tolerance:
            return weight
        if off > 0.999 * before:
            break
        before = off
    for code, target, name, values in margins:
        share = np.bincount(code, tokens * weight, len(target)) / total
        _warn_off_target(name, [
            (values[i], share[i], target[i]) for i in np.flatnonzero(
                np.abs(share - target) > tolerance * target)[:20]])
    return weight


def chances_in_driver(cells: pd.DataFrame, targets: Mapping[str, pd.Series],
                      tokens: int | None, lacking: float,
                      tolerance: float = 0.005) -> pd.DataFrame:
    """``cells`` with ``weight`` and ``keep_probability``, as :func:`rake`,
    :func:`most_tokens` and :func:`keep_probabilities` give them."""
    size = cells["tokens"].to_numpy(float)
    total = size.sum() or 1.0
    weight = rake_in_driver(cells, targets, np.ones(len(cells)), tolerance)
    if tokens is None:
        whole = 0.0
        while True:
            over = weight > whole
            have = size[over].sum()
            larger = ((size * weight)[over].sum() - lacking * total) / have \
                if have else whole
            if larger <= whole * (1 + 1e-6):
                break
            whole = larger
        tokens = total / whole if whole else total
    chance = weight * (tokens / total)
    rest = np.flatnonzero((size > 0) & (weight > 0))
    while (chance[rest] > 1 + tolerance).any():
        full = chance[rest] >= 1
        part = rest[~full]
        tokens -= size[rest[full]].sum()
        left = {}
        for m in MARGINS:
            wanted = pd.Series(size[rest] * (chance[rest] - full)).groupby(
                cells[m].to_numpy()[rest]).sum()
            wanted = wanted[wanted.index.isin(cells[m].to_numpy()[part])]
            left[m] = wanted / (wanted.sum() or 1.0)
        chance[part] = rake_in_driver(cells.iloc[part], left, chance[part],
                                      tolerance) \
            * (tokens / (size[part].sum() or 1.0))
        rest = part
    return cells.assign(weight=weight, keep_probability=chance.clip(max=1.0))


def most_tokens(weights: DataFrame, lacking: float) -> float:
    """The most tokens that a sample of raked cells can have if its rare cells
    may lack the share ``lacking`` of them."""
    total = weights.agg(F.sum("tokens")).first()[0] or 0
    whole = 0.0  # cells with a larger weight are kept whole
    while True:
        # Newton's method; what is lacking is convex in `whole`.
        have, wanted = weights.where(F.col("weight") > whole).agg(
            F.sum("tokens"), F.sum(F.col("tokens") * F.col("weight"))).first()
        larger = (wanted - lacking * total) / have if have else whole
        if larger <= whole * (1 + 1e-6):
            return total / whole if whole else total
        whole = larger


def keep_probabilities(weights: DataFrame, tokens: float,
                       tolerance: float = 0.005) -> DataFrame:
    """Add ``keep_probability`` to raked cells, for a sample of ``tokens``.

    Cells that have fewer tokens than wanted of them are kept whole, and the
    others are raked to what is then left of the targets.
    """
    chance = F.col("keep_probability")
    total = weights.agg(F.sum("tokens")).first()[0] or 1
    cells = weights.withColumn("keep_probability",
                               F.col("weight") * (tokens / total))
    counts = (F.col("tokens") > 0) & (F.col("weight") > 0)
    settled, rest = cells.where(~counts), cells.where(counts)
    while not rest.where(chance > 1 + tolerance).isEmpty():
        full = chance >= 1
        whole, part = rest.where(full), rest.where(~full)
        tokens -= whole.agg(F.sum("tokens")).first()[0]
        left = {}
        for m in MARGINS:
            own = stored(rest.groupBy(m).agg(
                F.sum(F.col("tokens") * (chance - full.cast("int")))
                .alias("target"), F.min(full).alias("none_left"))
                .where("not none_left"), "mixing-left")
            sum_left = own.agg(F.sum("target")).first()[0] or 1.0
            left[m] = own.select(m, (F.col("target") / sum_left)
                                 .alias("target"))
        total = part.agg(F.sum("tokens")).first()[0] or 1
        settled = settled.union(whole)
        rest = rake(part.withColumnsRenamed(
            {"weight": "_weight", "keep_probability": "weight"}), left) \
            .withColumn("keep_probability", F.col("weight") * (tokens / total)) \
            .drop("weight").withColumnRenamed("_weight", "weight") \
            .select(*cells.columns)
    return settled.union(rest).withColumn("keep_probability",
                                          F.least(chance, F.lit(1.0)))


def _chances(cells: DataFrame,
             targets: Mapping[str, Mapping[str, float]] | None, power: float,
             tokens: int | None, lacking: float) -> DataFrame:
    """``cells`` with ``weight`` and ``keep_probability``, by Spark."""
    wanted = {}
    for m in MARGINS:
        if targets and m in targets:
            whole = sum(targets[m].values())
            wanted[m] = cells.sparkSession.createDataFrame(
                [(k, v / whole) for k, v in targets[m].items()],
                f"{m} string, target double")
        else:
            wanted[m] = stored(_share_targets(cells, m, power),
                               "mixing-targets")
    weights = rake(cells, wanted)
    if tokens is None:
        tokens = most_tokens(weights, lacking)
    return stored(keep_probabilities(weights, tokens), "mixing-chances")


def mix_sources(docs: DataFrame,
                targets: Mapping[str, Mapping[str, float]] | None = None,
                power: float = 0.8, seed: int = 0, tokens: int | None = None,
                lacking: float = 0.01) -> DataFrame:
    """Sample ``docs`` so that its tokens have target shares.

    ``targets`` gives shares per value for any of source, lang and topic; a
    margin without any is raked to its present shares raised to ``power`` and
    scaled to 1.  Returns the sampled rows with their columns and ``topic``,
    ``n_tokens``, ``weight`` and ``keep_probability`` (those of the same names
    are replaced, but a ``topic`` column is used; without one, topics are
    learned from the words).

    The sample has about ``tokens`` tokens.  Without that number it is as large
    as it can be if at most the share ``lacking`` of its tokens has to come from
    other documents than the targets ask for, because there are too few.  Rare
    documents are all kept; the others with a probability in proportion to
    their weight.  The choice depends only on ``seed``, the
    doc_id and the text, so a repeated row is kept or dropped as one.  Null
    values are a value of their own, named ''.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns
           if c not in ("topic", "n_tokens", "weight", "keep_probability")]
    text = F.coalesce("text", F.lit(""))
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    topic = F.coalesce(F.col("topic").cast("string"), F.lit("")) \
        if "topic" in docs.columns else topic_of(text, lang, fit_topics(docs))
    rows = stored(whole_texts(docs).select(
        *own, topic.alias("topic"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_tokens"),
        *(F.coalesce(F.col(m).cast("string"), F.lit("")).alias(f"_at_{m}")
          for m in MARGINS[:2])).withColumn("_at_topic", F.col("topic")),
        "mixing-documents")
    cells = stored(rows.groupBy(*(F.col(f"_at_{m}").alias(m) for m in MARGINS))
                   .agg(F.sum("n_tokens").alias("tokens")), "mixing-cells")
    few = cells.limit(CELLS_IN_DRIVER + 1).toPandas()
    if len(few) <= CELLS_IN_DRIVER:
        own_shares = {m: few.groupby(m)["tokens"].sum() ** power
                      for m in MARGINS}
        shares = {m: pd.Series(targets[m], dtype=float)
                  if targets and m in targets else own_shares[m]
                  for m in MARGINS}
        few = chances_in_driver(
            few, {m: s / (s.sum() or 1.0) for m, s in shares.items()},
            tokens, lacking)
        chance = F.broadcast(spark.createDataFrame(
            few, f"{', '.join(f'{m} string' for m in MARGINS)}, tokens long, "
            "weight double, keep_probability double"))
    else:
        chance = _chances(cells, targets, power, tokens, lacking)
    chance = chance.select(*(F.col(m).alias(f"_at_{m}") for m in MARGINS),
                           "weight", "keep_probability")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), text),
                  F.lit(1 << 40)) / float(1 << 40)
    return (rows.join(chance, [f"_at_{m}" for m in MARGINS])
            .where(draw < F.col("keep_probability"))
            .select(*own, "topic", "n_tokens", "weight", "keep_probability"))
