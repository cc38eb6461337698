"""Near-duplicate embeddings: links between vectors of high cosine similarity.

NN-descent keeps a list of near neighbours for every vector and improves it by
looking at the neighbours of its neighbours.  The lists start from vectors that
lie on the same sides of random planes.  A list in which even the last vector
is similar enough is saturated, and grows until it isn't.  After every round a
sample of vectors is compared with all others; rounds go on until the lists
hold nearly all of the links found there.

Vectors that nearly coincide would fill each other's lists.  They are gathered
into balls first, so narrow that any two vectors of a ball are linked; the
lists are those of balls.  Two balls that are close enough are linked as a
whole, others vector by vector, in blocks.  Only counts of links are written,
never the pairs within a ball.

Distances are angles.  The search uses half-precision vectors with some slack;
links are decided in double precision.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import connected_components
from .common import stored

log = logging.getLogger(__name__)

_BLOCK = 512     # vectors compared with each other in one step
_MEMBERS = 64    # vectors of a ball that are compared at once
_SLACK = 0.004   # angle that half precision may be off, with a margin
_EDGES = "node long, other long, gap float"


@F.pandas_udf(T.BinaryType())
def _unit(vectors: pd.Series) -> pd.Series:
    """Vectors of length 1 as doubles; null where there is no direction."""
    def one(vector) -> bytes | None:
        if vector is None or not len(vector):
            return None
        x = np.array(vector, float)
        if not np.isfinite(x).all() or not x.any():
            return None
        x = x / np.abs(x).max()
        return (x / np.sqrt(x @ x)).tobytes()
    return vectors.map(one)


@F.pandas_udf(T.BinaryType())
def _short(units: pd.Series) -> pd.Series:
    return units.map(lambda x: np.frombuffer(x).astype("<f2").tobytes())


def _matrix(short: pd.Series | np.ndarray) -> np.ndarray:
    x = np.frombuffer(b"".join(short), "<f2").reshape(len(short), -1) \
        .astype(np.float32)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _angles(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(x @ y.T, -1, 1))


def _side_by_side(nodes: DataFrame, seed: int) -> DataFrame:
    """``nodes`` sorted by the sides of random planes they lie on, so that
    close ones tend to follow each other."""
    @F.pandas_udf("long")
    def sides(short: pd.Series) -> pd.Series:
        size, out = short.map(len).to_numpy(), np.zeros(len(short), np.int64)
        for n in np.unique(size):
            planes = np.random.default_rng((seed, n)).standard_normal(
                (n // 2, 64), np.float32)
            own = np.flatnonzero(size == n)
            bits = np.packbits(_matrix(short.iloc[own]) @ planes > 0, axis=1)
            out[own] = bits.view(">i8")[:, 0]
        return pd.Series(out)
    order = ["kind", "sides", "node"]
    return nodes.withColumn("sides", sides("short")) \
        .repartitionByRange(*order).sortWithinPartitions(*order).drop("sides")


def _blocks(batches: Iterator[pd.DataFrame]) \
        -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for rows in batches:
        for _, kind in rows.groupby("kind", sort=False):
            for at in range(0, len(kind), _BLOCK):
                block = kind.iloc[at:at + _BLOCK]
                yield block, _matrix(block["short"])


def _gather(widest: float):
    """Gather the vectors or balls of a block into balls of at most ``widest``
    radius.  Rows that stay (``into`` = ``node``) carry the ball."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, x in _blocks(batches):
            near = _angles(x, x) <= widest
            radius, n = block["radius"].to_numpy(), block["n"].to_numpy()
            into, short = np.arange(len(x)), block["short"].to_numpy(object)
            radius, n, free = radius.copy(), n.copy(), near.sum(1) > 1
            for i in np.argsort(-near.sum(1), kind="stable"):
                if not free[i]:
                    continue
                own = np.flatnonzero(near[i] & free)
                centre = (x[own] * n[own, None]).sum(0, keepdims=True)
                centre = (centre / np.linalg.norm(centre)).astype("<f2")
                reach = _angles(_matrix([centre.tobytes()]), x[own])[0] \
                    + radius[own]
                own, reach = own[reach <= widest], reach[reach <= widest]
                free[i] = False
                if own.size > 1:
                    head, free[own] = own[0], False
                    into[own], short[head] = head, centre.tobytes()
                    radius[head], n[head] = reach.max(), n[own].sum()
            node = block["node"].to_numpy()
            yield pd.DataFrame({
                "node": node, "into": node[into], "kind": block["kind"],
                "short": short, "radius": radius, "n": n})
    return run


def _balls(points: DataFrame, widest: float) -> tuple[DataFrame, DataFrame]:
    """(balls, the ball of every point)."""
    balls = points.select(F.col("at").alias("node"), "kind",
                          _short("unit").alias("short"),
                          F.lit(0.0).alias("radius"), F.lit(1).cast("long")
                          .alias("n"))
    owner, left = points.select("at", F.col("at").alias("ball")), None
    for seed in range(1, 100):
        moved = stored(_side_by_side(balls, seed).mapInPandas(
            _gather(widest), "node long, into long, kind string, "
            "short binary, radius double, n long"), "balls")
        balls = moved.where("node = into").drop("into")
        gone = moved.where("node != into").select(
            F.col("node").alias("ball"), "into")
        owner = stored(owner.join(gone, "ball", "left").select(
            "at", F.coalesce("into", "ball").alias("ball")), "ball-members")
        before, left = left, balls.count()
        if before is not None and left > 0.98 * before:
            return balls, owner
    return balls, owner


def _edges(node: np.ndarray, gap: np.ndarray, bar: np.ndarray, room: int) \
        -> pd.DataFrame:
    """For every vector the ``room`` nearest of the others, and all within its
    ``bar`` that are links."""
    np.fill_diagonal(gap, np.inf)
    keep = gap <= bar[:, None]
    if len(gap) > room:
        last = np.partition(gap, room - 1, axis=1)[:, room - 1]
        keep = gap <= np.maximum(last, bar)[:, None]
    i, j = np.nonzero(keep & np.isfinite(gap))
    return pd.DataFrame({"node": node[i], "other": node[j], "gap": gap[i, j]})


def _neighbours(nodes: DataFrame, seed: int, room: int, limit: float) \
        -> DataFrame:
    """Near neighbours among those on the same sides of random planes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, x in _blocks(batches):
            r = block["radius"].to_numpy(np.float32)
            gap = _angles(x, x) - r[:, None] - r
            yield _edges(block["node"].to_numpy(), gap,
                         np.full(len(x), limit, np.float32), room)
    return _side_by_side(nodes, seed).mapInPandas(run, _EDGES)


def _of_neighbours(nodes: DataFrame, lists: DataFrame, seed: int, room: int,
                   limit: float) -> DataFrame:
    """Pairs that have a neighbour in common, where they improve a list.  Long
    lists take part with other entries in each round."""
    both = lists.select("node", "other").union(
        lists.select("other", "node")).distinct()
    turn = Window.partitionBy("node").orderBy(
        F.xxhash64("node", "other", F.lit(seed)))
    some = both.withColumn("turn", F.row_number().over(turn)) \
        .where(F.col("turn") <= 2 * room).drop("turn")
    last = lists.groupBy("node").agg(F.max("gap").alias("last"))
    vectors = nodes.join(last, "node", "left").select(
        F.col("node").alias("other"), "short", "radius",
        F.coalesce("last", F.lit(4.0)).alias("last"))
    meeting = some.join(vectors, "other").groupBy("node").agg(
        F.collect_list(F.struct("other", "short", "radius", "last"))
        .alias("near")).where(F.size("near") > 1) \
        .select(*(F.col(f"near.{c}").alias(c)
                  for c in ("other", "short", "radius", "last")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for other, short, radius, last in rows.itertuples(index=False):
                x, r = _matrix(short), np.asarray(radius, np.float32)
                gap = _angles(x, x) - r[:, None] - r
                better = np.maximum(np.asarray(last, np.float32), limit)
                gap[gap > better[:, None]] = np.inf
                found.append(_edges(np.asarray(other), gap,
                                    np.full(len(x), limit, np.float32), room))
            if found:
                yield pd.concat(found)
    return meeting.mapInPandas(run, _EDGES)


def _nearest(edges: DataFrame, room: int, limit: float) -> DataFrame:
    """Lists of ``room`` neighbours; saturated ones hold all their links."""
    by_gap = Window.partitionBy("node").orderBy("gap", "other")
    return stored(
        edges.groupBy("node", "other").agg(F.min("gap").alias("gap"))
        .withColumn("rank", F.row_number().over(by_gap))
        .where((F.col("rank") <= room) | (F.col("gap") <= limit))
        .drop("rank"), "neighbours")


def _audit(nodes: DataFrame, limit: float, sample: int) -> DataFrame:
    """All links of a sample of ``nodes``, by comparing it with all others."""
    chosen = nodes.orderBy(F.xxhash64("node"), "node").limit(sample) \
        .select("node", "kind", "short", "radius").toPandas()
    kinds = {k: (v["node"].to_numpy(), _matrix(v["short"]),
                 v["radius"].to_numpy(np.float32))
             for k, v in chosen.groupby("kind")}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, x in _blocks(batches):
            if (kind := block["kind"].iloc[0]) in kinds:
                node, y, radius = kinds[kind]
                gap = _angles(y, x) - radius[:, None] \
                    - block["radius"].to_numpy(np.float32)
                other = block["node"].to_numpy()
                i, j = np.nonzero((gap <= limit) & (node[:, None] != other))
                yield pd.DataFrame({"node": node[i], "other": other[j],
                                    "gap": gap[i, j]})
    return stored(nodes.mapInPandas(run, _EDGES), "audit")


def _search(nodes: DataFrame, limit: float, room: int, recall: float,
            sample: int, most_rounds: int) -> DataFrame:
    """Pairs of balls (node < other) that are at most ``limit`` apart."""
    truth = _audit(nodes, limit, sample)
    n_true = truth.count()
    first = _neighbours(nodes, 100, room, limit)
    for seed in range(101, 104):
        first = first.union(_neighbours(nodes, seed, room, limit))
    lists = _nearest(first, room, limit)
    for seed in range(200, 200 + most_rounds):
        lists = _nearest(
            lists.union(_of_neighbours(nodes, lists, seed, room, limit))
            .union(_neighbours(nodes, seed, room, limit)), room, limit)
        known = lists.where(F.col("gap") <= limit).select("node", "other")
        found = known.union(known.select("other", "node")).distinct() \
            .join(truth, ["node", "other"], "left_semi").count()
        log.info("%d of %d audited links found", found, n_true)
        if found >= recall * n_true:
            break
    else:
        log.warning("only %d of %d audited links found", found, n_true)
    links = lists.where(F.col("gap") <= limit).union(truth)
    return links.select(F.least("node", "other").alias("node"),
                        F.greatest("node", "other").alias("other"), "gap") \
        .groupBy("node", "other").agg(F.min("gap").alias("gap"))


def _compare(threshold: float):
    """Count the links between two blocks of vectors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for node, other, at, unit, at2, unit2 in rows.itertuples(
                    index=False):
                x, y = (np.frombuffer(b"".join(u)).reshape(len(u), -1)
                        for u in (unit, unit2))
                linked = x @ y.T >= threshold
                n = np.r_[linked.sum(1), linked.sum(0)]
                if n.any():
                    found.append(pd.DataFrame({
                        "node": node, "other": other, "at": np.r_[at, at2],
                        "n": n})[n > 0])
            if found:
                yield pd.concat(found)
    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.93, room: int = 12,
                 recall: float = 0.98, sample: int = 2000,
                 most_rounds: int = 12) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): ``vec_id``,
    ``n_links``, the number of other rows with the same label and a cosine of
    at least ``threshold``; ``component_id``, the smallest vec_id that links
    lead to; and ``kept``, whether that is the row's own.

    Rows without a label, and vectors that are null, empty, zero or hold null
    or non-finite values, link with nothing, as do vectors of different
    length.  Repeated rows link with each other.  A null vec_id is never the
    smallest while others are there.

    Every link that is counted exists.  Lists have ``room`` neighbours, more if
    saturated; the search ends when they hold the share ``recall`` of the links
    of ``sample`` vectors, or after ``most_rounds`` with a warning.
    """
    limit = float(np.arccos(threshold))
    rows = stored(vectors.select(
        F.monotonically_increasing_id().alias("at"), "vec_id",
        F.concat_ws("/", F.col("label").cast("string"),
                    F.size("embedding").cast("string")).alias("kind"),
        F.when(F.col("label").isNotNull(), _unit("embedding")).alias("unit")),
        "vectors")
    points = rows.where(F.col("unit").isNotNull())
    balls, owner = _balls(points, limit / 2 - _SLACK)
    near = stored(_search(balls, limit + _SLACK, room, recall, sample,
                          most_rounds), "near-balls")

    size = balls.select("node", "radius", "n")
    pairs = stored(
        near.join(size, "node").join(
            size.select(F.col("node").alias("other"), F.col("radius")
                        .alias("radius2"), F.col("n").alias("n2")), "other")
        .withColumn("whole", F.col("gap") + 2 * (
            F.col("radius") + F.col("radius2")) <= limit - _SLACK),
        "ball-pairs")
    whole, open_ = pairs.where("whole"), pairs.where("not whole")
    asked = open_.select("node").union(open_.select("other")).distinct()
    blocks = stored(
        owner.join(asked, F.col("ball") == F.col("node"), "left_semi")
        .join(points.select("at", "unit"), "at")
        .join(size, F.col("ball") == F.col("node"))
        .groupBy("ball", F.pmod(F.xxhash64("at"), F.ceil(
            F.col("n") / _MEMBERS)).alias("part"))
        .agg(F.collect_list(F.struct("at", "unit")).alias("m"))
        .select("ball", F.col("m.at").alias("at"),
                F.col("m.unit").alias("unit")), "ball-blocks")
    other = blocks.select(F.col("ball").alias("other"), F.col("at")
                          .alias("at2"), F.col("unit").alias("unit2"))
    counted = stored(
        open_.select("node", "other")
        .join(blocks.withColumnRenamed("ball", "node"), "node")
        .join(other, "other")
        .select("node", "other", "at", "unit", "at2", "unit2")
        .mapInPandas(_compare(threshold), "node long, other long, at long, "
                     "n long"), "counted-links")

    edges = whole.select("node", "other").union(
        counted.select("node", "other")).distinct() \
        .toDF("u", "v")
    linked = edges.select(F.col("u").alias("node")).union(
        edges.select("v")).distinct()
    groups = connected_components(linked, edges)
    links = whole.select("node", F.col("n2").alias("n")).union(
        whole.select("other", "n")).groupBy("node").agg(
        F.sum("n").alias("whole"))
    known = size.join(links, "node", "left").join(groups, "node", "left") \
        .where("n > 1 or component is not null").select(
        F.col("node").alias("ball"),
        (F.col("n") - 1 + F.coalesce("whole", F.lit(0))).alias("whole"),
        F.coalesce("component", "node").alias("component"))
    single = counted.groupBy("at").agg(F.sum("n").alias("single"))
    joined = stored(
        rows.drop("kind", "unit").join(owner, "at", "left")
        .join(known, "ball", "left").join(single, "at", "left")
        .select("vec_id", "component", (
            F.coalesce("whole", F.lit(0)) + F.coalesce("single", F.lit(0)))
            .cast("long").alias("n_links")), "linked-vectors")
    least = joined.where("component is not null").groupBy("component").agg(
        F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return joined.join(least, "component", "left").select(
        "vec_id", "n_links", component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
