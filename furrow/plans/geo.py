"""Coordinates: outlier blocks, geocoder candidate resolution and calls
to an external geocoder."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.blocks import block_dimension, geocode_names
from ..operators.dedupe import desc_long, desc_time, pick_first
from ..session import checkpoint_root
from ..sources.files import BLOCK_LINES, block_lines
from ..sources.tables import read_kept

log = logging.getLogger(__name__)

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    ) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = (F.sin(dlat / 2) ** 2
         + F.cos(p1) * F.cos(p2) * F.sin(dlon / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def block_districts(staged: DataFrame) -> DataFrame:
    """(BlockName, DistrictName): the district named most often on a
    block's staged tickets, ties to the smallest name."""
    counts = (staged.where(F.col("BlockName").isNotNull()
                           & F.col("DistrictName").isNotNull())
              .groupBy("BlockName", "DistrictName")
              .agg(F.count(F.lit(1)).alias("_n")))
    return pick_first(counts, ["BlockName"],
                      [desc_long("_n"), F.col("DistrictName")]).drop("_n")


def geo_outliers(staged: DataFrame, blocks: DataFrame, max_km: float = 100.0,
                 ) -> DataFrame:
    """Blocks farther than ``max_km`` from the median point of their
    district's blocks."""
    placed = blocks.where(F.col("latitude").isNotNull()
                          & F.col("longitude").isNotNull())
    home = block_districts(staged)
    assigned = placed.join(home, placed["block_key"] == home["BlockName"])
    centres = (assigned.groupBy("DistrictName")
               .agg(F.median("latitude").alias("_clat"),
                    F.median("longitude").alias("_clon")))
    out = assigned.join(centres, "DistrictName").withColumn(
        "km", great_circle_km(F.col("latitude"), F.col("longitude"),
                              F.col("_clat"), F.col("_clon")))
    return (out.where(F.col("km") > max_km)
            .select("blocks", "DistrictName", "latitude", "longitude", "km"))


def candidate_places(places: DataFrame) -> DataFrame:
    """Distinct geocoder candidates per lower-cased query name (an answer
    stored twice counts once; the latest lookup wins)."""
    keyed = places.select(F.lower("query_name").alias("name_key"),
                          "candidate_rank", "display_name", "latitude",
                          "longitude", "place_class", "looked_up_at")
    return pick_first(keyed, ["name_key", "candidate_rank"],
                      [desc_time("looked_up_at"), F.col("display_name")])


def leave_one_out_median(df: DataFrame, group: str, key: str, value: str,
                         ) -> DataFrame:
    """(key, median of ``value`` over the other rows of the same group).

    With the group's values sorted, x[0..n-1], removing the row at rank r
    leaves a list whose median needs only x at ranks q, q+1 and q+2 with
    q = floor((n-2)/2); those three order statistics are gathered per
    group by one aggregation, so no pairs are formed and no group's values
    are collected.  NULL when the group has a single row.
    """
    w = Window.partitionBy(group).orderBy(value, key)
    ranked = (df.select(group, key, value)
              .withColumn("_r", F.row_number().over(w) - 1)
              .withColumn("_n", F.count(F.lit(1)).over(
                  Window.partitionBy(group))))
    q = F.floor((F.col("_n") - 2) / 2)
    stats = (ranked.groupBy(group)
             .agg(F.first("_n").alias("_gn"),
                  *[F.max(F.when(F.col("_r") == q + i, F.col(value)))
                    .alias(f"_x{i}") for i in range(3)]))
    joined = ranked.join(stats, group)
    m = F.col("_n") - 1
    base = F.floor((m - 1) / 2)

    def at(k):
        """Remaining list's element k: x[k] below the removed rank, else
        x[k+1]; k is q, q+1 or q+2 relative to the gathered ranks."""
        pos = F.when(k < F.col("_r"), k).otherwise(k + 1)
        off = pos - F.floor((F.col("_n") - 2) / 2)
        return (F.when(off == 0, F.col("_x0")).when(off == 1, F.col("_x1"))
                .when(off == 2, F.col("_x2")))

    odd = at(base)
    even = (at(m / 2 - 1) + at(m / 2)) / 2
    med = F.when(m == 0, F.lit(None).cast("double")) \
        .when(m % 2 == 1, odd).otherwise(even)
    return joined.select(key, med.alias(f"{value}_centre"))


def resolve_candidates(staged: DataFrame, places: DataFrame) -> DataFrame:
    """For every block with candidates, the candidate nearest the median
    point of the other blocks' chosen places in its district, repeated until
    no choice changes.

    Round 0 takes each block's best-ranked candidate.  Each round computes,
    for every block, the leave-one-out median of its district's current
    choices and lets the block pick its nearest candidate (ties to the
    better rank); a block alone in its district keeps its best rank.  A
    wrong namesake far from the district is thus replaced by the candidate
    that agrees with the other blocks.

    Blocks that keep changing places with each other would never settle.  So
    only one block of a district may return to an earlier choice in a round,
    the one that then lies nearest, and it stays there.  Every round thus uses
    up a candidate or settles a block, and the rounds end.  They are joins,
    windows over a district's blocks and grouped aggregations, checkpointed
    to cut lineage.
    """
    checkpoint_root(staged.sparkSession)
    home = block_districts(staged)
    cands = candidate_places(places)
    blocks = home.join(cands, home["BlockName"] == cands["name_key"])
    blocks = blocks.select("BlockName", "DistrictName", "candidate_rank",
                           "display_name", "latitude", "longitude").checkpoint()
    choice = pick_first(blocks.select("BlockName", "candidate_rank"),
                        ["BlockName"], [F.col("candidate_rank")])
    choice = choice.select("BlockName", "candidate_rank",
                           F.array("candidate_rank").alias("tried"),
                           F.lit(False).alias("settled")).checkpoint()

    def centres(current: DataFrame) -> DataFrame:
        chosen = blocks.join(current.select("BlockName", "candidate_rank"),
                             ["BlockName", "candidate_rank"])
        lat = leave_one_out_median(chosen, "DistrictName", "BlockName",
                                   "latitude")
        lon = leave_one_out_median(chosen, "DistrictName", "BlockName",
                                   "longitude")
        return lat.join(lon, "BlockName").select(
            "BlockName", F.col("latitude_centre").alias("_clat"),
            F.col("longitude_centre").alias("_clon"))

    def scored(current: DataFrame) -> DataFrame:
        c = centres(current)
        out = blocks.join(c, "BlockName")
        return out.withColumn("_km", great_circle_km(
            F.col("latitude"), F.col("longitude"), F.col("_clat"),
            F.col("_clon")))

    rounds = 0
    while True:
        rounds += 1
        # A block without other blocks has no centre: keep the best rank.
        km = F.coalesce("_km", F.lit(0.0)).alias("km")
        nearest = scored(choice).groupBy("DistrictName", "BlockName").agg(
            F.min(F.struct(km, F.col("candidate_rank").alias("rank")))
            .alias("best"))
        wishes = (nearest.join(choice, "BlockName")
                  .where(~F.col("settled")
                         & (F.col("best.rank") != F.col("candidate_rank")))
                  .withColumn("returns", F.array_contains("tried",
                                                          F.col("best.rank"))))
        first = Window.partitionBy("DistrictName", "returns").orderBy(
            "best.km", "BlockName")
        moves = (wishes.withColumn("place", F.row_number().over(first))
                 .where(~F.col("returns") | (F.col("place") == 1))
                 .select("BlockName", F.col("best.rank").alias("rank"),
                         "returns").checkpoint())
        if moves.isEmpty():
            break
        moved = F.col("rank").isNotNull()
        choice = choice.join(moves, "BlockName", "left").select(
            "BlockName",
            F.coalesce("rank", "candidate_rank").alias("candidate_rank"),
            F.when(moved, F.array_union("tried", F.array("rank")))
            .otherwise(F.col("tried")).alias("tried"),
            (F.col("settled") | F.coalesce("returns", F.lit(False)))
            .alias("settled")).checkpoint()
    final = scored(choice).join(choice.select("BlockName", "candidate_rank"),
                                ["BlockName", "candidate_rank"])
    # The place's own district, the second part of "Name, District, State".
    place_district = F.lower(F.trim(F.get(F.split("display_name", ","), 1)))
    return final.select(
        "BlockName", "DistrictName", "candidate_rank", "display_name",
        "latitude", "longitude", F.col("_km").alias("km_to_centre"),
        F.coalesce(place_district == F.lower("DistrictName"), F.lit(False))
        .alias("district_match"),
        F.lit(rounds).alias("rounds"))


# --------------------------------------------------- external geocoders

PLACE_SCHEMA = ("query_name string, candidate_rank int, display_name string, "
                "latitude double, longitude double, place_class string, "
                "looked_up_at timestamp")

Geocoder = Callable[[list[str]], list[list[tuple]]]


def call_geocoder(names: DataFrame, geocoder: Geocoder,
                  batch_size: int = 100) -> DataFrame:
    """Send each distinct name once to ``geocoder`` from the executors.

    ``geocoder`` takes a list of names and returns, per name, a list of
    (display_name, latitude, longitude, place_class) candidates, best
    first.  Errors propagate and fail the job.  Calls are batched per Arrow
    batch; the partition count limits the request rate.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            batch = pdf["BlockName"].tolist()
            for start in range(0, len(batch), batch_size):
                chunk = batch[start:start + batch_size]
                answers = geocoder(chunk)
                now = pd.Timestamp.now(tz="UTC")
                rows = []
                for name, cands in zip(chunk, answers):
                    for rank, (disp, lat, lon, cls) in enumerate(cands, 1):
                        rows.append((name, rank, disp, lat, lon, cls, now))
                yield pd.DataFrame(rows, columns=[
                    "query_name", "candidate_rank", "display_name",
                    "latitude", "longitude", "place_class", "looked_up_at"])
    return names.select("BlockName").distinct().mapInPandas(run, PLACE_SCHEMA)


def geocode_new(names: DataFrame, points: DataFrame, path: str,
                find_places: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Look up each of ``names`` once that, ignoring case, is in neither the
    block file ``points`` nor its lines kept at ``path``, and add a line for it
    there, ``N.A`` for a miss.  Returns the block file with all lines.

    ``find_places`` takes new names and returns places like the stored lookup.
    """
    spark = names.sparkSession
    known = block_dimension(
        points.unionByName(read_kept(spark, path, BLOCK_LINES)))
    new = names.join(known, F.lower(names["BlockName"]) == known["block_key"],
                     "left_anti")
    block_lines(geocode_names(new, find_places(new))) \
        .write.mode("append").parquet(path)
    return points.unionByName(read_kept(spark, path, BLOCK_LINES))


def answered(names: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` places of ``names``, with one row without coordinates for each
    name that has none."""
    return names.join(found, names["BlockName"] == found["query_name"],
                      "left").select(
        F.col("BlockName").alias("query_name"),
        F.coalesce("candidate_rank", F.lit(1)).alias("candidate_rank"),
        "display_name", "latitude", "longitude", "place_class",
        F.coalesce("looked_up_at", F.current_timestamp())
        .alias("looked_up_at"))


def gazetteer_places(names: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Answers from a stored gazetteer table (BlockName, latitude,
    longitude), matched ignoring case: a join, no Python."""
    gz = gazetteer.where(F.col("latitude").isNotNull()
                         & F.col("longitude").isNotNull()).select(
        F.lower("BlockName").alias("_k"), F.col("BlockName").alias("_disp"),
        "latitude", "longitude")
    hit = names.join(gz, F.lower(names["BlockName"]) == gz["_k"])
    return hit.select(
        F.col("BlockName").alias("query_name"),
        F.lit(1).alias("candidate_rank"), F.col("_disp").alias("display_name"),
        "latitude", "longitude", F.lit("gazetteer").alias("place_class"),
        F.current_timestamp().alias("looked_up_at"))
