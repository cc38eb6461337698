"""Block dimension: cleaning the archived coordinate file and geocoding
names found in the extracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_whitespace
from .dedupe import desc_time, pick_first

log = logging.getLogger(__name__)

HEADER_NAME = "BlockName"
_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_coordinate(c) -> F.Column:
    """A decimal number from text; 'N.A' or any other non-number is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(_NUMBER), F.trim(col).try_cast("double"))


def _valid_lines(points: DataFrame) -> DataFrame:
    return (points
            .where(F.col("BlockName").isNotNull()
                   & (F.col("BlockName") != F.lit(HEADER_NAME)))
            .select("BlockName",
                    parse_coordinate("latitude").alias("latitude"),
                    parse_coordinate("longitude").alias("longitude")))


def block_dimension(points: DataFrame) -> DataFrame:
    """One row per case-insensitive block key.

    Repeated header lines and NULL names are dropped; names are not
    trimmed.  Per lower-cased key the chosen line is one with both
    coordinates if any, then the smallest name (binary order), then the
    smallest latitude and longitude (NULL first).  ``blocks`` keeps the
    chosen line's casing.
    """
    lines = _valid_lines(points).withColumn("block_key", F.lower("BlockName"))
    missing = (F.col("latitude").isNull() | F.col("longitude").isNull())
    chosen = pick_first(lines, ["block_key"],
                        [missing, F.col("BlockName"), F.col("latitude"),
                         F.col("longitude")])
    return chosen.select("block_key", F.col("BlockName").alias("blocks"),
                         "latitude", "longitude")


def dimension_audit(points: DataFrame) -> DataFrame:
    """What cleaning removed: repeated headers, NULL names and duplicates
    (every valid line not chosen for its key).  Always three rows."""
    name = F.col("BlockName")
    counts = points.agg(
        F.count_if(name == F.lit(HEADER_NAME)).alias("repeated_header"),
        F.count_if(name.isNull()).alias("null_key"),
        F.count_if(name.isNotNull() & (name != F.lit(HEADER_NAME)))
        .alias("valid"),
        F.count_distinct(F.when(name != F.lit(HEADER_NAME), F.lower(name)))
        .alias("keys"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("repeated_header").alias("reason"),
                 F.col("repeated_header").alias("lines")),
        F.struct(F.lit("null_key").alias("reason"),
                 F.col("null_key").alias("lines")),
        F.struct(F.lit("duplicate").alias("reason"),
                 (F.col("valid") - F.col("keys")).alias("lines")),
    )))


def warn_on_audit(audit: DataFrame) -> list[tuple[str, int]]:
    """Log a warning (never fail) when cleaning removed or merged lines.

    The audit is three rows, so collecting it is cheap.
    """
    rows = [(r["reason"], int(r["lines"])) for r in audit.collect()]
    changed = [(r, n) for r, n in rows if n]
    if changed:
        log.warning("block file cleaning removed or merged lines: %s",
                    ", ".join(f"{r}={n}" for r, n in changed))
    return rows


def extract_block_names(raw: DataFrame, col: str = "BlockName") -> DataFrame:
    """Distinct block names from extracts: outer white space of any kind
    stripped, NULL, empty and the placeholder '0' dropped; case kept."""
    name = strip_whitespace(col)
    return (raw.select(name.alias("BlockName"))
            .where(F.col("BlockName").isNotNull()
                   & ~F.col("BlockName").isin("", "0"))
            .distinct())


def best_places(places: DataFrame) -> DataFrame:
    """The geocoder's best (rank 1) answer per lower-cased query name:
    latest lookup first, then smallest latitude, then longitude."""
    top = (places.where(F.col("candidate_rank") == 1)
           .select(F.lower("query_name").alias("name_key"), "latitude",
                   "longitude", "looked_up_at"))
    return pick_first(top, ["name_key"],
                      [desc_time("looked_up_at"), F.col("latitude"),
                       F.col("longitude")]).drop("looked_up_at")


def geocode_names(names: DataFrame, places: DataFrame,
                  district_col: str | None = None) -> DataFrame:
    """Coordinates for each name from the place lookup, matched ignoring
    case; names without an answer keep NULL coordinates.

    With ``district_col`` (a column of ``names``) the answer is chosen among
    all candidates: one whose place lies in that district (the second part
    of "Name, District, State", ignoring case) wins, then the better rank,
    the latest lookup and the smaller coordinates.  Without it the best
    ranked answer is taken.
    """
    if district_col is None:
        best = best_places(places)
        return (names.join(best,
                           F.lower(names["BlockName"]) == best["name_key"],
                           "left")
                .select("BlockName", "latitude", "longitude"))
    cands = places.select(
        F.lower("query_name").alias("name_key"), "candidate_rank",
        F.lower(F.trim(F.get(F.split("display_name", ","), 1)))
        .alias("_place_district"), "latitude", "longitude", "looked_up_at")
    keyed = names.select("BlockName", F.col(district_col).alias("_district"))
    joined = keyed.join(cands, F.lower(keyed["BlockName"]) == cands["name_key"],
                        "left")
    other = ~F.coalesce(F.col("_place_district") == F.lower("_district"),
                        F.lit(False))
    chosen = pick_first(
        joined.select("BlockName", "_district", other.alias("_other"),
                      "candidate_rank", "looked_up_at", "latitude",
                      "longitude"),
        ["BlockName", "_district"],
        [F.col("_other"), F.col("candidate_rank"), desc_time("looked_up_at"),
         F.col("latitude"), F.col("longitude")])
    return chosen.select("BlockName", F.col("_district").alias(district_col),
                         "latitude", "longitude")
