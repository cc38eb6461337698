"""Reports over staged tickets and mart rows.

Every report is one DataFrame plan: aggregate first (map-side partial
aggregation shrinks hot keys inside each task), then join or window over
the already small aggregates.  NULL keys form their own groups unless a
report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import hour_of, month_index, parse_day, split_created
from ..functions.text import clean, first_line, script_class, strip_whitespace
from ..operators.blocks import best_places
from ..operators.calendar import calendar_days
from ..operators.dedupe import desc_long, pick_first
from ..operators.ranking import top_k_per_group
from ..schemas import RAW_COLUMNS


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _nonblank(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


# ---------------------------------------------------------------- mart rows

def block_month_counts(mart: DataFrame) -> DataFrame:
    """Tickets per (year, month, block) with the block's coordinates."""
    return (mart.groupBy("year", "month", "blocks")
            .agg(F.min("latitude").alias("latitude"),
                 F.min("longitude").alias("longitude"),
                 F.count(F.lit(1)).alias("tickets")))


def district_month_counts(mart: DataFrame) -> DataFrame:
    """Tickets per state, district and month, and how many were placed."""
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (mart.groupBy("StateName", "DistrictName", "year", "month")
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.count_if(placed).alias("placed")))


def state_year_summary(mart: DataFrame) -> DataFrame:
    """Yearly tickets, districts, blocks and crops per state."""
    crop = F.when(F.col("Crops") != F.lit(""), F.col("Crops"))
    return (mart.groupBy("StateName", "year")
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.count_distinct("DistrictName").alias("districts"),
                 F.count_distinct("blocks").alias("blocks"),
                 F.count_distinct(crop).alias("crops")))


def query_type_share(mart: DataFrame) -> DataFrame:
    """Share of each query type within its district."""
    counts = (mart.groupBy("DistrictName", "QueryType")
              .agg(F.count(F.lit(1)).alias("tickets")))
    total = F.sum("tickets").over(Window.partitionBy("DistrictName"))
    return counts.withColumn("share", _ratio(F.col("tickets"), total))


def top_crops_per_district(mart: DataFrame, k: int = 5) -> DataFrame:
    """The k most asked-about crops per district."""
    counts = (mart.where(_nonblank("Crops"))
              .groupBy("DistrictName", "Crops")
              .agg(F.count(F.lit(1)).alias("tickets")))
    ranked = top_k_per_group(counts, ["DistrictName"], "Crops", "tickets", k)
    return ranked.select("DistrictName", "rank", "Crops", "tickets")


def monthly_growth(mart: DataFrame) -> DataFrame:
    """Month-over-month change in tickets per district."""
    counts = (mart.where(F.col("year").isNotNull())
              .groupBy("DistrictName", "year", "month")
              .agg(F.count(F.lit(1)).alias("tickets"))
              .withColumn("_m", month_index("year", "month")))
    w = Window.partitionBy("DistrictName").orderBy("_m")
    prev = F.when(F.lag("_m").over(w) == F.col("_m") - 1,
                  F.lag("tickets").over(w))
    out = counts.withColumn("prev_tickets", prev)
    return out.select("DistrictName", "year", "month", "tickets",
                      "prev_tickets",
                      _ratio(F.col("tickets") - F.col("prev_tickets"),
                             F.col("prev_tickets")).alias("change"))


def crop_year_over_year(mart: DataFrame) -> DataFrame:
    """Tickets per crop and month against the same month a year earlier."""
    counts = (mart.where(_nonblank("Crops") & F.col("year").isNotNull())
              .groupBy("Crops", "year", "month")
              .agg(F.count(F.lit(1)).alias("tickets")))
    w = Window.partitionBy("Crops", "month").orderBy("year")
    last = F.when(F.lag("year").over(w) == F.col("year") - 1,
                  F.lag("tickets").over(w))
    out = counts.withColumn("last_year", last)
    return out.select("Crops", "year", "month", "tickets", "last_year",
                      _ratio(F.col("tickets") - F.col("last_year"),
                             F.col("last_year")).alias("change"))


def quarterly_sector_rollup(mart: DataFrame) -> DataFrame:
    """Tickets by year, quarter and sector with subtotals (ROLLUP)."""
    rolled = (mart.rollup("year", "quarter", "Sector")
              .agg(F.count(F.lit(1)).alias("tickets"),
                   F.grouping_id().alias("_gid")))
    level = (F.lit(3) - F.bit_count("_gid")).cast("int")
    return rolled.select(level.alias("level"), "year", "quarter", "Sector",
                         "tickets")


def sector_querytype_cube(mart: DataFrame) -> DataFrame:
    """Tickets for every sector and query type combination with all
    marginal totals (CUBE)."""
    cubed = (mart.cube("Sector", "QueryType")
             .agg(F.count(F.lit(1)).alias("tickets"),
                  F.grouping("Sector").alias("_gs"),
                  F.grouping("QueryType").alias("_gt")))
    return cubed.select((F.col("_gs") == 0).alias("by_sector"),
                        (F.col("_gt") == 0).alias("by_type"),
                        "Sector", "QueryType", "tickets")


def block_month_matrix(mart: DataFrame, year: int = 2023) -> DataFrame:
    """One row per block with its twelve monthly ticket counts in a year."""
    months = list(range(1, 13))
    pivoted = (mart.where(F.col("year") == year)
               .groupBy("blocks").pivot("month", months)
               .agg(F.count(F.lit(1))))
    cols = [F.coalesce(F.col(str(m)), F.lit(0)).cast("long").alias(f"m{m:02d}")
            for m in months]
    out = pivoted.select("blocks", *cols)
    total = sum((F.col(f"m{m:02d}") for m in months), F.lit(0))
    return out.withColumn("total", total.cast("long"))


def block_top_crop_map(mart: DataFrame) -> DataFrame:
    """Each placed block with coordinates, tickets and its top crop."""
    placed = mart.where(F.col("latitude").isNotNull()
                        & F.col("longitude").isNotNull())
    per_block = (placed.groupBy("blocks")
                 .agg(F.min("latitude").alias("latitude"),
                      F.min("longitude").alias("longitude"),
                      F.count(F.lit(1)).alias("tickets")))
    crops = (placed.where(_nonblank("Crops"))
             .groupBy("blocks", "Crops")
             .agg(F.count(F.lit(1)).alias("n")))
    top = pick_first(crops, ["blocks"], [desc_long("n"), F.col("Crops")])
    top = top.select(F.col("blocks").alias("_b"),
                     F.col("Crops").alias("top_crop"),
                     F.col("n").alias("top_crop_tickets"))
    joined = per_block.join(top, per_block["blocks"] == top["_b"], "left")
    return joined.select("blocks", "latitude", "longitude", "tickets",
                         "top_crop",
                         F.coalesce("top_crop_tickets", F.lit(0))
                         .cast("long").alias("top_crop_tickets"))


def mart_partition_counts(mart: DataFrame) -> DataFrame:
    """Rows per (year, MonthName) output partition of the mart."""
    return (mart.groupBy("year", "MonthName")
            .agg(F.count(F.lit(1)).alias("rows")))


def daily_volume(mart: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tickets on every calendar day, zero-ticket days included."""
    days = calendar_days(calendar).select(
        F.col("day_date").alias("convertedDate"), "weekName")
    counts = (mart.where(F.col("convertedDate").isNotNull())
              .groupBy(F.col("convertedDate").alias("_d"))
              .agg(F.count(F.lit(1)).alias("_n")))
    joined = days.join(counts, days["convertedDate"] == counts["_d"], "left")
    return joined.select("convertedDate", "weekName",
                         F.coalesce("_n", F.lit(0)).cast("long")
                         .alias("tickets"))


# -------------------------------------------------------------- staged rows

def weekday_hour_profile(staged: DataFrame) -> DataFrame:
    """Tickets by weekday (Monday 0) and hour of day."""
    return (staged.where(F.col("convertedDate").isNotNull()
                         & F.col("createdHour").isNotNull())
            .groupBy(F.weekday("convertedDate").alias("weekday"),
                     F.col("createdHour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("tickets")))


def unmatched_blocks_report(staged: DataFrame, blocks: DataFrame) -> DataFrame:
    """Staged block names that get no coordinates, with the reason."""
    counts = (staged.groupBy("BlockName")
              .agg(F.count(F.lit(1)).alias("tickets")))
    dim = blocks.select("block_key", "latitude", "longitude")
    joined = counts.join(dim, counts["BlockName"] == dim["block_key"], "left")
    reason = (F.when(F.col("block_key").isNull(), F.lit("no_dimension_row"))
              .when(F.col("latitude").isNull() | F.col("longitude").isNull(),
                    F.lit("no_coordinates")))
    return (joined.select("BlockName", reason.alias("reason"), "tickets")
            .where(F.col("reason").isNotNull()))


def translation_coverage(staged: DataFrame) -> DataFrame:
    """Per month: tickets, answered tickets and translated tickets."""
    d = F.col("convertedDate")
    out = (staged.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
           .agg(F.count(F.lit(1)).alias("tickets"),
                F.count_if(_nonblank("kcc")).alias("answered"),
                F.count_if(F.col("kccEng").isNotNull()).alias("translated")))
    return out.withColumn("share", _ratio(F.col("translated"),
                                          F.col("answered")))


def top_answers_per_crop(staged: DataFrame, lookup: DataFrame, k: int = 3,
                         ) -> DataFrame:
    """The k most frequent answer first-lines per crop, with translation."""
    counts = (staged.where(_nonblank("Crops") & _nonblank("kcc"))
              .groupBy("Crops", "kcc")
              .agg(F.count(F.lit(1)).alias("tickets")))
    ranked = top_k_per_group(counts, ["Crops"], "kcc", "tickets", k)
    lk = lookup.select(F.col("source_key"), F.col("target_text").alias("kccEng"))
    joined = ranked.join(lk, ranked["kcc"] == lk["source_key"], "left")
    return joined.select("Crops", "rank", "kcc", "kccEng", "tickets")


def top_questions_per_type(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent cleaned question texts per query type."""
    counts = (staged.where(_nonblank("QueryText"))
              .groupBy("QueryType", "QueryText")
              .agg(F.count(F.lit(1)).alias("tickets")))
    ranked = top_k_per_group(counts, ["QueryType"], "QueryText", "tickets", k)
    return ranked.select("QueryType", "rank", "QueryText", "tickets")


def calendar_gap_check(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Ticket dates the calendar does not cover (NULL dates reported once)."""
    counts = (staged.groupBy("convertedDate")
              .agg(F.count(F.lit(1)).alias("tickets")))
    days = F.broadcast(calendar_days(calendar).select("day_date"))
    return counts.join(days, counts["convertedDate"] == days["day_date"],
                       "left_anti")


def answer_script_mix(staged: DataFrame) -> DataFrame:
    """Per month and script: tickets and distinct answer first-lines."""
    d = F.col("convertedDate")
    return (staged.where(_nonblank("kcc"))
            .groupBy(F.year(d).alias("year"), F.month(d).alias("month"),
                     script_class("kcc").alias("script"))
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.count_distinct("kcc").alias("distinct_texts")))


def placeholder_block_share(staged: DataFrame) -> DataFrame:
    """Per district and month: tickets with block '0' or no block."""
    d = F.col("convertedDate")
    b = F.col("BlockName")
    out = (staged.groupBy("DistrictName", F.year(d).alias("year"),
                          F.month(d).alias("month"))
           .agg(F.count(F.lit(1)).alias("tickets"),
                F.count_if(b == F.lit("0")).alias("placeholder"),
                F.count_if(b.isNull() | (b == F.lit(""))).alias("missing")))
    return out.withColumn("share", _ratio(F.col("placeholder")
                                          + F.col("missing"),
                                          F.col("tickets")))


_WORKBOOK_MONTH = r"^[^/]*/(\d{4})_(\d{1,2})extracts\.xlsx$"


def late_tickets(staged: DataFrame) -> DataFrame:
    """Per workbook: tickets dated before, in and after its own month."""
    wb_year = F.regexp_extract("workbook", _WORKBOOK_MONTH, 1).try_cast("int")
    wb_month = F.regexp_extract("workbook", _WORKBOOK_MONTH, 2).try_cast("int")
    d = F.col("convertedDate")
    diff = (month_index(F.year(d), F.month(d))
            - month_index(wb_year, wb_month))
    out = (staged.where(d.isNotNull())
           .groupBy("workbook")
           .agg(F.count_if(diff == 0).alias("same"),
                F.count_if(diff < 0).alias("earlier"),
                F.count_if(diff > 0).alias("later")))
    return out.where(F.col("earlier") + F.col("later") > 0)


def busiest_day_per_month(staged: DataFrame) -> DataFrame:
    """The day(s) with the most tickets in each month."""
    d = F.col("convertedDate")
    daily = (staged.where(d.isNotNull()).groupBy("convertedDate")
             .agg(F.count(F.lit(1)).alias("tickets"))
             .withColumn("year", F.year(d)).withColumn("month", F.month(d)))
    top = F.max("tickets").over(Window.partitionBy("year", "month"))
    return (daily.withColumn("_top", top).where(F.col("tickets") == F.col("_top"))
            .select("year", "month", "convertedDate", "tickets"))


def rolling_7day_volume(staged: DataFrame) -> DataFrame:
    """Per district and active day: tickets that day and over the seven
    days ending that day."""
    d = F.col("convertedDate")
    daily = (staged.where(d.isNotNull())
             .groupBy("DistrictName", "convertedDate")
             .agg(F.count(F.lit(1)).alias("tickets"))
             .withColumn("_day", F.unix_date(d)))
    w = (Window.partitionBy("DistrictName").orderBy("_day")
         .rangeBetween(-6, 0))
    return daily.select("DistrictName", "convertedDate", "tickets",
                        F.sum("tickets").over(w).alias("last7"))


def block_activity(staged: DataFrame) -> DataFrame:
    """Per staged block name: first and last date, tickets, active months."""
    d = F.col("convertedDate")
    return (staged.where(F.col("BlockName").isNotNull())
            .groupBy("BlockName")
            .agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"),
                 F.count(F.lit(1)).alias("tickets"),
                 F.count_distinct(month_index(F.year(d), F.month(d)))
                 .alias("active_months")))


# ----------------------------------------------------------------- raw rows

def duplicate_tickets(raw: DataFrame) -> DataFrame:
    """Extract rows that occur more than once (all columns equal)."""
    return (raw.groupBy(*RAW_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def timestamp_quality(raw: DataFrame) -> DataFrame:
    """Classify creation texts: null, no_time, bad_date, bad_hour or ok."""
    date_part, time_part = split_created(clean("CreatedOn"))
    category = (F.when(F.col("CreatedOn").isNull(), F.lit("null"))
                .when(time_part.isNull(), F.lit("no_time"))
                .when(parse_day(date_part).isNull(), F.lit("bad_date"))
                .when(hour_of(time_part).isNull(), F.lit("bad_hour"))
                .otherwise(F.lit("ok")))
    return (raw.groupBy(category.alias("category"))
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.min("CreatedOn").alias("example")))


def district_name_check(raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Ticket state and district names that differ from the district
    master for the workbook's district code (codes missing from the
    master count as differing)."""
    counts = (raw.groupBy(F.substring_index("workbook", "/", 1)
                          .alias("DistrictCd"),
                          clean("StateName").alias("StateName"),
                          clean("DistrictName").alias("DistrictName"))
              .agg(F.count(F.lit(1)).alias("tickets")))
    master = districts.select(
        F.col("DistrictCd").alias("_cd"),
        F.lower("StateName").alias("_state"),
        F.lower("DistrictName").alias("_district"))
    joined = counts.join(master, counts["DistrictCd"] == master["_cd"], "left")
    ok = (F.col("StateName").eqNullSafe(F.col("_state"))
          & F.col("DistrictName").eqNullSafe(F.col("_district"))
          & F.col("_cd").isNotNull() & F.col("StateName").isNotNull()
          & F.col("DistrictName").isNotNull())
    return (joined.where(~ok)
            .select("DistrictCd", "StateName", "DistrictName", "tickets"))


def answer_keys(raw: DataFrame) -> DataFrame:
    """``kcc`` (cleaned first line of the answer) of each raw row."""
    return raw.select(clean(first_line("KccAns")).alias("kcc"))


def translation_misses(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct cleaned answers without a stored translation, with ticket
    counts.  Aggregating first means the anti-join sees each text once."""
    counts = (answer_keys(raw).where(_nonblank("kcc"))
              .groupBy("kcc").agg(F.count(F.lit(1)).alias("tickets")))
    keys = lookup.select(F.col("source_key"))
    return counts.join(keys, counts["kcc"] == keys["source_key"], "left_anti")


def geocode_misses(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Stripped block names the geocoder could not place, with counts."""
    counts = (raw.select(strip_whitespace("BlockName").alias("BlockName"))
              .where(F.col("BlockName").isNotNull()
                     & ~F.col("BlockName").isin("", "0"))
              .groupBy("BlockName").agg(F.count(F.lit(1)).alias("tickets")))
    best = best_places(places)
    joined = counts.join(best, F.lower(counts["BlockName"]) == best["name_key"],
                         "left")
    return (joined.where(F.col("latitude").isNull()
                         | F.col("longitude").isNull())
            .select("BlockName", "tickets"))


# ------------------------------------------------------- further reports

def season_crop_profile(raw: DataFrame) -> DataFrame:
    """Tickets per cleaned season, crop and ticket year (NULLs grouped).

    Season is not kept in staging, so it is cleaned here from the raw rows
    with the staging rules; the year comes from the same rows' parsed
    creation date.
    """
    from ..plans.staging import clean_tickets
    cleaned = clean_tickets(raw, keep=["Season"]).select(
        clean("Season").alias("Season"), "Crops",
        F.year("convertedDate").alias("year"))
    return (cleaned.groupBy("Season", "Crops", "year")
            .agg(F.count(F.lit(1)).alias("tickets")))


def district_block_coverage(staged: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per district: tickets, distinct named blocks (not NULL, empty or
    '0'), how many of those have coordinates, and the share of tickets that
    can be placed on the map."""
    dim = blocks.select(
        "block_key", (F.col("latitude").isNotNull()
                      & F.col("longitude").isNotNull()).alias("_has"))
    named = F.col("BlockName").isNotNull() & ~F.col("BlockName").isin("", "0")
    joined = staged.join(dim, staged["BlockName"] == dim["block_key"], "left")
    placed = F.coalesce(F.col("_has"), F.lit(False))
    out = (joined.groupBy("DistrictName")
           .agg(F.count(F.lit(1)).alias("tickets"),
                F.count_distinct(F.when(named, F.col("BlockName")))
                .alias("blocks"),
                F.count_distinct(F.when(named & placed, F.col("BlockName")))
                .alias("placed_blocks"),
                F.count_if(placed).alias("placed_tickets")))
    return out.withColumn("placed_share", _ratio(F.col("placed_tickets"),
                                                 F.col("tickets")))


def translation_memory_conflicts(memory: DataFrame, lookup: DataFrame,
                                 ) -> DataFrame:
    """Answer keys whose stored translations disagree: distinct non-NULL
    targets, first and last storage time and the translation in use."""
    keyed = (memory.where(F.col("target_text").isNotNull())
             .select(F.trim("source_text").alias("source_key"),
                     "target_text", "stored_at"))
    stats = (keyed.groupBy("source_key")
             .agg(F.count_distinct("target_text").alias("versions"),
                  F.min("stored_at").alias("first_stored"),
                  F.max("stored_at").alias("last_stored"))
             .where(F.col("versions") > 1))
    current = lookup.select(F.col("source_key").alias("_k"),
                            F.col("target_text").alias("current_target"))
    return (stats.join(current, stats["source_key"] == current["_k"], "left")
            .select("source_key", "versions", "first_stored", "last_stored",
                    "current_target"))
