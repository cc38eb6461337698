"""What farmers are advised: consistency of answers, suggested answers for
open questions, and sudden interest in a crop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, strip_whitespace
from ..operators.dedupe import pick_first
from ..session import checkpoint_root

#: Weeks that a week's tickets are compared with.
USUAL_WEEKS = 8


def advice_consistency(staged: DataFrame) -> DataFrame:
    """Per crop and question: tickets and how many different answers they
    got.  Outer white space makes no difference; rows lacking a crop,
    question or answer are left out."""
    names = ["Crops", "QueryText", "kcc"]
    stripped = staged.select(
        *[blank_to_null(strip_whitespace(c)).alias(c) for c in names])
    # Counted per answer first, so a common question is reduced before it
    # meets in one task.
    per_answer = (stripped.dropna().groupBy(*names)
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_answer.groupBy("Crops", "QueryText")
            .agg(F.sum("n").alias("tickets"),
                 F.count(F.lit(1)).alias("answers")))


def _week() -> Column:
    """Number of a ticket's week; day 0 (1970-01-01) was a Thursday."""
    return F.floor((F.unix_date("convertedDate") + 3) / 7).cast("int")


def _monday(week: Column) -> Column:
    return F.date_from_unix_date(week * 7 - 3)


def _about_crops(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("convertedDate").isNotNull()
                        & (F.col("Crops") != ""))


def _above_limit(tickets: Column, week: Column | None = None) -> Column:
    """Whether ``tickets`` exceed the mean of the eight weeks before ``week``
    (a struct; by default the row's own) plus three standard deviations, in
    whole numbers, so that an exact tie is not above."""
    total, squares = (F.col(c) if week is None else week[c]
                      for c in ("total", "squares"))
    above = USUAL_WEEKS * tickets - total
    return (above > 0) & (above * above > 9 * (
        USUAL_WEEKS * squares - total * total))


def _weekly(staged: DataFrame, min_tickets: int) -> DataFrame:
    """Tickets per district, crop and week; sums over the eight weeks before
    (weeks without tickets count as 0); and whether the week is a surge."""
    weekly = (_about_crops(staged)
              .groupBy("DistrictName", "Crops", _week().alias("week"))
              .agg(F.count(F.lit(1)).alias("tickets")))
    before = (Window.partitionBy("DistrictName", "Crops").orderBy("week")
              .rangeBetween(-USUAL_WEEKS, -1))
    total = F.coalesce(F.sum("tickets").over(before), F.lit(0))
    squares = F.coalesce(
        F.sum(F.col("tickets") * F.col("tickets")).over(before), F.lit(0))
    first_week = weekly.agg(F.min("week")).scalar()
    return (weekly.withColumns({"total": total, "squares": squares})
            .withColumn("surge", (F.col("tickets") >= min_tickets)
                        & _above_limit(F.col("tickets"))
                        & (F.col("week") >= first_week + USUAL_WEEKS)))


def crop_surges(staged: DataFrame, min_tickets: int = 5) -> DataFrame:
    """Weeks (from Monday) in which a district asked unusually much about a
    crop: at least ``min_tickets``, and more than the mean of the eight weeks
    before plus three standard deviations.

    Weeks without tickets count as 0.  Nothing is reported for the first
    eight weeks of the data, which have no full history.
    """
    return (_weekly(staged, min_tickets).where("surge")
            .select("DistrictName", "Crops",
                    _monday(F.col("week")).alias("week_start"), "tickets",
                    (F.col("total") / USUAL_WEEKS).alias("usual")))


def outbreaks(staged: DataFrame, min_tickets: int = 5) -> DataFrame:
    """Surges of questions on a crop in a district, from first to last week.

    An outbreak starts with a surge (:func:`crop_surges`) and goes on while
    each following week has more tickets than the surge had to exceed.  Surges
    within it start no other.  ``top_question`` is asked most often, the first
    in binary order of equal ones.
    """
    keys = ["DistrictName", "Crops"]
    kind = ("first int, last int, total bigint, squares bigint, "
            "tickets bigint, peak bigint")

    def follow(found: Column, w: Column) -> Column:
        """``found`` with week ``w`` added to its last outbreak, or as a new
        one if it is a surge."""
        now = F.get(found, F.size(found) - 1)
        goes_on = F.coalesce((w["week"] == now["last"] + 1)
                             & _above_limit(w["tickets"], now), F.lit(False))
        longer = F.struct(
            now["first"], w["week"], now["total"], now["squares"],
            now["tickets"] + w["tickets"],
            F.greatest(now["peak"], w["tickets"])).cast(f"struct<{kind}>")
        new = F.struct(w["week"], w["week"], w["total"], w["squares"],
                       w["tickets"], w["tickets"]).cast(f"struct<{kind}>")
        return F.when(goes_on, F.concat(
            F.slice(found, 1, F.size(found) - 1), F.array(longer))).when(
            w["surge"], F.concat(found, F.array(new))).otherwise(found)

    # A district and crop have one row per week, 52 a year.
    found = (_weekly(staged, min_tickets).groupBy(*keys)
             .agg(F.array_sort(F.collect_list(F.struct(
                 "week", "tickets", "total", "squares", "surge")))
                 .alias("weeks"))
             .where(F.exists("weeks", lambda w: w["surge"]))
             .select(*keys, F.inline(F.aggregate(
                 "weeks", F.array().cast(f"array<struct<{kind}>>"), follow))))

    week = F.explode(F.sequence("first", "last")).alias("week")
    weeks = found.select(*[F.col(k).alias(f"_{k}") for k in keys], "first",
                         week)
    asked = (_about_crops(staged).where("QueryText != ''")
             .groupBy(*keys, _week().alias("week"), "QueryText")
             .agg(F.count(F.lit(1)).alias("n")))
    per_question = (asked.join(
        weeks, asked["DistrictName"].eqNullSafe(weeks["_DistrictName"])
        & (asked["Crops"] == weeks["_Crops"])
        & (asked["week"] == weeks["week"]))
        .groupBy(*keys, "first", "QueryText").agg(F.sum("n").alias("n")))
    top = pick_first(per_question, [*keys, "first"],
                     [-F.col("n"), F.col("QueryText")])
    return (found.alias("o").join(
        top.alias("t"), F.col("o.DistrictName").eqNullSafe(
            F.col("t.DistrictName")) & (F.col("o.Crops") == F.col("t.Crops"))
        & (F.col("o.first") == F.col("t.first")), "left")
        .select("o.DistrictName", "o.Crops",
                _monday(F.col("o.first")).alias("first_week"),
                _monday(F.col("o.last")).alias("last_week"),
                (F.col("o.last") - F.col("o.first") + 1).alias("weeks"),
                "o.tickets", "o.peak",
                F.col("t.QueryText").alias("top_question")))


def question_words(text: Column) -> Column:
    """Sorted distinct runs of letters, marks and digits."""
    return F.array_sort(F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))))


def suggest_answers(staged: DataFrame) -> DataFrame:
    """For every question without an answer: the most similar answered
    question on the same crop and the answer most often given to it.

    Similarity is the share of common words among all words of both.  Ties
    go to the question answered most often, then to the smallest text.
    Questions with the same words are compared once; most open questions have
    an answered twin, found by an equal-key join, and only the others are
    matched word by word.
    """
    checkpoint_root(staged.sparkSession)
    answer = blank_to_null(strip_whitespace("kcc"))
    per_answer = (staged.where((F.col("Crops") != "")
                               & (F.col("QueryText") != ""))
                  .groupBy("Crops", "QueryText", answer.alias("answer"))
                  .agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("words", question_words(F.col("QueryText")))
                  .checkpoint())
    open_rows = per_answer.where("answer is null").select(
        "Crops", "QueryText", F.col("n").alias("tickets"), "words")
    by_text = (per_answer.where("answer is not null and size(words) > 0")
               .groupBy("Crops", "QueryText", "words")
               .agg(F.sum("n").alias("given"),
                    F.min_by("answer", F.struct(-F.col("n"), "answer"))
                    .alias("suggestion")))
    # Numbered in the order of their texts, so that numbers settle ties.
    known = pick_first(by_text, ["Crops", "words"],
                       [-F.col("given"), F.col("QueryText")]).orderBy(
        "QueryText").select(
        F.monotonically_increasing_id().alias("known_id"), "Crops",
        F.col("words").alias("known_words"), "given",
        F.col("QueryText").alias("match_text"), "suggestion").checkpoint()

    asked = open_rows.select("Crops", "words").distinct()
    same = [asked["Crops"] == known["Crops"],
            asked["words"] == known["known_words"]]
    found = (asked.join(known, same, "left")
             .select(F.monotonically_increasing_id().alias("asked_id"),
                     asked["Crops"], "words", "known_id").checkpoint())
    twins = found.where("known_id is not null").select(
        "asked_id", "known_id", F.lit(1.0).alias("similarity"))
    matches = twins.unionByName(
        _closest(found.where("known_id is null"), known))
    answers = (found.drop("known_id").join(matches, "asked_id")
               .join(known.select("known_id", "match_text", "suggestion"),
                     "known_id"))
    return (open_rows.join(answers, ["Crops", "words"], "left")
            .select("Crops", "QueryText", "tickets", "match_text",
                    F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
                    "suggestion"))


def _closest(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(asked_id, known_id, similarity) of the best known question that
    shares a word with each asked one.  Only numbers are shuffled."""
    left = asked.select("asked_id", "Crops", F.size("words").alias("asked_size"),
                        F.explode("words").alias("word"))
    right = known.select("known_id", "Crops", "given",
                         F.size("known_words").alias("known_size"),
                         F.explode("known_words").alias("word"))
    both = F.count(F.lit(1))
    scored = (left.join(right, ["Crops", "word"])
              .groupBy("asked_id", "asked_size", "known_id", "known_size",
                       "given")
              .agg((both / (F.col("asked_size") + F.col("known_size") - both))
                   .alias("similarity")))
    return pick_first(
        scored.select("asked_id", "known_id", "similarity", "given"),
        ["asked_id"], [-F.col("similarity"), -F.col("given"),
                       F.col("known_id")]).drop("given")
