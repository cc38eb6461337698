"""Jobs on a few made-up tickets, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from furrow import jobs
from furrow.plans.advice import (advice_consistency, crop_surges,
                                 suggest_answers)
from furrow.schemas import RAW_SCHEMA, TICKET_FIELDS

JUNE = "0101/2024_6extracts.xlsx"
JULY = "0101/2024_7extracts.xlsx"


def ticket(question, block, created, crop="Paddy (Dhan)", answer="Neem oil"):
    return ["Kharif", "Agri", "Cereals", crop, "Pests", question, answer,
            "ANDHRA", "Guntur", block, created]


def at(month, day, year=2024):
    return dt.datetime(year, month, day)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """June lies in a workbook and was fetched again; July was only fetched."""
    root = tmp_path_factory.mktemp("written")

    def body(*tickets):
        return json.dumps({"Response": "ok", "data": [
            dict(zip(TICKET_FIELDS, t)) for t in tickets]})
    tables = {
        "ticket_rows": (RAW_SCHEMA, [
            [JUNE, *ticket("old", "Tenali", "2024-06-03T10:00:00")],
            ["0101/2024_5extracts.xlsx",
             *ticket("may", " BAPATLA ", "2024-05-03T10:00:00")],
            ["0101/2024_5extracts.xlsx",
             *ticket("no time", "Tenali", "2024-05-04")]]),
        "api_bodies": (
            "fetch_id long, StateCD string, DistrictCd string, Month string, "
            "Year string, url string, status int, fetched_at timestamp, "
            "body string", [
                [1, "01", "0101", "6", "2024", "u", 200, at(7, 2), body(
                    ticket("new", "Repalle", "2024-06-05T09:00:00"))],
                [2, "01", "0101", "6", "2024", "u", 503, at(7, 3), "busy"],
                [3, "01", "0101", "7", "2024", "u", 200, at(8, 20), body(
                    ticket("july", "tenali", "2024-07-05T09:00:00", "Rice",
                           "Spray"))]]),
        "block_points": ("BlockName string, latitude string, "
                         "longitude string", [
                             ["BlockName", "latitude", "longitude"],
                             ["Tenali", "16.2", "80.6"],
                             ["Repalle", "N.A", "N.A"]]),
        "place_lookup": (
            "query_name string, candidate_rank int, display_name string, "
            "latitude double, longitude double, place_class string, "
            "looked_up_at timestamp", [
                ["TENALI", 1, "Tenali", 16.5, 80.5, "town", at(1, 1)],
                ["Bapatla", 1, "Bapatla", 15.9, 80.4, "town", at(1, 1)],
                ["Repalle", 1, "Repalle", 16.0, 80.8, "town", at(9, 1)]]),
        "translation_memory": (
            "source_text string, target_text string, source_lang string, "
            "target_lang string, stored_at timestamp", [
                ["neem oil", "use neem oil", "te", "en", at(1, 1, 2023)],
                ["neem oil", "neem", "te", "en", at(9, 1)],
                ["spray ", "spray it", "te", "en", at(2, 1)]]),
        "district_codes": ("DistrictCd string, StateCD string, "
                           "StateName string, DistrictName string",
                           [["0101", "01", "Andhra", "Guntur"]]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{root}/{name}.parquet")
    return str(root)


def in_short(mart):
    """(question, block, latitude, month name, translation) of every row."""
    return sorted((r.QueryText, r.blocks, r.latitude, r.MonthName, r.kccEng)
                  for r in mart.collect())


def test_mart_from_workbooks(spark, folder):
    assert in_short(jobs.build_from_workbooks(spark, folder)) == [
        ("may", "BAPATLA", 15.9, "May", "neem"),
        ("no time", "Tenali", 16.5, "May", "neem"),
        ("old", "Tenali", 16.5, "June", "neem")]


def test_fetches_replace_published_slices(spark, folder):
    assert in_short(jobs.stream_publish_mart(spark, folder)) == [
        ("july", "Tenali", 16.2, "July", "spray it"),
        ("may", None, None, "May", "neem"),
        ("new", "Repalle", None, "June", "neem")]


def test_monthly_run_keeps_what_it_knew(spark, folder):
    assert in_short(jobs.monthly_run(spark, folder)) == [
        ("july", "Tenali", 16.2, "July", "spray it"),
        ("may", "BAPATLA", 15.9, "May", "use neem oil"),
        ("new", "Repalle", None, "June", "use neem oil")]


def test_mart_as_of_ignores_what_came_later(spark, folder):
    assert in_short(jobs.mart_as_of(spark, folder)) == [
        ("may", "BAPATLA", 15.9, "May", "use neem oil"),
        ("new", "Repalle", None, "June", "use neem oil")]


def test_advice_on_questions(spark):
    rows = [("rice", "how to stop blast", "spray", 3),
            ("rice", "how to stop blast", " spray\t", 1),
            ("rice", "how to stop blast", "burn", 2),
            ("rice", "stop, blast!", None, 2), ("rice", "blast stop", "", 1),
            ("rice", "price today", None, 1), ("maize", "stop blast", None, 1),
            ("rice", "sowing time", "june", 1), ("", "stop blast", None, 1)]
    staged = spark.createDataFrame(
        [r[:3] for r in rows for _ in range(r[3])],
        "Crops string, QueryText string, kcc string")
    assert {tuple(r) for r in advice_consistency(staged).collect()} == {
        ("rice", "how to stop blast", 6, 2), ("rice", "sowing time", 1, 1)}
    blast = ("how to stop blast", 0.5, "spray")
    assert {tuple(r) for r in suggest_answers(staged).collect()} == {
        ("rice", "stop, blast!", 2, *blast), ("rice", "blast stop", 1, *blast),
        ("rice", "price today", 1, None, 0.0, None),
        ("maize", "stop blast", 1, None, 0.0, None)}


def test_surges_exceed_the_usual_weeks(spark):
    first = dt.date(2023, 1, 2)
    weeks = {"a": [1] * 8 + [5], "b": [5] * 9, "c": [0] * 8 + [4],
             "d": [0, 8] * 4 + [16, 17]}  # mean 4, spread 4: the limit is 16
    staged = spark.createDataFrame(
        [(name, "rice", first + dt.timedelta(7 * w)) for name, counts
         in weeks.items() for w, n in enumerate(counts) for _ in range(n)],
        "DistrictName string, Crops string, convertedDate date")
    assert [tuple(r) for r in crop_surges(staged).collect()] == [
        ("a", "rice", first + dt.timedelta(56), 5, 1.0)]


def test_shifts_match_a_search_over_all_cuts(spark):
    import random

    from furrow.plans.shifts import volume_shifts
    rng = random.Random(4)
    first = dt.date(2022, 1, 3)
    levels = {"steady": [(60, 20)], "once": [(30, 20), (30, 45)],
              "twice": [(25, 30), (15, 60), (20, 12)], None: [(50, 2), (10, 30)]}
    series = {name: [max(0, round(rng.gauss(mean, 3))) for weeks, mean in parts
                     for _ in range(weeks)] for name, parts in levels.items()}

    def error(part):
        return sum((x - sum(part) / len(part)) ** 2 for x in part)

    def cuts(values, start=0):
        found = [(error(values[:k]) + error(values[k:]), k)
                 for k in range(8, len(values) - 7)]
        if not found:
            return []
        left, k = min(found)
        if (error(values) - left) * (len(values) - 2) <= 25 * left:
            return []
        return [*cuts(values[:k], start), start + k,
                *cuts(values[k:], start + k)]
    expected = set()
    for name, values in series.items():
        edges = [0, *cuts(values), len(values)]
        means = [sum(values[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
        expected |= {(name, first + dt.timedelta(7 * at), round(a, 6), round(b, 6))
                     for at, a, b in zip(edges[1:-1], means, means[1:])}
    assert len(expected) == 4
    staged = spark.createDataFrame(
        [(name, first + dt.timedelta(7 * w + i % 7)) for name, values
         in series.items() for w, n in enumerate(values) for i in range(n)],
        "DistrictName string, convertedDate date")
    assert {(r[0], r[1], round(r[2], 6), round(r[3], 6))
            for r in volume_shifts(staged).collect()} == expected
