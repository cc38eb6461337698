"""Cleaning, timestamp parsing, the block file and translation lookup on
small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from furrow.operators.blocks import block_dimension, dimension_audit
from furrow.operators.lookup import translation_lookup
from furrow.operators.quality import null_gate, with_reasons
from furrow.plans.staging import clean_tickets
from furrow.schemas import RAW_SCHEMA, TICKET_FIELDS


def _raw(spark, **fields):
    row = {c: None for c in ["workbook"] + TICKET_FIELDS}
    row["workbook"] = "0101/2023_2extracts.xlsx"
    row.update(fields)
    return spark.createDataFrame([row], RAW_SCHEMA)


def _one(spark, **fields):
    return clean_tickets(_raw(spark, **fields)).collect()[0]


def test_answer_first_line(spark):
    cases = {
        " Spray NEEM oil \nA different sentence": "spray neem oil",
        "\nOnly on line two": "",
        "Windows\r\nline": "windows\r",
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, KccAns=text).kcc == want


def test_crop_before_parenthesis(spark):
    cases = {"Paddy (Dhan)": "paddy", "Gram (Black) Whole": "gram",
             "(Other)": "", None: None, "\tCotton ": "\tcotton"}
    for text, want in cases.items():
        assert _one(spark, Crop=text).Crops == want


def test_created_on_parts(spark):
    cases = [
        ("2023-02-05T09:15:30.347", "09:15:30.347", dt.date(2023, 2, 5), 9),
        ("2023-02-05 09:15:30", None, dt.date(2023, 2, 5), None),
        ("2023-02-30T09:15:30", "09:15:30", None, 9),
        ("2024-02-29T25:00:00", "25:00:00", dt.date(2024, 2, 29), None),
        ("2023-02-05T09:15:30Z", "09:15:30z", dt.date(2023, 2, 5), 9),
        ("2023-02-05T09:15:30+05:30", "09:15:30+05:30", dt.date(2023, 2, 5), 9),
        ("05-02-2023 10:00", None, None, None),
        ("2023-02-05T24:00:00", "24:00:00", dt.date(2023, 2, 5), None),
        (None, None, None, None),
    ]
    for text, time_part, day, hour in cases:
        r = _one(spark, CreatedOn=text)
        assert (r.createdTime, r.convertedDate, r.createdHour) == \
            (time_part, day, hour), text
        if day:
            assert (r.createdMonth, r.createdDay) == (day.month, day.day)


def test_clean_keeps_tabs_and_is_idempotent(spark):
    r = _one(spark, BlockName="\tYADU  ", StateName="  MADU  ")
    assert r.BlockName == "\tyadu"
    assert r.StateName == "madu"


def test_block_file_cleaning(spark):
    rows = [("ALPHA", "17.0", "82.0"), ("ALPHA", "17.0", "82.0"),
            ("Alpha", "17.5", "82.5"), ("BlockName", "latitude", "longitude"),
            ("N. BETA RURAL", "16.5", "81.75"), ("GAMMA", "N.A", "N.A"),
            (None, "16.0", "81.0")]
    points = spark.createDataFrame(
        rows, "BlockName string, latitude string, longitude string")
    dim = {r.block_key: tuple(r)[1:] for r in block_dimension(points).collect()}
    assert dim == {"alpha": ("ALPHA", 17.0, 82.0),
                   "n. beta rural": ("N. BETA RURAL", 16.5, 81.75),
                   "gamma": ("GAMMA", None, None)}
    audit = {r.reason: r.lines for r in dimension_audit(points).collect()}
    assert audit == {"duplicate": 2, "repeated_header": 1, "null_key": 1}


def test_block_dimension_prefers_coordinates(spark):
    rows = [("beta", "N.A", "81.0"), ("BETA", "16.0", "81.0"),
            ("Beta", "15.0", "80.0")]
    points = spark.createDataFrame(
        rows, "BlockName string, latitude string, longitude string")
    (r,) = block_dimension(points).collect()
    assert (r.blocks, r.latitude) == ("BETA", 16.0)


def test_translation_lookup_latest_then_smallest(spark):
    t1 = dt.datetime(2024, 1, 1)
    t2 = dt.datetime(2024, 2, 1)
    rows = [("a ", "x", t1), ("a", "z", t2), ("a", "y", t2), ("a", None, t2),
            ("b", None, t1), ("c", "q", t1), ("c", "q", t1)]
    mem = spark.createDataFrame(
        rows, "source_text string, target_text string, stored_at timestamp")
    got = {r.source_key: (r.target_text, r.stored_at)
           for r in translation_lookup(mem).collect()}
    assert got == {"a": ("y", t2), "c": ("q", t1)}


def test_null_gate_and_reasons(spark):
    rows = [Row(createdTime=None, BlockName="0", Crops="", convertedDate=None),
            Row(createdTime="1", BlockName=None, Crops=None,
                convertedDate=dt.date(2024, 1, 1)),
            Row(createdTime="1", BlockName="x", Crops="c",
                convertedDate=dt.date(2024, 1, 1))]
    df = spark.createDataFrame(
        rows, "createdTime string, BlockName string, Crops string, "
              "convertedDate date")
    gate = {r.column: (r.nulls, r.passed) for r in null_gate(df).collect()}
    assert gate == {"createdTime": (1, False), "BlockName": (1, False),
                    "Crops": (1, False), "any": (2, False)}
    reasons = [r.reasons for r in with_reasons(df).collect()]
    assert reasons == [["null_time", "bad_date", "placeholder_block"],
                       ["null_block", "null_crop"], []]


def test_geocode_prefers_same_district(spark):
    from furrow.operators.blocks import geocode_names
    t = dt.datetime(2024, 1, 1)
    # Made-up geocoder answers: the best rank is a namesake elsewhere.
    places = spark.createDataFrame([
        ("ALPHA", 1, "Alpha, Faraway, State", 12.0, 77.0, "village", t),
        ("ALPHA", 2, "Alpha, Home, State", 17.0, 81.0, "village", t),
        ("BETA", 1, "Beta, Other, State", 16.0, 80.0, "village", t)],
        "query_name string, candidate_rank int, display_name string, "
        "latitude double, longitude double, place_class string, "
        "looked_up_at timestamp")
    names = spark.createDataFrame([("Alpha", "home"), ("Beta", "home"),
                                   ("Gamma", "home")],
                                  "BlockName string, district string")
    got = {r.BlockName: (r.latitude, r.longitude) for r in
           geocode_names(names, places, district_col="district").collect()}
    assert got == {"Alpha": (17.0, 81.0), "Beta": (16.0, 80.0),
                   "Gamma": (None, None)}
    plain = {r.BlockName: r.latitude for r in
             geocode_names(names.select("BlockName"), places).collect()}
    assert plain["Alpha"] == 12.0
