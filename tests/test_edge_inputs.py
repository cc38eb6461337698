"""Jobs on folders of part files, on clean tables and on odd text."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from furrow import jobs
from furrow.functions.dates import parse_day
from furrow.functions.text import script_class
from furrow.plans.models import train_query_type
from furrow.sources.api import is_envelope

GOOD = {"CreatedOn": "2024-02-03T10:11:12.000", "BlockName": "ALPHA",
        "Crop": "Paddy (Dhan)"}


@pytest.fixture
def folder(spark, sf0001, tmp_path):
    """A copy of the smallest tables whose tickets and fetches can be
    replaced."""
    for name in os.listdir(sf0001):
        if name not in ("ticket_rows.parquet", "api_bodies.parquet"):
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    shutil.copy(f"{sf0001}/api_bodies.parquet", tmp_path)
    return tmp_path


def tickets(spark, sf0001, folder, values):
    raw = spark.read.parquet(f"{sf0001}/ticket_rows.parquet").limit(20)
    raw.withColumns({k: F.lit(v) for k, v in values.items()}).write.parquet(
        f"{folder}/ticket_rows.parquet")


def test_no_bad_ticket_to_quarantine(spark, sf0001, folder):
    tickets(spark, sf0001, folder, GOOD)
    assert jobs.quarantine_bad_tickets(spark, str(folder)).count() == 0


def test_staging_without_dates(spark, sf0001, folder):
    tickets(spark, sf0001, folder, GOOD | {"CreatedOn": "unknown"})
    staged = jobs.stage_tickets(spark, str(folder))
    assert dict(staged.dtypes)["createdMonth"] == "int"
    assert staged.where("createdMonth is null").count() == 20


def test_stream_reads_a_folder_of_part_files(spark, sf0001, tmp_path, folder):
    tickets(spark, sf0001, folder, GOOD)
    one_file = jobs.stream_fetch_health(spark, str(folder)).collect()
    parts = tmp_path / "parts"
    parts.mkdir()
    for name in os.listdir(folder):
        if name not in ("parts", "api_bodies.parquet"):
            os.symlink(folder / name, parts / name)
    spark.read.parquet(f"{folder}/api_bodies.parquet").repartition(3) \
        .write.parquet(f"{parts}/api_bodies.parquet")
    many = jobs.stream_fetch_health(spark, str(parts)).collect()
    assert one_file and sorted(map(str, one_file)) == sorted(map(str, many))


def test_text_after_the_expected_end(spark):
    rows = spark.createDataFrame(
        [('{"Response":"ok"}', "2023-05-01", "abc"),
         ('{"Response":"ok"} <html>', "2023-05-01\n", "abc\u0085")],
        "body string, day string, said string")
    good, bad = rows.select(
        is_envelope(F.col("body")).alias("envelope"),
        parse_day("day").isNotNull().alias("day"),
        script_class("said").alias("script")).collect()
    assert tuple(good) == (True, True, "latin")
    assert tuple(bad) == (False, False, "other")


def test_rare_query_type_is_learned(spark, tmp_path):
    rows = [("price of paddy", "Market"), ("rain forecast", "Weather")] * 40 \
        + [("tractor subsidy", "Scheme")]
    staged = spark.createDataFrame(rows, "QueryText string, QueryType string") \
        .withColumn("Crops", F.lit(None).cast("string"))
    for seed in (1, 2, 3):
        model = train_query_type(staged, f"{tmp_path}/{seed}", seed)
        got = {r.QueryText: r.predicted_type
               for r in model.predict(staged).collect()}
        assert got == dict(rows)
