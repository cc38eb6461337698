"""The API data source, driven by file URLs (no server is started)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from furrow import jobs
from furrow.plans import extract
from furrow.schemas import RAW_COLUMNS, TICKET_FIELDS
from furrow.session import run_folder
from furrow.sources import api
from furrow.sources.api_source import fetch_to_table
from furrow.sources.workbook import read_workbooks


def test_fetch_slices_from_files(spark, sf001):
    inp = jobs.Inputs(spark, sf001)
    good = api.good_fetches(api.audit_fetches(inp.bodies)).select(
        "StateCD", "DistrictCd", "Year", "Month", "body").collect()
    root = run_folder(spark, "api-files")
    folder = os.path.join(root.replace("file:", ""), "envelopes")
    os.makedirs(folder)
    for r in good:
        name = f"{r.DistrictCd}_{r.Year}_{r.Month}.json"
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(r.body)
    # A made-up truncated response and a slice with no file at all.
    with open(os.path.join(folder, "0999_2024_1.json"), "w") as fh:
        fh.write('{"Response": "Suc')
    slices = [(r.StateCD, r.DistrictCd, r.Year, r.Month) for r in good]
    slices += [("09", "0999", "2024", "1"), ("09", "0999", "2024", "2")]
    template = "file://" + folder + "/{DistrictCd}_{Year}_{Month}.json"
    fetched = fetch_to_table(spark, slices, template, f"{root}/fetches",
                             retries=0)
    audited = api.audit_fetches(fetched)
    outcomes = {(r.DistrictCd, r.Month): r.outcome for r in audited.collect()}
    assert outcomes[("0999", "1")] == "bad_json"
    assert outcomes[("0999", "2")] == "http_error"
    records = api.fetch_records(api.good_fetches(audited)).drop("fetch_id")
    original = api.fetch_records(api.good_fetches(
        api.audit_fetches(inp.bodies))).drop("fetch_id")
    assert records.exceptAll(original).count() == 0
    assert original.exceptAll(records).count() == 0
    assert fetched.where(F.col("fetch_id").isNull()).count() == 0


def test_land_from_api_end_to_end(spark, sf001, tmp_path):
    """Requests by address: slices without a file fail three times, all
    others are landed with the records of their reply."""
    inp = jobs.Inputs(spark, sf001)
    good = api.good_fetches(api.audit_fetches(inp.bodies)).where(
        "Year = '2024' and Month in ('7', '8')").select(
        "DistrictCd", "Year", "Month", "body").collect()
    for r in good:
        name = f"{r.DistrictCd}_{r.Year}_{r.Month}.json"
        (tmp_path / name).write_text(r.body, encoding="utf-8")
    template = f"file://{tmp_path}/{{DistrictCd}}_{{Year}}_{{Month}}.json"
    folder = str(tmp_path / "workbooks")
    districts = spark.createDataFrame(
        [("01", r.DistrictCd) for r in good] + [("09", "0999")],
        "StateCD string, DistrictCd string").distinct()
    slices = districts.selectExpr(
        "*", "'2024' as Year", "explode(array('7', '8')) as Month")
    replies = extract.request_slices(slices, template,
                                     str(tmp_path / "requests"))
    report = extract.land_replies(spark, replies, slices, folder,
                                  str(tmp_path / "reports")).collect()
    landed = {(r.DistrictCd, r.Year, r.Month) for r in good}
    assert len(report) == slices.count()
    for r in report:
        here = (r.DistrictCd, r.Year, r.Month) in landed
        assert (r.requests, r.outcome) == ((1, "ok") if here
                                           else (3, "http_error"))
    want = api.fetch_records(api.good_fetches(api.audit_fetches(
        inp.bodies.where("Year = '2024' and Month in ('7', '8')"))))
    rows = read_workbooks(spark, folder, TICKET_FIELDS).select(*RAW_COLUMNS)
    want = want.select(*RAW_COLUMNS)
    assert rows.exceptAll(want).count() == want.exceptAll(rows).count() == 0
