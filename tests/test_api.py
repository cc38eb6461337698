"""API envelopes: outcomes, good-fetch choice and record conversion."""

from __future__ import annotations

import datetime as dt

from furrow.sources.api import (audit_fetches, fetch_records, good_fetches,
                                mark_good, requested_slices)

SCHEMA = ("fetch_id long, StateCD string, DistrictCd string, Month string, "
          "Year string, url string, status int, fetched_at timestamp, "
          "body string")

T0 = dt.datetime(2024, 8, 1, 10)


def _bodies(spark, rows):
    full = [(i, "01", d, m, "2024", "u", st, T0 + dt.timedelta(hours=h), b)
            for i, d, m, st, h, b in rows]
    return spark.createDataFrame(full, SCHEMA)


# Made-up API responses covering each envelope case.
GOOD = ('{"Response": "Success", "data": [{"Sno": 1, "BlockName": 0, '
        '"KccAns": "\\u0c35\\u0c47\\u0c2a", "Crop": null}, {"Season": "RABI"}]}')


def test_outcomes_and_good_fetch(spark):
    bodies = _bodies(spark, [
        (1, "0101", "7", 503, 0, "<html>busy</html>"),
        (2, "0101", "7", 200, 1, GOOD),
        (3, "0101", "7", 200, 2, '{"Response": "Succ'),
        (4, "0101", "7", None, 3, None),
        (5, "0101", "8", 200, 0, '{"Response": "No Data Found", "data": []}'),
        (6, "0101", "8", 200, 0, '{"Response": "No Data Found"}'),
        (7, "0101", "9", 200, 0, "[1, 2]"),
    ])
    audited = mark_good(audit_fetches(bodies))
    got = {r.fetch_id: (r.outcome, r.response, r.records, r.is_good)
           for r in audited.collect()}
    assert got == {
        1: ("http_error", None, None, False),
        2: ("ok", "Success", 2, True),
        3: ("bad_json", None, None, False),
        4: ("timeout", None, None, False),
        5: ("ok", "No Data Found", 0, False),
        6: ("ok", "No Data Found", 0, True),
        7: ("bad_json", None, None, False),
    }
    recs = fetch_records(good_fetches(audit_fetches(bodies)),
                         position=True).collect()
    assert [(r.record_no, r.BlockName, r.KccAns, r.Crop, r.Season)
            for r in recs] == [(1, "0", "వేప", None, None),
                               (2, None, None, None, "RABI")]


def test_reversed_month_range_requests_nothing(spark):
    districts = spark.createDataFrame([("0101",)], "DistrictCd string")
    assert requested_slices(districts, 9, 6, 2024).count() == 0
    assert requested_slices(districts, 6, 9, 2024).count() == 4
