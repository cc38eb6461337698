"""Jobs without a fixed output, checked against brute force or by their
purpose."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from furrow import jobs
from furrow.plans import geo, models, translate


def test_forecast_matches_numpy_fit(spark):
    rows = []
    counts = {0: 5, 1: 7, 2: 0, 3: 9, 5: 12, 12: 6, 13: 10, 14: 3}
    for k, n in counts.items():
        day = dt.date(2022 + k // 12, k % 12 + 1, 10)
        rows += [("d1", day)] * n
    staged = spark.createDataFrame(rows, "DistrictName string, convertedDate date")
    got = {(r.year, r.month): r.forecast_tickets
           for r in models.forecast_volume(staged, 2).collect()}
    t = np.arange(0, 15) + 2022 * 12
    c = np.array([counts.get(i, 0) for i in range(15)], dtype=float)
    b, a = np.polyfit(t, c, 1)
    resid = c - (a + b * t)
    season = {}
    for ti, r in zip(t, resid):
        season.setdefault(ti % 12, []).append(r)
    for h in (1, 2):
        tt = t[-1] + h
        want = max(a + b * tt + np.mean(season.get(tt % 12, [0.0])), 0.0)
        assert abs(got[(tt // 12, tt % 12 + 1)] - want) < 1e-6


def test_forecast_covers_silent_and_unnamed_districts(spark):
    days = [(2024, m) for m in range(1, 7)]
    rows = [(None, dt.date(y, m, 1)) for y, m in days for _ in range(5)]
    rows += [("silent", dt.date(2024, 1, 1)), ("silent", dt.date(2024, 2, 1))]
    staged = spark.createDataFrame(rows, "DistrictName string, convertedDate date")
    got = {(r.DistrictName, r.month): r.forecast_tickets
           for r in models.forecast_volume(staged, 2).collect()}
    assert set(got) == {(None, 7), (None, 8), ("silent", 7), ("silent", 8)}
    assert abs(got[None, 7] - 5) < 1e-6 and abs(got[None, 8] - 5) < 1e-6
    assert 0 <= got["silent", 7] < 0.5


def test_candidate_resolution_replaces_far_namesake(spark):
    staged = spark.createDataFrame(
        [("alpha", "d"), ("beta", "d"), ("gamma", "d"), ("delta", "d")],
        "BlockName string, DistrictName string")
    t = dt.datetime(2024, 1, 1)
    # Made-up geocoder answers: delta's best match lies far away.
    places = spark.createDataFrame([
        ("ALPHA", 1, "Alpha, D", 17.0, 81.0, "village", t),
        ("BETA", 1, "Beta, D", 17.1, 81.1, "village", t),
        ("GAMMA", 1, "Gamma, D", 17.2, 81.0, "village", t),
        ("DELTA", 1, "Delta, Far", 12.0, 77.0, "village", t),
        ("DELTA", 2, "Delta, D", 17.05, 81.05, "village", t),
        ("DELTA", 2, "Delta, D", 17.05, 81.05, "village", t),
    ], geo.PLACE_SCHEMA)
    got = {r.BlockName: r.display_name
           for r in geo.resolve_candidates(staged, places).collect()}
    assert got == {"alpha": "Alpha, D", "beta": "Beta, D", "gamma": "Gamma, D",
                   "delta": "Delta, D"}


def test_candidate_resolution_settles_blocks_that_swap(spark):
    staged = spark.createDataFrame([("alpha", "d"), ("beta", "d")],
                                   "BlockName string, DistrictName string")
    t = dt.datetime(2024, 1, 1)
    # Made-up answers: both names fit the same two far places, in either order.
    places = spark.createDataFrame([
        ("ALPHA", 1, "North", 17.0, 81.0, "village", t),
        ("ALPHA", 2, "South", 12.0, 77.0, "village", t),
        ("BETA", 1, "South", 12.0, 77.0, "village", t),
        ("BETA", 2, "North", 17.0, 81.0, "village", t),
    ], geo.PLACE_SCHEMA)
    got = geo.resolve_candidates(staged, places).collect()
    assert len(got) == 2
    assert len({r.display_name for r in got}) == 1
    assert all(r.km_to_centre == 0 for r in got)


def test_translate_live_appends_each_miss_once(spark, sf001):
    added = jobs.translate_answers_live(spark, sf001)
    misses = jobs.translation_misses(spark, sf001)
    assert added.count() == misses.count()
    assert added.select("source_text").distinct().count() == added.count()
    for r in added.collect():
        assert r.target_text == (r.source_text if r.source_text.isascii()
                                 else None)
    assert translate.latin_passthrough(["abc", "వే"]) == ["abc", None]


def test_second_live_run_sends_nothing(spark, sf001, tmp_path):
    sent = spark.sparkContext.accumulator(0)

    def translator(texts):
        sent.add(len(texts))
        return [None] * len(texts)

    def geocoder(names):
        sent.add(len(names))
        return [[] for _ in names]
    for run in (1, 2):
        jobs.translate_answers_live(spark, sf001, translator,
                                    str(tmp_path / "translations"))
        jobs.geocode_blocks_live(spark, sf001, geocoder,
                                 str(tmp_path / "places"))
        if run == 1:
            first = sent.value
    assert sent.value == first == (
        jobs.translation_misses(spark, sf001).count()
        + jobs.geocode_misses(spark, sf001).count()) > 0


def test_second_monthly_run_sends_nothing(spark, sf0001, tmp_path):
    sent = spark.sparkContext.accumulator(0)

    def translator(texts):
        sent.add(len(texts))
        return [t.upper() if t.isascii() else None for t in texts]

    def geocoder(names):
        # Made-up answers standing in for a geocoding service.
        sent.add(len(names))
        return [[(f"{n}, X", 1.0, 2.0, "village")] if n[0] < "M" else []
                for n in names]
    found = []
    for _ in range(2):
        mart = jobs.monthly_run(spark, sf0001, str(tmp_path),
                                translator=translator, geocoder=geocoder)
        found.append((sent.value, sorted(map(str, mart.collect()))))
    assert found[0] == found[1] and found[0][0] > 0
    plain = spark.read.parquet(f"{tmp_path}/mart")
    assert plain.count() == len(found[0][1])


def test_geocode_live_places_resolve_misses(spark, sf001):
    added = jobs.geocode_blocks_live(spark, sf001)
    misses = {r.BlockName for r in jobs.geocode_misses(spark, sf001).collect()}
    found = {r.query_name for r in added.collect()}
    assert found <= misses
    assert added.where(F.col("candidate_rank") != 1).count() == 0


def test_geocoder_callable_runs_on_executors(spark):
    names = spark.createDataFrame([("A",), ("B",), ("A",)], "BlockName string")

    def fake(batch):
        # Made-up answers standing in for a geocoding service.
        return [[(f"{n}, X", 1.0, 2.0, "village")] if n == "A" else []
                for n in batch]
    rows = geo.call_geocoder(names, fake).collect()
    assert [(r.query_name, r.candidate_rank) for r in rows] == [("A", 1)]


def _haversine(lat1, lon1, lat2, lon2):
    import math
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2)
         * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371.0 * math.asin(min(math.sqrt(h), 1.0))


def test_candidate_resolution_matches_python_iteration(spark, data_root):
    import os
    import statistics
    d = os.path.join(data_root, "sf0.1")
    inp = jobs.Inputs(spark, d)
    home = {r.BlockName: r.DistrictName
            for r in geo.block_districts(inp.staged()).collect()}
    cands = {}
    for r in geo.candidate_places(inp.places).collect():
        if r.name_key in home:
            cands.setdefault(r.name_key, []).append(
                (r.candidate_rank, r.latitude, r.longitude))
    choice = {b: min(c)[0] for b, c in cands.items()}
    for _ in range(10):
        by_rank = {b: {c[0]: c for c in cs} for b, cs in cands.items()}
        new = {}
        for b, cs in cands.items():
            others = [by_rank[o][choice[o]] for o in cands
                      if o != b and home[o] == home[b]]
            if not others:
                new[b] = min(c[0] for c in cs)
                continue
            clat = statistics.median(p[1] for p in others)
            clon = statistics.median(p[2] for p in others)
            new[b] = min(cs, key=lambda c: (_haversine(c[1], c[2], clat, clon),
                                            c[0]))[0]
        if new == choice:
            break
        choice = new
    got = {r.BlockName: r.candidate_rank
           for r in geo.resolve_candidates(inp.staged(), inp.places).collect()}
    assert got == choice


def test_leave_one_out_median(spark):
    import random
    import statistics
    rng = random.Random(5)
    rows = []
    for g in range(6):
        for i in range(rng.randint(1, 9)):
            rows.append((f"g{g}", f"k{g}_{i}", float(rng.randint(0, 20))))
    df = spark.createDataFrame(rows, "g string, k string, v double")
    got = {r.k: r.v_centre for r in
           geo.leave_one_out_median(df, "g", "k", "v").collect()}
    for g, k, _ in rows:
        rest = [v for gg, kk, v in rows if gg == g and kk != k]
        assert got[k] == (statistics.median(rest) if rest else None), k


def test_forecast_backtest(spark, sf001):
    staged = jobs.Inputs(spark, sf001).staged()
    rows = models.backtest_volume(staged, 3).collect()
    assert rows
    for r in rows:
        assert r.months == 3
        assert r.mae >= 0 and r.mean_actual >= 0
    big = max(rows, key=lambda r: r.mean_actual)
    assert big.mae < big.mean_actual


def test_outbreaks_run_until_the_limit_is_reached(spark):
    """Weekly tickets of made-up districts, written out from week 0."""
    import datetime as dt

    from furrow.plans.advice import outbreaks
    weeks = {
        # Limit of week 8 is 1; 9 goes on, 10 only equals the limit.
        "a": [1] * 8 + [6, 2, 1, 0, 9],
        # A surge within an outbreak starts none; the last one runs on.
        "b": [0] * 8 + [5, 30, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 7],
        None: [2] * 8 + [2, 5],
        "quiet": [9] * 20,
    }
    rows = [(name, "rice", dt.date(2023, 1, 2) + dt.timedelta(7 * w + i % 7),
             ["why", "how", None, ""][i % 4])
            for name, counts in weeks.items()
            for w, n in enumerate(counts) for i in range(n)]
    staged = spark.createDataFrame(
        rows, "DistrictName string, Crops string, convertedDate date, "
              "QueryText string")

    def monday(w):
        return dt.date(2023, 1, 2) + dt.timedelta(7 * w)
    got = {tuple(r) for r in outbreaks(staged).collect()}
    assert got == {
        ("a", "rice", monday(8), monday(9), 2, 8, 6, "how"),
        ("a", "rice", monday(12), monday(12), 1, 9, 9, "why"),
        ("b", "rice", monday(8), monday(10), 3, 37, 30, "why"),
        ("b", "rice", monday(22), monday(22), 1, 7, 7, "how"),
        (None, "rice", monday(9), monday(9), 1, 5, 5, "why")}
