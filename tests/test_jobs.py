"""Jobs whose results are checked by rules rather than reference SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from furrow import jobs
from furrow.plans import models

from .compare import bag


def test_approximate_distinct_within_five_percent(spark, sf001):
    staged = jobs.Inputs(spark, sf001).staged()
    exact = {r.DistrictName: r.n for r in staged.groupBy("DistrictName")
             .agg(F.count_distinct("QueryText").alias("n")).collect()}
    for r in jobs.approx_distinct_questions(spark, sf001).collect():
        assert abs(r.distinct_questions - exact[r.DistrictName]) <= \
            0.05 * exact[r.DistrictName]


def test_daily_quantiles_rank_tolerance(spark, sf001):
    staged = jobs.Inputs(spark, sf001).staged()
    daily = (staged.where(F.col("convertedDate").isNotNull())
             .groupBy("DistrictName", "convertedDate").count().collect())
    lists = {}
    for r in daily:
        lists.setdefault(r.DistrictName, []).append(r["count"])
    for r in jobs.approx_daily_volume_quantiles(spark, sf001).collect():
        values = sorted(lists[r.DistrictName])
        n = len(values)
        assert r.days == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = -(-int(p * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_query_type_model_accuracy(spark, sf001, tmp_path):
    staged = jobs.Inputs(spark, sf001).staged()
    model = models.train_query_type(staged, str(tmp_path / "model"))
    assert model.holdout_accuracy >= 0.7
    filled = models.fill_query_type(staged, model)
    labels = set(model.labels)
    assert all(r.predicted_type in labels for r in filled.collect())
    todo = staged.where(F.col("QueryType").isNull()
                        & (F.col("QueryText") != "")).count()
    assert filled.count() == todo


def test_upsert_replaces_whole_slices_and_is_repeatable(spark, sf001):
    inp = jobs.Inputs(spark, sf001)
    merged = jobs.staging_slice_upsert(spark, sf001)
    records, names = jobs._new_extracts(inp)
    new_names = {r.workbook for r in names.collect()}
    old = inp.staged()
    kept = old.where(~F.col("workbook").isin(list(new_names)))
    want = kept.unionByName(inp.staged(records))
    assert bag(map(tuple, merged.collect())) == bag(map(tuple,
                                                        want.collect()))


def test_backfill_resume_skips_landed(spark, sf001):
    rows = jobs.backfill_resume(spark, sf001)
    landed = {r.workbook for r in jobs.Inputs(spark, sf001).raw
              .select("workbook").distinct().collect()}
    assert not ({r.workbook for r in rows.select("workbook").collect()}
                & landed)
    full = jobs.extract_backfill(spark, sf001)
    assert rows.count() == full.where(
        ~F.col("workbook").isin(list(landed))).count()


def test_refresh_keeps_row_count_rule(spark, sf001):
    inp = jobs.Inputs(spark, sf001)
    mart = jobs.refresh_mart(spark, sf001)
    records, names = jobs._new_extracts(inp)
    replaced = inp.raw.where(F.col("workbook").isin(
        [r.workbook for r in names.collect()])).count()
    assert mart.count() == inp.raw.count() - replaced + records.count()


def test_build_blocks_is_create_only(spark, sf001, tmp_path):
    path = str(tmp_path / "blocks")
    first = jobs.build_blocks(spark, sf001, path=path).count()
    assert first > 0
    again = jobs.build_blocks(spark, sf001, path=path).count()
    assert again == first
    import pytest
    from furrow.sources import files
    with pytest.raises(FileExistsError):
        files.write_blocks_csv(spark.createDataFrame(
            [], "BlockName string, latitude double, longitude double"),
            path, if_exists="error")


def test_geo_outliers_far_block(spark):
    from furrow.plans.geo import geo_outliers
    staged = spark.createDataFrame(
        [("a", "d1"), ("b", "d1"), ("c", "d1"), ("far", "d1")],
        "BlockName string, DistrictName string")
    blocks = spark.createDataFrame(
        [("a", "A", 17.0, 81.0), ("b", "B", 17.1, 81.1),
         ("c", "C", 17.2, 81.0), ("far", "FAR", 19.5, 79.0)],
        "block_key string, blocks string, latitude double, longitude double")
    out = [r.blocks for r in geo_outliers(staged, blocks).collect()]
    assert out == ["FAR"]


def test_heavy_hitters_on_staged_answers(spark, sf001):
    staged = jobs.Inputs(spark, sf001).staged()
    answered = staged.where(F.col("kcc").isNotNull() & (F.col("kcc") != ""))
    n = answered.count()
    exact = {r.kcc: r["count"] for r in answered.groupBy("kcc").count()
             .collect()}
    got = {r.kcc: r.tickets for r in
           jobs.heavy_hitter_answers(spark, sf001).collect()}
    assert {k for k, c in exact.items() if c >= 0.005 * n} <= set(got)
    for k, est in got.items():
        assert exact[k] >= 0.004 * n
        assert exact[k] - 0.001 * n <= est <= exact[k]


def test_backfill_resume_twice_lands_nothing(spark, sf001, tmp_path):
    folder = str(tmp_path / "landing")
    first = jobs.backfill_resume(spark, sf001, folder=folder).count()
    assert first > 0
    assert jobs.backfill_resume(spark, sf001, folder=folder).count() == 0


def test_refresh_resumes_from_landing_folder(spark, sf001, tmp_path):
    folder = str(tmp_path / "landing")
    once = jobs.refresh_mart(spark, sf001, folder=folder)
    again = jobs.refresh_mart(spark, sf001, folder=folder)
    assert bag(map(tuple, once.collect())) == bag(map(tuple, again.collect()))


def test_reversed_backfill_lands_nothing(spark, sf001):
    assert jobs.extract_backfill(spark, sf001, 9, 6, 2024).count() == 0


def test_extract_month_without_good_fetch_fails(spark, sf001):
    import pytest
    from furrow.plans.extract import NoGoodFetch
    with pytest.raises(NoGoodFetch, match="DistrictCd=0399"):
        jobs.extract_month(spark, sf001, "0399", "2024", "7")


def test_mart_publish_round_trip_and_gate(spark, sf001, tmp_path):
    import pytest
    from furrow.operators.quality import GateFailed
    from furrow.plans import mart as mart_plan
    inp = jobs.Inputs(spark, sf001)
    staged = inp.staged()
    clean_rows = staged.where(F.col("createdTime").isNotNull()
                              & F.col("BlockName").isNotNull()
                              & F.col("Crops").isNotNull())
    rows = inp.mart(clean_rows)
    path = str(tmp_path / "mart")
    assert mart_plan.publish_mart(
        clean_rows, inp.points, inp.mart(clean_rows, ("workbook",)), path)
    back = mart_plan.read_mart(spark, path)
    assert bag(map(tuple, back.collect())) == bag(map(tuple, rows.collect()))
    assert back.where(F.col("year").isNull()).count() == \
        rows.where(F.col("year").isNull()).count() > 0
    before = back.count()
    with pytest.raises(GateFailed):
        mart_plan.publish_mart(staged, inp.points, inp.mart(staged), path)
    assert mart_plan.read_mart(spark, path).count() == before


def test_stage_from_workbook_folder(spark, sf001, tmp_path):
    from furrow.plans.staging import stage_folder
    from furrow.schemas import TICKET_FIELDS
    from furrow.sources.workbook import write_workbooks
    inp = jobs.Inputs(spark, sf001)
    folder = str(tmp_path / "extracts")
    write_workbooks(inp.raw, folder, TICKET_FIELDS).collect()
    staged = stage_folder(spark, folder, inp.lookup(), str(tmp_path / "st"))
    assert bag(map(tuple, staged.collect())) == bag(map(tuple,
                                                        inp.staged().collect()))


def test_mart_from_stored_files(spark, sf001, tmp_path):
    from furrow.operators.calendar import build_calendar
    from furrow.plans import mart as mart_plan
    from furrow.plans import staging
    from furrow.sources import files
    inp = jobs.Inputs(spark, sf001)
    st = str(tmp_path / "staging")
    staging.write_staging(inp.staged(), st)
    csv = str(tmp_path / "blocks")
    # The block file as the archived CSV would hold it: text lines,
    # including a repeated header and N.A coordinates.
    points = inp.points.select("BlockName", "latitude", "longitude")
    (points.write.option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(csv))
    cal = str(tmp_path / "calendar")
    files.write_calendar_avro(build_calendar(spark), cal)
    rows = mart_plan.build_mart_from_files(spark, st, csv, cal,
                                           str(tmp_path / "mart"),
                                           strict=False)
    assert bag(map(tuple, rows.collect())) == bag(map(tuple,
                                                      inp.mart().collect()))


def test_approximate_distinct_answers_within_five_percent(spark, sf001):
    staged = jobs.Inputs(spark, sf001).staged()
    d = F.col("convertedDate")
    exact = {(r.y, r.m): r.n for r in staged.where(F.col("kcc") != "")
             .groupBy(F.year(d).alias("y"), F.month(d).alias("m"))
             .agg(F.count_distinct("kcc").alias("n")).collect()}
    for r in jobs.approx_distinct_answers_per_month(spark, sf001).collect():
        want = exact.get((r.year, r.month), 0)
        assert abs(r.distinct_answers - want) <= 0.05 * want


def test_calendar_avro_keeps_logical_type(spark, sf001):
    import glob
    from furrow.session import local_path
    df = jobs.build_calendar(spark, sf001)
    assert df.count() == 1461
    path = df.inputFiles()[0]
    folder = local_path(path).rsplit("/", 1)[0]
    data = open(glob.glob(f"{folder}/*.avro")[0], "rb").read(4096)
    assert b'"logicalType":"datetime2"' in data
    assert b'"name":"calender"' in data


def test_mart_extra_columns(spark, sf001):
    from furrow.plans import mart as mart_plan
    inp = jobs.Inputs(spark, sf001)
    staged = inp.staged()
    rows = mart_plan.join_dimensions(staged, inp.blocks(), inp.calendar(),
                                     extra_columns=("BlockName",
                                                    "createdHour"))
    assert rows.columns[-2:] == ["BlockName", "createdHour"]
    assert rows.count() == staged.count()
