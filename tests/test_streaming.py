"""Streaming landing: arrival in two parts, restarts and replacement."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from furrow import jobs
from furrow.session import run_folder
from furrow.streaming import landing

from .compare import bag


def test_stream_in_two_parts_equals_batch(spark, sf001):
    inp = jobs.Inputs(spark, sf001)
    bodies = inp.bodies
    root = run_folder(spark, "stream-test")
    src = f"{root}/incoming"
    cut = bodies.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)
                     .alias("m")).collect()[0].m
    early = bodies.where(F.unix_micros("fetched_at") <= cut)
    late = bodies.where(F.unix_micros("fetched_at") > cut)
    early.write.parquet(f"{src}/part1")
    known = inp.raw.select(F.lower(F.trim("BlockName")).alias("BlockName"))
    stream = landing.read_fetch_stream(spark, f"{src}/*", bodies.schema,
                                       glob="*.parquet")
    out = f"{root}/out"
    landing.run_landing(spark, stream, out, inp.lookup(), known)
    first_alerts = landing.alerts(spark, out).count()
    late.write.parquet(f"{src}/part2")
    stream = landing.read_fetch_stream(spark, f"{src}/*", bodies.schema,
                                       glob="*.parquet")
    # Later batches use the stored names and never read the extracts again.
    known = known.select(F.raise_error(F.lit("read again")).cast("string")
                         .alias("BlockName"))
    landing.run_landing(spark, stream, out, inp.lookup(), known)
    # A restart with nothing new changes nothing.
    landing.run_landing(spark, stream, out, inp.lookup(), known)
    batch = jobs.extract_backfill(spark, sf001, 1, 12, 2024)
    streamed = landing.landed_rows(spark, out)
    assert bag(map(tuple, streamed.collect())) == bag(map(tuple,
                                                          batch.collect()))
    staged = landing.staged_rows(spark, out)
    assert staged.count() == streamed.count()
    alerts = landing.alerts(spark, out)
    names = [r.BlockName for r in alerts.collect()]
    assert len(names) == len(set(names)) >= first_alerts
    assert os.path.isdir(f"{out}/failures")


def test_stream_views_match_batch_rules(spark, sf001):
    hourly = jobs.stream_hourly_block_counts(spark, sf001)
    staged = jobs.stream_stage_tickets(spark, sf001)
    want = landing.hourly_block_counts(staged)
    assert bag(map(tuple, hourly.collect())) == bag(map(tuple, want.collect()))
    daily = jobs.stream_daily_query_type_counts(spark, sf001)
    assert daily.agg(F.sum("tickets")).collect()[0][0] == staged.count()


def test_overdue_months_alarm_once_across_restarts(spark, tmp_path):
    import datetime as dt

    from furrow.streaming import overdue
    good = '{"Response": "ok", "data": []}'

    def fetch(i, month, day, status=200, year="2024"):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        return i, "01", year, month, status, at, good
    schema = ("fetch_id long, DistrictCd string, Year string, Month string, "
              "status int, fetched_at timestamp, body string")
    parts = [
        # March came late, June at once; nobody asked for April and May.
        [fetch(1, "3", 80), fetch(2, "03", 91, 503), fetch(3, "3", 97)],
        [fetch(4, "6", 182), fetch(5, "13", 400), fetch(6, "x", 400)],
        [fetch(7, "4", 183)],
    ]
    seen = []
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{tmp_path}/in/part{i}")
        stream = landing.read_fetch_stream(spark, f"{tmp_path}/in/*",
                                           spark.createDataFrame([], schema)
                                           .schema)
        overdue.watch_slices(spark, stream, f"{tmp_path}/out", 5)
        seen.append(sorted((r.month, r.due_at) for r in overdue.alarms(
            spark, f"{tmp_path}/out").collect()))
    march, april, may = ((m, dt.datetime(2024, m + 1, 6)) for m in (3, 4, 5))
    assert seen == [[march], [march, april, may], [march, april, may]]
    got = {r.month: tuple(r)[4:] for r in overdue.overdue_slices(
        spark, f"{tmp_path}/out", 5).collect()}
    assert got == {3: (2, "http_error", parts[0][2][5]),
                   4: (0, None, parts[2][0][5]), 5: (0, None, None)}


def test_replaced_table_is_read_again(spark, sf0001, tmp_path):
    import shutil
    bodies = spark.read.parquet(f"{sf0001}/api_bodies.parquet")
    bodies.where("fetch_id % 2 = 0").coalesce(1).write.parquet(
        f"{tmp_path}/half")
    (half,) = (tmp_path / "half").glob("*.parquet")
    data = tmp_path / "data"
    data.mkdir()
    for source in (half, f"{sf0001}/api_bodies.parquet"):
        shutil.copy(source, data / "api_bodies.parquet")
        (data / ".api_bodies.parquet.crc").unlink(missing_ok=True)
        health = jobs.stream_fetch_health(spark, str(data))
        assert health.agg(F.sum("fetches")).first()[0] == \
            spark.read.parquet(str(source)).count()


def test_landing_holds_no_whole_responses(spark, tmp_path):
    """Responses made up for the test, one of them long, some without records."""
    import datetime as dt
    import json

    record = {"BlockName": "x", "CreatedOn": "2024-01-02T03:04:05",
              "KccAns": "".join(map(chr, range(0x0C05, 0x0C39))) * 20}
    data = {1: [record] * 500, 2: [], 3: None, 4: [None, record]}
    rows = [(i, "01", "2024", str(i), 200, dt.datetime(2024, 9, i),
             json.dumps({"Response": "ok", "data": d})) for i, d in data.items()]
    rows.append((5, "01", "2024", "5", 200, dt.datetime(2024, 9, 5), "{"))
    bodies = spark.createDataFrame(
        rows, "fetch_id long, DistrictCd string, Year string, Month string, "
        "status int, fetched_at timestamp, body string")
    bodies.write.parquet(f"{tmp_path}/in")
    lookup = spark.createDataFrame([], "source_key string, target_text string")
    held = []

    def publish(staged, slices):
        held.append(sum(r.memSize() + r.diskSize() for r in
                        spark.sparkContext._jsc.sc().getRDDStorageInfo()))
        assert slices.count() == 4
    out = f"{tmp_path}/out"
    landing.run_landing(
        spark, landing.read_fetch_stream(spark, f"{tmp_path}/in", bodies.schema),
        out, lookup, spark.createDataFrame([], "BlockName string"),
        publish=publish)
    assert max(held) < len(rows[0][-1]) / 10
    assert landing.staged_rows(spark, out).count() == 502
    assert [tuple(r)[0::2] for r in landing.current_hourly_counts(
        spark, out).collect()] == [("x", 501)]
    assert [r.fetch_id for r in spark.read.parquet(f"{out}/failures").collect()] \
        == [5]
    assert len(list((tmp_path / "out/workbooks").rglob("*.xlsx"))) == 4


class _Crash(RuntimeError):
    pass


def test_restart_after_crash_is_exactly_once(spark, sf001):
    from furrow.streaming.landing import SliceLander

    inp = jobs.Inputs(spark, sf001)
    bodies = inp.bodies
    root = run_folder(spark, "stream-crash")
    src = f"{root}/incoming"
    bodies.write.parquet(f"{src}/part1")
    known = inp.raw.select(F.lower(F.trim("BlockName")).alias("BlockName"))
    out = f"{root}/out"

    class CrashAfterWrites(SliceLander):
        """Writes everything for the batch, then fails before the stream
        records the batch as done (a lost driver or executor)."""

        def __call__(self, batch, batch_id):
            super().__call__(batch, batch_id)
            raise _Crash("lost after writing")

    stream = landing.read_fetch_stream(spark, f"{src}/*", bodies.schema)
    query = (stream.writeStream
             .foreachBatch(CrashAfterWrites(out, inp.lookup(), known))
             .option("checkpointLocation", f"{out}/_checkpoints/landing")
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert query.exception() is not None
    assert "lost after writing" in str(query.exception())
    # Restart on the same checkpoint with the normal handler.
    stream = landing.read_fetch_stream(spark, f"{src}/*", bodies.schema)
    landing.run_landing(spark, stream, out, inp.lookup(), known)
    batch = jobs.extract_backfill(spark, sf001, 1, 12, 2024)
    assert bag(map(tuple, landing.landed_rows(spark, out).collect())) == \
        bag(map(tuple, batch.collect()))
    staged = landing.staged_rows(spark, out)
    assert staged.count() == batch.count()
    names = [r.BlockName for r in landing.alerts(spark, out).collect()]
    assert len(names) == len(set(names))
