"""Published tables: whole replacements, replaced slices and stopped runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from furrow import jobs
from furrow.__main__ import main
from furrow.plans import extract, mart, staging
from furrow.sources import files
from furrow.sources.published import publish, read_published

from .compare import bag


SCHEMA = "workbook string, month int, n int"


def put(spark, path, values, replaced=None):
    names = replaced and spark.createDataFrame([(w,) for w in replaced],
                                               "workbook string")
    publish(spark.createDataFrame(values, SCHEMA), str(path), ["month"], names)


def contents(spark, path):
    """The rows as any Parquet reader finds them."""
    plain = spark.read.parquet(str(path)).select("workbook", "month", "n")
    given = read_published(spark, str(path), SCHEMA)
    assert bag(map(tuple, plain.collect())) == bag(
        map(tuple, given.select("workbook", "month", "n").collect()))
    return sorted(map(tuple, plain.collect()), key=str)


def test_workbooks_are_replaced_whole(spark, tmp_path):
    path = tmp_path / "table"
    put(spark, path, [("01/a b", 1, 1), ("01/a b", 2, 2), ("02/b%", 1, 3),
                      ("c", None, 4)])
    kept = {f: f.stat().st_mtime_ns for f in path.glob("workbook=c/**/*")}
    for _ in range(2):    # one month of a goes, b is emptied, a row repeats
        put(spark, path, [("01/a b", 1, 9), ("01/a b", 1, 9)],
            ["01/a b", "02/b%"])
        assert contents(spark, path) == [("01/a b", 1, 9), ("01/a b", 1, 9),
                                         ("c", None, 4)]
    assert {f: f.stat().st_mtime_ns
            for f in path.glob("workbook=c/**/*")} == kept
    put(spark, path, [("01/a b", 3, 5)], ["01/a b"])     # to another month
    assert contents(spark, path) == [("01/a b", 3, 5), ("c", None, 4)]
    put(spark, path, [("d", 1, 1)])
    assert contents(spark, path) == [("d", 1, 1)]
    put(spark, path, [])
    assert contents(spark, path) == []


def test_a_stopped_run_changes_nothing(spark, tmp_path):
    put(spark, tmp_path, [("a", 1, 1), ("b", 1, 2)])
    rows = spark.createDataFrame([("a", 1, 7), ("b", 2, 0)], SCHEMA)
    failing = rows.withColumn("n", F.expr(
        "if(n = 0, raise_error('stopped'), n)").cast("int"))
    with pytest.raises(Exception, match="stopped"):
        publish(failing, str(tmp_path), ["month"])
    assert contents(spark, tmp_path) == [("a", 1, 1), ("b", 1, 2)]
    publish(rows, str(tmp_path), ["month"])
    assert contents(spark, tmp_path) == [("a", 1, 7), ("b", 2, 0)]


def test_published_and_set_aside_tickets_add_up(spark, sf0001, tmp_path):
    place = str(tmp_path)
    for _ in range(2):
        published = jobs.publish_mart(spark, sf0001, place).count()
        aside = mart.read_set_aside(spark, f"{place}/set_aside")
        staged = staging.read_staging(spark, f"{place}/staging").count()
        assert published + aside.count() == staged
        assert aside.where("size(reasons) = 0").isEmpty()
        assert not aside.isEmpty()


def test_oversized_slice_is_reported_and_others_land(spark, sf0001, tmp_path,
                                                     caplog):
    inp = jobs.Inputs(spark, sf0001)
    slices = extract.backfill_slices(inp.districts, 6, 12, 2024)
    sizes = {r.workbook: r.rows for r in jobs.workbook_manifest(
        spark, sf0001).collect()}
    most = sorted(sizes.values())[-2]
    landed = extract.land(spark, inp.bodies, slices, f"{tmp_path}/workbooks",
                          f"{tmp_path}/reports", most)
    fits = {w: n for w, n in sizes.items() if n <= most}
    assert {r.workbook: r.rows for r in landed.manifest.collect()} == fits
    assert landed.oversized.count() == len(sizes) - len(fits) == 1
    assert "not landed" in caplog.text
    report = extract.land_replies(spark, inp.bodies, slices,
                                  f"{tmp_path}/again", f"{tmp_path}/replies",
                                  most=most)
    assert report.where("fetch_id is not null").count() == len(sizes)
    assert extract.landed_in_folder(spark, f"{tmp_path}/again").count() == \
        len(fits)


def test_command_line_keeps_the_mart_when_the_gate_fails(spark, sf0001,
                                                         tmp_path):
    place = str(tmp_path / "mart")
    good = jobs.Inputs(spark, sf0001).mart(
        keep=("workbook",)).limit(3)
    mart.write_mart(good, place)
    before = bag(map(tuple, mart.read_mart(spark, place).collect()))
    assert main(["build_mart", sf0001, "--out", place]) == 1
    assert bag(map(tuple, mart.read_mart(spark, place).collect())) == before


@pytest.mark.parametrize("name", [
    "N.A", "two\nlines", "two\r\nlines", 'a "quoted" name', "back\\slash",
    " padded\t", "comma, name", "\\", '"'])
def test_block_file_keeps_names(spark, tmp_path, name):
    path = str(tmp_path / "blocks")
    blocks = spark.createDataFrame(
        [(name, 17.123456789, None), ("other", None, 81.5)],
        "BlockName string, latitude double, longitude double")
    assert files.write_blocks_csv(blocks, path) == 2
    assert bag(map(tuple, files.read_blocks_csv(spark, path).collect())) == \
        bag([(name, 17.123456789, None), ("other", None, 81.5)])


def test_half_written_block_file_is_replaced(spark, tmp_path):
    path = tmp_path / "blocks"
    (path / "_temporary").mkdir(parents=True)
    blocks = spark.createDataFrame(
        [("a", 1.0, 2.0)], "BlockName string, latitude double, longitude double")
    assert files.write_blocks_csv(blocks, str(path)) == 1
    assert files.write_blocks_csv(blocks, str(path)) == 0
