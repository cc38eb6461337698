"""Session settings, shipping the package, and the command line."""

from __future__ import annotations


def test_scale_conf_sizes_partitions():
    from furrow.session import scale_conf
    big = scale_conf(100 * 1024 ** 4, executor_cores=8, executors=1000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = scale_conf(10 * 1024 ** 2, executor_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_command_line_lists_and_runs(spark, sf0001, capsys):
    from furrow.__main__ import job_names, main
    names = job_names()
    assert {"build_mart", "stage_tickets", "stream_land_slices"} <= set(names)
    assert main(["null_gate", sf0001, "--rows", "4"]) == 0
    assert "createdTime" in capsys.readouterr().out


def test_tasks_import_the_package_without_a_python_path(sf0001, tmp_path):
    """A session of its own, started in another folder by a process that finds
    the package only by itself."""
    import os
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = f"""
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from furrow import jobs
spark = SparkSession.builder.master("local[2]").config(
    "spark.ui.enabled", "false").config(
    "spark.sql.shuffle.partitions", "2").getOrCreate()
print("rows", jobs.workbook_roundtrip(spark, {sf0001!r}).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=600)
    assert "rows " in done.stdout, done.stderr[-2000:]


def test_paths_lie_in_the_default_storage(spark):
    from furrow.session import qualified
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    assert qualified(spark, "/work/a") == "/work/a"
    try:
        conf.set("fs.defaultFS", "hdfs://names:8020")
        assert qualified(spark, "/work/a") == "hdfs://names:8020/work/a"
        assert qualified(spark, "s3a://b/a") == "s3a://b/a"
    finally:
        conf.set("fs.defaultFS", before)
