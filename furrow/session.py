"""Session helpers: recommended settings and a shared work folder per run."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE re-plans joins from runtime sizes
# (broadcast when a side turns out small, split skewed partitions), and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}

_shipped: set[str] = set()


def build_session(master: str | None = None, app_name: str = "furrow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that
    Python tasks can import it whatever is installed there."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="furrow-"), "furrow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as Python file access in tasks needs it: Spark takes a path
    without a scheme to lie in the cluster's default storage, so that is named
    unless it is the local disk."""
    default = spark._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(
        spark._jsc.hadoopConfiguration())
    if default.getScheme() == "file" or not path.startswith("/"):
        return path
    return f"{default.getScheme()}://{default.getAuthority() or ''}{path}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor sees, and a session
    without it is an error.  Only a local session without one gets a fresh
    local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to storage shared by "
                             "all executors")
        root = tempfile.mkdtemp(prefix="furrow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return qualified(spark, root)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/furrow-runs/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def scale_conf(input_bytes: int, executor_cores: int = 8,
               executors: int = 1, target_partition_mb: int = 256) -> dict:
    """Settings sized to the input volume.

    Shuffle partitions start at about one per ``target_partition_mb`` of
    input (at least two waves of the cluster's cores) and AQE coalesces
    them to the advisory size at run time; scan splits use the same size,
    and skewed partitions over five times the median (and over the
    advisory size) are split.  For 100 TB on 1000 eight-core executors this
    gives about 400k initial shuffle partitions, coalesced by AQE.
    """
    target = target_partition_mb * 1024 * 1024
    cores = max(executor_cores * executors, 1)
    partitions = max(-(-int(input_bytes) // target), 2 * cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes":
            str(target),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def apply_scale_conf(spark: SparkSession, input_bytes: int,
                     executor_cores: int = 8, executors: int = 1) -> dict:
    """Set :func:`scale_conf` on a running session (SQL settings only)."""
    conf = scale_conf(input_bytes, executor_cores, executors)
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf
