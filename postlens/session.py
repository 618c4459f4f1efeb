"""Session settings and shared storage for jobs.

Jobs that must cut lineage or store intermediate tables write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  Only a local
session without that setting gets a private temporary folder, which is what
tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "postlens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


# Settings for a cluster job over a large archive: adaptive execution sizes
# shuffles from measured map output and splits skewed join partitions, scan
# splits stay near one HDFS/object-store block, and shuffle partitions start
# high enough that a partition fits an executor core's memory at 100 TB.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 200, maximum: int = 200_000) -> int:
    """Initial shuffle partitions for a job reading ``input_bytes``.

    Adaptive execution coalesces small partitions afterwards, so the start
    value errs high: one partition per ``partition_bytes`` of input.
    """
    return max(minimum, min(maximum, -(-input_bytes // partition_bytes)))


def apply_cluster_settings(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Apply ``CLUSTER_SETTINGS`` (and a shuffle width for ``input_bytes``) to a session."""
    for key, value in CLUSTER_SETTINGS.items():
        spark.conf.set(key, value)
    if input_bytes:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    context).  A local session without one gets a fresh temporary folder; a
    cluster session without one is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
