"""Session settings and shared scratch locations.

Jobs never choose a machine-local folder on a cluster: anything they write
for themselves (archives of a demo run, streaming checkpoints, lineage cuts)
goes below the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Set in Python processes that spark-submit has started.
SUBMITTED = "PYSPARK_GATEWAY_PORT"


def build_session(master: str = "local[*]", app_name: str = "flightlake",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Whatever an application was submitted with stays as it is; the arguments
    fill in the rest. Adaptive execution re-plans joins and coalesces shuffle
    partitions at run time; skew-join splitting handles a hot carrier or hub
    airport if a dimension ever grows past the broadcast check. The time zone
    is UTC, although every job is written not to depend on it.
    """
    settings = {
        "spark.master": master,
        "spark.app.name": app_name,
        "spark.ui.enabled": "false",
        "spark.driver.memory": driver_memory,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        **(extra or {}),
    }
    if SUBMITTED in os.environ:
        SparkContext._ensure_initialized()
        submitted = SparkConf()
        settings = {key: value for key, value in settings.items() if not submitted.contains(key)}
    return SparkSession.builder.config(map=settings).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job scratch.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    folder of its own; a cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a shared folder; jobs write lineage cuts and "
                "scratch tables there")
        configured = tempfile.mkdtemp(prefix="flightlake-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions for costly work on few bytes, which adaptive execution would put in a single task."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scale_settings(total_cores: int, scanned_bytes: int,
                   target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for a cluster run over ``scanned_bytes`` of input.

    The initial shuffle partition count is chosen so that a shuffle of about
    the scanned size lands near ``target_partition_bytes`` per partition
    (and at least two waves of ``total_cores`` tasks); adaptive execution
    then coalesces small partitions towards the same advisory size and
    splits skewed ones. Scan splits stay at 128 MB so every core gets work.
    """
    partitions = max(2 * total_cores, -(-scanned_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    }
