"""A keyed result table that a streaming query keeps up to date, exactly once.

Each micro-batch writes the table's next version to a new folder
``root/batch=<id>/attempt=<uuid>``. Spark marks a finished write with
``_SUCCESS``; a batch replayed after a failure writes another attempt of the
same version, computed from the same inputs, and nothing is ever deleted.
Readers take a completed attempt of the newest batch. Together with the
query's checkpoint this gives exactly-once results across restarts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flightlake.sources import fs

PREFIX = "batch"
ATTEMPT = "attempt"


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}={batch_id:012d}"


def new_attempt(root: str, batch_id: int) -> str:
    """A fresh folder for one attempt at writing version ``batch_id``."""
    return f"{_batch_path(root, batch_id)}/{ATTEMPT}={uuid.uuid4().hex}"


def completed_attempt(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """A completed attempt of version ``batch_id`` (the first by name), if any."""
    base = _batch_path(root, batch_id)
    for attempt in fs.partition_values(spark, base, ATTEMPT):
        path = f"{base}/{ATTEMPT}={attempt}"
        if fs.exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with at least one completed attempt, ascending."""
    return sorted(int(v) for v in fs.partition_values(spark, root, PREFIX)
                  if completed_attempt(spark, root, int(v)) is not None)


def version_path(spark: SparkSession, root: str, batch_id: int) -> str:
    path = completed_attempt(spark, root, batch_id)
    if path is None:
        raise FileNotFoundError(f"no completed version {batch_id} below {root}")
    return path


def latest_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    earlier = [v for v in committed_versions(spark, root) if v < batch_id]
    return earlier[-1] if earlier else None


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest completed version, or an empty table of ``schema``."""
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(spark, root, versions[-1]))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("errorifexists").parquet(new_attempt(root, batch_id))


def replace_each_batch(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer for complete-mode output: each batch is the whole table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, root, batch_id)
    return write


def upsert_each_batch(root: str, keys: list[str], schema) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer for update-mode output: changed keys replace their rows.

    Version ``b`` is the latest completed version before ``b`` with the
    batch's keys replaced, so a replay of batch ``b`` yields the same version.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous_id = latest_before(spark, root, batch_id)
        if previous_id is not None:
            previous = spark.read.schema(schema).parquet(version_path(spark, root, previous_id))
            merged = previous.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        else:
            merged = batch
        write_version(merged, root, batch_id)
    return write
