"""A live-flight state table keyed by flight id, merged batch by batch.

The merge is a join-free aggregation: the current state and the new batch
are unioned and reduced per flight_id, keeping the row with the greatest
``snapshot_ts`` and the least ``first_seen``. That reduction is
associative, commutative and idempotent, so batches may arrive in any
order, a late batch of older fetches never overwrites newer rows, and
merging the same batch twice changes nothing.

Each merged state is written as a new version of the table; the write cuts
the lineage, so a long run of merges never grows a plan, and a lost
executor only recomputes the current merge.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake import schemas

STATE = T.StructType([*schemas.FLIGHTS.fields, T.StructField("first_seen", schemas.TS)])
STATE_COLUMNS = STATE.fieldNames()


def as_state(batch: DataFrame) -> DataFrame:
    """Flight rows in state form: every column plus ``first_seen``."""
    return batch.select(*schemas.FLIGHTS.fieldNames(), F.col("snapshot_ts").alias("first_seen"))


def merge(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The state after merging ``batch``: newest row per flight, earliest first sighting."""
    rows = as_state(batch) if state is None else state.select(*STATE_COLUMNS).unionByName(as_state(batch))
    others = [c for c in schemas.FLIGHTS.fieldNames() if c not in ("flight_id", "snapshot_ts")]
    newest = F.max(F.struct("snapshot_ts", *others)).alias("_n")
    reduced = rows.groupBy("flight_id").agg(newest, F.min("first_seen").alias("first_seen"))
    return reduced.select("flight_id", *[F.col(f"_n.{c}").alias(c) for c in schemas.FLIGHTS.fieldNames()
                                         if c != "flight_id"], "first_seen").select(*STATE_COLUMNS)


def merge_batches(spark: SparkSession, batches: Iterable[DataFrame], table_path: str) -> DataFrame:
    """Merge ``batches`` in turn into the state table stored below ``table_path``.

    Version ``v`` of the table lives in ``table_path/version=v``; the
    returned frame reads the last version written, or is empty without any batch.
    """
    state = None
    version = 0
    for batch in batches:
        merged = merge(state, batch)
        target = f"{table_path.rstrip('/')}/version={version}"
        merged.write.mode("errorifexists").parquet(target)
        state = spark.read.schema(STATE).parquet(target)
        version += 1
    if state is None:
        return spark.createDataFrame([], STATE)
    return state


CURRENT_FLIGHT_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM flights)
, r AS (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY snapshot_ts DESC) AS q,
               min(snapshot_ts) OVER (PARTITION BY flight_id) AS first_seen FROM d)
SELECT * EXCLUDE (q) FROM r WHERE q = 1"""
