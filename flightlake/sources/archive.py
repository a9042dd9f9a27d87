"""The hour-partitioned archive of fetches.

Each landed row carries its fetch instant ``snapshot_ts`` plus two
partition keys derived from it in UTC: ``snapshot_date`` ('yyyy-MM-dd') and
``snapshot_hour`` ('00'..'23'). Both are strings and are always read back
with the declared schema, so '07' stays '07' instead of being inferred as
the integer 7. Landing appends: a second run in the same hour adds files to
the existing partition and never replaces it.

Because the partition keys are a function of ``snapshot_ts``, the fetch
with the greatest instant always lies in the greatest partition, also when
its rows were landed late. Reads of one fetch therefore touch one or two
partitions only.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake import schemas
from flightlake.functions import clock
from flightlake.operators.joins import sized_partitions, source_bytes
from flightlake.sources import fs

DATE, HOUR = schemas.PARTITION_COLUMNS
STREAM_LOG = "_spark_metadata"
ATTEMPT = "attempt"
# Rewritten versions of an archive, in a folder inside it that plain readers skip.
VERSIONS, VERSION = "_versions", "version"
# About the size of the files that a compaction writes, for an hour with more rows than that.
FILE_BYTES = 16 << 20


def stamp(df: DataFrame) -> DataFrame:
    """Add the UTC partition keys of each row's ``snapshot_ts``."""
    return df.withColumns({DATE: clock.date_key("snapshot_ts"), HOUR: clock.hour_key("snapshot_ts")})


def instant_literal(instant: dt.datetime):
    """A timestamp literal for an aware datetime, independent of the session zone."""
    if instant.tzinfo is None:
        raise ValueError("the fetch instant must be timezone-aware (UTC)")
    micros = int(round(instant.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def stamp_fetch(df: DataFrame, instant: dt.datetime) -> DataFrame:
    """Stamp every row of one fetch of a listing with the fetch instant and its keys."""
    return stamp(df.withColumn("snapshot_ts", instant_literal(instant)))


def current(spark: SparkSession, path: str) -> str:
    """The folder that holds the archive at ``path`` now: its newest finished rewrite, or ``path`` itself."""
    versions = f"{path.rstrip('/')}/{VERSIONS}"
    for version in reversed(fs.partition_values(spark, versions, VERSION)):
        if done := compacted(spark, f"{versions}/{VERSION}={version}"):
            return done
    return path


def append(df: DataFrame, path: str) -> None:
    """Append stamped rows to the archive at ``path``, partitioned by date and hour.

    Rows are rebalanced on the partition keys first, so each hour folder is
    written by few tasks instead of every task writing a small file into
    every hour; adaptive execution splits an hour that is too large for one
    task and merges hours that are small, so file sizes stay even.

    A folder that a stream lands into can't be appended to: readers of such a
    folder see only the files in the stream's log.
    """
    if fs.exists(df.sparkSession, f"{path.rstrip('/')}/{STREAM_LOG}"):
        raise ValueError(f"{path} belongs to a stream; land these rows through it, or into another folder")
    (df.hint("rebalance", DATE, HOUR).write.mode("append").partitionBy(DATE, HOUR)
     .parquet(current(df.sparkSession, path)))


def read(spark: SparkSession, path: str, schema: T.StructType = schemas.FLIGHTS_ARCHIVE) -> DataFrame:
    """The archive, after its last compaction, with its declared schema; partition keys stay strings."""
    return spark.read.schema(schema).parquet(current(spark, path))


def compacted(spark: SparkSession, out: str) -> str | None:
    """The finished rewrite below ``out`` (the first by name), if any."""
    for attempt in fs.partition_values(spark, out, ATTEMPT):
        path = f"{out.rstrip('/')}/{ATTEMPT}={attempt}"
        if fs.exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def distinct_by_hour(archive: DataFrame, hours: int) -> DataFrame:
    """Each distinct row once, every hour in as few tasks as its size allows, after a single shuffle.

    Copies of a row lie in the same hour and get the same number within it. So the
    shuffle that gathers an hour for its files also brings copies together.
    """
    files = -(-source_bytes(archive) // (max(1, hours) * FILE_BYTES))
    number = F.pmod(F.xxhash64(*(name for name in archive.columns if name not in (DATE, HOUR))), F.lit(files))
    return archive.withColumn("_file", number).repartition(sized_partitions(archive), DATE, HOUR, "_file").distinct().drop("_file")


def compact(spark: SparkSession, path: str, out: str | None = None,
            schema: T.StructType = schemas.FLIGHTS_ARCHIVE) -> str:
    """Rewrite the archive at ``path`` without repeated rows and in few files per hour; returns where.

    Without ``out`` the rewrite becomes the archive: everything that reads or appends
    to ``path`` goes on with it. Don't land rows meanwhile, they would stay behind.
    With ``out``, that folder gets a copy and the archive stays as it is.

    Every attempt writes a folder of its own, and only one that Spark has marked as
    finished counts. So a stopped run leaves nothing that a reader could take for the
    archive, and running again completes it. Nothing is removed: the old files stay
    until their owner removes them.
    """
    if out is None:
        if fs.exists(spark, f"{path.rstrip('/')}/{STREAM_LOG}"):
            raise ValueError(f"{path} belongs to a stream, which would go on landing rows beside a rewrite; give a folder for it")
        versions = f"{path.rstrip('/')}/{VERSIONS}"
        finished = [v for v in fs.partition_values(spark, versions, VERSION) if compacted(spark, f"{versions}/{VERSION}={v}")]
        out = f"{versions}/{VERSION}={int(max(finished, default=0)) + 1:06d}"
    done = compacted(spark, out)
    if done is None:
        (distinct_by_hour(read(spark, path, schema), len(_partitions(spark, current(spark, path))))
         .write.partitionBy(DATE, HOUR).parquet(f"{out.rstrip('/')}/{ATTEMPT}={uuid.uuid4().hex}"))
        done = compacted(spark, out)
    return done


def compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of every hour partition before and after a compaction; no data column is read."""
    def rows(archive: DataFrame, name: str) -> DataFrame:
        return archive.groupBy(DATE, HOUR).agg(F.count(F.lit(1)).alias(name))

    return rows(before, "rows_before").join(rows(after, "rows_after"), [DATE, HOUR], "left")


COMPACTION_REPORT_SQL = """
SELECT snapshot_date, snapshot_hour, sum(n)::BIGINT AS rows_before, count(*) AS rows_after
FROM (SELECT flight_id, snapshot_ts, strftime(timezone('UTC', snapshot_ts), '%Y-%m-%d') AS snapshot_date,
             strftime(timezone('UTC', snapshot_ts), '%H') AS snapshot_hour, count(*) AS n
      FROM flights GROUP BY ALL)
GROUP BY snapshot_date, snapshot_hour"""


def _partitions(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    return [(d, h) for d in fs.partition_values(spark, path, DATE)
            for h in fs.partition_values(spark, f"{path.rstrip('/')}/{DATE}={d}", HOUR)]


def _in_partition(df: DataFrame, key: tuple[str, str]) -> DataFrame:
    return df.filter((F.col(DATE) == key[0]) & (F.col(HOUR) == key[1]))


def _newest_fetch(archive: DataFrame, parts: list[tuple[str, str]], wanted: Column) -> DataFrame:
    """Rows of the newest fetch that is ``wanted``, from the highest of ``parts`` that holds one.

    Hour folders can be empty, so the search goes on downwards until a fetch is found.
    """
    for part in sorted(parts, reverse=True):
        rows = _in_partition(archive, part).filter(wanted)
        latest = rows.agg(F.max(F.unix_micros("snapshot_ts"))).first()[0]
        if latest is not None:
            return rows.filter(F.col("snapshot_ts") == F.timestamp_micros(F.lit(latest)))
    return archive.limit(0)


def latest_snapshot(spark: SparkSession, path: str,
                    schema: T.StructType = schemas.FLIGHTS_ARCHIVE) -> DataFrame:
    """Rows of the most recent fetch, read from its partition only."""
    path = current(spark, path)
    return _newest_fetch(read(spark, path, schema), _partitions(spark, path), F.lit(True))


def snapshot_as_of(spark: SparkSession, path: str, instant: dt.datetime,
                   schema: T.StructType = schemas.FLIGHTS_ARCHIVE) -> DataFrame:
    """Rows of the latest fetch at or before ``instant``; none if there is no such fetch."""
    utc = instant.astimezone(dt.timezone.utc)
    key = (utc.strftime("%Y-%m-%d"), utc.strftime("%H"))
    path = current(spark, path)
    return _newest_fetch(read(spark, path, schema), [p for p in _partitions(spark, path) if p <= key],
                         F.col("snapshot_ts") <= instant_literal(instant))


# Reference SQL of the landing and read-back jobs over the feed tables.
_PARTITION_KEYS_SQL = ("strftime(timezone('UTC', snapshot_ts), '%Y-%m-%d') AS snapshot_date, "
                       "strftime(timezone('UTC', snapshot_ts), '%H') AS snapshot_hour")

ARCHIVED_FLIGHTS_SQL = f"SELECT *, {_PARTITION_KEYS_SQL} FROM flights"

LATEST_SNAPSHOT_SQL = "SELECT * FROM flights WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM flights)"

SNAPSHOT_AS_OF_SQL = """
SELECT * FROM flights WHERE snapshot_ts = (
  SELECT max(snapshot_ts) FROM flights WHERE snapshot_ts <= TIMESTAMPTZ '2024-05-13 12:00:00+00')"""

LISTING_INSTANT_SQL = "TIMESTAMPTZ '2024-05-20 00:00:00+00'"

INGESTED_AIRPORTS_SQL = (f"SELECT *, {LISTING_INSTANT_SQL} AS snapshot_ts, '2024-05-20' AS snapshot_date, "
                         "'00' AS snapshot_hour FROM airports")

INGESTED_AIRLINES_SQL = (f"SELECT *, {LISTING_INSTANT_SQL} AS snapshot_ts, '2024-05-20' AS snapshot_date, "
                         "'00' AS snapshot_hour FROM airlines")


def landed_fetches(spark: SparkSession, path: str,
                   schema: T.StructType = schemas.FLIGHTS_ARCHIVE) -> DataFrame:
    """The ledger of an archive: each landed fetch with its partition and row count.

    Only the fetch instant and the partition keys are read.
    """
    return (read(spark, path, schema).groupBy("snapshot_ts", DATE, HOUR)
            .agg(F.count(F.lit(1)).alias("rows")))
