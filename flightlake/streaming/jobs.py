"""Streaming jobs over fetches arriving as Parquet files in a landing folder.

Every job runs with a checkpoint, so a restart resumes from the last
committed micro-batch: the file source remembers which files it has read,
stateful operators restore their state, and the sinks are exactly-once.
Late fetches are common in the feed, and no limit is set on how late they may
come. So there is no watermark, and the keys seen stay in the streaming state.
On a cluster, keep that state on disk: set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlake import schemas
from flightlake.functions import clock
from flightlake.functions.codes import EMERGENCY_SQUAWKS
from flightlake.operators.cleaning import FETCH_KEY, clean_flights
from flightlake.sources import archive
from flightlake.streaming import sinks
from flightlake.streaming.late import late_fetches

# Trigger of a catch-up run: process what has landed, then stop. A
# continuous deployment passes e.g. {"processingTime": "1 minute"} instead.
AVAILABLE_NOW = {"availableNow": True}

# Tasks that write one hour of a batch: few, so that files don't get small, but never one alone.
WRITERS = 4

# Schemas of the keyed result tables the live jobs maintain.
CURRENT_POSITIONS = schemas.struct(
    ("flight_id", schemas.S), ("snapshot_ts", schemas.TS), ("latitude", schemas.D),
    ("longitude", schemas.D), ("altitude", schemas.I), ("on_ground", schemas.I))
ALERTS = schemas.struct(("flight_id", schemas.S), ("squawk", schemas.S), ("snapshot_ts", schemas.TS))
HOURLY = schemas.struct(("window_start", schemas.TS), ("window_end", schemas.TS), ("flights", schemas.L))
AIRLINE_REPORTS = schemas.struct(("airline_icao", schemas.S), ("reports", schemas.L))


def flight_stream(spark: SparkSession, folder: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Flight rows arriving as Parquet files in ``folder`` (optionally only ``glob``)."""
    reader = spark.readStream.schema(schemas.FLIGHTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Landing --------------------------------------------------------------------

def land(stream: DataFrame, archive_path: str, checkpoint: str,
         trigger: dict | None = None) -> StreamingQuery:
    """Append arriving rows to the hour-partitioned archive, exactly once.

    The file sink commits each micro-batch's files to its log only after
    they are complete; readers of ``archive_path`` see committed files only,
    so a batch cut short by a stop is invisible and is redone on restart.
    """
    return (archive.stamp(stream).repartition(*schemas.PARTITION_COLUMNS, F.pmod(F.xxhash64("flight_id"), F.lit(WRITERS)))
            .writeStream.format("parquet")
            .partitionBy(*schemas.PARTITION_COLUMNS)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start(archive_path))


def dedup_rows(stream: DataFrame, out_path: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Land each distinct flight row once, also when a copy arrives in a later batch.

    Copies share (flight_id, snapshot_ts) by the feed's promise; the key set
    is streaming state.
    """
    distinct = stream.dropDuplicates(FETCH_KEY)
    return (distinct.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start(out_path))


# Keyed live results ---------------------------------------------------------

def active_flights_per_hour(stream: DataFrame, table: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Distinct visible flights per one-hour window of fetch time.

    A (window, flight) pair is counted the first time it is seen (dedup
    state), so late rows count in their own window and repeats never count
    twice; window counts are state too and the whole small table is
    rewritten each batch.
    """
    hours = stream.select(clock.utc_hour_start("snapshot_ts").alias("window_start"), "flight_id")
    counts = (hours.dropDuplicates(["window_start", "flight_id"])
              .groupBy("window_start").agg(F.count(F.lit(1)).alias("flights")))
    result = counts.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                           .alias("window_end"), "flights")
    return (result.writeStream.outputMode("complete").foreachBatch(sinks.replace_each_batch(table))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def airline_counts(stream: DataFrame, table: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Running count of distinct (flight_id, snapshot_ts) reports per airline code."""
    reports = (clean_flights(stream).select("flight_id", "snapshot_ts", "airline_icao")
               .dropDuplicates(FETCH_KEY))
    counts = reports.groupBy("airline_icao").agg(F.count(F.lit(1)).alias("reports"))
    return (counts.writeStream.outputMode("complete").foreachBatch(sinks.replace_each_batch(table))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


POSITION_FIELDS = ["snapshot_ts", "latitude", "longitude", "altitude", "on_ground"]


def current_positions(stream: DataFrame, table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Upsert each flight's newest position into a table keyed by flight_id.

    The newest row is the greatest (snapshot_ts, ...) struct per flight,
    kept in the aggregation state, so an older late row never wins.
    """
    newest = stream.groupBy("flight_id").agg(F.max(F.struct(*POSITION_FIELDS)).alias("_p"))
    rows = newest.select("flight_id", *[F.col(f"_p.{c}").alias(c) for c in POSITION_FIELDS])
    return (rows.writeStream.outputMode("update")
            .foreachBatch(sinks.upsert_each_batch(table, ["flight_id"], CURRENT_POSITIONS))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def emergency_alerts(stream: DataFrame, table: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """One alert per flight and emergency code, stamped with the earliest fetch showing it.

    The alert table is keyed by (flight_id, squawk): a repeated or late row
    never adds a second alert; a late row from an earlier fetch only moves
    the alert's instant back to that fetch.
    """
    alerts = (stream.filter(F.col("squawk").isin(*EMERGENCY_SQUAWKS))
              .groupBy("flight_id", "squawk").agg(F.min("snapshot_ts").alias("snapshot_ts")))
    return (alerts.writeStream.outputMode("update")
            .foreachBatch(sinks.upsert_each_batch(table, ["flight_id", "squawk"], ALERTS))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def late_fetch_report(stream: DataFrame, table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Fetches whose rows arrive after a newer fetch has already been landed.

    The state has one row per fetch: where its first row arrived, in the order
    of files and of rows within them, and how many rows came. Each batch
    derives the report from all of it, so the result doesn't depend on how
    files fall into batches, and a second landing never counts as a first.
    """
    arrivals = stream.select("snapshot_ts", F.struct(
        F.col("_metadata.file_modification_time").alias("time"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row")).alias("arrival")).groupBy("snapshot_ts").agg(
        F.min("arrival").alias("arrival"), F.count(F.lit(1)).alias("rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_version(late_fetches(batch), table, batch_id)

    return (arrivals.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


# Reference SQL of the final results of the streaming jobs over the feed table.
ARCHIVE_SINK_SQL = ("SELECT *, strftime(timezone('UTC', snapshot_ts), '%Y-%m-%d') AS snapshot_date, "
                    "strftime(timezone('UTC', snapshot_ts), '%H') AS snapshot_hour FROM flights")

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM flights"

ACTIVE_FLIGHTS_PER_HOUR_SQL = """
SELECT date_trunc('hour', timezone('UTC', snapshot_ts)) AS window_start,
       date_trunc('hour', timezone('UTC', snapshot_ts)) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT flight_id) AS flights
FROM flights GROUP BY 1, 2"""

AIRLINE_COUNTS_SQL = """
SELECT airline_icao, count(*) AS reports FROM (
  SELECT DISTINCT flight_id, snapshot_ts, airline_icao FROM flights
  WHERE origin_airport_iata IS NOT NULL AND origin_airport_iata <> 'N/A'
    AND destination_airport_iata IS NOT NULL AND destination_airport_iata <> 'N/A'
    AND airline_icao IS NOT NULL AND airline_icao <> 'N/A')
GROUP BY airline_icao"""

CURRENT_POSITIONS_SQL = """
SELECT flight_id, snapshot_ts, latitude, longitude, altitude, on_ground FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY snapshot_ts DESC) AS q
  FROM (SELECT DISTINCT * FROM flights)) WHERE q = 1"""

EMERGENCY_ALERTS_SQL = """
SELECT flight_id, squawk, min(snapshot_ts) AS snapshot_ts FROM flights
WHERE squawk IN ('7500', '7600', '7700') GROUP BY flight_id, squawk"""
