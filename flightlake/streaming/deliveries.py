"""How late fetches arrive, and which flights go missing from them, from running streams.

Both jobs keep what they learn as additions: every micro-batch adds its rows to a
table, and nothing is rewritten. The answer is a query on top of that table, right
after every batch, whatever came first or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlake import schemas
from flightlake.functions import clock
from flightlake.operators.cleaning import FETCH_KEY
from flightlake.streaming.jobs import AVAILABLE_NOW

# The rows of one fetch are spread over so many join keys.
SPREAD = 32
MATCHED = schemas.struct(("flight_id", schemas.S), ("snapshot_ts", schemas.TS), ("arrived_at", schemas.TS))


def arrival_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of fetches arriving as Parquet files in ``folder``."""
    return spark.readStream.schema(schemas.FETCH_ARRIVALS).parquet(folder)


def match_deliveries(flights: DataFrame, arrivals: DataFrame, out_path: str, checkpoint: str,
                     keep: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Add each flight row together with every delivery of its fetch to ``out_path``, exactly once.

    Either side may come first, by any time; the other waits in the join's state.
    ``keep``, such as "30 days", bounds that state: what is older than the newest
    fetch by more than that is forgotten, and later rows for it are ignored.
    """
    spread = F.pmod(F.xxhash64("flight_id"), F.lit(SPREAD)).cast("int")
    seen = flights.select(*FETCH_KEY)
    came = arrivals.select("snapshot_ts", "arrived_at")
    if keep:
        seen, came = seen.withWatermark("snapshot_ts", keep), came.withWatermark("snapshot_ts", keep)
    seen = seen.dropDuplicates(FETCH_KEY).withColumn("spread", spread)
    came = (came.dropDuplicates(["snapshot_ts", "arrived_at"])
            .withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    return (seen.join(came, ["snapshot_ts", "spread"]).select("flight_id", "snapshot_ts", "arrived_at")
            .writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start(out_path))


def delivery_delays(matched: DataFrame) -> DataFrame:
    """Per flight and fetch, its first arrival, the delay, and whether a newer fetch of the flight came before it."""
    first = matched.groupBy(*FETCH_KEY).agg(F.min("arrived_at").alias("arrived_at"))
    newer = Window.partitionBy("flight_id").orderBy(F.desc("snapshot_ts")).rowsBetween(Window.unboundedPreceding, -1)
    return first.select(
        *FETCH_KEY, "arrived_at", ((F.unix_micros("arrived_at") - F.unix_micros("snapshot_ts")) / 1e6).alias("delay_seconds"),
        F.coalesce(F.min("arrived_at").over(newer) < F.col("arrived_at"), F.lit(False)).alias("overtaken"))


DELIVERY_DELAYS_SQL = """
WITH d AS (SELECT snapshot_ts, min(arrived_at) AS arrived_at FROM fetch_arrivals GROUP BY snapshot_ts)
, f AS (SELECT DISTINCT flight_id, snapshot_ts, arrived_at FROM flights JOIN d USING (snapshot_ts))
SELECT flight_id, snapshot_ts, arrived_at, (epoch_us(arrived_at) - epoch_us(snapshot_ts)) / 1e6 AS delay_seconds,
       EXISTS (SELECT 1 FROM f g WHERE g.flight_id = f.flight_id AND g.snapshot_ts > f.snapshot_ts
               AND g.arrived_at < f.arrived_at) AS overtaken
FROM f"""


LAST_ROW = ["snapshot_ts", "on_ground", "latitude", "longitude", "altitude"]
SEEN = schemas.struct(("flight_id", schemas.S), ("snapshot_ts", schemas.TS), ("on_ground", schemas.I), ("latitude", schemas.D),
                      ("longitude", schemas.D), ("altitude", schemas.I))


def track_last_rows(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each flight's newest row to ``out_path`` whenever rows of it arrive, and every fetch once.

    The newest rows and the fetches seen are the stream's state. A fetch is added as
    a row without a flight. A batch replayed after a stop adds the same rows again,
    which changes no answer.
    """
    rows = stream.select(F.explode(F.array(
        F.struct("flight_id", F.struct(*LAST_ROW).alias("last")),
        F.struct(F.lit(None).cast("string").alias("flight_id"), F.struct("snapshot_ts", *(
            F.lit(None).cast(SEEN[name].dataType).alias(name) for name in LAST_ROW[1:])).alias("last")))).alias("row"))
    fetch = F.when(F.col("row.flight_id").isNull(), F.col("row.last.snapshot_ts")).alias("fetch")
    newest = rows.groupBy("row.flight_id", fetch).agg(F.max("row.last").alias("last"))

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.select("flight_id", "last.*").write.mode("append").parquet(out_path)

    return (newest.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def lost_flights(seen: DataFrame, schedules: DataFrame, least_missed: int = 1) -> DataFrame:
    """The alerts that stand: flights last seen in the air that fetches missed before they were due to arrive.

    ``seen`` is what ``track_last_rows`` has added. A flight that turns up again has a
    newer last row, which withdraws its alert. Missed fetches are counted day by day,
    from one short list for each day.
    """
    def day(ts: str):
        return F.floor(F.unix_seconds(ts) / clock.SECONDS_PER_DAY)

    fetches = (seen.filter("flight_id IS NULL").select("snapshot_ts").distinct()
               .groupBy(day("snapshot_ts").alias("day")).agg(F.collect_list("snapshot_ts").alias("fetches")))
    last = (seen.filter("flight_id IS NOT NULL").groupBy("flight_id").agg(F.max(F.struct(*LAST_ROW)).alias("last"))
            .select("flight_id", "last.*").filter("on_ground = 0"))
    due = schedules.select("flight_id", "scheduled_arrival")
    missing = last.join(due, "flight_id").filter("scheduled_arrival > snapshot_ts")
    missed = F.size(F.filter("fetches", lambda ts: (ts > F.col("snapshot_ts")) & (ts < F.col("scheduled_arrival"))))
    return (missing.withColumn("day", F.explode(F.sequence(day("snapshot_ts"), day("scheduled_arrival")))).join(fetches, "day")
            .groupBy("flight_id", F.col("snapshot_ts").alias("last_seen"), "latitude", "longitude", "altitude")
            .agg(F.sum(missed).alias("missed")).filter(F.col("missed") >= least_missed))


LOST_FLIGHTS_SQL = """
WITH l AS (SELECT * FROM (SELECT DISTINCT flight_id, snapshot_ts, on_ground, latitude, longitude, altitude FROM flights)
           QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY snapshot_ts DESC) = 1)
, t AS (SELECT DISTINCT snapshot_ts AS ts FROM flights)
SELECT flight_id, l.snapshot_ts AS last_seen, latitude, longitude, altitude, count(*) AS missed
FROM l JOIN flight_schedules s USING (flight_id) JOIN t ON t.ts > l.snapshot_ts AND t.ts < s.scheduled_arrival
WHERE on_ground = 0 GROUP BY ALL"""
