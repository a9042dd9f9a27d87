"""How much traffic there is: peaks, shifts of level, stored summaries and map tiles."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake import sql
from flightlake.functions import clock
from flightlake.operators.cleaning import clean_flights
from flightlake.operators.joins import broadcast_checked, sized_partitions
from flightlake.session import shuffle_partitions

HOUR_MICROS = 3_600_000_000


def peak_airborne_flights(flights: DataFrame, schedules: DataFrame, airports: DataFrame) -> DataFrame:
    """Per origin continent, the greatest number of flights in the air at once, since when and how long.

    The number in the air is a running sum of departures and arrivals. It is taken
    in two steps: first over whole hours, of which there is one row each, then
    within every hour on top of that. So no task reads the whole timeline.
    """
    continents = airports.select(F.col("iata").alias("origin_airport_iata"), "continent").distinct()
    times = schedules.filter("actual_arrival > actual_departure").select(
        "flight_id", F.unix_micros("actual_departure").alias("left"), F.unix_micros("actual_arrival").alias("came"))
    flown = (clean_flights(flights).select("flight_id", "origin_airport_iata").distinct().join(times, "flight_id")
             .join(broadcast_checked(continents), "origin_airport_iata")
             .select("continent", "flight_id", "left", "came").distinct())
    change = F.explode(F.array(F.struct(F.col("left").alias("at"), F.lit(1).alias("by")),
                               F.struct(F.col("came").alias("at"), F.lit(-1).alias("by"))))
    changes = (flown.select("continent", change.alias("change")).groupBy("continent", F.col("change.at").alias("at"))
               .agg(F.sum("change.by").alias("by")).withColumn("hour", F.floor(F.col("at") / HOUR_MICROS)))
    hours = Window.partitionBy("continent").orderBy("hour")
    totals = (changes.groupBy("continent", "hour").agg(F.sum("by").alias("by"), F.min("at").alias("first"))
              .select("continent", "hour", (F.sum("by").over(hours) - F.col("by")).alias("before"),
                      F.lead("first").over(hours).alias("next")))
    within = Window.partitionBy("continent", "hour").orderBy("at")
    levels = changes.join(totals, ["continent", "hour"]).select(
        "continent", "at", (F.col("before") + F.sum("by").over(within)).alias("flying"),
        (F.coalesce(F.lead("at").over(within), "next") - F.col("at")).alias("lasts"))
    return (levels.groupBy("continent", "flying").agg(F.min("at").alias("first"), F.sum("lasts").alias("lasts"))
            .groupBy("continent").agg(F.max(F.struct("flying", "first", "lasts")).alias("peak"))
            .select("continent", F.col("peak.flying").alias("peak_flights"), F.timestamp_micros("peak.first").alias("first_peak_at"),
                    (F.col("peak.lasts") / 6.0e7).alias("peak_minutes")))


PEAK_AIRBORNE_FLIGHTS_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS, *sql.AIRPORT_CTES) + """
, f AS (SELECT DISTINCT continent, flight_id, actual_departure AS d, actual_arrival AS a
        FROM clean_flights JOIN flight_schedules USING (flight_id) JOIN clean_airports ON iata = origin_airport_iata
        WHERE actual_arrival > actual_departure)
, e AS (SELECT continent, moment, sum(step) AS step FROM (
          SELECT continent, d AS moment, 1 AS step FROM f UNION ALL SELECT continent, a, -1 FROM f) GROUP BY continent, moment)
, n AS (SELECT continent, moment, sum(step) OVER w AS flying, lead(moment) OVER w AS until
        FROM e WINDOW w AS (PARTITION BY continent ORDER BY moment))
, m AS (SELECT continent, max(flying) AS flying FROM n GROUP BY continent)
SELECT continent, flying::BIGINT AS peak_flights, min(moment) AS first_peak_at, sum(epoch_us(until) - epoch_us(moment)) / 6e7 AS peak_minutes
FROM n JOIN m USING (continent, flying) GROUP BY continent, flying"""


# Hourly summaries ---------------------------------------------------------------

# 2^14 registers: estimates are off by 0.8 % (one standard deviation), 5 % would be six of those.
SKETCH_BITS = 14


def add_hourly_summaries(flights: DataFrame, path: str) -> None:
    """Add a small summary of the distinct flights of each airline and UTC hour to those at ``path``.

    Only the new rows are read. Summaries of one hour add up, and a flight in several
    counts once, so late and repeated fetches can be added at any time.
    """
    (clean_flights(flights).groupBy("airline_icao", clock.utc_hour_start("snapshot_ts").alias("hour"))
     .agg(F.hll_sketch_agg("flight_id", F.lit(SKETCH_BITS)).alias("flights")).write.mode("append").parquet(path))


def distinct_flights(spark: SparkSession, path: str,
                     periods: list[tuple[dt.datetime, dt.datetime]] | None = None) -> DataFrame:
    """Estimated distinct flights of each airline in each period, from the summaries at ``path`` alone.

    A period starts and ends at a full UTC hour; the end isn't part of it. Without
    any, there is one for each date with flights: the seven days up to its end.
    """
    hours = spark.read.parquet(path)
    if periods is None:
        end = F.timestamp_seconds((F.floor(F.unix_seconds("hour") / clock.SECONDS_PER_DAY) + 1) * clock.SECONDS_PER_DAY)
        asked = hours.select(end.alias("period_end")).distinct().select(
            F.timestamp_seconds(F.unix_seconds("period_end") - 7 * clock.SECONDS_PER_DAY).alias("period_start"), "period_end")
    else:
        asked = spark.createDataFrame(periods, "period_start timestamp, period_end timestamp").distinct()
    covered = asked.filter("period_start < period_end").withColumn("second", F.explode(F.sequence(
        F.unix_seconds("period_start"), F.unix_seconds("period_end") - 1, F.lit(clock.SECONDS_PER_HOUR))))
    return (hours.withColumn("second", F.unix_seconds("hour")).join(covered, "second")
            .groupBy("airline_icao", "period_start", "period_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("flights")).cast("double").alias("approx_flights")))


# Shifts of level ------------------------------------------------------------------

LEAST_HOURS = 24
SAME_COST = 1e-6


def level_cuts(counts: np.ndarray, least: int = LEAST_HOURS) -> list[int]:
    """Where to cut hourly counts into stretches of a steady level, at the least cost.

    A stretch costs -2 S ln(S / hours) for its sum S, a cut 4 ln(hours in all). Of
    equal costs, fewer cuts win, then earlier ones. The best cuts of what follows an
    hour are found from the end on. A next cut that is worse than another one before
    it stays so, and is not tried again.
    """
    size = len(counts)
    if size < 2 * least:
        return []
    price = 4 * np.log(size)
    sums = np.append(0, np.cumsum(counts)).astype(np.float64)
    rest, cuts, following = np.full(size + 1, np.inf), np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
    rest[size], cuts[size] = 0, -1
    dropped_from = np.full(size + 1, -1)
    ends = np.array([size])
    for at in range(size - least, -1, -1):
        if at + least <= size - least:
            ends = np.append(ends, at + least)
        ends = ends[dropped_from[ends] < at]
        total = sums[ends] - sums[at]
        cost = -2 * total * np.log(np.maximum(total, 1) / (ends - at)) + rest[ends]
        best = cost.min()
        near = ends[cost <= best + SAME_COST]
        following[at] = near[np.lexsort((near, cuts[near]))[0]]
        rest[at], cuts[at] = best + price, cuts[following[at]] + 1
        late = ends[(cost > rest[at] + SAME_COST) & (dropped_from[ends] < 0)]
        dropped_from[late] = at - least
    found, at = [], int(following[0])
    while at < size:
        found.append(at)
        at = int(following[at])
    return found


def traffic_level_shifts(flights: DataFrame, schedules: DataFrame) -> DataFrame:
    """The hours at which an airline's hourly departures move to a new level and stay there.

    Spark counts; a task then reads one number for each hour of an airline.
    """
    hour = F.floor(F.unix_seconds("actual_departure") / clock.SECONDS_PER_HOUR).alias("hour")
    counts = (clean_flights(flights).select("flight_id", "airline_icao").distinct()
              .join(schedules.filter(F.col("actual_departure").isNotNull()).select("flight_id", hour), "flight_id")
              .groupBy("airline_icao", "hour").agg(F.count(F.lit(1)).alias("departures")))
    span = {"first_hour": counts.select(F.min("hour")).scalar(), "last_hour": counts.select(F.max("hour")).scalar()}

    def shifts(rows: pa.Table) -> pa.Table:
        first = rows["first_hour"][0].as_py()
        values = np.zeros(rows["last_hour"][0].as_py() - first + 1)
        values[rows["hour"].to_numpy() - first] = rows["departures"].to_numpy()
        edges = [0, *level_cuts(values), len(values)]
        levels = [float(values[a:b].mean()) for a, b in zip(edges, edges[1:], strict=False)]
        return pa.table({"airline_icao": pa.array([rows["airline_icao"][0].as_py()] * (len(levels) - 1), pa.string()),
                         "hour": pa.array([first + cut for cut in edges[1:-1]], pa.int64()),
                         "level_before": pa.array(levels[:-1], pa.float64()), "level_after": pa.array(levels[1:], pa.float64())})

    spread = counts.withColumns(span).repartition(shuffle_partitions(flights.sparkSession), "airline_icao")
    found = spread.groupBy("airline_icao").applyInArrow(
        shifts, "airline_icao string, hour long, level_before double, level_after double")
    return found.select("airline_icao", F.timestamp_seconds(F.col("hour") * clock.SECONDS_PER_HOUR).alias("shift_hour"),
                        "level_before", "level_after")


# Map tiles ------------------------------------------------------------------------

DEEPEST_ZOOM = 8


def traffic_density_tiles(flights: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """Positions and distinct flights in each Web Mercator tile, at every zoom from 0 to ``deepest``.

    Positions are first counted per flight and tile of the deepest zoom. A tile's
    number halves with each zoom, so those few rows give all other zooms. All rows of a
    flight stay in one task, and there are more tasks for more flights.
    """
    tiles = 1 << deepest

    def tile(share):
        return F.greatest(F.lit(0), F.least(F.lit(tiles - 1), F.floor(share * tiles))).cast("int")

    seen = (flights.filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
            .select("flight_id", "snapshot_ts", "latitude", "longitude")
            .repartition(sized_partitions(flights), "flight_id").distinct())
    south = (1 - F.asinh(F.tan(F.radians("latitude"))) / F.pi()) / 2
    deep = (seen.select("flight_id", tile((F.col("longitude") + 180) / 360).alias("x"), tile(south).alias("y"))
            .groupBy("flight_id", "x", "y").agg(F.count(F.lit(1)).alias("positions")))
    up = F.lit(deepest) - F.col("zoom")
    return (deep.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
            .select("zoom", F.call_function("shiftright", "x", up).alias("x"), F.call_function("shiftright", "y", up).alias("y"),
                    "flight_id", "positions")
            .groupBy("zoom", "x", "y", "flight_id").agg(F.sum("positions").alias("positions"))
            .groupBy("zoom", "x", "y").agg(F.sum("positions").alias("positions"), F.count(F.lit(1)).alias("flights")))


TRAFFIC_DENSITY_TILES_SQL = """
WITH p AS (SELECT DISTINCT flight_id, snapshot_ts, latitude, longitude FROM flights
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
, t AS (SELECT z AS zoom, flight_id, floor((longitude + 180) / 360 * pow(2, z)) AS x,
               floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * pow(2, z)) AS y FROM p, range(0, 9) r(z))
SELECT zoom::INT AS zoom, greatest(0, least(pow(2, zoom) - 1, x))::INT AS x, greatest(0, least(pow(2, zoom) - 1, y))::INT AS y,
       count(*) AS positions, count(DISTINCT flight_id) AS flights FROM t GROUP BY ALL"""
