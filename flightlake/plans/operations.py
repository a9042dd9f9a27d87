"""Reports on how airlines operate: punctuality, lent aircraft, and what changes between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake import sql
from flightlake.operators.cleaning import clean_flights
from flightlake.operators.joins import broadcast_checked

# An arrival with less delay than this is on time.
ON_TIME_MINUTES = 15


def airline_punctuality(flights: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per airline code, how many flights arrived, how many on time, and their mean delay.

    A flight counts once however often it was fetched, and for each code that it
    was seen under. Early arrivals have a negative delay.
    """
    delay = (F.unix_micros("actual_arrival") - F.unix_micros("scheduled_arrival")) / 6.0e7
    arrivals = schedules.select("flight_id", delay.alias("_delay")).filter(F.col("_delay").isNotNull())
    flown = clean_flights(flights).select("flight_id", "airline_icao").distinct()
    return (flown.join(arrivals, "flight_id").groupBy("airline_icao")
            .agg(F.count(F.lit(1)).alias("arrived"), F.count_if(F.col("_delay") < ON_TIME_MINUTES).alias("on_time"),
                 F.avg("_delay").alias("mean_delay_minutes"))
            .select("airline_icao", "arrived", "on_time", (F.col("on_time") / F.col("arrived")).alias("on_time_share"),
                    "mean_delay_minutes"))


AIRLINE_PUNCTUALITY_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS) + """
, d AS (SELECT DISTINCT flight_id, airline_icao FROM clean_flights)
, m AS (SELECT airline_icao, epoch_us(actual_arrival) - epoch_us(scheduled_arrival) AS us
        FROM d JOIN flight_schedules USING (flight_id)
        WHERE actual_arrival IS NOT NULL AND scheduled_arrival IS NOT NULL)
SELECT airline_icao, count(*) AS arrived, count(*) FILTER (us < 900000000) AS on_time,
       count(*) FILTER (us < 900000000) / count(*) AS on_time_share, avg(us / 6e7) AS mean_delay_minutes
FROM m GROUP BY airline_icao"""


def aircraft_lent_between_airlines(flights: DataFrame, register: DataFrame) -> DataFrame:
    """Per registered operator and flying airline, the flights with lent aircraft.

    A flight row is on loan if operators are registered for its aircraft at that
    instant and its own airline isn't one of them; it counts for each of them.
    The entries of an aircraft are gathered first, so that a flight row meets
    them all at once and is never multiplied by those that don't apply.
    """
    entry = F.struct("operator_icao", "valid_from", "valid_to")
    entries = (register.filter(F.col("operator_icao").isNotNull()).groupBy("icao_24bit")
               .agg(F.collect_set(entry).alias("_entries")))
    seen = F.col("snapshot_ts")
    valid = F.filter("_entries", lambda e: (e["valid_from"].isNull() | (e["valid_from"] <= seen))
                     & (e["valid_to"].isNull() | (seen < e["valid_to"])))
    rows = (clean_flights(flights).select("icao_24bit", "flight_id", "airline_icao", "snapshot_ts")
            .join(broadcast_checked(entries), "icao_24bit")
            .withColumn("_operators", F.array_distinct(F.transform(valid, lambda e: e["operator_icao"])))
            .filter(~F.array_contains("_operators", F.col("airline_icao")))
            .withColumn("operator_icao", F.explode("_operators")))
    per_flight = rows.groupBy("operator_icao", "airline_icao", "flight_id", "icao_24bit").agg(
        F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"))
    return per_flight.groupBy("operator_icao", "airline_icao").agg(
        F.count_distinct("flight_id").alias("flights"), F.count_distinct("icao_24bit").alias("aircraft"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


AIRCRAFT_LENT_BETWEEN_AIRLINES_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS) + """
, covered AS (
  SELECT DISTINCT f.flight_id, f.icao_24bit, f.airline_icao, f.snapshot_ts, r.operator_icao
  FROM clean_flights f JOIN aircraft_register r ON r.icao_24bit = f.icao_24bit
   AND r.operator_icao IS NOT NULL AND (r.valid_from IS NULL OR r.valid_from <= f.snapshot_ts)
   AND (r.valid_to IS NULL OR f.snapshot_ts < r.valid_to))
, own AS (SELECT DISTINCT flight_id, icao_24bit, airline_icao, snapshot_ts FROM covered
          WHERE operator_icao = airline_icao)
SELECT operator_icao, airline_icao, count(DISTINCT flight_id) AS flights,
       count(DISTINCT icao_24bit) AS aircraft, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM covered ANTI JOIN own USING (flight_id, icao_24bit, airline_icao, snapshot_ts)
GROUP BY operator_icao, airline_icao"""


def fetch_changes(flights: DataFrame) -> DataFrame:
    """Per fetch but the first, what changed since the fetch before it.

    One pass over each flight's rows tells in which fetch it was seen before.
    Flights that stayed are those last seen in the fetch right before; the other
    counts follow from them and the sizes of both fetches. Only the last window
    isn't spread over tasks; it has one row per fetch.
    """
    # Partitioned by flight once, for both the removal of repeats and the window.
    seen = flights.select("flight_id", "snapshot_ts", "on_ground").repartition("flight_id").distinct()
    flight = Window.partitionBy("flight_id").orderBy("snapshot_ts")
    steps = seen.select("snapshot_ts", "on_ground", F.lag("snapshot_ts").over(flight).alias("before"),
                        F.lag("on_ground").over(flight).alias("_was"))
    groups = steps.groupBy("snapshot_ts", "before").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if((F.col("_was") == 1) & (F.col("on_ground") == 0)).alias("took_off"),
        F.count_if((F.col("_was") == 0) & (F.col("on_ground") == 1)).alias("landed"))
    fetches = groups.groupBy("snapshot_ts").agg(
        F.sum("flights").alias("flights"),
        F.sum(F.when(F.col("before").isNull(), F.col("flights")).otherwise(0)).alias("_new"),
        F.max(F.struct("before", "flights", "took_off", "landed")).alias("_latest"))
    order = Window.orderBy("snapshot_ts")

    def stayed(count: str):
        return F.when(F.col("_latest.before") == F.col("previous_ts"), F.col(f"_latest.{count}")).otherwise(0)

    return (fetches.withColumns({"previous_ts": F.lag("snapshot_ts").over(order),
                                 "_previous": F.lag("flights").over(order)})
            .filter(F.col("previous_ts").isNotNull())
            .select("snapshot_ts", "previous_ts", (F.col("flights") - stayed("flights")).alias("appeared"),
                    (F.col("flights") - stayed("flights") - F.col("_new")).alias("returned"),
                    (F.col("_previous") - stayed("flights")).alias("vanished"),
                    stayed("took_off").alias("took_off"), stayed("landed").alias("landed")))


FETCH_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT flight_id, snapshot_ts, on_ground FROM flights)
, f AS (SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts
        FROM (SELECT DISTINCT snapshot_ts FROM r))
, s AS (SELECT flight_id, min(snapshot_ts) AS first_seen FROM r GROUP BY flight_id)
, now AS (SELECT f.*, r.flight_id, r.on_ground AS g FROM f JOIN r ON r.snapshot_ts = f.snapshot_ts
          WHERE previous_ts IS NOT NULL)
, old AS (SELECT f.*, r.flight_id, r.on_ground AS g FROM f JOIN r ON r.snapshot_ts = f.previous_ts)
SELECT snapshot_ts, previous_ts,
       count(*) FILTER (old.flight_id IS NULL) AS appeared,
       count(*) FILTER (old.flight_id IS NULL AND first_seen < snapshot_ts) AS returned,
       count(*) FILTER (now.flight_id IS NULL) AS vanished,
       count(*) FILTER (old.g = 1 AND now.g = 0) AS took_off,
       count(*) FILTER (old.g = 0 AND now.g = 1) AS landed
FROM now FULL JOIN old USING (snapshot_ts, previous_ts, flight_id) JOIN s USING (flight_id)
GROUP BY snapshot_ts, previous_ts"""
