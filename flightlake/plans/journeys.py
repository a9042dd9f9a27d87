"""What aircraft and travellers do from flight to flight."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake import sql
from flightlake.operators.cleaning import clean_flights
from flightlake.operators.joins import broadcast_checked
from flightlake.session import checkpoint_root

CHANGE_TIME = dt.timedelta(minutes=45)


def first_deliveries(arrivals: DataFrame) -> DataFrame:
    """When each fetch first arrived."""
    return arrivals.groupBy("snapshot_ts").agg(F.min("arrived_at").alias("arrived_at"))


def position_known_at_departure(flights: DataFrame, schedules: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per departed flight, the newest position of its aircraft that had been delivered by then.

    Positions and departures of an aircraft are put in the order of what was known
    when, and one pass carries the newest position along. So no departure is ever
    compared with all positions before it. A fetch delivered late joins the order
    late, and never replaces a newer one.
    """
    aircraft = (flights.filter(F.col("icao_24bit").isNotNull()).groupBy("flight_id")
                .agg(F.min("icao_24bit").alias("icao_24bit")))
    departures = (schedules.filter(F.col("actual_departure").isNotNull()).select("flight_id", "actual_departure")
                  .join(aircraft, "flight_id"))
    # The least of these is the newest position; of several, the one of the smallest flight id.
    position = F.struct((-F.unix_micros("snapshot_ts")).alias("age"), F.col("flight_id").alias("known_flight_id"),
                        F.col("snapshot_ts").alias("known_ts"), "latitude", "longitude")
    positions = (flights.filter(F.col("icao_24bit").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                 .join(broadcast_checked(first_deliveries(arrivals)), "snapshot_ts")
                 .select("icao_24bit", F.col("arrived_at").alias("at"), F.lit(0).alias("departs"), position.alias("position")))
    events = positions.unionByName(departures.select(
        "icao_24bit", F.col("actual_departure").alias("at"), F.lit(1).alias("departs"), "flight_id"), allowMissingColumns=True)
    so_far = Window.partitionBy("icao_24bit").orderBy("at", "departs").rowsBetween(Window.unboundedPreceding, 0)
    return (events.withColumn("known", F.min("position").over(so_far)).filter("departs = 1")
            .select("flight_id", F.col("at").alias("actual_departure"), "icao_24bit", "known.known_ts", "known.known_flight_id",
                    "known.latitude", "known.longitude"))


POSITION_KNOWN_AT_DEPARTURE_SQL = """
WITH d AS (SELECT snapshot_ts, min(arrived_at) AS arrived_at FROM fetch_arrivals GROUP BY snapshot_ts)
, a AS (SELECT flight_id, min(icao_24bit) AS icao_24bit FROM flights GROUP BY flight_id)
, s AS (SELECT flight_id, actual_departure, icao_24bit FROM flight_schedules JOIN a USING (flight_id)
        WHERE actual_departure IS NOT NULL AND icao_24bit IS NOT NULL)
, p AS (SELECT s.flight_id, f.snapshot_ts, f.flight_id AS known_flight_id, f.latitude, f.longitude,
               row_number() OVER (PARTITION BY s.flight_id ORDER BY f.snapshot_ts DESC, f.flight_id) AS q
        FROM s JOIN flights f ON f.icao_24bit = s.icao_24bit JOIN d ON d.snapshot_ts = f.snapshot_ts
        WHERE f.latitude IS NOT NULL AND f.longitude IS NOT NULL AND d.arrived_at <= s.actual_departure)
SELECT s.flight_id, s.actual_departure, s.icao_24bit, p.snapshot_ts AS known_ts, p.known_flight_id, p.latitude, p.longitude
FROM s LEFT JOIN p ON p.flight_id = s.flight_id AND p.q = 1"""


def scheduled_legs(flights: DataFrame, schedules: DataFrame) -> DataFrame:
    """Flights a traveller can book: flight, origin and destination code, planned times in microseconds."""
    routes = clean_flights(flights).select("flight_id", F.col("origin_airport_iata").alias("origin"),
                                           F.col("destination_airport_iata").alias("destination"))
    planned = schedules.select("flight_id", F.unix_micros("scheduled_departure").alias("departs"),
                               F.unix_micros("scheduled_arrival").alias("arrives"))
    return (routes.filter("origin != '' AND destination != ''").distinct()
            .join(planned.filter("arrives > departs"), "flight_id"))


def earliest_connections(flights: DataFrame, schedules: DataFrame, start: str | None = None,
                         at: dt.datetime | None = None, change: dt.timedelta = CHANGE_TIME) -> DataFrame:
    """Per airport that can be reached from ``start``, the earliest planned arrival and the flight that makes it.

    The journey begins at ``at`` or later and needs ``change`` between two flights.
    Without them it starts at the busiest origin, with the first flight of all.

    To be somewhere earlier never makes a traveller later elsewhere. So one time per
    airport is enough, and a round only follows the airports reached earlier than
    before; there are as many rounds as flights in the longest journey. The flights
    stay distributed; the times have a row for each airport.
    """
    checkpoint_root(flights.sparkSession)
    legs = scheduled_legs(flights, schedules).checkpoint()
    if start is None:
        start = (legs.groupBy("origin").agg(F.count_distinct("flight_id").alias("flights"))
                 .orderBy(F.desc("flights"), "origin").limit(1).select("origin").toArrow()["origin"].to_pylist() or [None])[0]
    first = legs.agg(F.min("departs")).first()[0] if at is None else round(at.timestamp() * 1_000_000)
    pause = change // dt.timedelta(microseconds=1)
    reached = flights.sparkSession.createDataFrame(
        [(start, first - pause)] if start is not None and first is not None else [], "airport string, reached long")
    improved = reached
    while not improved.isEmpty():
        offers = (legs.join(improved, legs["origin"] == improved["airport"]).filter(F.col("departs") >= F.col("reached") + pause)
                  .groupBy("destination").agg(F.min("arrives").alias("offer")))
        known = reached.select(F.col("airport").alias("destination"), "reached")
        improved = (offers.join(known, "destination", "left").filter("reached IS NULL OR offer < reached")
                    .select(F.col("destination").alias("airport"), F.col("offer").alias("reached")).checkpoint())
        reached = reached.join(improved, "airport", "left_anti").unionByName(improved).checkpoint()
    origins = reached.select(F.col("airport").alias("origin"), F.col("reached").alias("since"))
    ends = reached.select(F.col("airport").alias("destination"), F.col("reached").alias("arrives"))
    return (legs.join(origins, "origin").filter(F.col("departs") >= F.col("since") + pause).join(ends, ["destination", "arrives"])
            .filter(F.col("destination") != F.lit(start)).groupBy("destination", "arrives").agg(F.min("flight_id").alias("last_flight_id"))
            .select(F.col("destination").alias("airport_iata"), F.timestamp_micros("arrives").alias("arrives_at"), "last_flight_id"))


EARLIEST_CONNECTIONS_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS).replace("WITH", "WITH RECURSIVE", 1) + """
, legs AS (
  SELECT DISTINCT flight_id, origin_airport_iata AS o, destination_airport_iata AS d, scheduled_departure AS dep,
         scheduled_arrival AS arr
  FROM clean_flights JOIN flight_schedules USING (flight_id)
  WHERE origin_airport_iata <> '' AND destination_airport_iata <> '' AND scheduled_arrival > scheduled_departure)
, home AS (SELECT o AS h FROM legs GROUP BY o ORDER BY count(DISTINCT flight_id) DESC, o LIMIT 1)
, taken AS (
  SELECT flight_id, d, arr FROM legs JOIN home ON o = h
  UNION
  SELECT l.flight_id, l.d, l.arr FROM taken t JOIN legs l ON l.o = t.d AND l.dep >= t.arr + INTERVAL 45 MINUTE)
SELECT d AS airport_iata, arr AS arrives_at, min(flight_id) AS last_flight_id
FROM taken JOIN home ON d <> h GROUP BY d, arr QUALIFY row_number() OVER (PARTITION BY d ORDER BY arr) = 1"""


def aircraft_itineraries(flights: DataFrame, longest: int = 4, least_aircraft: int = 5) -> DataFrame:
    """Sequences of 2 to ``longest`` airports that at least ``least_aircraft`` aircraft depart from in turn."""
    departures = (clean_flights(flights).filter(F.col("icao_24bit").isNotNull())
                  .groupBy("icao_24bit", "flight_id", "origin_airport_iata").agg(F.min("snapshot_ts").alias("seen")))
    in_turn = Window.partitionBy("icao_24bit").orderBy("seen", "flight_id", "origin_airport_iata")
    ahead = F.array_compact(F.array(*(F.lead("origin_airport_iata", i).over(in_turn) for i in range(longest))))
    sequences = F.when(F.size("ahead") > 1, F.transform(F.sequence(F.lit(2), F.size("ahead")), lambda k: F.slice("ahead", 1, k)))
    return (departures.select("icao_24bit", ahead.alias("ahead"))
            .select("icao_24bit", F.explode(sequences).alias("airports")).distinct()
            .groupBy("airports").agg(F.count(F.lit(1)).alias("aircraft")).filter(F.col("aircraft") >= least_aircraft))


AIRCRAFT_ITINERARIES_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS) + """
, s AS (SELECT icao_24bit, flight_id, origin_airport_iata AS c, min(snapshot_ts) AS seen FROM clean_flights
        WHERE icao_24bit IS NOT NULL GROUP BY ALL)
, n AS (SELECT icao_24bit, c, lead(c) OVER w AS c2, lead(c, 2) OVER w AS c3, lead(c, 3) OVER w AS c4
        FROM s WINDOW w AS (PARTITION BY icao_24bit ORDER BY seen, flight_id, c))
, q AS (SELECT icao_24bit, [c, c2] AS airports FROM n WHERE c2 IS NOT NULL
        UNION SELECT icao_24bit, [c, c2, c3] FROM n WHERE c3 IS NOT NULL
        UNION SELECT icao_24bit, [c, c2, c3, c4] FROM n WHERE c4 IS NOT NULL)
SELECT airports, count(*) AS aircraft FROM q GROUP BY airports HAVING count(*) >= 5"""


def knock_on_delays(flights: DataFrame, schedules: DataFrame) -> DataFrame:
    """Delays that an aircraft carries on: chains of flights that each had to wait for the one before."""
    flown = (flights.filter(F.col("icao_24bit").isNotNull()).select("icao_24bit", "flight_id").distinct()
             .join(schedules.filter(F.col("actual_departure").isNotNull()), "flight_id"))
    in_turn = Window.partitionBy("icao_24bit").orderBy("actual_departure", "flight_id")
    held = ((F.lag("actual_arrival").over(in_turn) > F.col("scheduled_departure"))
            & (F.col("actual_departure") > F.col("scheduled_departure")))
    delay = (F.unix_micros("actual_departure") - F.unix_micros("scheduled_departure")) / 6.0e7
    return (flown.withColumn("held", F.coalesce(held, F.lit(False)))
            .withColumn("chain", F.sum((~F.col("held")).cast("int")).over(in_turn))
            .groupBy("icao_24bit", "chain").agg(
                F.min_by("flight_id", F.struct("actual_departure", "flight_id")).alias("first_flight_id"),
                F.count_if("held").alias("held_up"), F.min("actual_departure").alias("started_at"),
                F.max("actual_departure").alias("ended_at"), F.sum(F.when(F.col("held"), delay)).alias("delay_minutes"))
            .filter("held_up > 0").drop("chain"))


KNOCK_ON_DELAYS_SQL = """
WITH f AS (SELECT DISTINCT icao_24bit, flight_id FROM flights WHERE icao_24bit IS NOT NULL)
, s AS (SELECT *, lag(actual_arrival) OVER w AS before FROM f JOIN flight_schedules USING (flight_id)
        WHERE actual_departure IS NOT NULL WINDOW w AS (PARTITION BY icao_24bit ORDER BY actual_departure, flight_id))
, h AS (SELECT *, coalesce(before > scheduled_departure AND actual_departure > scheduled_departure, false) AS held FROM s)
, c AS (SELECT *, count(*) FILTER (NOT held) OVER (PARTITION BY icao_24bit ORDER BY actual_departure, flight_id) AS chain FROM h)
SELECT icao_24bit, arg_min(flight_id, (actual_departure, flight_id)) AS first_flight_id, count(*) FILTER (held) AS held_up,
       min(actual_departure) AS started_at, max(actual_departure) AS ended_at,
       sum((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 6e7) FILTER (held) AS delay_minutes
FROM c GROUP BY icao_24bit, chain HAVING count(*) FILTER (held) > 0"""
