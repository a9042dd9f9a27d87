"""Reports on what is close to a flight: other flights, and airports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake import sql
from flightlake.functions.codes import present
from flightlake.functions.geo import haversine_km, parse_latitude, parse_longitude
from flightlake.functions.grid import CELL, valid_position, with_cell, with_reached_cells
from flightlake.operators.joins import broadcast_checked

# Standard separation: 5 nautical miles, or 1,000 feet of altitude.
SEPARATION_KM = 9.26
SEPARATION_FEET = 1000
# How far from an airport's listed position a flight on its ground may be seen.
AIRPORT_REACH_KM = 25.0


def separation_conflicts(flights: DataFrame, km: float = SEPARATION_KM, feet: int = SEPARATION_FEET) -> DataFrame:
    """Pairs of airborne flights closer than ``km`` and ``feet`` in one fetch.

    Flights are compared only within a fetch and a grid cell, so the work grows
    with the traffic around each flight. Rows without an altitude or a valid
    position are left out; repeated rows count once.
    """
    seen = (flights.filter((F.col("on_ground") == 0) & F.col("altitude").isNotNull()
                           & valid_position("latitude", "longitude"))
            .select("snapshot_ts", "flight_id", "latitude", "longitude", "altitude").distinct())
    a = with_cell(seen, "latitude", "longitude", km).select(
        "snapshot_ts", *CELL, F.col("flight_id").alias("flight_a"), F.col("latitude").alias("_lat_a"),
        F.col("longitude").alias("_lon_a"), F.col("altitude").alias("_alt_a"))
    b = with_reached_cells(seen, "latitude", "longitude", km).withColumnRenamed("flight_id", "flight_b")
    gap = F.abs(F.col("_alt_a") - F.col("altitude"))
    return (a.join(b, ["snapshot_ts", *CELL])
            .filter((F.col("flight_a") < F.col("flight_b")) & (gap < feet))
            .select("snapshot_ts", "flight_a", "flight_b",
                    haversine_km("_lat_a", "_lon_a", "latitude", "longitude").alias("distance_km"),
                    gap.alias("altitude_gap"))
            .filter(F.col("distance_km") < km))


SEPARATION_CONFLICTS_SQL = f"""
WITH s AS (SELECT DISTINCT snapshot_ts, flight_id, latitude, longitude, altitude FROM flights
           WHERE on_ground = 0 AND altitude IS NOT NULL AND latitude BETWEEN -90 AND 90
             AND longitude BETWEEN -180 AND 180)
, p AS (SELECT a.snapshot_ts, a.flight_id AS flight_a, b.flight_id AS flight_b,
               {sql.haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km,
               abs(a.altitude - b.altitude) AS altitude_gap
        FROM s a JOIN s b ON a.snapshot_ts = b.snapshot_ts AND a.flight_id < b.flight_id
                         AND abs(a.altitude - b.altitude) < 1000)
SELECT * FROM p WHERE distance_km < 9.26"""


def missing_airport_recovery(flights: DataFrame, airports: DataFrame, km: float = AIRPORT_REACH_KM) -> DataFrame:
    """The airport where a flight without its origin or destination code was on the ground.

    ``airports`` is the clean airport listing. A flight that was airborne at some
    time and whose first (last) row is on the ground gets the nearest airport
    with a code, at most ``km`` away, as its origin (destination). Distances
    equal to 6 places are settled by the code.
    """
    row = F.struct("on_ground", "origin_airport_iata", "destination_airport_iata", "latitude", "longitude")
    ends = (flights.groupBy("flight_id")
            .agg(F.min_by(row, "snapshot_ts").alias("first"), F.max_by(row, "snapshot_ts").alias("last"),
                 F.bool_or(F.col("on_ground") == 0).alias("flew"))
            .filter("flew"))
    legs = [ends.filter((F.col(f"{end}.on_ground") == 1) & ~present(f"{end}.{leg}_airport_iata")
                        & valid_position(f"{end}.latitude", f"{end}.longitude"))
            .select("flight_id", F.lit(leg).alias("leg_end"), F.col(f"{end}.latitude").alias("_lat"),
                    F.col(f"{end}.longitude").alias("_lon"))
            for leg, end in (("origin", "first"), ("destination", "last"))]
    sites = (airports.filter(present("iata"))
             .select("iata", parse_latitude("latitude").alias("_site_lat"), parse_longitude("longitude").alias("_site_lon"))
             .filter(valid_position("_site_lat", "_site_lon")))
    near = broadcast_checked(with_reached_cells(sites, "_site_lat", "_site_lon", km))
    distance = haversine_km("_lat", "_lon", "_site_lat", "_site_lon")
    return (with_cell(legs[0].unionByName(legs[1]), "_lat", "_lon", km).join(near, CELL)
            .withColumn("_km", distance).filter(F.col("_km") <= km)
            .groupBy("flight_id", "leg_end")
            .agg(F.min(F.struct(F.round("_km", 6).alias("rounded"), "iata", "_km")).alias("best"))
            .select("flight_id", "leg_end", F.col("best.iata").alias("airport_iata"),
                    F.col("best._km").alias("distance_km")))


MISSING_AIRPORT_RECOVERY_SQL = sql.with_ctes(*sql.AIRPORT_CTES) + f"""
, r AS (SELECT DISTINCT flight_id, snapshot_ts, on_ground, origin_airport_iata AS o,
               destination_airport_iata AS d, latitude, longitude FROM flights)
, n AS (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY snapshot_ts) AS up,
               row_number() OVER (PARTITION BY flight_id ORDER BY snapshot_ts DESC) AS down,
               min(on_ground) OVER (PARTITION BY flight_id) AS lowest FROM r)
, legs AS (SELECT flight_id, 'origin' AS leg_end, latitude, longitude FROM n
           WHERE up = 1 AND lowest = 0 AND on_ground = 1 AND coalesce(o, '') IN ('', 'N/A')
           UNION ALL
           SELECT flight_id, 'destination', latitude, longitude FROM n
           WHERE down = 1 AND lowest = 0 AND on_ground = 1 AND coalesce(d, '') IN ('', 'N/A'))
, c AS (SELECT l.flight_id, l.leg_end, a.iata AS airport_iata,
               {sql.haversine('l.latitude', 'l.longitude', 'a.lat', 'a.lon')} AS distance_km
        FROM legs l JOIN clean_airports a ON coalesce(a.iata, '') NOT IN ('', 'N/A')
         AND a.lat IS NOT NULL AND a.lon IS NOT NULL
        WHERE l.latitude BETWEEN -90 AND 90 AND l.longitude BETWEEN -180 AND 180)
, k AS (SELECT *, row_number() OVER (PARTITION BY flight_id, leg_end
                                     ORDER BY round(distance_km, 6), airport_iata) AS q FROM c)
SELECT flight_id, leg_end, airport_iata, distance_km FROM k WHERE q = 1 AND distance_km <= 25"""
