"""Cleaned and enriched views of the feed, and checks of its listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake import sql
from flightlake.functions.geo import haversine_km, parse_latitude, parse_longitude
from flightlake.operators.cleaning import clean_flights, distinct_fetch_rows
from flightlake.operators.enrich import airline_names, destination_airports, origin_airports
from flightlake.operators.joins import broadcast_checked
from flightlake.operators.lookups import resolve_countries

CLEAN_FLIGHTS_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS) + "SELECT * FROM clean_flights"

CLEAN_AIRLINES_SQL = sql.with_ctes(sql.CLEAN_AIRLINES) + "SELECT * FROM clean_airlines"

COUNTRY_CONTINENT_SQL = sql.with_ctes(sql.COUNTRY_LOOKUP) + """
SELECT s.country, l.alpha2, l.continent
FROM (SELECT DISTINCT country FROM airports WHERE country IS NOT NULL) s
LEFT JOIN country_lookup l ON l.country = s.country"""

CLEAN_AIRPORTS_SQL = sql.with_ctes(*sql.AIRPORT_CTES) + """
SELECT name_airport, iata, icao, latitude, longitude, country, altitude, continent
FROM clean_airports"""


def airport_coordinates(airports: DataFrame) -> DataFrame:
    """Every airport listing row with its coordinates read as numbers, or NULL."""
    return airports.select("iata", "name", parse_latitude("latitude").alias("lat"),
                           parse_longitude("longitude").alias("lon"))


AIRPORT_COORDINATES_SQL = f"""
SELECT iata, name, {sql.degrees('latitude', 90.0)} AS lat, {sql.degrees('longitude', 180.0)} AS lon
FROM airports"""

FLIGHT_DISTANCES_SQL = sql.with_ctes(*sql.DISTANCE_CTES) + "SELECT * FROM flight_distances"

ENRICHED_FLIGHTS_SQL = sql.with_ctes(*sql.ENRICHED_CTES) + "SELECT * FROM enriched"


def route_distances(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Each distinct airport pair flown, once per pair of listing rows, with its distance.

    ``airports`` is the clean listing. Routes are reduced to distinct code
    pairs before any join, so the joins see one row per route, not per
    flight. Listing rows equal in every column count once.
    """
    routes = (clean_flights(flights)
              .select("origin_airport_iata", "destination_airport_iata").distinct())
    listing = airports.distinct()
    o = broadcast_checked(origin_airports(listing))
    d = broadcast_checked(destination_airports(listing))
    joined = (routes.join(o, routes["origin_airport_iata"] == o["_o_iata"])
              .join(d, routes["destination_airport_iata"] == d["_d_iata"]))
    return joined.select(
        "origin_airport_iata", "destination_airport_iata", "name_airport", "dest_airport_name",
        haversine_km("_o_lat", "_o_lon", "_d_lat", "_d_lon").alias("distance"))


ROUTE_DISTANCES_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS, *sql.AIRPORT_CTES) + f"""
, routes AS (SELECT DISTINCT origin_airport_iata, destination_airport_iata FROM clean_flights)
, listing AS (SELECT DISTINCT * FROM clean_airports)
SELECT r.origin_airport_iata, r.destination_airport_iata, o.name_airport,
       d.name_airport AS dest_airport_name,
       {sql.haversine('o.lat', 'o.lon', 'd.lat', 'd.lon')} AS distance
FROM routes r
JOIN listing o ON o.iata = r.origin_airport_iata
JOIN listing d ON d.iata = r.destination_airport_iata"""


def unresolved_countries(airports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Country spellings (NULL included) that resolve to no continent, with row counts."""
    per_spelling = airports.groupBy("country").agg(F.count(F.lit(1)).alias("airport_rows"))
    resolved = resolve_countries(per_spelling, lookup)
    return resolved.filter(F.col("continent").isNull()).select("country", "alpha2", "airport_rows")


UNRESOLVED_COUNTRIES_SQL = sql.with_ctes(sql.COUNTRY_LOOKUP) + """
SELECT s.country, l.alpha2, s.airport_rows
FROM (SELECT country, count(*) AS airport_rows FROM airports GROUP BY country) s
LEFT JOIN country_lookup l ON l.country = s.country
WHERE l.continent IS NULL"""


def orphan_flight_references(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Codes on clean flights that match no clean airport or airline.

    One scan of the flights: each row is marked against the three key sets
    (broadcast, semi-join style), its unmatched references are unpivoted
    into (kind, code) pairs, and a single aggregation counts them.
    """
    rows = distinct_fetch_rows(clean_flights(flights), [
        "origin_airport_iata", "destination_airport_iata", "airline_icao"])
    iatas = broadcast_checked(airports.select(F.col("iata").alias("_code")).distinct())
    icaos = broadcast_checked(airline_names(airlines).select(F.col("_a_icao").alias("_code")).distinct())

    def mark(df, code_col, keys, flag):
        k = keys.withColumn(flag, F.lit(True))
        return df.join(k, df[code_col] == k["_code"], "left").drop("_code")

    marked = mark(mark(mark(rows, "origin_airport_iata", iatas, "_o"),
                       "destination_airport_iata", iatas, "_d"), "airline_icao", icaos, "_a")
    refs = F.array(
        F.struct(F.lit("origin").alias("kind"), F.col("origin_airport_iata").alias("code"),
                 F.col("_o").isNull().alias("orphan")),
        F.struct(F.lit("destination").alias("kind"), F.col("destination_airport_iata").alias("code"),
                 F.col("_d").isNull().alias("orphan")),
        F.struct(F.lit("airline").alias("kind"), F.col("airline_icao").alias("code"),
                 F.col("_a").isNull().alias("orphan")))
    unmatched = (marked.select("flight_id", F.explode(refs).alias("r"))
                 .filter("r.orphan").select("r.kind", "r.code", "flight_id"))
    return unmatched.groupBy("kind", "code").agg(
        F.countDistinct("flight_id").alias("flights"), F.count(F.lit(1)).alias("rows"))


ORPHAN_FLIGHT_REFERENCES_SQL = sql.with_ctes(
    sql.CLEAN_FLIGHTS, sql.FETCH_ROWS, *sql.AIRPORT_CTES, sql.CLEAN_AIRLINES) + """
, refs AS (
  SELECT 'origin' AS kind, origin_airport_iata AS code, flight_id, snapshot_ts FROM fetch_rows
  WHERE origin_airport_iata NOT IN (SELECT iata FROM clean_airports WHERE iata IS NOT NULL)
  UNION ALL
  SELECT 'destination', destination_airport_iata, flight_id, snapshot_ts FROM fetch_rows
  WHERE destination_airport_iata NOT IN (SELECT iata FROM clean_airports WHERE iata IS NOT NULL)
  UNION ALL
  SELECT 'airline', airline_icao, flight_id, snapshot_ts FROM fetch_rows
  WHERE airline_icao NOT IN (SELECT icao FROM clean_airlines))
SELECT kind, code, count(DISTINCT flight_id) AS flights, count(*) AS rows
FROM refs GROUP BY kind, code"""
