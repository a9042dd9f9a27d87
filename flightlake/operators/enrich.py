"""Attach airports and airlines to flight rows.

All joins are equi-joins on a code against a small, size-checked listing,
so they run map-side next to the flight scan. Each listing is projected and
its columns renamed for its role (origin or destination) before joining, so
joined frames never carry two columns of one name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.geo import haversine_km, parse_latitude, parse_longitude
from flightlake.operators.cleaning import FETCH_KEY, clean_airlines, clean_flights, distinct_fetch_rows
from flightlake.operators.joins import broadcast_checked


def origin_airports(airports: DataFrame) -> DataFrame:
    """Clean airports in the origin role."""
    return airports.select(
        F.col("iata").alias("_o_iata"), "name_airport", "country", "continent",
        parse_latitude("latitude").alias("_o_lat"), parse_longitude("longitude").alias("_o_lon"))


def destination_airports(airports: DataFrame) -> DataFrame:
    """Clean airports in the destination role."""
    return airports.select(
        F.col("iata").alias("_d_iata"), F.col("name_airport").alias("dest_airport_name"),
        F.col("country").alias("dest_country"), F.col("continent").alias("dest_continent"),
        parse_latitude("latitude").alias("_d_lat"), parse_longitude("longitude").alias("_d_lon"))


def airline_names(airlines: DataFrame) -> DataFrame:
    """Clean airlines as ``_a_icao, airline_name``."""
    return clean_airlines(airlines).select(F.col("icao").alias("_a_icao"),
                                           F.col("name").alias("airline_name"))


def with_origin(rows: DataFrame, airports: DataFrame, how: str = "left") -> DataFrame:
    o = broadcast_checked(origin_airports(airports))
    return rows.join(o, rows["origin_airport_iata"] == o["_o_iata"], how).drop("_o_iata")


def with_destination(rows: DataFrame, airports: DataFrame, how: str = "left") -> DataFrame:
    d = broadcast_checked(destination_airports(airports))
    return rows.join(d, rows["destination_airport_iata"] == d["_d_iata"], how).drop("_d_iata")


def with_airline(rows: DataFrame, airlines: DataFrame, how: str = "left") -> DataFrame:
    a = broadcast_checked(airline_names(airlines))
    return rows.join(a, rows["airline_icao"] == a["_a_icao"], how).drop("_a_icao")


ROUTE_COLUMNS = ["aircraft_code", "airline_icao", "origin_airport_iata", "destination_airport_iata"]


def _route_rows(flights: DataFrame, repeats: bool) -> DataFrame:
    clean = clean_flights(flights)
    return clean.select(*FETCH_KEY, *ROUTE_COLUMNS) if repeats else distinct_fetch_rows(clean, ROUTE_COLUMNS)


DISTANCE_COLUMNS = ["flight_id", "snapshot_ts", "aircraft_code", "airline_icao",
                    "origin_airport_iata", "destination_airport_iata", "name_airport",
                    "continent", "dest_airport_name", "distance"]


def flight_distances(flights: DataFrame, airports: DataFrame, repeats: bool = False) -> DataFrame:
    """Clean flights (repeats once) with both airports and the route distance.

    ``airports`` is the clean airport listing. An origin that matches no
    airport drops the row; an unmatched destination keeps it with NULL
    destination fields and distance. A code listed twice multiplies rows.
    With ``repeats``, repeated rows stay, which saves a shuffle where the
    result doesn't depend on them.
    """
    rows = _route_rows(flights, repeats)
    joined = with_destination(with_origin(rows, airports, "inner"), airports, "left")
    return joined.withColumn(
        "distance", haversine_km("_o_lat", "_o_lon", "_d_lat", "_d_lon")).select(*DISTANCE_COLUMNS)


ENRICHED_COLUMNS = ["flight_id", "snapshot_ts", "aircraft_code", "airline_icao", "airline_name",
                    "country", "continent", "dest_country", "dest_continent"]


def enriched_flights(flights: DataFrame, airports: DataFrame, airlines: DataFrame,
                     repeats: bool = False) -> DataFrame:
    """Clean flights (repeats once) left-joined to origin, airline and destination.

    ``airports`` is the clean airport listing, ``airlines`` the raw airline
    listing (cleaned here). Every matching dimension row yields a row, so
    repeated codes multiply flights; no match gives NULLs. ``repeats`` is as
    in ``flight_distances``.
    """
    rows = _route_rows(flights, repeats)
    joined = with_destination(with_airline(with_origin(rows, airports), airlines), airports)
    return joined.select(*ENRICHED_COLUMNS)
