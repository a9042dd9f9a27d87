"""The six per-fetch reports, and the two the reports' intent calls for.

Every report is computed for each fetch (``snapshot_ts``) on its own, with
a repeated landing of a fetch counted once. Counts are aggregated before
names are joined wherever the result allows it, so joins see one row per
group instead of one per flight. Rankings break ties completely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake import sql
from flightlake.functions.codes import present
from flightlake.operators.cleaning import clean_flights, distinct_fetch_rows
from flightlake.operators.enrich import airline_names
from flightlake.operators.joins import broadcast_checked
from flightlake.operators.ranking import top_k_per_group


def airline_flight_counts(flights: DataFrame) -> DataFrame:
    """Active flights per fetch and airline code ('' is a code of its own)."""
    rows = distinct_fetch_rows(clean_flights(flights), ["airline_icao"])
    return rows.groupBy("snapshot_ts", "airline_icao").agg(F.count(F.lit(1)).alias("flights"))


AIRLINE_FLIGHT_COUNTS_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS, sql.FETCH_ROWS) + """
SELECT snapshot_ts, airline_icao, count(*) AS flights FROM fetch_rows
GROUP BY snapshot_ts, airline_icao"""


def top_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per fetch, the airline code with most flights, named from the listing.

    Counts by code first, then joins the names: a code listed under two names
    gives two candidates with the same count. Name and code come from the
    listing, so an unmatched winner has both NULL.
    """
    counts = airline_flight_counts(flights)
    names = broadcast_checked(airline_names(airlines))
    candidates = counts.join(names, counts["airline_icao"] == names["_a_icao"], "left")
    order = [F.col("flights").desc(), F.col("airline_icao").asc(), F.col("airline_name").asc_nulls_last()]
    best = top_k_per_group(candidates, ["snapshot_ts"], order, 1, rank_col=None)
    return best.select("snapshot_ts", F.col("airline_name").alias("name"),
                       F.col("_a_icao").alias("icao"), F.col("flights").alias("count"))


TOP_AIRLINE_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS, sql.FETCH_ROWS, sql.CLEAN_AIRLINES) + """
, counts AS (SELECT snapshot_ts, airline_icao, count(*) AS n FROM fetch_rows
             GROUP BY snapshot_ts, airline_icao)
, ranked AS (
  SELECT c.snapshot_ts, a.name, a.icao, c.n,
         row_number() OVER (PARTITION BY c.snapshot_ts
                            ORDER BY c.n DESC, c.airline_icao ASC, a.name ASC NULLS LAST) AS r
  FROM counts c LEFT JOIN clean_airlines a ON a.icao = c.airline_icao)
SELECT snapshot_ts, name, icao, n AS count FROM ranked WHERE r = 1"""


def regional_flight_counts(enriched: DataFrame) -> DataFrame:
    """Per fetch, continent and airline name, joined rows that start and end there."""
    regional = enriched.filter(F.col("continent") == F.col("dest_continent"))
    return regional.groupBy("snapshot_ts", "continent", "airline_name").agg(
        F.count(F.lit(1)).alias("num_regional_flights"))


REGIONAL_FLIGHT_COUNTS_SQL = sql.with_ctes(*sql.ENRICHED_CTES) + """
SELECT snapshot_ts, continent, airline_name, count(*) AS num_regional_flights
FROM enriched WHERE continent = dest_continent
GROUP BY snapshot_ts, continent, airline_name"""


def top_regional_airline(enriched: DataFrame) -> DataFrame:
    """Per fetch and continent, the airline name with most regional flights (NULL can win)."""
    counts = regional_flight_counts(enriched)
    order = [F.col("num_regional_flights").desc(), F.col("airline_name").asc_nulls_last()]
    best = top_k_per_group(counts, ["snapshot_ts", "continent"], order, 1, rank_col=None)
    return best.select("snapshot_ts", "continent", F.col("airline_name").alias("name"),
                       "num_regional_flights")


TOP_REGIONAL_AIRLINE_SQL = sql.with_ctes(*sql.ENRICHED_CTES) + """
, counts AS (SELECT snapshot_ts, continent, airline_name, count(*) AS n FROM enriched
             WHERE continent = dest_continent GROUP BY snapshot_ts, continent, airline_name)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, continent
                                          ORDER BY n DESC, airline_name ASC NULLS LAST) AS r
             FROM counts)
SELECT snapshot_ts, continent, airline_name AS name, n AS num_regional_flights
FROM ranked WHERE r = 1"""

def longest_order() -> list:
    """Longest first (rounded to 6 places, NULL last), then flight id and airport names."""
    return [F.round("distance", 6).desc_nulls_last(), F.col("flight_id").asc(),
            F.col("name_airport").asc_nulls_last(), F.col("dest_airport_name").asc_nulls_last()]


def longest_flight(distances: DataFrame) -> DataFrame:
    """Per fetch, the flight with the longest airport-to-airport distance."""
    best = top_k_per_group(distances, ["snapshot_ts"], longest_order(), 1, rank_col=None)
    return best.select("snapshot_ts", "flight_id", "aircraft_code", "name_airport",
                       "dest_airport_name", "distance")


LONGEST_FLIGHT_SQL = sql.with_ctes(*sql.DISTANCE_CTES) + """
, ranked AS (SELECT *, row_number() OVER (
    PARTITION BY snapshot_ts ORDER BY round(distance, 6) DESC NULLS LAST, flight_id ASC,
    name_airport ASC NULLS LAST, dest_airport_name ASC NULLS LAST) AS r FROM flight_distances)
SELECT snapshot_ts, flight_id, aircraft_code, name_airport, dest_airport_name, distance
FROM ranked WHERE r = 1"""


def avg_distance_by_continent(distances: DataFrame) -> DataFrame:
    """Per fetch, the mean route distance per origin continent (NULLs skipped)."""
    return distances.groupBy("snapshot_ts", "continent").agg(F.avg("distance").alias("avg_distance"))


AVG_DISTANCE_BY_CONTINENT_SQL = sql.with_ctes(*sql.DISTANCE_CTES) + """
SELECT snapshot_ts, continent, avg(distance) AS avg_distance FROM flight_distances
GROUP BY snapshot_ts, continent"""


def top_airline_by_name(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per fetch, the airline name with most flights, merging codes that share a name.

    Counts per code are joined to every listing row of the code and summed
    per name, which equals counting joined flight rows: a code listed twice
    counts twice, and unmatched codes pool under a NULL name.
    """
    counts = airline_flight_counts(flights)
    names = broadcast_checked(airline_names(airlines))
    per_name = (counts.join(names, counts["airline_icao"] == names["_a_icao"], "left")
                .groupBy("snapshot_ts", "airline_name")
                .agg(F.sum("flights").alias("active_flights_count")))
    order = [F.col("active_flights_count").desc(), F.col("airline_name").asc_nulls_last()]
    best = top_k_per_group(per_name, ["snapshot_ts"], order, 1, rank_col=None)
    return best.select("snapshot_ts", F.col("airline_name").alias("name"), "active_flights_count")


TOP_AIRLINE_BY_NAME_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS, sql.FETCH_ROWS, sql.CLEAN_AIRLINES) + """
, counts AS (SELECT f.snapshot_ts, a.name, count(*) AS n FROM fetch_rows f
             LEFT JOIN clean_airlines a ON a.icao = f.airline_icao GROUP BY f.snapshot_ts, a.name)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY snapshot_ts
                                          ORDER BY n DESC, name ASC NULLS LAST) AS r FROM counts)
SELECT snapshot_ts, name, n AS active_flights_count FROM ranked WHERE r = 1"""


def top_manufacturer(flights: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """Per fetch, the aircraft manufacturer with most active flights."""
    rows = distinct_fetch_rows(clean_flights(flights).filter(present("aircraft_code")), ["aircraft_code"])
    per_code = rows.groupBy("snapshot_ts", "aircraft_code").agg(F.count(F.lit(1)).alias("n"))
    makers = broadcast_checked(aircraft_types.filter(F.col("manufacturer").isNotNull())
                               .select("aircraft_code", "manufacturer"))
    per_maker = (per_code.join(makers, "aircraft_code")
                 .groupBy("snapshot_ts", "manufacturer").agg(F.sum("n").alias("active_flights_count")))
    order = [F.col("active_flights_count").desc(), F.col("manufacturer").asc()]
    best = top_k_per_group(per_maker, ["snapshot_ts"], order, 1, rank_col=None)
    return best.select("snapshot_ts", "manufacturer", "active_flights_count")


TOP_MANUFACTURER_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS, sql.FETCH_ROWS) + """
, counts AS (SELECT f.snapshot_ts, t.manufacturer, count(*) AS n FROM fetch_rows f
             JOIN aircraft_types t ON t.aircraft_code = f.aircraft_code
             WHERE t.manufacturer IS NOT NULL AND f.aircraft_code NOT IN ('', 'N/A')
             GROUP BY f.snapshot_ts, t.manufacturer)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY snapshot_ts
                                          ORDER BY n DESC, manufacturer ASC) AS r FROM counts)
SELECT snapshot_ts, manufacturer, n AS active_flights_count FROM ranked WHERE r = 1"""

def model_order() -> list:
    return [F.col("num_active_flights").desc(), F.col("aircraft_code").asc_nulls_last()]


def top_models_by_origin_country(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Per fetch and origin-airport country (NULL for unknown origins), the top models."""
    counts = enriched.groupBy("snapshot_ts", "country", "aircraft_code").agg(
        F.count(F.lit(1)).alias("num_active_flights"))
    return top_k_per_group(counts, ["snapshot_ts", "country"], model_order(), k).select(
        "snapshot_ts", "country", "aircraft_code", "num_active_flights", "rank")


TOP_MODELS_BY_ORIGIN_COUNTRY_SQL = sql.with_ctes(*sql.ENRICHED_CTES) + """
, counts AS (SELECT snapshot_ts, country, aircraft_code, count(*) AS n FROM enriched
             GROUP BY snapshot_ts, country, aircraft_code)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, country
                                          ORDER BY n DESC, aircraft_code ASC NULLS LAST) AS r
             FROM counts)
SELECT snapshot_ts, country, aircraft_code, n AS num_active_flights, CAST(r AS INTEGER) AS rank
FROM ranked WHERE r <= 3"""


def top_models_by_airline_country(flights: DataFrame, airline_countries: DataFrame,
                                  k: int = 3) -> DataFrame:
    """Per fetch and airline home country, the top models; carriers without a country drop out."""
    rows = distinct_fetch_rows(clean_flights(flights), ["airline_icao", "aircraft_code"])
    per_code = rows.groupBy("snapshot_ts", "airline_icao", "aircraft_code").agg(
        F.count(F.lit(1)).alias("n"))
    homes = broadcast_checked(airline_countries.select(F.col("icao").alias("_h_icao"), "country"))
    counts = (per_code.join(homes, per_code["airline_icao"] == homes["_h_icao"])
              .groupBy("snapshot_ts", "country", "aircraft_code")
              .agg(F.sum("n").alias("num_active_flights")))
    return top_k_per_group(counts, ["snapshot_ts", "country"], model_order(), k).select(
        "snapshot_ts", "country", "aircraft_code", "num_active_flights", "rank")


TOP_MODELS_BY_AIRLINE_COUNTRY_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS, sql.FETCH_ROWS) + """
, counts AS (SELECT f.snapshot_ts, h.country, f.aircraft_code, count(*) AS n FROM fetch_rows f
             JOIN airline_countries h ON h.icao = f.airline_icao
             GROUP BY f.snapshot_ts, h.country, f.aircraft_code)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, country
                                          ORDER BY n DESC, aircraft_code ASC NULLS LAST) AS r
             FROM counts)
SELECT snapshot_ts, country, aircraft_code, n AS num_active_flights, CAST(r AS INTEGER) AS rank
FROM ranked WHERE r <= 3"""
