"""Analyses over the whole archive of fetches.

Repeated landings of a fetch never change a result. Where an aggregate is
idempotent (least, greatest, distinct counts, "some row has") the copies
are left in and no separate deduplication shuffle is paid; counts of rows
deduplicate on (flight_id, snapshot_ts) first. Distinct counts of flights
per group are planned by Spark as a partial aggregation on (group,
flight_id) before the shuffle, so a carrier holding a tenth of all rows
only sends its distinct flights across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake import sql
from flightlake.functions import clock
from flightlake.functions.codes import EMERGENCY_SQUAWKS, MISSING, known, present
from flightlake.functions.geo import haversine_km
from flightlake.operators.cleaning import clean_flights, distinct_fetch_rows
from flightlake.operators.enrich import with_destination, with_origin
from flightlake.operators.joins import broadcast_checked
from flightlake.operators.ranking import top_k, top_k_per_group


def flight_lifecycle(flights: DataFrame) -> DataFrame:
    """Per flight: first and last fetch, fetch count, highest altitude, ever on ground."""
    return flights.groupBy("flight_id").agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.countDistinct("snapshot_ts").alias("fetches"),
        F.max("altitude").alias("max_altitude"),
        F.max(F.coalesce(F.col("on_ground") == 1, F.lit(False))).alias("ever_on_ground"))


FLIGHT_LIFECYCLE_SQL = """
SELECT flight_id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(DISTINCT snapshot_ts) AS fetches, max(altitude) AS max_altitude,
       coalesce(bool_or(on_ground = 1), false) AS ever_on_ground
FROM flights GROUP BY flight_id"""


def hourly_active_flights(flights: DataFrame) -> DataFrame:
    """Per UTC hour: fetches, distinct flights, and distinct flights seen airborne.

    Two narrow aggregations instead of one with three distinct counts: the
    flights side is reduced to one row per (hour, flight) before its shuffle.
    """
    hourly = flights.select(clock.utc_hour_start("snapshot_ts").alias("hour"),
                            "snapshot_ts", "flight_id", "on_ground")
    per_flight = hourly.groupBy("hour", "flight_id").agg(
        F.max(F.coalesce(F.col("on_ground") == 0, F.lit(False))).alias("_air"))
    flights_per_hour = per_flight.groupBy("hour").agg(
        F.count(F.lit(1)).alias("flights"), F.sum(F.col("_air").cast("long")).alias("airborne"))
    fetches = hourly.groupBy("hour").agg(F.countDistinct("snapshot_ts").alias("fetches"))
    return fetches.join(flights_per_hour, "hour").select("hour", "fetches", "flights", "airborne")


HOURLY_ACTIVE_FLIGHTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', snapshot_ts)) AS hour,
       count(DISTINCT snapshot_ts) AS fetches, count(DISTINCT flight_id) AS flights,
       count(DISTINCT CASE WHEN on_ground = 0 THEN flight_id END) AS airborne
FROM flights GROUP BY 1"""


def daily_airline_activity(flights: DataFrame) -> DataFrame:
    """Distinct flights per UTC date and airline code among clean rows."""
    return (clean_flights(flights)
            .groupBy(clock.utc_date("snapshot_ts").alias("flight_date"), "airline_icao")
            .agg(F.countDistinct("flight_id").alias("flights")))


DAILY_AIRLINE_ACTIVITY_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS) + """
SELECT CAST(timezone('UTC', snapshot_ts) AS DATE) AS flight_date, airline_icao,
       count(DISTINCT flight_id) AS flights
FROM clean_flights GROUP BY 1, 2"""


def airline_rank_history(flights: DataFrame) -> DataFrame:
    """Per UTC date, the airline code with the most distinct flights."""
    order = [F.col("flights").desc(), F.col("airline_icao").asc()]
    return top_k_per_group(daily_airline_activity(flights), ["flight_date"], order, 1,
                           rank_col=None).select("flight_date", "airline_icao", "flights")


AIRLINE_RANK_HISTORY_SQL = "WITH daily AS (" + DAILY_AIRLINE_ACTIVITY_SQL + """)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY flight_date
                                          ORDER BY flights DESC, airline_icao ASC) AS r FROM daily)
SELECT flight_date, airline_icao, flights FROM ranked WHERE r = 1"""


def airport_daily_departures(flights: DataFrame) -> DataFrame:
    """Distinct flights per UTC date and origin code among clean rows."""
    return (clean_flights(flights)
            .groupBy(clock.utc_date("snapshot_ts").alias("flight_date"),
                     F.col("origin_airport_iata").alias("airport_iata"))
            .agg(F.countDistinct("flight_id").alias("departures")))


AIRPORT_DAILY_DEPARTURES_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS) + """
SELECT CAST(timezone('UTC', snapshot_ts) AS DATE) AS flight_date,
       origin_airport_iata AS airport_iata, count(DISTINCT flight_id) AS departures
FROM clean_flights GROUP BY 1, 2"""


def route_popularity(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` routes with most distinct flights, ranked 1..k."""
    routes = (clean_flights(flights)
              .groupBy("origin_airport_iata", "destination_airport_iata")
              .agg(F.countDistinct("flight_id").alias("flights")))
    order = [F.col("flights").desc(), F.col("origin_airport_iata").asc(),
             F.col("destination_airport_iata").asc()]
    return top_k(routes, order, k).select("origin_airport_iata", "destination_airport_iata",
                                          "flights", "rank")


ROUTE_POPULARITY_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS) + """
, routes AS (SELECT origin_airport_iata, destination_airport_iata, count(DISTINCT flight_id) AS flights
             FROM clean_flights GROUP BY 1, 2)
, ranked AS (SELECT *, row_number() OVER (ORDER BY flights DESC, origin_airport_iata,
                                          destination_airport_iata) AS r FROM routes)
SELECT origin_airport_iata, destination_airport_iata, flights, CAST(r AS INTEGER) AS rank
FROM ranked WHERE r <= 20"""


def fleet_utilisation(flights: DataFrame) -> DataFrame:
    """Per registration: distinct flights and fetches, first and last fetch, airlines flown for."""
    regs = flights.filter(known("registration"))
    return regs.groupBy("registration").agg(
        F.countDistinct("flight_id").alias("flights"),
        F.countDistinct("snapshot_ts").alias("fetches"),
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.countDistinct(F.when(present("airline_icao"), F.col("airline_icao"))).alias("airlines"))


FLEET_UTILISATION_SQL = f"""
SELECT registration, count(DISTINCT flight_id) AS flights, count(DISTINCT snapshot_ts) AS fetches,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(DISTINCT CASE WHEN {sql.known('airline_icao')} AND airline_icao <> ''
                           THEN airline_icao END) AS airlines
FROM flights WHERE {sql.known('registration')} GROUP BY registration"""


def snapshot_coverage_gaps(flights: DataFrame, limit_minutes: float = 60.0) -> DataFrame:
    """Consecutive fetches more than ``limit_minutes`` apart.

    The distinct fetch instants are ordered in two levels so that no single
    task sees the whole timeline: within each UTC day a window partitioned
    by day finds each fetch's predecessor; a day's first fetch takes the
    last fetch of the latest earlier day, found over a one-row-per-day
    summary whose size is bounded by the calendar.
    """
    fetches = flights.select(
        "snapshot_ts", clock.utc_date("snapshot_ts").alias("_day")).distinct()
    within_day = fetches.withColumn(
        "_prev", F.lag("snapshot_ts").over(Window.partitionBy("_day").orderBy("snapshot_ts")))
    days = fetches.groupBy("_day").agg(F.max("snapshot_ts").alias("_day_last"))
    days = days.withColumn("_prev_day_last", F.lag("_day_last").over(Window.orderBy("_day")))
    # The day summary is derived, so its size is checked at run time by
    # adaptive execution, which broadcasts it once its real size is known.
    joined = within_day.join(days.select("_day", "_prev_day_last"), "_day")
    pairs = joined.select(F.coalesce("_prev", "_prev_day_last").alias("gap_start"),
                          F.col("snapshot_ts").alias("gap_end")).filter(F.col("gap_start").isNotNull())
    minutes = (clock.epoch_seconds("gap_end") - clock.epoch_seconds("gap_start")) / 60.0
    return (pairs.withColumn("gap_minutes", minutes.cast("double"))
            .filter(F.col("gap_minutes") > F.lit(float(limit_minutes))))


SNAPSHOT_COVERAGE_GAPS_SQL = """
WITH f AS (SELECT DISTINCT snapshot_ts FROM flights)
, p AS (SELECT lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS gap_start, snapshot_ts AS gap_end FROM f)
SELECT gap_start, gap_end, (epoch(gap_end) - epoch(gap_start)) / 60.0 AS gap_minutes
FROM p WHERE gap_start IS NOT NULL AND (epoch(gap_end) - epoch(gap_start)) / 60.0 > 60"""


def duplicate_landing_report(flights: DataFrame) -> DataFrame:
    """Fetches holding a repeated row.

    Rows of one flight in one fetch are copies, so counting by these two
    columns is enough and the others are never read.
    """
    per_flight = flights.groupBy("snapshot_ts", "flight_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_fetch = per_flight.groupBy("snapshot_ts").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum((F.col("_rows") > 1).cast("long")).alias("repeated_flights"))
    return per_fetch.filter("repeated_flights > 0").select(
        "snapshot_ts", "rows", "distinct_rows", "repeated_flights")


DUPLICATE_LANDING_REPORT_SQL = """
WITH rows_per AS (SELECT snapshot_ts, count(*) AS rows FROM flights GROUP BY snapshot_ts)
, distinct_per AS (SELECT snapshot_ts, count(*) AS distinct_rows
                   FROM (SELECT DISTINCT * FROM flights) GROUP BY snapshot_ts)
, rep AS (SELECT snapshot_ts, count(*) AS repeated_flights FROM
          (SELECT snapshot_ts, flight_id FROM flights GROUP BY 1, 2 HAVING count(*) > 1)
          GROUP BY snapshot_ts)
SELECT r.snapshot_ts, r.rows, d.distinct_rows, coalesce(p.repeated_flights, 0) AS repeated_flights
FROM rows_per r JOIN distinct_per d USING (snapshot_ts) LEFT JOIN rep p USING (snapshot_ts)
WHERE r.rows > d.distinct_rows"""


def stale_position_report(flights: DataFrame, limit_seconds: int = 600) -> DataFrame:
    """Rows whose position report is more than ``limit_seconds`` older than its fetch."""
    lag = clock.epoch_seconds("snapshot_ts") - F.col("time")
    stale = flights.filter(lag > F.lit(limit_seconds))
    return distinct_fetch_rows(stale, ["time"]).select(
        "flight_id", "snapshot_ts", F.timestamp_seconds("time").alias("position_time"),
        (clock.epoch_seconds("snapshot_ts") - F.col("time")).alias("lag_seconds"))


STALE_POSITION_REPORT_SQL = """
SELECT DISTINCT flight_id, snapshot_ts, to_timestamp(time) AS position_time,
       CAST(epoch(snapshot_ts) AS BIGINT) - time AS lag_seconds
FROM flights WHERE CAST(epoch(snapshot_ts) AS BIGINT) - time > 600"""


def emergency_squawk_events(flights: DataFrame) -> DataFrame:
    """Per flight and emergency code: first fetch showing it and how many fetches did."""
    return (flights.filter(F.col("squawk").isin(*EMERGENCY_SQUAWKS))
            .groupBy("flight_id", "squawk")
            .agg(F.min("snapshot_ts").alias("first_seen"),
                 F.countDistinct("snapshot_ts").alias("fetches")))


EMERGENCY_SQUAWK_EVENTS_SQL = """
SELECT flight_id, squawk, min(snapshot_ts) AS first_seen, count(DISTINCT snapshot_ts) AS fetches
FROM flights WHERE squawk IN ('7500', '7600', '7700') GROUP BY flight_id, squawk"""


def altitude_band_histogram(flights: DataFrame, band_feet: int = 5000) -> DataFrame:
    """Airborne position reports (repeats once) per ``band_feet`` altitude band."""
    airborne = flights.filter((F.col("on_ground") == 0) & F.col("altitude").isNotNull())
    rows = distinct_fetch_rows(airborne, ["altitude"])
    band = (F.floor(F.col("altitude") / band_feet) * band_feet).cast("int")
    return rows.groupBy(band.alias("band_floor")).agg(F.count(F.lit(1)).alias("rows"))


ALTITUDE_BAND_HISTOGRAM_SQL = """
SELECT CAST(floor(altitude / 5000) * 5000 AS INTEGER) AS band_floor, count(*) AS rows
FROM (SELECT DISTINCT * FROM flights WHERE on_ground = 0 AND altitude IS NOT NULL) GROUP BY 1"""


def busiest_hour_by_continent(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per origin continent, the UTC hour of day with most (flight, fetch) reports."""
    rows = clean_flights(flights).select("flight_id", "snapshot_ts", "origin_airport_iata")
    triples = with_origin(rows, airports, "inner").select(
        "flight_id", "snapshot_ts", "continent").distinct()
    per_hour = triples.groupBy("continent", clock.utc_hour_of_day("snapshot_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"))
    order = [F.col("reports").desc(), F.col("hour").asc()]
    return top_k_per_group(per_hour, ["continent"], order, 1, rank_col=None).select(
        "continent", "hour", "reports")


BUSIEST_HOUR_BY_CONTINENT_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS, *sql.AIRPORT_CTES) + """
, triples AS (SELECT DISTINCT f.flight_id, f.snapshot_ts, o.continent FROM clean_flights f
              JOIN clean_airports o ON o.iata = f.origin_airport_iata)
, per_hour AS (SELECT continent, CAST(hour(timezone('UTC', snapshot_ts)) AS INTEGER) AS hour,
                      count(*) AS reports FROM triples GROUP BY 1, 2)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY continent ORDER BY reports DESC, hour) AS r
             FROM per_hour)
SELECT continent, hour, reports FROM ranked WHERE r = 1"""


def continent_flow_matrix(enriched: DataFrame) -> DataFrame:
    """Distinct flights per (origin continent, destination continent), NULL a value of its own."""
    return enriched.groupBy("continent", "dest_continent").agg(
        F.countDistinct("flight_id").alias("flights"))


CONTINENT_FLOW_MATRIX_SQL = sql.with_ctes(*sql.ENRICHED_CTES) + """
SELECT continent, dest_continent, count(DISTINCT flight_id) AS flights FROM enriched GROUP BY 1, 2"""


def manufacturer_share_by_continent(flights: DataFrame, airports: DataFrame,
                                    aircraft_types: DataFrame) -> DataFrame:
    """Per origin continent and manufacturer, distinct flights and their share of the continent."""
    rows = clean_flights(flights).select("flight_id", "origin_airport_iata", "aircraft_code")
    makers = broadcast_checked(aircraft_types.filter(F.col("manufacturer").isNotNull())
                               .select("aircraft_code", "manufacturer"))
    matched = with_origin(rows, airports, "inner").join(makers, "aircraft_code").select(
        "continent", "manufacturer", "flight_id")
    per_maker = matched.groupBy("continent", "manufacturer").agg(
        F.countDistinct("flight_id").alias("flights"))
    per_continent = matched.groupBy("continent").agg(F.countDistinct("flight_id").alias("_total"))
    return (per_maker.join(per_continent, "continent")
            .select("continent", "manufacturer", "flights",
                    (F.col("flights") / F.col("_total")).alias("share")))


MANUFACTURER_SHARE_BY_CONTINENT_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS, *sql.AIRPORT_CTES) + """
, m AS (SELECT o.continent, t.manufacturer, f.flight_id FROM clean_flights f
        JOIN clean_airports o ON o.iata = f.origin_airport_iata
        JOIN aircraft_types t ON t.aircraft_code = f.aircraft_code
        WHERE t.manufacturer IS NOT NULL)
, per_maker AS (SELECT continent, manufacturer, count(DISTINCT flight_id) AS flights FROM m GROUP BY 1, 2)
, per_continent AS (SELECT continent, count(DISTINCT flight_id) AS total FROM m GROUP BY 1)
SELECT p.continent, p.manufacturer, p.flights, p.flights / c.total AS share
FROM per_maker p JOIN per_continent c USING (continent)"""


def airline_model_mix(flights: DataFrame, k: int = 3) -> DataFrame:
    """Per airline code, its ``k`` most flown models by distinct flights."""
    counts = (clean_flights(flights).groupBy("airline_icao", "aircraft_code")
              .agg(F.countDistinct("flight_id").alias("flights")))
    order = [F.col("flights").desc(), F.col("aircraft_code").asc_nulls_last()]
    return top_k_per_group(counts, ["airline_icao"], order, k).select(
        "airline_icao", "aircraft_code", "flights", "rank")


AIRLINE_MODEL_MIX_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS) + """
, c AS (SELECT airline_icao, aircraft_code, count(DISTINCT flight_id) AS flights
        FROM clean_flights GROUP BY 1, 2)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY airline_icao
                                          ORDER BY flights DESC, aircraft_code ASC NULLS LAST) AS r FROM c)
SELECT airline_icao, aircraft_code, flights, CAST(r AS INTEGER) AS rank FROM ranked WHERE r <= 3"""


def airport_rank_per_country(flights: DataFrame, airports: DataFrame, k: int = 3) -> DataFrame:
    """Per country, its ``k`` busiest origin airports by distinct flights."""
    rows = clean_flights(flights).select("flight_id", "origin_airport_iata")
    counts = (with_origin(rows, airports, "inner")
              .groupBy("country", F.col("origin_airport_iata").alias("airport_iata"))
              .agg(F.countDistinct("flight_id").alias("flights")))
    order = [F.col("flights").desc(), F.col("airport_iata").asc()]
    return top_k_per_group(counts, ["country"], order, k).select(
        "country", "airport_iata", "flights", "rank")


AIRPORT_RANK_PER_COUNTRY_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS, *sql.AIRPORT_CTES) + """
, c AS (SELECT o.country, f.origin_airport_iata AS airport_iata, count(DISTINCT f.flight_id) AS flights
        FROM clean_flights f JOIN clean_airports o ON o.iata = f.origin_airport_iata GROUP BY 1, 2)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY flights DESC, airport_iata) AS r
             FROM c)
SELECT country, airport_iata, flights, CAST(r AS INTEGER) AS rank FROM ranked WHERE r <= 3"""


def airline_country_reach(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airline code, the number of distinct destination countries reached."""
    rows = clean_flights(flights).select("airline_icao", "destination_airport_iata")
    return (with_destination(rows, airports, "left").groupBy("airline_icao")
            .agg(F.countDistinct("dest_country").alias("countries")))


AIRLINE_COUNTRY_REACH_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS, *sql.AIRPORT_CTES) + """
SELECT f.airline_icao, count(DISTINCT d.country) AS countries FROM clean_flights f
LEFT JOIN clean_airports d ON d.iata = f.destination_airport_iata GROUP BY 1"""


def regional_share_by_airline(enriched: DataFrame) -> DataFrame:
    """Per airline code, the share of its flights (with both continents known) kept on one continent."""
    both = enriched.filter(F.col("continent").isNotNull() & F.col("dest_continent").isNotNull())
    per_flight = both.groupBy("airline_icao", "flight_id").agg(
        F.max(F.col("continent") == F.col("dest_continent")).alias("_regional"))
    return (per_flight.groupBy("airline_icao")
            .agg(F.count(F.lit(1)).alias("known"),
                 F.sum(F.col("_regional").cast("long")).alias("regional"))
            .withColumn("share", F.col("regional") / F.col("known")))


REGIONAL_SHARE_BY_AIRLINE_SQL = sql.with_ctes(*sql.ENRICHED_CTES) + """
, b AS (SELECT * FROM enriched WHERE continent IS NOT NULL AND dest_continent IS NOT NULL)
SELECT airline_icao, count(DISTINCT flight_id) AS known,
       count(DISTINCT CASE WHEN continent = dest_continent THEN flight_id END) AS regional,
       count(DISTINCT CASE WHEN continent = dest_continent THEN flight_id END)
         / count(DISTINCT flight_id) AS share
FROM b GROUP BY airline_icao"""


def flight_counts_rollup(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct flights by origin continent and country, with subtotals and a grand total."""
    rows = clean_flights(flights).select("flight_id", "origin_airport_iata")
    matched = with_origin(rows, airports, "inner").select("continent", "country", "flight_id")
    rolled = matched.rollup("continent", "country").agg(
        F.countDistinct("flight_id").alias("flights"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "continent", "country", "flights")


FLIGHT_COUNTS_ROLLUP_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS, *sql.AIRPORT_CTES) + """
, m AS (SELECT o.continent, o.country, f.flight_id FROM clean_flights f
        JOIN clean_airports o ON o.iata = f.origin_airport_iata)
SELECT 0 AS level, continent, country, count(DISTINCT flight_id) AS flights FROM m GROUP BY 2, 3
UNION ALL
SELECT 1, continent, NULL, count(DISTINCT flight_id) FROM m GROUP BY 2
UNION ALL
SELECT 2, NULL, NULL, count(DISTINCT flight_id) FROM m"""


def longest_flights_top10(distances: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` distinct flights with the longest route, each at its longest row."""
    measured = distances.filter(F.col("distance").isNotNull())
    best = measured.groupBy("flight_id").agg(F.min(F.struct(
        (-F.col("distance")).alias("neg"), "origin_airport_iata", "destination_airport_iata")).alias("b"))
    per_flight = best.select("flight_id", F.col("b.origin_airport_iata").alias("origin_airport_iata"),
                             F.col("b.destination_airport_iata").alias("destination_airport_iata"),
                             (-F.col("b.neg")).alias("distance"))
    order = [F.round("distance", 6).desc(), F.col("flight_id").asc()]
    return top_k(per_flight, order, k).select(
        "rank", "flight_id", "origin_airport_iata", "destination_airport_iata", "distance")


LONGEST_FLIGHTS_TOP10_SQL = sql.with_ctes(*sql.DISTANCE_CTES) + """
, per AS (SELECT flight_id, origin_airport_iata, destination_airport_iata, distance,
                 row_number() OVER (PARTITION BY flight_id ORDER BY distance DESC,
                                    origin_airport_iata, destination_airport_iata) AS r
          FROM flight_distances WHERE distance IS NOT NULL)
, ranked AS (SELECT *, row_number() OVER (ORDER BY round(distance, 6) DESC, flight_id) AS k
             FROM per WHERE r = 1)
SELECT CAST(k AS INTEGER) AS rank, flight_id, origin_airport_iata, destination_airport_iata, distance
FROM ranked WHERE k <= 10"""


def distance_percentiles_exact(distances: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of distance per origin continent.

    Values are counted per (continent, distance) first, so the ordered
    window per continent runs over distinct distances (bounded by the
    number of routes), not over flights. The p-th percentile is the least
    value whose cumulative count reaches p * n, compared in integers.
    """
    values = distances.filter(F.col("distance").isNotNull()).select(
        "flight_id", "continent", "distance").distinct()
    counts = values.groupBy("continent", "distance").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("continent").orderBy("distance")
    cum = counts.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_total", F.sum("_n").over(Window.partitionBy("continent")))
    return cum.groupBy("continent").agg(
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("distance"))).alias("p50"),
        F.min(F.when(F.col("_cum") * 10 >= F.col("_total") * 9, F.col("distance"))).alias("p90"))


DISTANCE_PERCENTILES_EXACT_SQL = sql.with_ctes(*sql.DISTANCE_CTES) + """
, v AS (SELECT DISTINCT flight_id, continent, distance FROM flight_distances WHERE distance IS NOT NULL)
SELECT continent, quantile_disc(distance, 0.5) AS p50, quantile_disc(distance, 0.9) AS p90
FROM v GROUP BY continent"""


def flight_tracks(flights: DataFrame) -> DataFrame:
    """Per flight, its positions ordered by fetch time.

    Exact copies collapse in the set aggregation itself (no separate
    deduplication); a flight has at most one position per fetch, so a
    track is bounded by the number of fetches.
    """
    pos = flights.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    point = F.struct("snapshot_ts", "latitude", "longitude", "altitude")
    return pos.groupBy("flight_id").agg(F.array_sort(F.collect_set(point)).alias("track"))


FLIGHT_TRACKS_SQL = """
SELECT flight_id, list(struct_pack(snapshot_ts := snapshot_ts, latitude := latitude,
                                   longitude := longitude, altitude := altitude)
                       ORDER BY snapshot_ts) AS track
FROM (SELECT DISTINCT flight_id, snapshot_ts, latitude, longitude, altitude FROM flights
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
GROUP BY flight_id"""


def _positions(flights: DataFrame) -> DataFrame:
    """One position per flight and fetch.

    Copies are combined on each task before any shuffle (a key-only
    distinct), so even a fetch landed many times sends each position across
    the network once; the per-flight window that follows shuffles by
    flight_id, and a flight has at most one position per fetch.
    """
    pos = flights.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "flight_id", "snapshot_ts", "latitude", "longitude", "time")
    return pos.distinct()


def _with_previous(pos: DataFrame) -> DataFrame:
    w = Window.partitionBy("flight_id").orderBy("snapshot_ts")
    return (pos.withColumn("_plat", F.lag("latitude").over(w))
            .withColumn("_plon", F.lag("longitude").over(w))
            .withColumn("_ptime", F.lag("time").over(w)))


def distance_flown(flights: DataFrame) -> DataFrame:
    """Per flight, positions and the km covered between successive positions."""
    legs = _with_previous(_positions(flights))
    leg_km = haversine_km("_plat", "_plon", "latitude", "longitude")
    return legs.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum(leg_km), F.lit(0.0)).alias("flown_km"))


def speed_anomalies(flights: DataFrame, max_kmh: float = 1500.0) -> DataFrame:
    """Later positions whose jump from the previous one implies more than ``max_kmh``."""
    legs = _with_previous(_positions(flights))
    hours = F.abs(F.col("time") - F.col("_ptime")) / 3600.0
    kmh = haversine_km("_plat", "_plon", "latitude", "longitude") / hours
    return (legs.filter(F.col("_ptime").isNotNull() & F.col("time").isNotNull()
                        & (F.col("time") != F.col("_ptime")))
            .select("flight_id", "snapshot_ts", kmh.alias("implied_kmh"))
            .filter(F.col("implied_kmh") > F.lit(max_kmh)))


_POSITIONS_SQL = """positions AS (
  SELECT DISTINCT flight_id, snapshot_ts, latitude, longitude, time FROM flights
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
, legs AS (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon,
                  lag(time) OVER w AS ptime
           FROM positions WINDOW w AS (PARTITION BY flight_id ORDER BY snapshot_ts))"""

DISTANCE_FLOWN_SQL = "WITH " + _POSITIONS_SQL + f"""
SELECT flight_id, count(*) AS positions,
       coalesce(sum({sql.haversine('plat', 'plon', 'latitude', 'longitude')}), 0.0) AS flown_km
FROM legs GROUP BY flight_id"""

SPEED_ANOMALIES_SQL = "WITH " + _POSITIONS_SQL + f"""
, k AS (SELECT flight_id, snapshot_ts,
               {sql.haversine('plat', 'plon', 'latitude', 'longitude')} / (abs(time - ptime) / 3600.0)
                 AS implied_kmh
        FROM legs WHERE ptime IS NOT NULL AND time IS NOT NULL AND time <> ptime)
SELECT * FROM k WHERE implied_kmh > 1500"""


def daily_regional_leaders(enriched: DataFrame) -> DataFrame:
    """Per UTC day and continent, the airline name with most distinct regional flights.

    Regional rows start and end on the same known continent; a NULL airline
    name pools unmatched codes and can lead. Ties go to the smaller name,
    NULL last. The archive-wide, day-level companion of the per-fetch
    regional report.
    """
    regional = enriched.filter(F.col("continent") == F.col("dest_continent"))
    counts = regional.groupBy(clock.utc_date("snapshot_ts").alias("flight_date"), "continent",
                              "airline_name").agg(F.countDistinct("flight_id").alias("flights"))
    order = [F.col("flights").desc(), F.col("airline_name").asc_nulls_last()]
    return top_k_per_group(counts, ["flight_date", "continent"], order, 1, rank_col=None).select(
        "flight_date", "continent", "airline_name", "flights")


DAILY_REGIONAL_LEADERS_SQL = sql.with_ctes(*sql.ENRICHED_CTES) + """
, c AS (SELECT CAST(timezone('UTC', snapshot_ts) AS DATE) AS flight_date, continent, airline_name,
               count(DISTINCT flight_id) AS flights
        FROM enriched WHERE continent = dest_continent GROUP BY 1, 2, 3)
, r AS (SELECT *, row_number() OVER (PARTITION BY flight_date, continent
                                     ORDER BY flights DESC, airline_name ASC NULLS LAST) AS q FROM c)
SELECT flight_date, continent, airline_name, flights FROM r WHERE q = 1"""


def longest_route_per_airline(distances: DataFrame) -> DataFrame:
    """Per airline code, its longest route flown, with the airports' names.

    Routes are reduced to distinct (airline, codes, airport rows, distance)
    before ranking, so the window sees one row per route an airline flies.
    Ties: distance rounded to 6 places, then origin and destination code,
    then the airport names (NULL last).
    """
    routes = distances.filter(F.col("distance").isNotNull()).select(
        "airline_icao", "origin_airport_iata", "destination_airport_iata", "name_airport",
        "dest_airport_name", "distance").distinct()
    order = [F.round("distance", 6).desc(), F.col("origin_airport_iata").asc(),
             F.col("destination_airport_iata").asc(), F.col("name_airport").asc_nulls_last(),
             F.col("dest_airport_name").asc_nulls_last()]
    return top_k_per_group(routes, ["airline_icao"], order, 1, rank_col=None)


LONGEST_ROUTE_PER_AIRLINE_SQL = sql.with_ctes(*sql.DISTANCE_CTES) + """
, r AS (SELECT DISTINCT airline_icao, origin_airport_iata, destination_airport_iata, name_airport,
               dest_airport_name, distance FROM flight_distances WHERE distance IS NOT NULL)
, k AS (SELECT *, row_number() OVER (PARTITION BY airline_icao ORDER BY round(distance, 6) DESC,
               origin_airport_iata, destination_airport_iata, name_airport ASC NULLS LAST,
               dest_airport_name ASC NULLS LAST) AS q FROM r)
SELECT airline_icao, origin_airport_iata, destination_airport_iata, name_airport, dest_airport_name,
       distance FROM k WHERE q = 1"""


def airport_turnarounds(flights: DataFrame) -> DataFrame:
    """Per airport, turnarounds of aircraft between two consecutive flights.

    Rows need a registration (not NULL, '' or 'N/A'). Each flight of a
    registration is reduced to its first and last fetch and its route; the
    flights of a registration are ordered by first fetch (then flight_id).
    A turnaround is a consecutive pair whose second flight departs from the
    first one's destination, a known code, after the first was last seen; its minutes run
    from that last sighting to the next flight's first sighting, an upper
    bound of the time on the ground. The window runs over one row per
    flight, bounded by the flights an aircraft flies in the archive.
    """
    per_flight = flights.filter(present("registration")).groupBy("registration", "flight_id").agg(
        F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
        F.min("origin_airport_iata").alias("origin"), F.min("destination_airport_iata").alias("dest"))
    w = Window.partitionBy("registration").orderBy("first_seen", "flight_id")
    pairs = (per_flight.withColumn("_next_origin", F.lead("origin").over(w))
             .withColumn("_next_first", F.lead("first_seen").over(w)))
    turns = pairs.filter(present("dest") & (F.col("_next_origin") == F.col("dest"))
                         & (F.col("_next_first") > F.col("last_seen")))
    minutes = (clock.epoch_seconds("_next_first") - clock.epoch_seconds("last_seen")) / 60.0
    return (turns.select(F.col("dest").alias("airport_iata"), minutes.alias("_m"))
            .groupBy("airport_iata")
            .agg(F.count(F.lit(1)).alias("turnarounds"), F.avg("_m").alias("avg_minutes"),
                 F.min("_m").alias("min_minutes"), F.max("_m").alias("max_minutes")))


AIRPORT_TURNAROUNDS_SQL = """
WITH per AS (
  SELECT registration, flight_id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
         min(origin_airport_iata) AS origin, min(destination_airport_iata) AS dest
  FROM flights WHERE registration IS NOT NULL AND registration NOT IN ('', 'N/A')
  GROUP BY registration, flight_id)
, seq AS (
  SELECT *, lead(origin) OVER w AS next_origin, lead(first_seen) OVER w AS next_first
  FROM per WINDOW w AS (PARTITION BY registration ORDER BY first_seen, flight_id))
, t AS (SELECT dest AS airport_iata, (epoch(next_first) - epoch(last_seen)) / 60.0 AS m FROM seq
        WHERE next_origin = dest AND dest NOT IN ('', 'N/A') AND next_first > last_seen)
SELECT airport_iata, count(*) AS turnarounds, avg(m) AS avg_minutes, min(m) AS min_minutes,
       max(m) AS max_minutes
FROM t GROUP BY airport_iata"""
