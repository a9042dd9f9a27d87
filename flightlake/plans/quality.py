"""Quality checks of the feed: validation with quarantine, listing conflicts,
name grouping and model-code backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake import sql
from flightlake.functions import clock
from flightlake.functions.codes import known, present
from flightlake.functions.geo import parse_latitude, parse_longitude
from flightlake.functions.text import name_key
from flightlake.operators.cleaning import distinct_fetch_rows
from flightlake.operators.lookups import resolve_countries
from flightlake.operators.ranking import top_k_per_group
from flightlake.sources import fs

STATUS = "status"


def _first_failure(rules: list[tuple[str, object]]):
    """The name of the first failing rule, or NULL when every rule passes."""
    expr = None
    for reason, failed in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def flight_rules() -> list:
    """The feed's rules for a flight row, in the order they are reported."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return [
        ("bad_id", ~F.coalesce(F.col("flight_id").rlike(r"^[0-9a-f]{8}\z"), F.lit(False))),
        ("missing_route", ~present("origin_airport_iata") | ~present("destination_airport_iata")),
        ("missing_airline", ~present("airline_icao")),
        ("bad_position", lat.isNull() | lon.isNull() | ~(F.abs(lat) <= 90) | ~(F.abs(lon) <= 180)),
        ("stale_position", F.coalesce(
            clock.epoch_seconds("snapshot_ts") - F.col("time") > 600, F.lit(False))),
    ]


def validate_flights(flights: DataFrame) -> DataFrame:
    """Every flight row with ``reason`` (NULL when accepted) and ``status``."""
    reason = _first_failure(flight_rules())
    return (flights.withColumn("reason", reason)
            .withColumn(STATUS, F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")))


def airport_rules() -> list:
    """Rules for an airport listing row (after country resolution), in report order."""
    return [
        ("no_iata", ~present("iata")),
        ("no_icao", ~known("icao")),
        ("bad_coordinates", parse_latitude("latitude").isNull() | parse_longitude("longitude").isNull()),
        ("no_continent", F.col("continent").isNull()),
    ]


def validate_airports(airports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every airport listing row with ``reason`` (NULL when usable) and ``status``."""
    resolved = resolve_countries(airports, lookup)
    reason = _first_failure(airport_rules())
    return (resolved.withColumn("reason", reason)
            .withColumn(STATUS, F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined"))
            .select(*airports.columns, "reason", STATUS))


def write_split(validated: DataFrame, path: str) -> DataFrame:
    """Write accepted and quarantined rows as two tables.

    They are ``path/status=accepted`` and ``path/status=quarantined``. Each is written
    by a scan of its own: a single one would have to sort whole rows by their status,
    and a task would hold all of its rows in memory. Returns both as read back, also
    when there was no row to write.
    """
    if fs.exists(validated.sparkSession, path):
        raise FileExistsError(f"{path} exists")
    for status in ("accepted", "quarantined"):
        validated.filter(F.col(STATUS) == status).drop(STATUS).write.parquet(f"{path.rstrip('/')}/{STATUS}={status}")
    return validated.sparkSession.read.schema(validated.schema).parquet(path)


FLIGHTS_VALIDATION_QUARANTINE_SQL = """
SELECT flight_id, snapshot_ts,
  CASE WHEN flight_id IS NULL OR NOT regexp_full_match(flight_id, '[0-9a-f]{8}') THEN 'bad_id'
       WHEN origin_airport_iata IS NULL OR origin_airport_iata IN ('', 'N/A')
         OR destination_airport_iata IS NULL OR destination_airport_iata IN ('', 'N/A')
         THEN 'missing_route'
       WHEN airline_icao IS NULL OR airline_icao IN ('', 'N/A') THEN 'missing_airline'
       WHEN latitude IS NULL OR longitude IS NULL OR NOT abs(latitude) <= 90
         OR NOT abs(longitude) <= 180 THEN 'bad_position'
       WHEN CAST(epoch(snapshot_ts) AS BIGINT) - time > 600 THEN 'stale_position'
  END AS reason
FROM flights"""

AIRPORTS_VALIDATION_QUARANTINE_SQL = sql.with_ctes(sql.COUNTRY_LOOKUP) + f"""
SELECT a.iata, a.icao, a.country,
  CASE WHEN a.iata IS NULL OR a.iata IN ('', 'N/A') THEN 'no_iata'
       WHEN a.icao IS NULL OR a.icao = 'N/A' THEN 'no_icao'
       WHEN {sql.degrees('a.latitude', 90.0)} IS NULL OR {sql.degrees('a.longitude', 180.0)} IS NULL
         THEN 'bad_coordinates'
       WHEN l.continent IS NULL THEN 'no_continent'
  END AS reason
FROM airports a LEFT JOIN country_lookup l ON l.country = a.country"""


def airline_name_groups(airlines: DataFrame) -> DataFrame:
    """Listing rows grouped by a name key blind to case, spacing and Unicode form.

    The key is computed once per distinct name (the listing repeats names),
    then joined back, so the Python helper sees each spelling once.
    """
    named = airlines.filter(F.col("name").isNotNull())
    keys = named.select("name").distinct().withColumn("name_key", name_key("name"))
    return (named.join(keys, "name").groupBy("name_key")
            .agg(F.array_sort(F.collect_set("icao")).alias("icao_codes"),
                 F.count(F.lit(1)).alias("rows")))


def airport_code_conflicts(airports: DataFrame) -> DataFrame:
    """IATA codes listed for two or more different airport rows."""
    rows = airports.filter(present("iata")).distinct()
    return (rows.groupBy("iata")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.array_sort(F.collect_set("name")).alias("names"))
            .filter(F.col("listings") >= 2))


AIRPORT_CODE_CONFLICTS_SQL = """
SELECT iata, count(*) AS listings, list_sort(list_distinct(list(name))) AS names
FROM (SELECT DISTINCT * FROM airports WHERE iata IS NOT NULL AND iata NOT IN ('', 'N/A'))
GROUP BY iata HAVING count(*) >= 2"""


def airline_code_conflicts(airlines: DataFrame) -> DataFrame:
    """ICAO codes listed under two or more distinct names (NULL counts as a name)."""
    rows = airlines.filter(known("icao"))
    names = F.countDistinct("name") + F.max(F.col("name").isNull().cast("long"))
    return (rows.groupBy("icao")
            .agg(names.alias("names"), F.array_sort(F.collect_set("name")).alias("listed"))
            .filter(F.col("names") >= 2))


AIRLINE_CODE_CONFLICTS_SQL = """
SELECT icao, count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS names,
       list_sort(list_distinct(list(name))) AS listed
FROM airlines WHERE icao IS NOT NULL AND icao <> 'N/A' GROUP BY icao
HAVING count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) >= 2"""


def aircraft_code_backfill(flights: DataFrame) -> DataFrame:
    """Per registration with rows both missing and knowing the model code: the code to fill.

    The fill is the registration's known code with most distinct flights
    (ties by code); ``rows_filled`` counts its rows (repeats once) that lack one.
    """
    rows = distinct_fetch_rows(flights.filter(present("registration")),
                               ["registration", "aircraft_code"])
    has_code = present("aircraft_code")
    known_codes = (rows.filter(has_code).groupBy("registration", "aircraft_code")
                   .agg(F.countDistinct("flight_id").alias("_flights")))
    order = [F.col("_flights").desc(), F.col("aircraft_code").asc()]
    best = top_k_per_group(known_codes, ["registration"], order, 1, rank_col=None)
    missing = rows.filter(~has_code).groupBy("registration").agg(
        F.count(F.lit(1)).alias("rows_filled"))
    return best.join(missing, "registration").select("registration", "aircraft_code", "rows_filled")


AIRCRAFT_CODE_BACKFILL_SQL = """
WITH r AS (SELECT DISTINCT * FROM flights
           WHERE registration IS NOT NULL AND registration NOT IN ('', 'N/A'))
, k AS (SELECT registration, aircraft_code, count(DISTINCT flight_id) AS n FROM r
        WHERE aircraft_code IS NOT NULL AND aircraft_code NOT IN ('', 'N/A') GROUP BY 1, 2)
, best AS (SELECT *, row_number() OVER (PARTITION BY registration ORDER BY n DESC, aircraft_code) AS q
           FROM k)
, m AS (SELECT registration, count(*) AS rows_filled FROM r
        WHERE aircraft_code IS NULL OR aircraft_code IN ('', 'N/A') GROUP BY 1)
SELECT b.registration, b.aircraft_code, m.rows_filled FROM best b JOIN m USING (registration)
WHERE b.q = 1"""
