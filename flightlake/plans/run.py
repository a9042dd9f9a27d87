"""One reporting run: land a fetch, clean and enrich it, produce the
reports and export them as CSV.

The run mirrors how the feed is used: the newest fetch in the input is
landed into the hour-partitioned archive together with the airport and
airline listings stamped with the same instant; it is read back from its
partition, cleaned, enriched once (the enriched rows and the distances are
cached for the reports that share them and released at the end), reported
and exported.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.operators import enrich, lookups
from flightlake.plans import reports
from flightlake.sources import archive, export

ORDER = ("snapshot_ts", "continent", "country", "rank")


@contextmanager
def computed_once(*frames: DataFrame) -> Iterator[None]:
    """Keep rows that several reports share for the time of a run, on disk where memory is short."""
    for frame in frames:
        frame.cache()
    try:
        yield
    finally:
        for frame in frames:
            frame.unpersist()


def _reports(flights: DataFrame, airlines: DataFrame, aircraft_types: DataFrame,
             airline_countries: DataFrame, enriched: DataFrame, distances: DataFrame) -> dict[str, DataFrame]:
    return {
        "top_airline": reports.top_airline(flights, airlines),
        "top_regional_airline": reports.top_regional_airline(enriched),
        "longest_flight": reports.longest_flight(distances),
        "avg_distance_by_continent": reports.avg_distance_by_continent(distances),
        "top_airline_by_name": reports.top_airline_by_name(flights, airlines),
        "top_manufacturer": reports.top_manufacturer(flights, aircraft_types),
        "top_models_by_origin_country": reports.top_models_by_origin_country(enriched),
        "top_models_by_airline_country": reports.top_models_by_airline_country(flights, airline_countries),
    }


def fetch_reports(flights: DataFrame, airlines: DataFrame, aircraft_types: DataFrame,
                  airline_countries: DataFrame, enriched: DataFrame, distances: DataFrame) -> dict[str, DataFrame]:
    """The reports over ``flights`` by name, each in reading order."""
    results = _reports(flights, airlines, aircraft_types, airline_countries, enriched, distances)
    return {name: df.orderBy(*[c for c in ORDER if c in df.columns]) for name, df in results.items()}


# What each report puts on a line of the book: subject, entry and value, and the expressions that order its lines.
BOOK = {
    "top_airline": (None, "name", "count", ["name"]),
    "top_regional_airline": ("continent", "name", "num_regional_flights", ["continent"]),
    "longest_flight": (None, "flight_id", "distance", ["flight_id"]),
    "avg_distance_by_continent": ("continent", None, "avg_distance", ["continent"]),
    "top_airline_by_name": (None, "name", "active_flights_count", ["name"]),
    "top_manufacturer": (None, "manufacturer", "active_flights_count", ["manufacturer"]),
    "top_models_by_origin_country": ("country", "aircraft_code", "num_active_flights", ["country", "rank"]),
    "top_models_by_airline_country": ("country", "aircraft_code", "num_active_flights", ["country", "rank"]),
    "airline_flight_counts": (None, "airline_icao", "flights", ["-flights", "airline_icao"]),
}


def report_book(spark: SparkSession, flights: DataFrame, airlines: DataFrame, aircraft_types: DataFrame,
                airline_countries: DataFrame, enriched: DataFrame, distances: DataFrame, out_root: str) -> DataFrame:
    """Every report of every fetch as numbered lines; each report is also exported as CSV.

    Lines are numbered within a fetch and report, in the report's order (NULL
    first). A report is computed once and stored with its line numbers below
    ``out_root/numbered``; the CSV files in ``out_root/csv/<report>`` follow that order.
    """
    results = _reports(flights, airlines, aircraft_types, airline_countries, enriched, distances)
    results["airline_flight_counts"] = reports.airline_flight_counts(flights)
    with computed_once(enriched, distances):
        for name, (*_, order) in BOOK.items():
            line = F.row_number().over(Window.partitionBy("snapshot_ts").orderBy(*map(F.expr, order)))
            results[name].withColumn("line", line).write.parquet(f"{out_root.rstrip('/')}/numbered/{name}")
    book = []
    for name, (subject, entry, value, _) in BOOK.items():
        numbered = f"{out_root.rstrip('/')}/numbered/{name}"
        stored = spark.read.parquet(numbered)
        export.write_csv(stored.orderBy("snapshot_ts", "line").drop("line"), f"{out_root.rstrip('/')}/csv/{name}")
        book.append(stored.select("snapshot_ts", F.lit(name).alias("report"), "line",
                                  *[(F.col(c) if c else F.lit(None)).cast(kind).alias(alias) for c, kind, alias in
                                    ((subject, "string", "subject"), (entry, "string", "entry"), (value, "double", "value"))]))
    return reduce(DataFrame.unionByName, book)


REPORT_BOOK_SQL = f"""
SELECT snapshot_ts, 'top_airline' AS report, 1 AS line, NULL::VARCHAR AS subject, name AS entry,
       count::DOUBLE AS value FROM ({reports.TOP_AIRLINE_SQL})
UNION ALL
SELECT snapshot_ts, 'top_regional_airline', row_number() OVER (PARTITION BY snapshot_ts ORDER BY continent NULLS FIRST),
       continent, name, num_regional_flights FROM ({reports.TOP_REGIONAL_AIRLINE_SQL})
UNION ALL
SELECT snapshot_ts, 'longest_flight', 1, NULL, flight_id, distance FROM ({reports.LONGEST_FLIGHT_SQL})
UNION ALL
SELECT snapshot_ts, 'avg_distance_by_continent',
       row_number() OVER (PARTITION BY snapshot_ts ORDER BY continent NULLS FIRST),
       continent, NULL, avg_distance FROM ({reports.AVG_DISTANCE_BY_CONTINENT_SQL})
UNION ALL
SELECT snapshot_ts, 'top_airline_by_name', 1, NULL, name, active_flights_count FROM ({reports.TOP_AIRLINE_BY_NAME_SQL})
UNION ALL
SELECT snapshot_ts, 'top_manufacturer', 1, NULL, manufacturer, active_flights_count
FROM ({reports.TOP_MANUFACTURER_SQL})
UNION ALL
SELECT snapshot_ts, 'top_models_by_origin_country',
       row_number() OVER (PARTITION BY snapshot_ts ORDER BY country NULLS FIRST, rank),
       country, aircraft_code, num_active_flights FROM ({reports.TOP_MODELS_BY_ORIGIN_COUNTRY_SQL})
UNION ALL
SELECT snapshot_ts, 'top_models_by_airline_country',
       row_number() OVER (PARTITION BY snapshot_ts ORDER BY country NULLS FIRST, rank),
       country, aircraft_code, num_active_flights FROM ({reports.TOP_MODELS_BY_AIRLINE_COUNTRY_SQL})
UNION ALL
SELECT snapshot_ts, 'airline_flight_counts',
       row_number() OVER (PARTITION BY snapshot_ts ORDER BY flights DESC, airline_icao),
       NULL, airline_icao, flights FROM ({reports.AIRLINE_FLIGHT_COUNTS_SQL})"""


def export_reports(spark: SparkSession, results: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each result to ``out_root/<report>`` and summarise what was written.

    The summary counts the rows read back from each exported folder.
    """
    summary = None
    for name, df in results.items():
        path = f"{out_root.rstrip('/')}/{name}"
        export.write_csv(df, path)
        part = export.read_csv(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary


def export_fetch_reports(spark: SparkSession, flights: DataFrame, airlines: DataFrame, aircraft_types: DataFrame,
                         airline_countries: DataFrame, enriched: DataFrame, distances: DataFrame, out_root: str) -> DataFrame:
    """Export all reports over ``flights``; the joined rows that they share are computed once."""
    with computed_once(enriched, distances):
        return export_reports(spark, fetch_reports(flights, airlines, aircraft_types, airline_countries, enriched, distances),
                              out_root)


def report_run(spark: SparkSession, flights: DataFrame, airports: DataFrame, airlines: DataFrame,
               aircraft_types: DataFrame, airline_countries: DataFrame, lookup: DataFrame, work_root: str) -> DataFrame:
    """Land the newest fetch of ``flights``, report on it, export; returns the export summary."""
    fetch = flights.filter(F.col("snapshot_ts") == flights.select(F.max("snapshot_ts")).scalar())
    flights_path = f"{work_root}/archive/flights"
    archive.append(archive.stamp(fetch), flights_path)
    landed = archive.latest_snapshot(spark, flights_path).select(*schemas.FLIGHTS.fieldNames())

    # The listings are landed with the same fetch instant as the flights.
    instant = landed.select(F.max("snapshot_ts")).scalar()
    for name, listing in (("airports", airports), ("airlines", airlines)):
        archive.append(archive.stamp(listing.withColumn("snapshot_ts", instant)),
                       f"{work_root}/archive/{name}")
    airports_now = archive.latest_snapshot(spark, f"{work_root}/archive/airports",
                                           schemas.AIRPORTS_ARCHIVE).select(*schemas.AIRPORTS.fieldNames())
    airlines_now = archive.latest_snapshot(spark, f"{work_root}/archive/airlines",
                                           schemas.AIRLINES_ARCHIVE).select(*schemas.AIRLINES.fieldNames())

    airports_clean = lookups.clean_airports(airports_now, lookup)
    return export_fetch_reports(spark, landed, airlines_now, aircraft_types, airline_countries,
                                enrich.enriched_flights(landed, airports_clean, airlines_now),
                                enrich.flight_distances(landed, airports_clean), f"{work_root}/reports")
