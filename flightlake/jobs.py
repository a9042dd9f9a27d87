"""Named jobs: each takes ``(spark, root)``, reads the feed tables below
``root`` and returns the job's result as a lazy DataFrame.

These are the entry points a scheduler or the command line calls
(``python -m flightlake <job> <root>``). Each one only wires tables to the
operators and plans that do the work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.functions import clock
from flightlake.operators import cleaning, enrich, lookups, spelling
from flightlake.plans import (core, history, journeys, models, network, operations, proximity, quality, reports, run,
                              sketches, state, tracks, traffic)
from flightlake.session import scratch_path
from flightlake.sources import archive
from flightlake.sources.tables import Tables, load_tables
from flightlake.streaming import jobs as sjobs
from flightlake.streaming import deliveries, late, sinks


MODEL_REPORT_ORDER = ["snapshot_ts", "country", "rank"]


def _lookup(t: Tables) -> DataFrame:
    return lookups.country_lookup(t.country_aliases, t.country_codes, t.country_continents)


def _clean_airports(t: Tables) -> DataFrame:
    return lookups.clean_airports(t.airports, _lookup(t))


def _distances(t: Tables, repeats: bool = False) -> DataFrame:
    return enrich.flight_distances(t.flights, _clean_airports(t), repeats)


def _enriched(t: Tables, repeats: bool = False) -> DataFrame:
    return enrich.enriched_flights(t.flights, _clean_airports(t), t.airlines, repeats)


# Cleaned and enriched views -------------------------------------------------

def clean_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights with a known origin, destination and airline code."""
    return cleaning.clean_flights(load_tables(spark, root).flights)


def clean_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Airline listing rows with a usable ICAO code, otherwise unchanged."""
    return cleaning.clean_airlines(load_tables(spark, root).airlines)


def country_continent(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct non-NULL airport country spelling with its code and continent."""
    t = load_tables(spark, root)
    return lookups.country_continent(t.airports, _lookup(t))


def clean_airports(spark: SparkSession, root: str) -> DataFrame:
    """Usable airports with their continent."""
    return _clean_airports(load_tables(spark, root))


def airport_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Every airport listing row with its coordinates read as numbers, or NULL."""
    return core.airport_coordinates(load_tables(spark, root).airports)


def flight_distances(spark: SparkSession, root: str) -> DataFrame:
    """Clean flights (repeats once) with both airports and the route distance."""
    return _distances(load_tables(spark, root))


def enriched_flights(spark: SparkSession, root: str) -> DataFrame:
    """Clean flights (repeats once) left-joined to origin, airline and destination."""
    return _enriched(load_tables(spark, root))


def route_distances(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct airport pair flown, once per pair of listing rows, with its distance."""
    t = load_tables(spark, root)
    return core.route_distances(t.flights, _clean_airports(t))


def unresolved_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country spellings (NULL included) that resolve to no continent, with row counts."""
    t = load_tables(spark, root)
    return core.unresolved_countries(t.airports, _lookup(t))


def orphan_flight_references(spark: SparkSession, root: str) -> DataFrame:
    """Codes on clean flights that match no clean airport or airline."""
    t = load_tables(spark, root)
    return core.orphan_flight_references(t.flights, _clean_airports(t), t.airlines)


# Per-fetch reports ----------------------------------------------------------

def top_airline(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch, the airline code with most flights, named from the listing."""
    t = load_tables(spark, root)
    return reports.top_airline(t.flights, t.airlines)


def airline_flight_counts(spark: SparkSession, root: str) -> DataFrame:
    """Active flights per fetch and airline code ('' is a code of its own), most first."""
    return reports.airline_flight_counts(load_tables(spark, root).flights).orderBy(
        "snapshot_ts", F.col("flights").desc(), "airline_icao")


def regional_flight_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch, continent and airline name, joined rows that start and end there."""
    return reports.regional_flight_counts(_enriched(load_tables(spark, root)))


def top_regional_airline(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch and continent, the airline name with most regional flights (NULL can win)."""
    return reports.top_regional_airline(_enriched(load_tables(spark, root)))


def longest_flight(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch, the flight with the longest airport-to-airport distance."""
    return reports.longest_flight(_distances(load_tables(spark, root), repeats=True))


def avg_distance_by_continent(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch, the mean route distance per origin continent (NULLs skipped)."""
    return reports.avg_distance_by_continent(_distances(load_tables(spark, root)))


def top_airline_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch, the airline name with most flights, merging codes that share a name."""
    t = load_tables(spark, root)
    return reports.top_airline_by_name(t.flights, t.airlines)


def top_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch, the aircraft manufacturer with most active flights."""
    t = load_tables(spark, root)
    return reports.top_manufacturer(t.flights, t.aircraft_types)


def top_models_by_origin_country(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch and origin-airport country (NULL for unknown origins), the top models."""
    return reports.top_models_by_origin_country(_enriched(load_tables(spark, root))).orderBy(*MODEL_REPORT_ORDER)


def top_models_by_airline_country(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch and airline home country, the top models; carriers without a country drop out."""
    t = load_tables(spark, root)
    return reports.top_models_by_airline_country(t.flights, t.airline_countries).orderBy(*MODEL_REPORT_ORDER)


# Archive-wide analyses ------------------------------------------------------

def flight_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per flight: first and last fetch, fetch count, highest altitude, ever on ground."""
    return history.flight_lifecycle(load_tables(spark, root).flights)


def hourly_active_flights(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: fetches, distinct flights, and distinct flights seen airborne."""
    return history.hourly_active_flights(load_tables(spark, root).flights)


def daily_airline_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flights per UTC date and airline code among clean rows."""
    return history.daily_airline_activity(load_tables(spark, root).flights)


def airline_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC date, the airline code with the most distinct flights."""
    return history.airline_rank_history(load_tables(spark, root).flights)


def airport_daily_departures(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flights per UTC date and origin code among clean rows."""
    return history.airport_daily_departures(load_tables(spark, root).flights)


def route_popularity(spark: SparkSession, root: str) -> DataFrame:
    """The 20 routes with most distinct flights, ranked 1..20."""
    return history.route_popularity(load_tables(spark, root).flights)


def fleet_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Per registration: distinct flights and fetches, first and last fetch, airlines flown for."""
    return history.fleet_utilisation(load_tables(spark, root).flights)


def snapshot_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive fetches more than 60 minutes apart."""
    return history.snapshot_coverage_gaps(load_tables(spark, root).flights)


def duplicate_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Fetches holding an exact repeated row (all columns equal, NULLs equal)."""
    return history.duplicate_landing_report(load_tables(spark, root).flights)


def stale_position_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose position report is more than 600 seconds older than its fetch."""
    return history.stale_position_report(load_tables(spark, root).flights)


def emergency_squawk_events(spark: SparkSession, root: str) -> DataFrame:
    """Per flight and emergency code: first fetch showing it and how many fetches did."""
    return history.emergency_squawk_events(load_tables(spark, root).flights)


def altitude_band_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Airborne position reports (repeats once) per 5,000-foot altitude band."""
    return history.altitude_band_histogram(load_tables(spark, root).flights)


def busiest_hour_by_continent(spark: SparkSession, root: str) -> DataFrame:
    """Per origin continent, the UTC hour of day with most (flight, fetch) reports."""
    t = load_tables(spark, root)
    return history.busiest_hour_by_continent(t.flights, _clean_airports(t))


def continent_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flights per (origin continent, destination continent), NULL a value of its own."""
    return history.continent_flow_matrix(_enriched(load_tables(spark, root), repeats=True))


def manufacturer_share_by_continent(spark: SparkSession, root: str) -> DataFrame:
    """Per origin continent and manufacturer, distinct flights and their share of the continent."""
    t = load_tables(spark, root)
    return history.manufacturer_share_by_continent(t.flights, _clean_airports(t), t.aircraft_types)


def airline_model_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code, its 3 most flown models by distinct flights."""
    return history.airline_model_mix(load_tables(spark, root).flights)


def airport_rank_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country, its 3 busiest origin airports by distinct flights."""
    t = load_tables(spark, root)
    return history.airport_rank_per_country(t.flights, _clean_airports(t))


def airline_country_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code, the number of distinct destination countries reached."""
    t = load_tables(spark, root)
    return history.airline_country_reach(t.flights, _clean_airports(t))


def regional_share_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code, the share of its flights (with both continents known) kept on one continent."""
    return history.regional_share_by_airline(_enriched(load_tables(spark, root), repeats=True))


def flight_counts_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flights by origin continent and country, with subtotals and a grand total."""
    t = load_tables(spark, root)
    return history.flight_counts_rollup(t.flights, _clean_airports(t))


def longest_flights_top10(spark: SparkSession, root: str) -> DataFrame:
    """The 10 distinct flights with the longest route, each at its longest row."""
    return history.longest_flights_top10(_distances(load_tables(spark, root), repeats=True))


def distance_percentiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of distance per origin continent."""
    return history.distance_percentiles_exact(_distances(load_tables(spark, root), repeats=True))


def flight_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Per flight, its positions ordered by fetch time."""
    return history.flight_tracks(load_tables(spark, root).flights)


def distance_flown(spark: SparkSession, root: str) -> DataFrame:
    """Per flight, positions and the km covered between successive positions."""
    return history.distance_flown(load_tables(spark, root).flights)


def speed_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Later positions whose jump from the previous one implies more than 1,500 km/h."""
    return history.speed_anomalies(load_tables(spark, root).flights)


def daily_regional_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and continent, the airline name with most distinct regional flights."""
    return history.daily_regional_leaders(_enriched(load_tables(spark, root), repeats=True))


def airport_turnarounds(spark: SparkSession, root: str) -> DataFrame:
    """Per airport, turnarounds of aircraft between two consecutive flights."""
    return history.airport_turnarounds(load_tables(spark, root).flights)


def longest_route_per_airline(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code, its longest route flown, with the airports' names."""
    return history.longest_route_per_airline(_distances(load_tables(spark, root), repeats=True))


# Approximate aggregates -----------------------------------------------------

def approx_distinct_aircraft_per_airline(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code, the number of distinct transponder addresses flown."""
    return sketches.approx_distinct_aircraft_per_airline(load_tables(spark, root).flights)


def approx_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of route distance per origin continent."""
    return sketches.approx_distance_quantiles(_distances(load_tables(spark, root)))


def approx_heavy_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes carrying at least 1% of all clean flight reports."""
    return sketches.approx_heavy_routes(load_tables(spark, root).flights)


# Quality checks -------------------------------------------------------------

def flights_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate every flight row, land accepted and quarantined tables, read them back."""
    path = scratch_path(spark, "flights-validation")
    landed = quality.write_split(quality.validate_flights(load_tables(spark, root).flights), path)
    return landed.select("flight_id", "snapshot_ts", "reason")


def airports_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate every airport listing row, land usable and quarantined tables, read them back."""
    t = load_tables(spark, root)
    path = scratch_path(spark, "airports-validation")
    landed = quality.write_split(quality.validate_airports(t.airports, _lookup(t)), path)
    return landed.select("iata", "icao", "country", "reason")


def airline_name_groups(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows grouped by a name key blind to case, spacing and Unicode form."""
    return quality.airline_name_groups(load_tables(spark, root).airlines)


def airport_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """IATA codes listed for two or more different airport rows."""
    return quality.airport_code_conflicts(load_tables(spark, root).airports)


def airline_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """ICAO codes listed under two or more distinct names (NULL counts as a name)."""
    return quality.airline_code_conflicts(load_tables(spark, root).airlines)


def aircraft_code_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Per registration with rows both missing and knowing the model code: the code to fill."""
    return quality.aircraft_code_backfill(load_tables(spark, root).flights)


def missing_airport_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Origin or destination codes that a flight lacks, from where it stood on the ground."""
    t = load_tables(spark, root)
    return proximity.missing_airport_recovery(t.flights, _clean_airports(t))


# Operations -----------------------------------------------------------------

def separation_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of airborne flights closer than the standard separation in one fetch."""
    return proximity.separation_conflicts(load_tables(spark, root).flights)


def airline_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code: flights arrived, share on time and mean delay."""
    t = load_tables(spark, root)
    return operations.airline_punctuality(t.flights, t.flight_schedules)


def aircraft_lent_between_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Per registered operator and flying airline: flights with lent aircraft."""
    t = load_tables(spark, root)
    return operations.aircraft_lent_between_airlines(t.flights, t.aircraft_register)


def fetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch: flights that appeared, returned, vanished, took off or landed since the one before."""
    return operations.fetch_changes(load_tables(spark, root).flights)


# Archive landing and read-back ----------------------------------------------

# Fetch instant stamped on a listing when a run names none: the end of the
# feed's retention window.
DEFAULT_LISTING_INSTANT = dt.datetime(2024, 5, 20, 0, 0, tzinfo=dt.timezone.utc)
# Instant whose current fetch ``snapshot_as_of`` returns when a run names none.
DEFAULT_AS_OF_INSTANT = dt.datetime(2024, 5, 13, 12, 0, tzinfo=dt.timezone.utc)


def _land_flights(spark: SparkSession, root: str) -> str:
    path = scratch_path(spark, "flights-archive")
    archive.append(archive.stamp(load_tables(spark, root).flights), path)
    return path


def ingest_flight_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land every flight row into a new hour-partitioned archive and read it back."""
    return archive.read(spark, _land_flights(spark, root))


def _ingest_listing(spark, root, name, archived_schema, instant):
    path = scratch_path(spark, f"{name}-archive")
    archive.append(archive.stamp_fetch(getattr(load_tables(spark, root), name), instant), path)
    landed = archive.read(spark, path, archived_schema)
    return landed.filter(F.col("snapshot_ts") == archive.instant_literal(instant))


def ingest_airport_listing(spark: SparkSession, root: str,
                           instant: dt.datetime = DEFAULT_LISTING_INSTANT) -> DataFrame:
    """Land one fetch of the airport listing stamped with ``instant``; read that fetch back."""
    return _ingest_listing(spark, root, "airports", schemas.AIRPORTS_ARCHIVE, instant)


def ingest_airline_listing(spark: SparkSession, root: str,
                           instant: dt.datetime = DEFAULT_LISTING_INSTANT) -> DataFrame:
    """Land one fetch of the airline listing stamped with ``instant``; read that fetch back."""
    return _ingest_listing(spark, root, "airlines", schemas.AIRLINES_ARCHIVE, instant)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Land the flights, then read back the newest fetch from its partition."""
    path = _land_flights(spark, root)
    return archive.latest_snapshot(spark, path).select(*schemas.FLIGHTS.fieldNames())


def snapshot_as_of(spark: SparkSession, root: str,
                   instant: dt.datetime = DEFAULT_AS_OF_INSTANT) -> DataFrame:
    """Land the flights, then read back the fetch current at ``instant``."""
    path = _land_flights(spark, root)
    return archive.snapshot_as_of(spark, path, instant).select(*schemas.FLIGHTS.fieldNames())


def archive_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Land the flights, rewrite the archive without repeats; rows per hour before and after."""
    path = _land_flights(spark, root)
    before = archive.read(spark, path)
    archive.compact(spark, path)
    return archive.compaction_report(before, archive.read(spark, path))


def current_flight_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the flights into a state table one UTC day at a time, newest day first.

    Merging newest first makes every later batch a late one; the last batch
    is merged a second time to show that a repeated merge changes nothing.
    """
    flights = load_tables(spark, root).flights
    day = clock.utc_date("snapshot_ts")
    days = [r[0] for r in flights.select(day.alias("d")).distinct().orderBy(F.col("d").desc()).collect()]
    bounds = [dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) for d in days]
    batches = [flights.filter((F.col("snapshot_ts") >= archive.instant_literal(start))
                              & (F.col("snapshot_ts") < archive.instant_literal(start + dt.timedelta(days=1))))
               for start in bounds]
    return state.merge_batches(spark, batches + batches[-1:], scratch_path(spark, "flight-state"))


def result_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the reports over every fetch as headed CSV; one row per exported report."""
    t = load_tables(spark, root)
    return run.export_fetch_reports(spark, t.flights, t.airlines, t.aircraft_types, t.airline_countries,
                                    _enriched(t), _distances(t), scratch_path(spark, "reports-csv"))


def report_book(spark: SparkSession, root: str) -> DataFrame:
    """Every report of every fetch as numbered lines, also exported as headed CSV."""
    t = load_tables(spark, root)
    return run.report_book(spark, t.flights, t.airlines, t.aircraft_types, t.airline_countries,
                           _enriched(t), _distances(t), scratch_path(spark, "report-book"))


def flight_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Land the newest fetch with its listings, produce the reports, export them."""
    t = load_tables(spark, root)
    return run.report_run(spark, t.flights, t.airports, t.airlines, t.aircraft_types, t.airline_countries, _lookup(t),
                          scratch_path(spark, "report-run"))


# Streaming ------------------------------------------------------------------

# A pattern, since a stream reads the parts of a folder or a single file only through one.
FLIGHTS_FILES = "flights.parque[t]"
ARRIVALS_FILES = "fetch_arrivals.parque[t]"


def _stream(spark: SparkSession, root: str):
    return sjobs.flight_stream(spark, f"{root.rstrip('/')}/{FLIGHTS_FILES}")


def _run_stream(spark, root, name, start):
    work = scratch_path(spark, name)
    sjobs.run_available(start(_stream(spark, root), f"{work}/out", f"{work}/checkpoint"))
    return work


def stream_archive_sink(spark: SparkSession, root: str) -> DataFrame:
    """Stream the flights into the hour-partitioned archive; read the archive back."""
    work = _run_stream(spark, root, "stream-archive", sjobs.land)
    return archive.read(spark, f"{work}/out")


def stream_dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stream the flights through cross-batch deduplication; read the landed rows back."""
    work = _run_stream(spark, root, "stream-dedup", sjobs.dedup_rows)
    return spark.read.schema(schemas.FLIGHTS).parquet(f"{work}/out")


def stream_active_flights_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Stream the flights; distinct visible flights per one-hour window of fetch time."""
    work = _run_stream(spark, root, "stream-hourly", sjobs.active_flights_per_hour)
    return sinks.read_latest(spark, f"{work}/out", sjobs.HOURLY)


def stream_airline_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the flights; running count of distinct reports per airline code."""
    work = _run_stream(spark, root, "stream-airlines", sjobs.airline_counts)
    return sinks.read_latest(spark, f"{work}/out", sjobs.AIRLINE_REPORTS)


def stream_current_positions(spark: SparkSession, root: str) -> DataFrame:
    """Stream the flights; upsert each flight's newest position into a keyed table."""
    work = _run_stream(spark, root, "stream-positions", sjobs.current_positions)
    return sinks.read_latest(spark, f"{work}/out", sjobs.CURRENT_POSITIONS)


def stream_emergency_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the flights; one alert per flight and emergency code, at its earliest fetch."""
    work = _run_stream(spark, root, "stream-alerts", sjobs.emergency_alerts)
    return sinks.read_latest(spark, f"{work}/out", sjobs.ALERTS)


def stream_late_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    """Stream the flights; report fetches that arrive after a newer fetch was landed."""
    work = _run_stream(spark, root, "stream-late", sjobs.late_fetch_report)
    return sinks.read_latest(spark, f"{work}/out", late.LATE_FETCHES)


def stream_delivery_delays(spark: SparkSession, root: str) -> DataFrame:
    """Match the streams of flights and of deliveries: how late each flight row arrived, and what overtook it."""
    work = scratch_path(spark, "stream-deliveries")
    arrivals = deliveries.arrival_stream(spark, f"{root.rstrip('/')}/{ARRIVALS_FILES}")
    sjobs.run_available(deliveries.match_deliveries(_stream(spark, root), arrivals, f"{work}/out", f"{work}/checkpoint"))
    return deliveries.delivery_delays(spark.read.schema(deliveries.MATCHED).parquet(f"{work}/out"))


def stream_lost_flights(spark: SparkSession, root: str) -> DataFrame:
    """Stream the flights; alerts for those that went missing in the air before they were due."""
    work = _run_stream(spark, root, "stream-lost", deliveries.track_last_rows)
    return deliveries.lost_flights(spark.read.schema(deliveries.SEEN).parquet(f"{work}/out"), load_tables(spark, root).flight_schedules)


# Journeys and traffic ---------------------------------------------------------

def position_known_at_departure(spark: SparkSession, root: str) -> DataFrame:
    """Where each departed flight's aircraft was last known to be at that moment."""
    t = load_tables(spark, root)
    return journeys.position_known_at_departure(t.flights, t.flight_schedules, t.fetch_arrivals)


def earliest_connections(spark: SparkSession, root: str) -> DataFrame:
    """Earliest planned arrival at every airport that can be reached from the busiest one."""
    t = load_tables(spark, root)
    return journeys.earliest_connections(t.flights, t.flight_schedules)


def aircraft_itineraries(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of airports that many aircraft depart from in turn."""
    return journeys.aircraft_itineraries(load_tables(spark, root).flights)


def knock_on_delays(spark: SparkSession, root: str) -> DataFrame:
    """Chains of flights held up because their aircraft came in late."""
    t = load_tables(spark, root)
    return journeys.knock_on_delays(t.flights, t.flight_schedules)


def distinct_flights_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Summarise the flights by hour, then estimate each airline's flights of every seven days from that."""
    path = scratch_path(spark, "hourly-summaries")
    traffic.add_hourly_summaries(load_tables(spark, root).flights, path)
    return traffic.distinct_flights(spark, path)


def peak_airborne_flights(spark: SparkSession, root: str) -> DataFrame:
    """Per origin continent, the greatest number of flights in the air at once, and when."""
    t = load_tables(spark, root)
    return traffic.peak_airborne_flights(t.flights, t.flight_schedules, _clean_airports(t))


def traffic_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The hours at which an airline's departures move to a new level."""
    t = load_tables(spark, root)
    return traffic.traffic_level_shifts(t.flights, t.flight_schedules)


def traffic_density_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Flights and positions in each map tile, at every zoom."""
    return traffic.traffic_density_tiles(load_tables(spark, root).flights)


def simplified_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's track in as few positions as show it to within 10 km."""
    return tracks.simplified_tracks(load_tables(spark, root).flights)


def country_spelling_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The nearest standard name for each airport country spelling that no lookup knows."""
    t = load_tables(spark, root)
    known = t.country_aliases.select("country").union(t.country_codes.select("country"))
    unknown = t.airports.filter(F.col("country").isNotNull()).select("country").distinct().join(known, "country", "left_anti")
    return spelling.spelling_suggestions(unknown, t.country_codes)


# Route network --------------------------------------------------------------

def airport_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of airports; ranks sum to 1."""
    return network.pagerank(load_tables(spark, root).flights)


def route_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Each airport with the smallest code of its undirected connected component."""
    return network.connected_components(load_tables(spark, root).flights)


def hub_hop_distance(spark: SparkSession, root: str) -> DataFrame:
    """Fewest directed route hops from the busiest origin airport to each reachable code."""
    return network.hop_distance(load_tables(spark, root).flights)


# Learned models -------------------------------------------------------------

def flight_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees predicting airborne minutes from route distance and aircraft."""
    t = load_tables(spark, root)
    return models.flight_duration_model(t.flights, _distances(t), t.aircraft_types)


def arrival_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Random forest predicting when departed flights arrive."""
    t = load_tables(spark, root)
    return models.arrival_time_model(t.flight_schedules, t.flights)


def aircraft_code_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Random forest predicting a flight's model code from its flight profile."""
    t = load_tables(spark, root)
    return models.aircraft_code_classifier(t.flights, t.aircraft_types)


def route_duration_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Airborne minutes per route and aircraft model, from flights seen from start to end."""
    return models.route_duration_by_model(load_tables(spark, root).flights)


def airport_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    """k-means clusters of usable airport positions on the unit sphere."""
    return models.airport_location_clusters(load_tables(spark, root).airports)
