"""Every job that has a reference SQL statement returns exactly its rows,
on a scale folder of the tables and on the copy with odd rows."""

import pytest

from flightlake import jobs
from flightlake.plans import core, history, journeys, models, operations, proximity, quality, reports, run, state, traffic
from flightlake.sources import archive
from flightlake.streaming import deliveries
from flightlake.streaming import jobs as streaming
from tests.sql_check import assert_same_rows

CASES = {
    "clean_flights": (jobs.clean_flights, core.CLEAN_FLIGHTS_SQL),
    "clean_airlines": (jobs.clean_airlines, core.CLEAN_AIRLINES_SQL),
    "country_continent": (jobs.country_continent, core.COUNTRY_CONTINENT_SQL),
    "clean_airports": (jobs.clean_airports, core.CLEAN_AIRPORTS_SQL),
    "airport_coordinates": (jobs.airport_coordinates, core.AIRPORT_COORDINATES_SQL),
    "flight_distances": (jobs.flight_distances, core.FLIGHT_DISTANCES_SQL),
    "enriched_flights": (jobs.enriched_flights, core.ENRICHED_FLIGHTS_SQL),
    "route_distances": (jobs.route_distances, core.ROUTE_DISTANCES_SQL),
    "unresolved_countries": (jobs.unresolved_countries, core.UNRESOLVED_COUNTRIES_SQL),
    "orphan_flight_references": (jobs.orphan_flight_references, core.ORPHAN_FLIGHT_REFERENCES_SQL),
    "top_airline": (jobs.top_airline, reports.TOP_AIRLINE_SQL),
    "airline_flight_counts": (jobs.airline_flight_counts, reports.AIRLINE_FLIGHT_COUNTS_SQL),
    "regional_flight_counts": (jobs.regional_flight_counts, reports.REGIONAL_FLIGHT_COUNTS_SQL),
    "top_regional_airline": (jobs.top_regional_airline, reports.TOP_REGIONAL_AIRLINE_SQL),
    "longest_flight": (jobs.longest_flight, reports.LONGEST_FLIGHT_SQL),
    "avg_distance_by_continent": (jobs.avg_distance_by_continent, reports.AVG_DISTANCE_BY_CONTINENT_SQL),
    "top_airline_by_name": (jobs.top_airline_by_name, reports.TOP_AIRLINE_BY_NAME_SQL),
    "top_manufacturer": (jobs.top_manufacturer, reports.TOP_MANUFACTURER_SQL),
    "top_models_by_origin_country": (jobs.top_models_by_origin_country,
                                     reports.TOP_MODELS_BY_ORIGIN_COUNTRY_SQL),
    "top_models_by_airline_country": (jobs.top_models_by_airline_country,
                                      reports.TOP_MODELS_BY_AIRLINE_COUNTRY_SQL),
    "flight_lifecycle": (jobs.flight_lifecycle, history.FLIGHT_LIFECYCLE_SQL),
    "hourly_active_flights": (jobs.hourly_active_flights, history.HOURLY_ACTIVE_FLIGHTS_SQL),
    "daily_airline_activity": (jobs.daily_airline_activity, history.DAILY_AIRLINE_ACTIVITY_SQL),
    "airline_rank_history": (jobs.airline_rank_history, history.AIRLINE_RANK_HISTORY_SQL),
    "airport_daily_departures": (jobs.airport_daily_departures, history.AIRPORT_DAILY_DEPARTURES_SQL),
    "route_popularity": (jobs.route_popularity, history.ROUTE_POPULARITY_SQL),
    "fleet_utilisation": (jobs.fleet_utilisation, history.FLEET_UTILISATION_SQL),
    "snapshot_coverage_gaps": (jobs.snapshot_coverage_gaps, history.SNAPSHOT_COVERAGE_GAPS_SQL),
    "duplicate_landing_report": (jobs.duplicate_landing_report, history.DUPLICATE_LANDING_REPORT_SQL),
    "stale_position_report": (jobs.stale_position_report, history.STALE_POSITION_REPORT_SQL),
    "emergency_squawk_events": (jobs.emergency_squawk_events, history.EMERGENCY_SQUAWK_EVENTS_SQL),
    "altitude_band_histogram": (jobs.altitude_band_histogram, history.ALTITUDE_BAND_HISTOGRAM_SQL),
    "busiest_hour_by_continent": (jobs.busiest_hour_by_continent, history.BUSIEST_HOUR_BY_CONTINENT_SQL),
    "continent_flow_matrix": (jobs.continent_flow_matrix, history.CONTINENT_FLOW_MATRIX_SQL),
    "manufacturer_share_by_continent": (jobs.manufacturer_share_by_continent,
                                        history.MANUFACTURER_SHARE_BY_CONTINENT_SQL),
    "airline_model_mix": (jobs.airline_model_mix, history.AIRLINE_MODEL_MIX_SQL),
    "airport_rank_per_country": (jobs.airport_rank_per_country, history.AIRPORT_RANK_PER_COUNTRY_SQL),
    "airline_country_reach": (jobs.airline_country_reach, history.AIRLINE_COUNTRY_REACH_SQL),
    "regional_share_by_airline": (jobs.regional_share_by_airline, history.REGIONAL_SHARE_BY_AIRLINE_SQL),
    "flight_counts_rollup": (jobs.flight_counts_rollup, history.FLIGHT_COUNTS_ROLLUP_SQL),
    "longest_flights_top10": (jobs.longest_flights_top10, history.LONGEST_FLIGHTS_TOP10_SQL),
    "distance_percentiles_exact": (jobs.distance_percentiles_exact,
                                   history.DISTANCE_PERCENTILES_EXACT_SQL),
    "flight_tracks": (jobs.flight_tracks, history.FLIGHT_TRACKS_SQL),
    "distance_flown": (jobs.distance_flown, history.DISTANCE_FLOWN_SQL),
    "speed_anomalies": (jobs.speed_anomalies, history.SPEED_ANOMALIES_SQL),
    "flights_validation_quarantine": (jobs.flights_validation_quarantine,
                                      quality.FLIGHTS_VALIDATION_QUARANTINE_SQL),
    "airports_validation_quarantine": (jobs.airports_validation_quarantine,
                                       quality.AIRPORTS_VALIDATION_QUARANTINE_SQL),
    "airport_code_conflicts": (jobs.airport_code_conflicts, quality.AIRPORT_CODE_CONFLICTS_SQL),
    "airline_code_conflicts": (jobs.airline_code_conflicts, quality.AIRLINE_CODE_CONFLICTS_SQL),
    "aircraft_code_backfill": (jobs.aircraft_code_backfill, quality.AIRCRAFT_CODE_BACKFILL_SQL),
    "ingest_flight_snapshots": (jobs.ingest_flight_snapshots, archive.ARCHIVED_FLIGHTS_SQL),
    "ingest_airport_listing": (jobs.ingest_airport_listing, archive.INGESTED_AIRPORTS_SQL),
    "ingest_airline_listing": (jobs.ingest_airline_listing, archive.INGESTED_AIRLINES_SQL),
    "latest_snapshot": (jobs.latest_snapshot, archive.LATEST_SNAPSHOT_SQL),
    "snapshot_as_of": (jobs.snapshot_as_of, archive.SNAPSHOT_AS_OF_SQL),
    "current_flight_state_upsert": (jobs.current_flight_state_upsert, state.CURRENT_FLIGHT_STATE_SQL),
    "stream_active_flights_per_hour": (jobs.stream_active_flights_per_hour,
                                       streaming.ACTIVE_FLIGHTS_PER_HOUR_SQL),
    "stream_airline_counts": (jobs.stream_airline_counts, streaming.AIRLINE_COUNTS_SQL),
    "stream_current_positions": (jobs.stream_current_positions, streaming.CURRENT_POSITIONS_SQL),
    "stream_emergency_alerts": (jobs.stream_emergency_alerts, streaming.EMERGENCY_ALERTS_SQL),
    "stream_dedup_rows": (jobs.stream_dedup_rows, streaming.DEDUP_ROWS_SQL),
    "stream_archive_sink": (jobs.stream_archive_sink, streaming.ARCHIVE_SINK_SQL),
    "route_duration_by_model": (jobs.route_duration_by_model, models.ROUTE_DURATION_BY_MODEL_SQL),
    "daily_regional_leaders": (jobs.daily_regional_leaders, history.DAILY_REGIONAL_LEADERS_SQL),
    "longest_route_per_airline": (jobs.longest_route_per_airline, history.LONGEST_ROUTE_PER_AIRLINE_SQL),
    "report_book": (jobs.report_book, run.REPORT_BOOK_SQL),
    "archive_compaction": (jobs.archive_compaction, archive.COMPACTION_REPORT_SQL),
    "missing_airport_recovery": (jobs.missing_airport_recovery, proximity.MISSING_AIRPORT_RECOVERY_SQL),
    "separation_conflicts": (jobs.separation_conflicts, proximity.SEPARATION_CONFLICTS_SQL),
    "airline_punctuality": (jobs.airline_punctuality, operations.AIRLINE_PUNCTUALITY_SQL),
    "aircraft_lent_between_airlines": (jobs.aircraft_lent_between_airlines,
                                       operations.AIRCRAFT_LENT_BETWEEN_AIRLINES_SQL),
    "fetch_changes": (jobs.fetch_changes, operations.FETCH_CHANGES_SQL),
    "position_known_at_departure": (jobs.position_known_at_departure, journeys.POSITION_KNOWN_AT_DEPARTURE_SQL),
    "earliest_connections": (jobs.earliest_connections, journeys.EARLIEST_CONNECTIONS_SQL),
    "aircraft_itineraries": (jobs.aircraft_itineraries, journeys.AIRCRAFT_ITINERARIES_SQL),
    "knock_on_delays": (jobs.knock_on_delays, journeys.KNOCK_ON_DELAYS_SQL),
    "peak_airborne_flights": (jobs.peak_airborne_flights, traffic.PEAK_AIRBORNE_FLIGHTS_SQL),
    "traffic_density_tiles": (jobs.traffic_density_tiles, traffic.TRAFFIC_DENSITY_TILES_SQL),
    "stream_delivery_delays": (jobs.stream_delivery_delays, deliveries.DELIVERY_DELAYS_SQL),
    "stream_lost_flights": (jobs.stream_lost_flights, deliveries.LOST_FLIGHTS_SQL),
    "airport_turnarounds": (jobs.airport_turnarounds, history.AIRPORT_TURNAROUNDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, statement = CASES[name]
    assert assert_same_rows(job(spark, sf001), sf001, statement) > 0


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, statement = CASES[name]
    assert_same_rows(job(spark, odd), odd, statement)
