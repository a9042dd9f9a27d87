"""The six reports on a hand-checkable single fetch with edge cases.

All rows are made up for the test: a few airports (one alias country, one
unparseable coordinate, one unknown country, one without ICAO code),
airlines with a shared name and a shared code, and flights covering ties,
unknown destinations, sentinel codes and a fan-out through a code listed
twice.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.operators import enrich, lookups
from flightlake.plans import reports

T0 = dt.datetime(2024, 5, 6, 12, 0, tzinfo=dt.timezone.utc)

ALIASES = [("Curacao", "CW"), ("Myanmar (burma)", "MM"), ("Antarctica", "QO")]
CODES = [("France", "FR"), ("Germany", "DE"), ("United States", "US"), ("Kenya", "KE"),
         ("Australia", "AU"), ("Antarctica", "AQ")]
CONTINENTS = [("FR", "Europe"), ("DE", "Europe"), ("US", "North America"), ("CW", "North America"),
              ("MM", "Asia"), ("KE", "Africa"), ("AU", "Oceania"), ("AQ", "Antarctica")]
AIRPORTS = [
    ("Paris", "CDG", "LFPG", "49.0", "2.5", "France", "392"),
    ("Frankfurt", "FRA", "EDDF", "50.0", "8.5", "Germany", "364"),
    ("New York", "JFK", "KJFK", "40.6", "-73.8", "United States", "13"),
    ("Willemstad", "CUR", "TNCC", "12.2", "-69.0", "Curacao", "29"),
    ("Yangon", "RGN", "VYYY", "16.9", "96.1", "Myanmar (burma)", "109"),
    ("Sydney", "SYD", "YSSY", "-33.9", "151.2", "Australia", "21"),
    ("Bad Coord", "BAD", "XBAD", "N/A", "36.9", "Kenya", "0"),
    ("No Icao", "NIC", "N/A", "45.0", "5.0", "France", "0"),
    ("Nowhere", "NOW", "XNOW", "0.0", "0.0", "Atlantis", "0"),
    ("Ice Strip", "ICE", "XICE", "-77.9", "166.5", "Antarctica", "0"),
]
AIRLINES = [("Alpha Air", "AA", "AAA"), ("Beta Air", "BB", "BBB"), ("Beta Air", "BC", "BBC"),
            ("Gamma Air", "GG", "GGG"), ("Gamma Cargo", "GC", "GGG"), ("No Code", "NC", "N/A")]
TYPES = [("A320", "Airbus"), ("A321", "Airbus"), ("A359", "Airbus"), ("B738", "Boeing"),
         ("B77W", "Boeing"), ("B789", "Boeing"), ("E190", "Embraer"), ("AT76", "ATR")]
FLIGHTS = [
    ("f01", "A320", "AAA", "CDG", "FRA"), ("f02", "A320", "AAA", "FRA", "CDG"),
    ("f03", "B77W", "AAA", "CDG", "JFK"), ("f04", "A359", "AAA", "CDG", "SYD"),
    ("f05", "B738", "BBB", "JFK", "CUR"), ("f06", "B738", "BBB", "CUR", "JFK"),
    ("f07", "A321", "BBB", "CDG", "FRA"), ("f08", "E190", "BBC", "CDG", "ZZZ"),
    ("f09", "B738", "BBC", "NOW", "CDG"), ("f10", "AT76", "GGG", "RGN", "RGN"),
    ("f11", "N/A", "UUU", "SYD", "SYD"), ("f12", "B789", "UUU", "BAD", "CDG"),
    ("f13", "A359", "UUU", "SYD", "CDG"), ("f14", "A320", "", "NIC", "FRA"),
    ("f15", "A320", "AAA", "N/A", "CDG"), ("f16", "A320", "AAA", "CDG", "N/A"),
    ("f17", "A320", "N/A", "CDG", "FRA"), ("f18", "A320", None, "CDG", "FRA"),
]


@pytest.fixture(scope="module")
def tables(spark):
    names = schemas.FLIGHTS.fieldNames()
    rows = []
    for fid, code, airline, origin, dest in FLIGHTS:
        values = dict.fromkeys(names)
        values.update(flight_id=fid, aircraft_code=code, airline_icao=airline,
                      origin_airport_iata=origin, destination_airport_iata=dest, snapshot_ts=T0)
        rows.append(tuple(values[n] for n in names))
    flights = spark.createDataFrame(rows + rows[:3], schemas.FLIGHTS)  # three exact repeats
    lookup = lookups.country_lookup(spark.createDataFrame(ALIASES, schemas.COUNTRY_ALIASES),
                                    spark.createDataFrame(CODES, schemas.COUNTRY_CODES),
                                    spark.createDataFrame(CONTINENTS, schemas.COUNTRY_CONTINENTS))
    airports = lookups.clean_airports(spark.createDataFrame(AIRPORTS, schemas.AIRPORTS), lookup)
    airlines = spark.createDataFrame(AIRLINES, schemas.AIRLINES)
    types = spark.createDataFrame([(c, m, c, 2) for c, m in TYPES], schemas.AIRCRAFT_TYPES)
    return flights, airports, airlines, types


def test_clean_airports_follow_the_lookup(tables):
    _, airports, _, _ = tables
    assert sorted(r.iata for r in airports.collect()) == ["BAD", "CDG", "CUR", "FRA", "JFK", "RGN", "SYD"]


def test_top_airline_counts_by_code(tables):
    flights, _, airlines, _ = tables
    r = reports.top_airline(flights, airlines).first()
    assert (r["name"], r["icao"], r["count"]) == ("Alpha Air", "AAA", 4)


def test_top_regional_airline_keeps_null_winner(tables):
    flights, airports, airlines, _ = tables
    got = reports.top_regional_airline(enrich.enriched_flights(flights, airports, airlines))
    assert sorted((r.continent, r["name"], r.num_regional_flights) for r in got.collect()) == [
        ("Asia", "Gamma Air", 1), ("Europe", "Alpha Air", 2), ("North America", "Beta Air", 2),
        ("Oceania", None, 1)]


def test_longest_flight_tie_breaks_on_flight_id(tables):
    flights, airports, _, _ = tables
    r = reports.longest_flight(enrich.flight_distances(flights, airports)).first()
    assert (r.flight_id, r.aircraft_code, r.name_airport, r.dest_airport_name) == ("f04", "A359", "Paris", "Sydney")
    assert round(r.distance, 3) == pytest.approx(16951.653, abs=1e-3)


def test_avg_distance_skips_unknown_distances(tables):
    flights, airports, _, _ = tables
    got = {r.continent: r.avg_distance for r in
           reports.avg_distance_by_continent(enrich.flight_distances(flights, airports)).collect()}
    assert got["Africa"] is None and got["Asia"] == 0.0
    assert round(got["Europe"], 3) == pytest.approx(4826.067, abs=1e-3)
    assert round(got["North America"], 3) == pytest.approx(3193.627, abs=1e-3)
    assert round(got["Oceania"], 3) == pytest.approx(8475.827, abs=1e-3)


def test_top_airline_by_name_merges_codes(tables):
    flights, _, airlines, _ = tables
    r = reports.top_airline_by_name(flights, airlines).first()
    assert (r["name"], r.active_flights_count) == ("Beta Air", 5)


def test_top_manufacturer(tables):
    flights, _, _, types = tables
    r = reports.top_manufacturer(flights, types).first()
    assert (r.manufacturer, r.active_flights_count) == ("Airbus", 6)


def test_top_models_by_origin_country(tables):
    flights, airports, airlines, _ = tables
    got = reports.top_models_by_origin_country(enrich.enriched_flights(flights, airports, airlines))
    rows = {(r.country, r["rank"]): (r.aircraft_code, r.num_active_flights) for r in got.collect()}
    assert len(rows) == 12
    assert rows[("France", 1)] == ("A320", 1) and rows[("France", 3)] == ("A359", 1)
    assert rows[("Myanmar (burma)", 1)] == ("AT76", 2)
    assert rows[(None, 1)] == ("A320", 1)


def test_empty_input_gives_empty_reports(tables):
    flights, airports, airlines, types = tables
    none = flights.filter(F.lit(False))
    assert reports.top_airline(none, airlines).count() == 0
    assert reports.top_regional_airline(enrich.enriched_flights(none, airports, airlines)).count() == 0
    assert reports.top_manufacturer(none, types).count() == 0
