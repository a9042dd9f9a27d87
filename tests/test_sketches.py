"""Approximate aggregates stay within their stated error of the exact answer."""

import pytest
from pyspark.sql import functions as F

from flightlake import jobs
from flightlake.operators.cleaning import clean_flights
from flightlake.plans import sketches
from flightlake.sources.tables import read_table


@pytest.mark.parametrize("method", ["exact", "sketch"])
def test_distinct_aircraft_within_five_percent(spark, sf001, method):
    flights = read_table(spark, sf001, "flights")
    approx = {r.airline_icao: r.approx_aircraft
              for r in sketches.approx_distinct_aircraft_per_airline(flights, method).collect()}
    exact = {}
    for r in clean_flights(flights).select("airline_icao", "icao_24bit").distinct().collect():
        exact.setdefault(r.airline_icao, set())
        if r.icao_24bit is not None:
            exact[r.airline_icao].add(r.icao_24bit)
    assert set(approx) == set(exact)
    for code, seen in exact.items():
        assert abs(approx[code] - len(seen)) <= 0.05 * len(seen)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    values = {}
    for r in jobs.flight_distances(spark, sf001).filter(F.col("distance").isNotNull()).collect():
        values.setdefault(r.continent, []).append(r.distance)
    for r in jobs.approx_distance_quantiles(spark, sf001).collect():
        data = sorted(values[r.continent])
        n = len(data)
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in data if x < v)
            hi = sum(1 for x in data if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_heavy_routes_cover_the_threshold(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    shares = {(r.origin_airport_iata, r.destination_airport_iata): r.share
              for r in sketches.route_shares(read_table(spark, root, "flights")).collect()}
    got = {(r.origin_airport_iata, r.destination_airport_iata): r.approx_share
           for r in jobs.approx_heavy_routes(spark, root).collect()}
    assert sum(shares.values()) == pytest.approx(1.0)
    for route, share in shares.items():
        if share >= 0.01:
            assert route in got
        if share < 0.005:
            assert route not in got
    for route, s in got.items():
        assert abs(s - shares[route]) <= 0.0025
