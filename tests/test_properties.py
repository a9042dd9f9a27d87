"""Invariants: distance bounds and symmetry, idempotent cleaning, and results
that do not depend on row order or partitioning."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from flightlake.operators import cleaning, enrich, lookups
from flightlake.plans import reports
from flightlake.sources.tables import load_tables, read_table

lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
lon = st.floats(min_value=-180, max_value=180, allow_nan=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(lat, lon, lat, lon), min_size=1, max_size=200))
def test_distance_symmetric_and_bounded(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    rows = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y"),
                     haversine_km("a", "b", "a", "b").alias("z")).collect()
    for r in rows:
        assert not math.isnan(r.x)
        assert 0.0 <= r.x <= math.pi * EARTH_RADIUS_KM + 1e-6
        assert math.isclose(r.x, r.y, rel_tol=1e-9, abs_tol=1e-6)
        assert r.z == 0.0


def test_cleaning_is_idempotent(spark, odd):
    flights = read_table(spark, odd, "flights")
    once = cleaning.clean_flights(flights)
    twice = cleaning.clean_flights(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    airlines = read_table(spark, odd, "airlines")
    a1 = cleaning.clean_airlines(airlines)
    assert a1.exceptAll(cleaning.clean_airlines(a1)).isEmpty()


def _same(x, y):
    return x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()


def test_reports_ignore_row_order_and_partitioning(spark, odd):
    t = load_tables(spark, odd)
    lookup = lookups.country_lookup(t.country_aliases, t.country_codes, t.country_continents)
    airports = lookups.clean_airports(t.airports, lookup)
    flights = t.flights
    shuffled = flights.repartition(7, "registration").sortWithinPartitions(F.col("flight_id").desc())
    for build in (lambda f: reports.top_airline(f, t.airlines),
                  lambda f: reports.top_regional_airline(enrich.enriched_flights(f, airports, t.airlines)),
                  lambda f: reports.longest_flight(enrich.flight_distances(f, airports)),
                  lambda f: reports.top_models_by_origin_country(enrich.enriched_flights(f, airports, t.airlines))):
        assert _same(build(flights), build(shuffled))


def test_declared_schema_is_kept(spark, odd):
    assert read_table(spark, odd, "flights").schema == schemas.FLIGHTS
    assert read_table(spark, odd, "airports").schema == schemas.AIRPORTS


def test_scale_settings():
    from flightlake.session import scale_settings
    big = scale_settings(total_cores=8000, scanned_bytes=20 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 81920
    small = scale_settings(total_cores=8, scanned_bytes=10 * 1024 ** 2)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


names = st.sampled_from(["alpha", "beta", "gamma", "", None])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), names, st.integers(0, 3)),
                min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])))
def test_top_k_per_group_matches_a_python_sort(spark, rows):
    from flightlake.operators.ranking import top_k_per_group
    df = spark.createDataFrame(rows, "g string, name string, n int")
    order = [F.col("n").desc(), F.col("name").asc_nulls_last()]
    got = {(r.g, r["rank"]): (r["name"], r.n) for r in top_k_per_group(df, ["g"], order, 2).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1] is None, r[1] or ""))
        for i, r in enumerate(members[:2], start=1):
            want[(g, i)] = (r[1], r[2])
    assert got == want


def test_coverage_gaps_across_empty_days(spark):
    import datetime as dt
    from flightlake.plans import history
    utc = dt.timezone.utc
    # Made-up fetch instants: fetches near midnight, and three days with no fetch at all.
    instants = [dt.datetime(2024, 5, 6, 23, 30, tzinfo=utc), dt.datetime(2024, 5, 6, 23, 59, tzinfo=utc),
                dt.datetime(2024, 5, 7, 0, 20, tzinfo=utc), dt.datetime(2024, 5, 7, 3, 0, tzinfo=utc),
                dt.datetime(2024, 5, 11, 1, 0, tzinfo=utc), dt.datetime(2024, 5, 11, 1, 30, tzinfo=utc)]
    names = schemas.FLIGHTS.fieldNames()
    rows = []
    for i, t in enumerate(instants + instants[:2]):
        v = dict.fromkeys(names)
        v.update(flight_id=f"{i:08x}", snapshot_ts=t)
        rows.append(tuple(v[n] for n in names))
    flights = spark.createDataFrame(rows, schemas.FLIGHTS).repartition(3)
    gaps = history.snapshot_coverage_gaps(flights, 60.0)
    got = sorted((r.s, r.gap_minutes) for r in
                 gaps.select(F.unix_seconds("gap_start").alias("s"), "gap_minutes").collect())
    ordered = sorted(set(instants))
    want = sorted((int(a.timestamp()), (b - a).total_seconds() / 60.0)
                  for a, b in zip(ordered, ordered[1:]) if (b - a).total_seconds() / 60.0 > 60.0)
    assert got == want


def test_track_distance_and_speed_on_a_made_up_track(spark):
    import datetime as dt
    from flightlake.plans import history
    t0 = dt.datetime(2024, 5, 6, 12, 0, tzinfo=dt.timezone.utc)
    names = schemas.FLIGHTS.fieldNames()

    def row(minutes, lat, lon, time_offset):
        v = dict.fromkeys(names)
        v.update(flight_id="0000000a", snapshot_ts=t0 + dt.timedelta(minutes=minutes), latitude=lat,
                 longitude=lon, time=int(t0.timestamp()) + time_offset)
        return tuple(v[n] for n in names)

    # Made-up positions: one degree east every hour (about 111 km/h), then a one-degree
    # jump reported one minute later (about 6,674 km/h), a repeated row, and a row
    # without a position.
    rows = [row(0, 0.0, 0.0, 0), row(60, 0.0, 1.0, 3600), row(61, 0.0, 2.0, 3660),
            row(61, 0.0, 2.0, 3660), row(90, None, 3.0, 5400)]
    df = spark.createDataFrame(rows, schemas.FLIGHTS)
    flown = history.distance_flown(df).first()
    assert flown.positions == 3
    one_degree = 2 * math.pi * EARTH_RADIUS_KM / 360
    assert abs(flown.flown_km - 2 * one_degree) < 1e-6
    fast = history.speed_anomalies(df).collect()
    assert len(fast) == 1 and abs(fast[0].implied_kmh - one_degree * 60) < 1e-6
