"""Journeys, tracks, traffic levels and spellings against plain searches, on rows made up for the test."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlake import jobs, schemas
from flightlake.functions.geo import haversine_km, parse_longitude
from flightlake.operators import spelling
from flightlake.operators.cleaning import clean_flights
from flightlake.operators.joins import sized_partitions, source_bytes
from flightlake.plans import journeys, tracks, traffic
from flightlake.session import scratch_path
from flightlake.sources.tables import read_table
from flightlake.streaming import deliveries
from flightlake.streaming import jobs as sjobs

T0 = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)


def after(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def flights(spark, *rows):
    base = dict.fromkeys(schemas.FLIGHTS.fieldNames()) | {
        "snapshot_ts": T0, "on_ground": 0, "origin_airport_iata": "AAA", "destination_airport_iata": "BBB", "airline_icao": "ABC",
        "icao_24bit": "a1", "latitude": 0.0, "longitude": 0.0}
    return spark.createDataFrame([tuple((base | row)[c] for c in base) for row in rows], schemas.FLIGHTS)


def test_connections_need_time_to_change(spark):
    plan = [("f1", "AAA", "BBB", 0, 60), ("f2", "BBB", "CCC", 100, 200), ("f3", "BBB", "CCC", 110, 150), ("f4", "AAA", "CCC", 10, 300),
            ("f5", "CCC", "AAA", 400, 500), ("f6", "CCC", "DDD", 190, 230), ("f7", "BBB", "DDD", 105, 230), ("f8", "", "EEE", 400, 500)]
    rows = flights(spark, *({"flight_id": f, "origin_airport_iata": o, "destination_airport_iata": d} for f, o, d, _, _ in plan))
    planned = spark.createDataFrame([(f, after(a), None, after(b), None) for f, _, _, a, b in plan], schemas.FLIGHT_SCHEDULES)

    def reached(**options):
        found = journeys.earliest_connections(rows.union(rows), planned, "AAA", **options).collect()
        return {r.airport_iata: (r.arrives_at.timestamp() / 60 - T0.timestamp() / 60, r.last_flight_id) for r in found}

    assert reached(at=T0) == {"BBB": (60, "f1"), "CCC": (150, "f3"), "DDD": (230, "f7")}
    assert reached(at=T0, change=dt.timedelta(minutes=60))["CCC"] == (300, "f4")
    assert reached(at=after(5)) == {"CCC": (300, "f4")}
    assert journeys.earliest_connections(rows.limit(0), planned).count() == 0


def test_fewest_positions_are_those_of_an_exhaustive_search():
    rng = np.random.default_rng(3)

    def shows(kept, seconds, lat, lon):
        for a, b in itertools.pairwise(kept):
            for i in range(a + 1, b):
                share = (seconds[i] - seconds[a]) / (seconds[b] - seconds[a])
                east = (lon[b] - lon[a]) % 360
                east -= 360 * (east > 180)
                if tracks.distances_km(lat[a] + share * (lat[b] - lat[a]), lon[a] + share * east, lat[i], lon[i]) > 10:
                    return False
        return True

    for size in [1, 2, 3, *[9] * 25]:
        seconds = np.cumsum(rng.integers(600, 1800, size)).astype(float)
        lat = np.clip(np.cumsum(rng.normal(0, 0.05, size)) + rng.choice([0, 60]), -90, 90)
        lon = (np.cumsum(rng.normal(0.1, 0.05, size)) + 179.7 + 180) % 360 - 180
        choices = ([0, *inner, size - 1][:size] for n in range(size) for inner in itertools.combinations(range(1, size - 1), n))
        best = next(kept for kept in choices if shows(kept, seconds, lat, lon))
        assert tracks.fewest_positions(seconds, lat, lon, 10.0) == best


def test_many_tracks_at_once_give_what_each_gives(monkeypatch):
    monkeypatch.setattr(tracks, "CELLS", 500)
    rng = np.random.default_rng(4)
    for size in (1, 2, 7, 12):
        seconds = np.cumsum(rng.integers(600, 1800, (40, size)), 1).astype(float)
        lat, lon = (np.cumsum(rng.normal(0.1, 0.05, (40, size)), 1) for _ in range(2))
        each = [tracks.fewest_positions(*track, 10.0) for track in zip(seconds, lat, lon, strict=True)]
        assert tracks.fewest_of_each(seconds, lat, lon, 10.0) == each


def test_tiles_keep_each_flight_in_one_task(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    plan = traffic.traffic_density_tiles(flights)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2
    size = source_bytes(flights)
    assert sized_partitions(flights, size // 100) >= 100
    assert sized_partitions(spark.createDataFrame([(1,)], "a int"), 1) < 10_000     # of unknown size


def test_tracks_keep_rows_unchanged(spark, sf001):
    found = jobs.simplified_tracks(spark, sf001)
    rows = read_table(spark, sf001, "flights").filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    assert found.exceptAll(rows.select(found.columns).distinct()).isEmpty()
    ends = rows.groupBy("flight_id").agg(F.explode(F.array(F.min("snapshot_ts"), F.max("snapshot_ts"))).alias("snapshot_ts"))
    assert ends.join(found, ["flight_id", "snapshot_ts"], "left_anti").isEmpty()
    assert tracks.simplified_tracks(read_table(spark, sf001, "flights"), 100.0).count() < found.count() < rows.count()


def plain_cuts(counts, least):
    def cost(cuts):
        total = 4 * math.log(len(counts)) * len(cuts)
        for a, b in itertools.pairwise([0, *cuts, len(counts)]):
            s = sum(counts[a:b])
            total -= 2 * s * math.log(s / (b - a)) if s else 0
        return total

    options = [cuts for n in range(3) for cuts in itertools.combinations(range(len(counts)), n)
               if all(b - a >= least for a, b in itertools.pairwise([0, *cuts, len(counts)]))]
    best = min(map(cost, options))
    return list(min((c for c in options if cost(c) < best + 1e-6), key=lambda c: (len(c), c)))


def test_cuts_are_those_of_a_plain_search():
    rng = np.random.default_rng(5)
    for levels in [[3], [2, 9], [5, 0, 5], [0, 0], [1, 4, 1], [8, 3]] * 4:
        counts = np.concatenate([rng.poisson(level, int(rng.integers(8, 14))) for level in levels]).astype(float)
        assert traffic.level_cuts(counts, 8) == (plain_cuts(counts.tolist(), 8) if len(counts) >= 16 else [])
    assert traffic.level_cuts(np.repeat([4.0, 4.0, 9.0, 2.0], 60)) == [120, 180]


def test_a_planted_shift_is_found(spark):
    rows, planned = [], []
    for hour in range(100):
        for n in range(12 if hour >= 60 else 2):
            rows.append({"flight_id": f"{hour}-{n}", "airline_icao": "ABC"})
            planned.append((f"{hour}-{n}", None, after(60 * hour + n), None, None))
        rows.append({"flight_id": f"{hour}-x", "airline_icao": "XYZ"})
        planned.append((f"{hour}-x", None, after(60 * hour), None, None))
    planned = spark.createDataFrame([(f, T0, left, None, None) for f, _, left, _, _ in planned], schemas.FLIGHT_SCHEDULES)
    found = traffic.traffic_level_shifts(flights(spark, *rows), planned).collect()
    assert [(r.airline_icao, r.shift_hour.timestamp(), r.level_before, r.level_after) for r in found] == [
        ("ABC", after(3600).timestamp(), 2.0, 12.0)]


def test_summaries_in_parts_estimate_distinct_flights(spark, sf001):
    rows = read_table(spark, sf001, "flights")
    path = scratch_path(spark, "test-summaries")
    late = F.hour("snapshot_ts") < 9
    for part in (rows.filter(~late), rows.filter(late), rows.limit(500)):
        traffic.add_hourly_summaries(part, path)
    clean = clean_flights(rows)
    periods = [(after(0), after(60 * 24 * 14)), (after(60 * 30), after(60 * 31)), (after(60 * 24), after(60 * 72))]
    for asked in (periods, None):
        found = traffic.distinct_flights(spark, path, asked)
        windows = found.select("period_start", "period_end").distinct()
        exact = (clean.join(windows, (clean.snapshot_ts >= windows.period_start) & (clean.snapshot_ts < windows.period_end))
                 .groupBy("airline_icao", "period_start", "period_end").agg(F.count_distinct("flight_id").alias("exact")))
        both = found.join(exact, ["airline_icao", "period_start", "period_end"], "full")
        assert both.filter("approx_flights IS NULL OR exact IS NULL OR abs(approx_flights - exact) > 0.05 * exact").isEmpty()
    assert windows.count() == clean.select(F.to_date("snapshot_ts")).distinct().count()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_are_those_of_comparing_every_pair(spark):
    names = ["Norland", "Sorland", "Éastia", "Ab", "Great Wide Islands", "Nordland"]
    spelled = ["norland ", "Nrland", "Norlandia", "\tsOrlnd\n", "Eastia", "a", "", "x", "Great Wide Island", "Graet Wied Islands",
               "Nørdlånd", "Norlnad", "y" * 5000]
    table = spark.createDataFrame([(n, n[:2].upper()) for n in names], "country string, alpha2 string")
    found = spelling.spelling_suggestions(spark.createDataFrame([(s,) for s in spelled], "country string"), table)
    expected = {}
    for s in spelled:
        near = min((edits(s.strip().lower(), n.lower()), n) for n in names)
        if near[0] <= 2:
            expected[s] = (near[1], near[1][:2].upper(), near[0])
    assert {r.country: (r.suggestion, r.alpha2, r.edits) for r in found.collect()} == expected


def test_known_spellings_get_no_suggestion(spark, sf001):
    found = jobs.country_spelling_suggestions(spark, sf001)
    known = read_table(spark, sf001, "country_codes").select("country").union(read_table(spark, sf001, "country_aliases").select("country"))
    assert found.count() > 0 and found.join(known, "country").isEmpty()


def _drop(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_deliveries_match_whatever_comes_first(spark):
    landed, came, work = (scratch_path(spark, f"test-{name}") for name in ("flights", "arrivals", "matched"))

    def step(rows, deliveries_now):
        _drop(rows, landed)
        _drop(spark.createDataFrame(deliveries_now, schemas.FETCH_ARRIVALS), came)
        sjobs.run_available(deliveries.match_deliveries(sjobs.flight_stream(spark, landed), deliveries.arrival_stream(spark, came),
                                                        f"{work}/out", f"{work}/checkpoint"))
        found = deliveries.delivery_delays(spark.read.schema(deliveries.MATCHED).parquet(f"{work}/out")).collect()
        return sorted((r.flight_id, int((r.snapshot_ts.timestamp() - T0.timestamp()) / 60), r.delay_seconds, r.overtaken) for r in found)

    first = flights(spark, {"flight_id": "a", "snapshot_ts": after(0)}, {"flight_id": "a", "snapshot_ts": after(20)})
    assert step(first, [(after(20), after(21)), (after(40), after(41))]) == [("a", 20, 60.0, False)]
    second = flights(spark, {"flight_id": "a", "snapshot_ts": after(40)}, {"flight_id": "b", "snapshot_ts": after(0)},
                     {"flight_id": "c", "snapshot_ts": after(60)})
    done = [("a", 0, 1800.0, True), ("a", 20, 30.0, False), ("a", 40, 60.0, False), ("b", 0, 1800.0, False)]
    assert step(second, [(after(0), after(30)), (after(0), after(90)), (after(20), after(20.5))]) == done
    assert step(first, [(after(0), after(31))]) == done


def test_a_lost_flight_is_reported_until_it_reappears(spark):
    landed, work = scratch_path(spark, "test-lost-flights"), scratch_path(spark, "test-lost")
    due = spark.createDataFrame([(f, T0, T0, after(100), None) for f in "abc"], schemas.FLIGHT_SCHEDULES)

    def step(*rows, least=1):
        _drop(flights(spark, *({"flight_id": f, "snapshot_ts": after(at), "on_ground": ground} for f, at, ground in rows)), landed)
        sjobs.run_available(deliveries.track_last_rows(sjobs.flight_stream(spark, landed), f"{work}/out", f"{work}/checkpoint"))
        found = deliveries.lost_flights(spark.read.schema(deliveries.SEEN).parquet(f"{work}/out"), due, least).collect()
        return sorted((r.flight_id, int((r.last_seen.timestamp() - T0.timestamp()) / 60), r.missed) for r in found)

    assert step(("a", 0, 0), ("b", 0, 0), ("x", 0, 0)) == []
    assert step(("b", 40, 0), ("c", 40, 1)) == [("a", 0, 1)]
    assert step(("c", 60, 1), ("c", 120, 1)) == [("a", 0, 2), ("b", 40, 1)]
    assert step(("a", 20, 0), ("a", 20, 0), least=2) == [("a", 20, 2)]      # a late row shows it later than known
    assert step(("a", 80, 0)) == [("b", 40, 2)]


def test_white_space_around_coordinates(spark):
    texts = [("\t12.5",), ("12.5\n",), (" \r\n-7 \x0b",), ("1 2",), ("12.5\nx",), ("\n",)]
    found = spark.createDataFrame(texts, "t string").select(parse_longitude("t").alias("v")).collect()
    assert [r.v for r in found] == [12.5, 12.5, -7.0, None, None, None]


def test_distances_agree_with_the_column_version(spark):
    points = [(0.0, 0.0, 0.0, 180.0), (10.0, 179.0, -10.0, -179.0), (89.0, 0.0, 89.0, 180.0), (5.0, 5.0, 5.0, 5.0)]
    found = spark.createDataFrame(points, "a double, b double, c double, d double").select(haversine_km("a", "b", "c", "d").alias("km"))
    assert [r.km for r in found.collect()] == pytest.approx(tracks.distances_km(*np.array(points).T).tolist())
