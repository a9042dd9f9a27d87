"""Learned models beat simple baselines on held-out rows; quality jobs agree
with straightforward Python versions."""

import datetime as dt
import unicodedata
import re

import numpy as np
import pytest

from flightlake import jobs, schemas
from flightlake.plans import history
from flightlake.session import scratch_path
from flightlake.sources.tables import read_table


def test_duration_model_beats_the_mean(spark, data_dir):
    d = jobs.flight_duration_model(spark, f"{data_dir}/sf0.1").toPandas()
    assert len(d) >= 20
    rmse = np.sqrt(((d.duration_min - d.predicted_min) ** 2).mean())
    assert rmse < 0.5 * d.duration_min.std()


def test_classifier_beats_the_majority_code(spark, sf001):
    c = jobs.aircraft_code_classifier(spark, sf001).toPandas()
    test = c[c.split == "test"]
    accuracy = (test.aircraft_code == test.predicted_code).mean()
    majority = test.aircraft_code.value_counts(normalize=True).iloc[0]
    assert accuracy > majority
    assert c[c.split == "missing"].predicted_code.notna().all()


def test_clusters_are_compact(spark, sf001):
    c = jobs.airport_location_clusters(spark, sf001).toPandas()
    assert c.cluster.nunique() == 12 and c[["lat", "lon"]].notna().all().all()
    la, lo = np.radians(c.lat.to_numpy()), np.radians(c.lon.to_numpy())
    xyz = np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)], axis=1)
    centres = {k: xyz[c.cluster.to_numpy() == k].mean(axis=0) for k in c.cluster.unique()}
    own = np.linalg.norm(xyz - np.stack([centres[k] for k in c.cluster]), axis=1).mean()
    overall = np.linalg.norm(xyz - xyz.mean(axis=0), axis=1).mean()
    assert own < 0.5 * overall


def test_name_groups_match_python(spark, odd):
    airlines = read_table(spark, odd, "airlines").toPandas()
    want = {}
    for name, icao in zip(airlines.name, airlines.icao):
        if name is None:
            continue
        key = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).casefold()).strip()
        codes, rows = want.get(key, (set(), 0))
        if icao is not None:
            codes.add(icao)
        want[key] = (codes, rows + 1)
    got = {r.name_key: (set(r.icao_codes), r.rows) for r in jobs.airline_name_groups(spark, odd).collect()}
    assert got == want


def test_validation_writes_both_tables(spark, sf001):
    from flightlake.plans import quality
    from flightlake.session import scratch_path
    path = scratch_path(spark, "test-validation")
    landed = quality.write_split(quality.validate_flights(read_table(spark, sf001, "flights")), path)
    accepted = landed.filter("status = 'accepted'")
    quarantined = landed.filter("status = 'quarantined'")
    total = read_table(spark, sf001, "flights").count()
    assert accepted.count() + quarantined.count() == total
    assert accepted.filter("reason IS NOT NULL").isEmpty() and quarantined.filter("reason IS NULL").isEmpty()


def test_validation_writes_rows_without_sorting_them(spark, sf001, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from flightlake.plans import quality
    from flightlake.session import scratch_path

    def sorts(*_):
        raise AssertionError("a partitioned write sorts whole rows in memory")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorts)
    path = scratch_path(spark, "test-unsorted")
    flights = quality.validate_flights(read_table(spark, sf001, "flights"))
    assert quality.write_split(flights, path).exceptAll(flights).isEmpty()
    with pytest.raises(FileExistsError):
        quality.write_split(flights, path)


def test_airport_validation_writes_both_tables(spark, odd):
    from flightlake.operators.lookups import country_lookup
    from flightlake.plans import quality
    from flightlake.session import scratch_path
    t = {n: read_table(spark, odd, n) for n in ("airports", "country_aliases", "country_codes", "country_continents")}
    lookup = country_lookup(t["country_aliases"], t["country_codes"], t["country_continents"])
    path = scratch_path(spark, "test-airport-validation")
    landed = quality.write_split(quality.validate_airports(t["airports"], lookup), path)
    usable = landed.filter("status = 'accepted'")
    held = landed.filter("status = 'quarantined'")
    assert usable.count() + held.count() == t["airports"].count()
    assert {r.reason for r in held.select("reason").distinct().collect()} <= {
        "no_iata", "no_icao", "bad_coordinates", "no_continent"}
    assert set(usable.columns) >= set(t["airports"].columns) | {"reason"}


def test_empty_flights_give_empty_results(spark, sf001):
    root = scratch_path(spark, "test-no-flights")
    read_table(spark, sf001, "flights").limit(0).write.parquet(f"{root}/flights.parquet")
    for job in (jobs.current_flight_state_upsert, jobs.flights_validation_quarantine, jobs.latest_snapshot):
        assert job(spark, root).count() == 0


def test_every_flight_without_a_code_gets_one(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    known = flights.filter("aircraft_code NOT IN ('', 'N/A')").select("flight_id").distinct()
    without = flights.select("flight_id").distinct().join(known, "flight_id", "left_anti").count()
    assert jobs.aircraft_code_classifier(spark, sf001).filter("split = 'missing'").count() == without


def test_turnarounds_need_a_known_airport(spark):
    # Made up: one aircraft flies A to B, waits 90 minutes, B to nowhere known, from there to C.
    legs = [("f1", 0, "AAA", "BBB"), ("f2", 90, "BBB", "N/A"), ("f3", 200, "N/A", "CCC")]
    rows = [{"flight_id": f, "registration": "K-TEST", "origin_airport_iata": a, "destination_airport_iata": b,
             "snapshot_ts": dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=m)} for f, m, a, b in legs]
    flights = spark.createDataFrame([[r.get(c) for c in schemas.FLIGHTS.fieldNames()] for r in rows], schemas.FLIGHTS)
    assert [tuple(r) for r in history.airport_turnarounds(flights).collect()] == [("BBB", 1, 90.0, 90.0, 90.0)]
