"""Lent aircraft, separation, recovered airports, arrival times and compaction on small rows made up for the test."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from flightlake import jobs, schemas
from flightlake.plans import operations, proximity
from flightlake.session import scratch_path
from flightlake.sources import archive, export
from flightlake.sources.tables import read_table

T0 = dt.datetime(2024, 5, 6, 12, 0, tzinfo=dt.timezone.utc)


def flights(spark, *rows):
    base = dict.fromkeys(schemas.FLIGHTS.fieldNames()) | {
        "on_ground": 0, "altitude": 30000, "origin_airport_iata": "AAA", "destination_airport_iata": "BBB",
        "airline_icao": "ABC", "icao_24bit": "a1", "latitude": 0.0, "longitude": 0.0}
    return spark.createDataFrame(
        [tuple((base | row | {"snapshot_ts": T0 + dt.timedelta(minutes=row.get("at", 0))})[c] for c in base)
         for row in rows], schemas.FLIGHTS)


def test_pairs_across_the_date_line_and_the_pole(spark):
    df = flights(spark, {"flight_id": "a", "longitude": 179.99}, {"flight_id": "b", "longitude": -179.99},
                 {"flight_id": "b", "longitude": -179.99},
                 {"flight_id": "c", "latitude": 89.99, "longitude": 0.0},
                 {"flight_id": "d", "latitude": 89.99, "longitude": 180.0},
                 {"flight_id": "e", "longitude": 179.99, "altitude": 31000},
                 {"flight_id": "f", "longitude": 179.99, "at": 20}, {"flight_id": "g", "longitude": None})
    found = proximity.separation_conflicts(df).collect()
    assert sorted((r.flight_a, r.flight_b, round(r.distance_km, 2)) for r in found) == [("a", "b", 2.22), ("c", "d", 2.22)]


def test_changes_between_fetches(spark):
    df = flights(spark, {"flight_id": "a", "on_ground": 1}, {"flight_id": "b"}, {"flight_id": "c"},
                 {"flight_id": "a", "at": 20}, {"flight_id": "a", "at": 20}, {"flight_id": "b", "at": 20, "on_ground": 1},
                 {"flight_id": "c", "at": 40}, {"flight_id": "d", "at": 40})
    found = operations.fetch_changes(df).orderBy("snapshot_ts").collect()
    assert [tuple(r)[2:] for r in found] == [(0, 0, 1, 1, 1), (2, 1, 2, 0, 0)]


def test_aircraft_lent_by_two_operators_at_once(spark):
    register = spark.createDataFrame(
        [("a1", "XXX", None, None), ("a1", "YYY", T0, None), ("a1", "ZZZ", None, T0), ("a1", None, None, None),
         ("a2", "XXX", None, None), ("a2", "ABC", None, None)], schemas.AIRCRAFT_REGISTER)
    df = flights(spark, {"flight_id": "a"}, {"flight_id": "a", "at": 20}, {"flight_id": "b", "icao_24bit": "a2"})
    found = operations.aircraft_lent_between_airlines(df, register).collect()
    assert sorted((r.operator_icao, r.airline_icao, r.flights, r.aircraft) for r in found) == [
        ("XXX", "ABC", 1, 1), ("YYY", "ABC", 1, 1)]


def test_arrival_times_are_learned(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    planned = read_table(spark, root, "flight_schedules")
    predicted = jobs.arrival_time_model(spark, root)
    assert predicted.filter("predicted_arrival IS NULL").isEmpty()
    late = F.unix_seconds("actual_arrival") - F.unix_seconds("scheduled_arrival")
    usual = planned.filter(~F.col("flight_id").endswith("0")).agg(F.median(late)).first()[0]
    model, plain = (planned.join(predicted.filter("held_out"), "flight_id").agg(
        F.avg(F.abs(F.unix_seconds("actual_arrival") - F.unix_seconds("predicted_arrival"))),
        F.avg(F.abs(late - usual))).first())
    assert model <= 0.8 * plain
    assert jobs.arrival_time_model(spark, root).exceptAll(predicted).isEmpty()


def test_a_stopped_compaction_is_completed(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.001", "flights")
    path, out = scratch_path(spark, "test-archive"), scratch_path(spark, "test-compacted")
    archive.append(archive.stamp(rows.union(rows.limit(50))), path)
    # What a run that was stopped leaves: some hours, and no mark that it finished.
    (archive.stamp(rows.limit(20)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy(archive.DATE, archive.HOUR).parquet(f"{out}/{archive.ATTEMPT}={uuid.UUID(int=0).hex}"))
    assert archive.compacted(spark, out) is None
    clean = archive.compact(spark, path, out)
    assert archive.compact(spark, path, out) == clean
    expected = archive.stamp(rows).distinct()
    for found in (clean, archive.compact(spark, clean, scratch_path(spark, "test-again"))):
        kept = archive.read(spark, found)
        assert kept.exceptAll(expected).isEmpty() and expected.exceptAll(kept).isEmpty()


def test_readers_follow_a_compacted_archive(spark, data_dir):
    rows = archive.stamp(read_table(spark, f"{data_dir}/sf0.001", "flights"))
    path = scratch_path(spark, "test-followed")
    archive.append(rows.union(rows.limit(50)), path)
    assert archive.read(spark, path).count() == rows.count() + 50
    for _ in range(2):
        clean = archive.compact(spark, path)
        assert archive.current(spark, path) == clean
        assert archive.read(spark, path).exceptAll(rows.distinct()).isEmpty()
        assert archive.latest_snapshot(spark, path).inputFiles()[0].split("/snapshot_date=")[0].endswith(clean.split("/", 3)[-1])
        archive.append(rows.limit(50), path)
        assert archive.read(spark, path).count() == rows.distinct().count() + 50


def test_book_exports_in_line_order(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    book = jobs.report_book(spark, root)
    folder = book.inputFiles()[0].split("/numbered/")[0]
    rows = export.read_csv(spark, f"{folder}/csv/airline_flight_counts").collect()
    lines = book.filter("report = 'airline_flight_counts'").orderBy("snapshot_ts", "line").collect()
    assert [(r.airline_icao, float(r.flights)) for r in rows] == [(r.entry or None, r.value) for r in lines]
