"""Streaming jobs: restart without double counting, late and repeated arrivals."""

import pytest
from pyspark.sql import functions as F

from flightlake import jobs, schemas
from flightlake.operators.cleaning import clean_flights
from flightlake.session import scratch_path
from flightlake.sources import archive
from flightlake.sources.tables import read_table
from flightlake.streaming import jobs as sjobs
from flightlake.streaming import late, sinks


@pytest.fixture(scope="module")
def flights(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "flights")


def _landing_in_two_parts(spark, flights):
    """Newer half first, older half second (the second file arrives late), plus a copy."""
    landing = scratch_path(spark, "test-landing")
    cut = flights.select(F.percentile_approx(F.unix_seconds("snapshot_ts"), 0.5)).first()[0]
    newer = flights.filter(F.unix_seconds("snapshot_ts") > cut)
    older = flights.filter(F.unix_seconds("snapshot_ts") <= cut)
    return landing, newer, older


def _drop(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_positions_survive_restart_and_late_batch(spark, flights):
    landing, newer, older = _landing_in_two_parts(spark, flights)
    work = scratch_path(spark, "test-positions")
    _drop(newer, landing)
    sjobs.run_available(sjobs.current_positions(sjobs.flight_stream(spark, landing), f"{work}/t", f"{work}/c"))
    _drop(older, landing)
    _drop(newer, landing)  # a repeated landing of the newer half
    sjobs.run_available(sjobs.current_positions(sjobs.flight_stream(spark, landing), f"{work}/t", f"{work}/c"))
    got = sinks.read_latest(spark, f"{work}/t", sjobs.CURRENT_POSITIONS)
    newest = flights.groupBy("flight_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    assert got.count() == newest.count()
    assert got.select("flight_id", "snapshot_ts").exceptAll(newest).isEmpty()


def test_counts_do_not_double_after_restart(spark, flights):
    landing, newer, older = _landing_in_two_parts(spark, flights)
    work = scratch_path(spark, "test-hourly")
    _drop(newer, landing)
    sjobs.run_available(sjobs.active_flights_per_hour(sjobs.flight_stream(spark, landing), f"{work}/t", f"{work}/c"))
    _drop(older, landing)
    _drop(older, landing)
    sjobs.run_available(sjobs.active_flights_per_hour(sjobs.flight_stream(spark, landing), f"{work}/t", f"{work}/c"))
    sjobs.run_available(sjobs.active_flights_per_hour(sjobs.flight_stream(spark, landing), f"{work}/t", f"{work}/c"))
    got = {r.window_start: r.flights for r in sinks.read_latest(spark, f"{work}/t", sjobs.HOURLY).collect()}
    from flightlake.functions.clock import utc_hour_start
    want = {r.h: r.n for r in flights.groupBy(utc_hour_start("snapshot_ts").alias("h"))
            .agg(F.countDistinct("flight_id").alias("n")).collect()}
    assert got == want


def test_dedup_across_batches(spark, flights):
    landing, newer, older = _landing_in_two_parts(spark, flights)
    work = scratch_path(spark, "test-dedup")
    _drop(newer, landing)
    _drop(older, landing)
    _drop(newer, landing)
    stream = sjobs.flight_stream(spark, landing, max_files_per_trigger=1)
    sjobs.run_available(sjobs.dedup_rows(stream, f"{work}/d", f"{work}/dc"))
    deduped = spark.read.schema(schemas.FLIGHTS).parquet(f"{work}/d")
    assert deduped.count() == flights.distinct().count()


def test_no_row_is_too_late(spark, flights):
    """Five batches of one file; the fourth is 20 days older than the rest. Stopped and resumed between."""
    landing, work = scratch_path(spark, "test-late-landing"), scratch_path(spark, "test-late")
    days = F.make_dt_interval(F.col("_back"))
    fetch = flights.filter(F.col("snapshot_ts") == flights.select(F.max("snapshot_ts")).scalar()).distinct()
    every = None
    for back in (4, 2, 1, 24, 0):
        part = fetch.withColumn("_back", F.lit(back)).withColumn("snapshot_ts", F.col("snapshot_ts") - days).drop("_back")
        _drop(part, landing)
        every = part if every is None else every.unionByName(part)
        if back in (2, 0):
            stream = sjobs.flight_stream(spark, landing, max_files_per_trigger=1)
            for name, job in (("rows", sjobs.dedup_rows), ("hours", sjobs.active_flights_per_hour),
                              ("airlines", sjobs.airline_counts), ("late", sjobs.late_fetch_report)):
                sjobs.run_available(job(stream, f"{work}/{name}", f"{work}/{name}-checkpoint"))
    assert spark.read.schema(schemas.FLIGHTS).parquet(f"{work}/rows").count() == every.count()
    hours = sinks.read_latest(spark, f"{work}/hours", sjobs.HOURLY)
    assert hours.count() == 5 and hours.agg(F.sum("flights")).first()[0] == every.count()
    airlines = {r[0]: r[1] for r in sinks.read_latest(spark, f"{work}/airlines", sjobs.AIRLINE_REPORTS).collect()}
    assert airlines == {r[0]: r[1] for r in clean_flights(every).groupBy("airline_icao").count().collect()}
    assert _late(spark, f"{work}/late") == [(24 - 1) * 24 * 60]
    # All files in one batch give the same report.
    sjobs.run_available(sjobs.late_fetch_report(sjobs.flight_stream(spark, landing), f"{work}/one", f"{work}/one-checkpoint"))
    assert _late(spark, f"{work}/one") == [(24 - 1) * 24 * 60]


def _late(spark, table):
    return [r["late_minutes"] for r in sinks.read_latest(spark, table, late.LATE_FETCHES).collect()]


def test_table_in_several_files(spark, data_dir, flights):
    root = scratch_path(spark, "test-parts")
    flights.repartition(3).write.parquet(f"{root}/flights.parquet")
    for job in (jobs.stream_current_positions, jobs.stream_archive_sink):
        whole, parts = job(spark, f"{data_dir}/sf0.001"), job(spark, root)
        assert whole.count() == parts.count() > 0 and whole.exceptAll(parts).isEmpty()


def test_streamed_archive_refuses_other_rows(spark, flights):
    landing, work = scratch_path(spark, "test-owned-landing"), scratch_path(spark, "test-owned")
    _drop(flights, landing)
    sjobs.run_available(sjobs.land(sjobs.flight_stream(spark, landing), f"{work}/archive", f"{work}/checkpoint"))
    with pytest.raises(ValueError, match="belongs to a stream"):
        archive.append(archive.stamp(flights), f"{work}/archive")


def test_continuous_trigger(spark, flights):
    landing = scratch_path(spark, "test-continuous")
    _drop(flights, landing)
    work = scratch_path(spark, "test-continuous-out")
    query = sjobs.emergency_alerts(sjobs.flight_stream(spark, landing), f"{work}/t", f"{work}/c",
                                   trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sinks.read_latest(spark, f"{work}/t", sjobs.ALERTS)
    want = (flights.filter(F.col("squawk").isin("7500", "7600", "7700"))
            .groupBy("flight_id", "squawk").agg(F.min("snapshot_ts").alias("snapshot_ts")))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
