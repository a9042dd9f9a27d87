"""Landing into the hour-partitioned archive and reading fetches back."""

import datetime as dt

from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.session import scratch_path
from flightlake.sources import archive
from flightlake.sources.tables import read_table

UTC = dt.timezone.utc


def test_leading_zero_append_and_latest(spark, data_dir):
    airlines = read_table(spark, f"{data_dir}/sf0.001", "airlines")
    n = airlines.count()
    path = scratch_path(spark, "test-archive")
    stamps = [dt.datetime(2024, 1, 1, 7, 5, tzinfo=UTC), dt.datetime(2024, 1, 1, 7, 45, tzinfo=UTC),
              dt.datetime(2024, 1, 2, 0, 0, tzinfo=UTC)]
    for t in stamps:
        archive.append(archive.stamp_fetch(airlines, t), path)
    back = archive.read(spark, path, schemas.AIRLINES_ARCHIVE)
    parts = {(r.snapshot_date, r.snapshot_hour): r.n for r in back.groupBy(
        "snapshot_date", "snapshot_hour").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert parts == {("2024-01-01", "07"): 2 * n, ("2024-01-02", "00"): n}
    latest = archive.latest_snapshot(spark, path, schemas.AIRLINES_ARCHIVE)
    assert latest.count() == n and latest.select("snapshot_hour").distinct().first()[0] == "00"
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")   # else the plan's text may end before its filters
    try:
        plan = archive.latest_snapshot(spark, path, schemas.AIRLINES_ARCHIVE)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "(snapshot_date" in plan and "= 2024-01-02)" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    as_of = archive.snapshot_as_of(spark, path, dt.datetime(2024, 1, 1, 7, 30, tzinfo=UTC),
                                   schemas.AIRLINES_ARCHIVE)
    assert as_of.count() == n
    assert {r[0] for r in as_of.select(F.unix_seconds("snapshot_ts")).distinct().collect()} == {
        int(stamps[0].timestamp())}
    before = archive.snapshot_as_of(spark, path, dt.datetime(2023, 12, 31, tzinfo=UTC),
                                    schemas.AIRLINES_ARCHIVE)
    assert before.count() == 0


def test_fetches_below_empty_hours_are_found(spark, data_dir):
    airlines = read_table(spark, f"{data_dir}/sf0.001", "airlines")
    path = scratch_path(spark, "test-empty-hours")
    archive.append(archive.stamp_fetch(airlines, dt.datetime(2024, 1, 1, 7, 5, tzinfo=UTC)), path)
    for day in ("2024-01-01", "2024-01-02"):
        for hour in ("21", "22", "23"):   # folders without files, as a cleaned-up hour leaves them
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/snapshot_date={day}/snapshot_hour={hour}")
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    assert archive.latest_snapshot(spark, path, schemas.AIRLINES_ARCHIVE).count() == airlines.count()
    later = dt.datetime(2024, 1, 2, 22, 30, tzinfo=UTC)
    assert archive.snapshot_as_of(spark, path, later, schemas.AIRLINES_ARCHIVE).count() == airlines.count()


def test_landing_ignores_session_zone(spark, data_dir):
    flights = read_table(spark, f"{data_dir}/sf0.001", "flights")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        india = archive.stamp(flights).select("flight_id", "snapshot_date", "snapshot_hour").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = archive.stamp(flights).select("flight_id", "snapshot_date", "snapshot_hour").collect()
    assert sorted(india) == sorted(utc)


def test_feed_formats_round_trip(spark, data_dir):
    from flightlake.sources.tables import read_feed
    flights = read_table(spark, f"{data_dir}/sf0.001", "flights")
    folder = scratch_path(spark, "test-feed-json")
    flights.write.json(folder)
    back = read_feed(spark, folder, "flights", "json")
    assert back.schema == schemas.FLIGHTS
    assert back.exceptAll(flights).isEmpty() and flights.exceptAll(back).isEmpty()
    airlines = read_table(spark, f"{data_dir}/sf0.001", "airlines").filter(
        (F.col("code") != "") & (F.col("icao") != "") & (F.col("name") != ""))
    folder = scratch_path(spark, "test-feed-csv")
    (airlines.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(folder))
    back = read_feed(spark, folder, "airlines", "csv")
    assert back.exceptAll(airlines).isEmpty() and airlines.exceptAll(back).isEmpty()


def test_compaction_shuffles_rows_once(spark, data_dir, monkeypatch):
    monkeypatch.setattr(archive, "FILE_BYTES", 1000)
    flights = archive.stamp(read_table(spark, f"{data_dir}/sf0.001", "flights"))
    path = scratch_path(spark, "test-compaction")
    for _ in range(2):
        archive.append(flights, path)
    found = archive.distinct_by_hour(archive.read(spark, path), 5)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    want = flights.distinct()
    assert found.count() == want.count() and found.exceptAll(want).isEmpty()
