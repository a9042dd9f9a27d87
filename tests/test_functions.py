"""Column functions: distance, coordinate parsing, UTC keys, name keys."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from flightlake.functions import clock
from flightlake.functions.geo import haversine_km, parse_latitude, parse_longitude
from flightlake.functions.text import _name_key

# (from lat, from lon, to lat, to lon, km rounded to 3 places)
DISTANCES = [
    (0.0, 0.0, 0.0, 0.0, 0.0),
    (0.0, 0.0, 0.0, 1.0, 111.230),
    (0.0, 179.5, 0.0, -179.5, 111.230),
    (0.0, 0.0, 90.0, 0.0, 10010.685),
    (49.0, 2.5, 40.6, -73.8, 5836.678),
    (0.0, 0.0, 0.0, 180.0, 20021.370),
    (8.0, 0.0, -8.0, 180.0, 20021.370),
]


def test_haversine_vectors(spark):
    df = spark.createDataFrame(DISTANCES, "a double, b double, c double, d double, km double")
    rows = df.select("km", haversine_km("a", "b", "c", "d").alias("got")).collect()
    for r in rows:
        assert not math.isnan(r.got)
        assert round(r.got, 3) == pytest.approx(r.km, abs=1e-3)


def test_haversine_is_symmetric_and_null_safe(spark):
    df = spark.createDataFrame([(10.0, 20.0, -30.0, 140.0), (None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    r = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    assert r[0].x == pytest.approx(r[0].y) and 0 <= r[0].x <= math.pi * 6373.0
    assert r[1].x is None and r[1].y is None


def test_coordinate_parsing(spark):
    texts = [" 12.5 ", "12,5", "N/A", "", "NaN", "Infinity", "91", "-90", "1e1", None, "-179.99", "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.lat for r in df.select(parse_latitude("t").alias("lat")).collect()]
    assert got == [12.5, None, None, None, None, None, None, -90.0, 10.0, None, None, None]
    lon = [r.lon for r in df.select(parse_longitude("t").alias("lon")).collect()]
    assert lon[6] == 91.0 and lon[10] == -179.99


def test_utc_keys_ignore_session_zone(spark):
    instant = dt.datetime(2024, 5, 6, 23, 30, tzinfo=dt.timezone.utc)
    micros = int(instant.timestamp() * 1_000_000)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            ts = F.timestamp_micros(F.lit(micros))
            r = spark.range(1).select(clock.date_key(ts).alias("d"), clock.hour_key(ts).alias("h"),
                                      clock.utc_hour_of_day(ts).alias("hod"),
                                      F.unix_seconds(clock.utc_hour_start(ts)).alias("hs")).first()
            assert (r.d, r.h, r.hod) == ("2024-05-06", "23", 23)
            assert r.hs == int(instant.replace(minute=0).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_name_key():
    # Made-up airline names for the test.
    assert _name_key("  Air  Alpha ") == "air alpha"
    assert _name_key("ＡＩＲ ALPHA") == "air alpha"
    assert _name_key("Straße Air") == "strasse air"
    assert _name_key("Aér Alpha") != _name_key("Aer Alpha")
