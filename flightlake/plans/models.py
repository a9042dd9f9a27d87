"""Learned models over the archive, trained and applied with Spark ML.

Features are aggregated per flight with built-in functions, so training
data is one row per flight whatever the number of fetches; fitting is
distributed by Spark ML. Each job returns the held-out rows with their
prediction so that its quality can be measured.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake import sql
from flightlake.functions import clock
from flightlake.functions.codes import present
from flightlake.functions.geo import parse_latitude, parse_longitude
from flightlake.operators.cleaning import clean_flights, distinct_fetch_rows
from flightlake.operators.joins import broadcast_checked
from flightlake.session import checkpoint_root

SEED = 7
log = logging.getLogger(__name__)


def complete_flights(flights: DataFrame) -> DataFrame:
    """Flights seen on the ground before and after being airborne, with airborne minutes.

    The duration runs from the last ground report before the first airborne
    report to the first ground report after the last airborne one, measured
    on fetch instants, so it brackets the true airborne time to within one
    fetch interval at each end. Each flight's (instant, on-ground) points are
    gathered in one aggregation (copies collapse in the set on each task; a
    flight has at most one point per fetch) and read with array functions,
    so no join back to the flight rows is needed.
    """
    point = F.struct(clock.epoch_seconds("snapshot_ts").alias("s"), F.col("on_ground").alias("g"))
    per = flights.groupBy("flight_id").agg(
        F.collect_set(point).alias("_pts"),
        F.min("aircraft_code").alias("aircraft_code"),
        F.min("origin_airport_iata").alias("origin_airport_iata"),
        F.min("destination_airport_iata").alias("destination_airport_iata"))
    airborne = F.transform(F.filter("_pts", lambda p: p["g"] == 0), lambda p: p["s"])
    with_air = per.withColumn("_fa", F.array_min(airborne)).withColumn("_la", F.array_max(airborne))
    takeoff = F.array_max(F.transform(
        F.filter("_pts", lambda p: (p["g"] == 1) & (p["s"] < F.col("_fa"))), lambda p: p["s"]))
    landing = F.array_min(F.transform(
        F.filter("_pts", lambda p: (p["g"] == 1) & (p["s"] > F.col("_la"))), lambda p: p["s"]))
    done = (with_air.withColumn("_takeoff", takeoff).withColumn("_landing", landing)
            .filter(F.col("_takeoff").isNotNull() & F.col("_landing").isNotNull()))
    return done.select("flight_id", "aircraft_code", "origin_airport_iata", "destination_airport_iata",
                       ((F.col("_landing") - F.col("_takeoff")) / 60.0).alias("duration_min"))


def route_duration_by_model(flights: DataFrame) -> DataFrame:
    """Airborne minutes per route and aircraft model, from flights seen from start to end.

    Clean rows only (known route and airline); a flight keeps its route and
    model in all its rows. One row per (origin, destination, model code):
    the number of complete flights and their mean, least and greatest
    airborne minutes.
    """
    done = complete_flights(clean_flights(flights))
    return done.groupBy("origin_airport_iata", "destination_airport_iata", "aircraft_code").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("duration_min").alias("avg_minutes"),
        F.min("duration_min").alias("min_minutes"), F.max("duration_min").alias("max_minutes"))


ROUTE_DURATION_BY_MODEL_SQL = sql.with_ctes(sql.CLEAN_FLIGHTS) + """
, e AS (SELECT *, CAST(epoch(snapshot_ts) AS BIGINT) AS s FROM clean_flights)
, p AS (SELECT flight_id, min(CASE WHEN on_ground = 0 THEN s END) AS fa,
               max(CASE WHEN on_ground = 0 THEN s END) AS la, min(aircraft_code) AS aircraft_code,
               min(origin_airport_iata) AS origin_airport_iata,
               min(destination_airport_iata) AS destination_airport_iata
        FROM e GROUP BY flight_id)
, b AS (SELECT e.flight_id,
               max(CASE WHEN e.on_ground = 1 AND e.s < p.fa THEN e.s END) AS takeoff,
               min(CASE WHEN e.on_ground = 1 AND e.s > p.la THEN e.s END) AS landing
        FROM e JOIN p USING (flight_id) GROUP BY e.flight_id)
, d AS (SELECT p.*, (b.landing - b.takeoff) / 60.0 AS duration_min FROM p JOIN b USING (flight_id)
        WHERE b.takeoff IS NOT NULL AND b.landing IS NOT NULL)
SELECT origin_airport_iata, destination_airport_iata, aircraft_code, count(*) AS flights,
       avg(duration_min) AS avg_minutes, min(duration_min) AS min_minutes,
       max(duration_min) AS max_minutes
FROM d GROUP BY 1, 2, 3"""


def _held_out(fraction: float) -> Column:
    """Whether a flight is kept for testing: by its id, so that recomputed rows never change sides."""
    return F.pmod(F.xxhash64("flight_id", F.lit(SEED)), F.lit(10_000)) < int(fraction * 10_000)


def flight_duration_model(flights: DataFrame, distances: DataFrame, aircraft_types: DataFrame,
                          test_fraction: float = 0.25) -> DataFrame:
    """Gradient-boosted trees predicting airborne minutes from route distance and aircraft.

    Returns the held-out flights with ``duration_min`` and ``predicted_min``.
    """
    route_km = distances.filter(F.col("distance").isNotNull()).groupBy("flight_id").agg(
        F.max("distance").alias("distance_km"))
    types = broadcast_checked(aircraft_types.select("aircraft_code", "manufacturer", "engine_count"))
    data = (complete_flights(flights).join(route_km, "flight_id").join(types, "aircraft_code", "left")
            .withColumn("aircraft_code", F.when(present("aircraft_code"), F.col("aircraft_code"))
                        .otherwise(F.lit("unknown")))
            .fillna({"manufacturer": "unknown", "engine_count": 0}))
    checkpoint_root(flights.sparkSession)
    data = data.checkpoint()
    train, test = data.filter(~_held_out(test_fraction)), data.filter(_held_out(test_fraction))
    if train.isEmpty():
        # Nothing was seen from start to end: no model, no predictions.
        return data.select("flight_id", "aircraft_code", "distance_km", "duration_min",
                           F.lit(None).cast("double").alias("predicted_min")).limit(0)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["aircraft_code", "manufacturer"], outputCols=["_code_ix", "_maker_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_code_ix", "_maker_ix"], outputCols=["_code_oh", "_maker_oh"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["distance_km", "engine_count", "_code_oh", "_maker_oh"],
                        outputCol="features"),
        GBTRegressor(labelCol="duration_min", featuresCol="features", maxIter=30, maxDepth=3,
                     seed=SEED, predictionCol="predicted_min"),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select("flight_id", "aircraft_code", "distance_km", "duration_min",
                                        "predicted_min")


def flight_profiles(flights: DataFrame) -> DataFrame:
    """Per flight: cruise speed and altitude, climb and descent rates, and its model code.

    A flight that was only seen on the ground has no speeds or rates (NULL).
    """
    rows = distinct_fetch_rows(flights, ["on_ground", "ground_speed", "altitude", "vertical_speed",
                                         "aircraft_code"])

    def airborne(column: str) -> Column:
        return F.when(F.col("on_ground") == 0, F.col(column))

    return rows.groupBy("flight_id").agg(
        F.avg(airborne("ground_speed")).cast("double").alias("cruise_speed"),
        F.max(airborne("ground_speed")).cast("double").alias("max_speed"),
        F.max(airborne("altitude")).cast("double").alias("cruise_altitude"),
        F.max(airborne("vertical_speed")).cast("double").alias("max_climb"),
        F.min(airborne("vertical_speed")).cast("double").alias("max_descent"),
        F.max(F.when(present("aircraft_code"), F.col("aircraft_code"))).alias("aircraft_code"))


PROFILE_FEATURES = ["cruise_speed", "max_speed", "cruise_altitude", "max_climb", "max_descent"]


def aircraft_code_classifier(flights: DataFrame, aircraft_types: DataFrame,
                             test_fraction: float = 0.25) -> DataFrame:
    """Random forest predicting a flight's model code from its flight profile.

    Trained on flights whose code is listed in ``aircraft_types``; applied to
    held-out labelled flights (``split`` = 'test', for accuracy) and to every
    flight without a known code (``split`` = 'missing').
    """
    checkpoint_root(flights.sparkSession)
    profiles = flight_profiles(flights).fillna(0.0, subset=PROFILE_FEATURES).checkpoint()
    listed = broadcast_checked(aircraft_types.select("aircraft_code").distinct())
    labelled = profiles.join(listed, "aircraft_code")
    missing = profiles.filter(F.col("aircraft_code").isNull())
    train, test = labelled.filter(~_held_out(test_fraction)), labelled.filter(_held_out(test_fraction))
    cols = ["flight_id", "split", *PROFILE_FEATURES]
    if train.isEmpty():
        # No flight with a listed model code: nothing to learn from.
        return profiles.select("flight_id", F.lit("test").alias("split"), *PROFILE_FEATURES,
                               "aircraft_code", F.lit(None).cast("string").alias("predicted_code")).limit(0)
    indexer = StringIndexer(inputCol="aircraft_code", outputCol="label").fit(train)
    forest = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=8,
                               seed=SEED),
        IndexToString(inputCol="prediction", outputCol="predicted_code", labels=indexer.labels),
    ]).fit(indexer.transform(train))
    scored = test.withColumn("split", F.lit("test")).unionByName(missing.withColumn("split", F.lit("missing")))
    return forest.transform(scored).select(*cols, "aircraft_code", "predicted_code")


# Flights that an airline or airport needs before its own mean outweighs the overall one.
PRIOR_FLIGHTS = 20
ARRIVAL_GROUPS = ["airline_icao", "aircraft_code", "origin_airport_iata", "destination_airport_iata"]


def _with_usual_gain(data: DataFrame, train: DataFrame, column: str) -> DataFrame:
    """``data`` with how much flights of the same ``column`` usually gain en route (0 if unknown)."""
    usual = train.groupBy(column).agg((F.sum("_gain") / (F.count(F.lit(1)) + PRIOR_FLIGHTS)).alias(f"_by_{column}"))
    return data.join(usual, column, "left").fillna(0.0, subset=[f"_by_{column}"])


def arrival_time_model(schedules: DataFrame, flights: DataFrame) -> DataFrame:
    """When departed flights arrive, predicted from what is known at departure.

    A random forest learns how much a flight gains or loses between departure
    and arrival from its delay, planned duration, hour, airline, aircraft and
    airports. Flights whose id ends in '0' are held out; they and all others that
    haven't arrived are predicted. The mean absolute error over held-out flights
    is logged. Labels are whole seconds, whose sums are exact in any order, so
    that the same input gives the same trees.
    """
    checkpoint_root(schedules.sparkSession)
    seconds = {name: F.unix_seconds(name) for name in
               ("scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival")}
    about = flights.groupBy("flight_id").agg(*[F.min(c).alias(c) for c in ARRIVAL_GROUPS])
    departed = (schedules.dropna(subset=["scheduled_departure", "actual_departure", "scheduled_arrival"])
                .join(about, "flight_id", "left")
                .select("flight_id", "scheduled_arrival", "actual_arrival", *ARRIVAL_GROUPS,
                        F.col("flight_id").endswith("0").alias("held_out"),
                        (seconds["actual_departure"] - seconds["scheduled_departure"]).alias("delay"),
                        (seconds["scheduled_arrival"] - seconds["scheduled_departure"]).alias("planned"),
                        clock.utc_hour_of_day("scheduled_departure").alias("hour"),
                        (seconds["actual_arrival"] - seconds["scheduled_arrival"]).alias("_late"))
                .withColumn("_gain", F.col("_late") - F.col("delay"))
                .repartition("flight_id").sortWithinPartitions("flight_id").checkpoint())
    train = departed.filter(~F.col("held_out") & F.col("_gain").isNotNull())
    wanted = departed.filter(F.col("held_out") | F.col("actual_arrival").isNull())
    if train.isEmpty():
        return wanted.select("flight_id", "held_out", F.col("scheduled_arrival").alias("predicted_arrival"))

    data = departed
    for column in ARRIVAL_GROUPS:
        data = _with_usual_gain(data, train, column)
    features = ["delay", "planned", "hour", *[f"_by_{c}" for c in ARRIVAL_GROUPS]]
    data = (VectorAssembler(inputCols=features, outputCol="features").transform(data)
            .repartition("flight_id").sortWithinPartitions("flight_id").checkpoint())
    forest = RandomForestRegressor(labelCol="_gain", featuresCol="features", predictionCol="_predicted_gain",
                                   numTrees=20, maxDepth=6, minInstancesPerNode=20, seed=SEED)
    model = forest.fit(data.filter(~F.col("held_out") & F.col("_gain").isNotNull()))
    late = F.col("delay") + F.round("_predicted_gain").cast("long")
    scored = model.transform(data.filter(F.col("held_out") | F.col("actual_arrival").isNull())).select(
        "flight_id", "held_out", "_late", late.alias("_predicted_late"),
        F.timestamp_micros(F.unix_micros("scheduled_arrival") + late * 1_000_000).alias("predicted_arrival")).checkpoint()
    error = scored.filter("held_out").agg(F.avg(F.abs(F.col("_late") - F.col("_predicted_late"))) / 60).first()[0]
    if error is not None:
        log.info("arrival times: mean absolute error of %.2f minutes over held-out flights", error)
    return scored.select("flight_id", "held_out", "predicted_arrival")


def airport_location_clusters(airports: DataFrame, k: int = 12) -> DataFrame:
    """k-means clusters of usable airport positions on the unit sphere.

    Coordinates become 3-D unit vectors, so distances respect the
    antimeridian and the poles. Repeated listing rows count once.
    """
    lat, lon = parse_latitude("latitude"), parse_longitude("longitude")
    pts = (airports.select("iata", "name", lat.alias("lat"), lon.alias("lon")).distinct()
           .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    rl, ro = F.radians("lat"), F.radians("lon")
    xyz = pts.select("*", (F.cos(rl) * F.cos(ro)).alias("_x"), (F.cos(rl) * F.sin(ro)).alias("_y"),
                     F.sin(rl).alias("_z"))
    assembled = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="features").transform(xyz)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(assembled)
    return model.transform(assembled).select("iata", "name", "lat", "lon", "cluster")
