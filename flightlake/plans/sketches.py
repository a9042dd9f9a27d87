"""Approximate aggregates with bounded memory per group.

Each one is a mergeable sketch that Spark computes partially on every
task and merges after the shuffle, so its memory does not grow with the
number of rows of a group, however hot the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.cleaning import clean_flights, distinct_fetch_rows


def approx_distinct_aircraft_per_airline(flights: DataFrame, method: str = "exact",
                                         rsd: float = 0.01) -> DataFrame:
    """Per airline code, the number of distinct transponder addresses flown.

    ``method="exact"`` (the default) counts distinct (airline, aircraft)
    pairs: the pairs are combined on each task before the shuffle, and their
    number per task is bounded by the fleet, not by the rows, so the
    shuffle stays small and the answer has no error. ``method="sketch"``
    uses HyperLogLog++ with relative standard deviation ``rsd``; its buffer
    is a fixed register array per airline per task (about 12 KB at 1%),
    which only pays off when the distinct values per group far outnumber
    groups times tasks.
    """
    rows = clean_flights(flights)
    if method == "sketch":
        estimate = F.approx_count_distinct("icao_24bit", rsd)
    elif method == "exact":
        estimate = F.countDistinct("icao_24bit")
    else:
        raise ValueError(f"unknown method {method!r}")
    return rows.groupBy("airline_icao").agg(estimate.cast("double").alias("approx_aircraft"))


def approx_distance_quantiles(distances: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of route distance per origin continent.

    A quantile sketch per continent: rank error at most n / ``accuracy``,
    with memory bounded by ``accuracy`` whatever n is.
    """
    q = F.percentile_approx("distance", [0.5, 0.9], accuracy)
    return (distances.filter(F.col("distance").isNotNull()).groupBy("continent")
            .agg(q.alias("_q"))
            .select("continent", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_heavy_routes(flights: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``min_share`` of all clean flight reports.

    Reports are (flight_id, snapshot_ts) pairs, so repeated landings count
    once. The shares are computed exactly, which meets any error bound: the
    reports are deduplicated over four projected columns, and per-route
    counts are combined on each task before their shuffle, so the network
    carries one row per report and then one per route and task. (A per-route
    distinct-count sketch would avoid the deduplication but ships a dense
    register array per route per task, which costs more at archive scale.)
    """
    shares = route_shares(flights)
    return (shares.filter(F.col("share") >= F.lit(min_share))
            .select("origin_airport_iata", "destination_airport_iata",
                    F.col("share").alias("approx_share")))


def route_shares(flights: DataFrame) -> DataFrame:
    """Share of clean reports (repeats once) carried by each route."""
    reports = distinct_fetch_rows(clean_flights(flights),
                                  ["origin_airport_iata", "destination_airport_iata"])
    per_route = reports.groupBy("origin_airport_iata", "destination_airport_iata").agg(
        F.count(F.lit(1)).alias("_n"))
    total = per_route.select(F.sum("_n")).scalar()
    return per_route.select("origin_airport_iata", "destination_airport_iata",
                            (F.col("_n") / total).cast("double").alias("share"))
