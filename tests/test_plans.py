"""Physical plans have the shape the jobs are designed for."""

import re

import pytest

from flightlake import jobs
from flightlake.operators.joins import broadcast_checked
from flightlake.session import scratch_path

REPORTS = ["top_airline", "top_regional_airline", "longest_flight", "avg_distance_by_continent",
           "top_airline_by_name", "top_models_by_origin_country", "top_manufacturer",
           "top_models_by_airline_country", "enriched_flights", "flight_distances"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_and_broadcast_dimensions(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan
    if name not in ("top_manufacturer",):
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_flight_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = jobs.top_airline(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(origin_airport_iata)" in plan
    scan = [line for line in plan.splitlines() if "flights.parquet" in line][0]
    assert "latitude" not in scan and "squawk" not in scan


def test_result_columns_are_unique(spark, sf001):
    for name in REPORTS:
        cols = getattr(jobs, name)(spark, sf001).columns
        assert len(cols) == len(set(cols)), name


def test_a_listing_that_grows_is_no_longer_broadcast(spark):
    path = scratch_path(spark, "test-growing-listing")
    sizes = []
    for rows in (10, 300_000):
        spark.range(rows).selectExpr("uuid() AS code").write.mode("append").parquet(path)
        listing = spark.read.parquet(path)
        sizes.append(broadcast_checked(listing, 1 << 20) is listing)
    assert sizes == [False, True]


@pytest.mark.parametrize("name", ["longest_flight", "distance_percentiles_exact", "continent_flow_matrix"])
def test_flights_are_not_deduplicated_where_repeats_cannot_matter(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not re.search(r"hashpartitioning\(flight_id#\d+, snapshot_ts", plan)
