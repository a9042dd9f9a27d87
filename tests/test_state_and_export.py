"""State-table merges, CSV export and the reporting run."""

from pyspark.sql import functions as F

from flightlake import jobs
from flightlake.plans import state
from flightlake.session import scratch_path
from flightlake.sources.tables import read_table


def test_merge_is_order_independent_and_idempotent(spark, data_dir):
    flights = read_table(spark, f"{data_dir}/sf0.001", "flights")
    cut = flights.select(F.percentile_approx(F.unix_seconds("snapshot_ts"), 0.5)).first()[0]
    early = flights.filter(F.unix_seconds("snapshot_ts") <= cut)
    later = flights.filter(F.unix_seconds("snapshot_ts") > cut)
    a = state.merge_batches(spark, [early, later], scratch_path(spark, "test-state-a"))
    b = state.merge_batches(spark, [later, early, early], scratch_path(spark, "test-state-b"))
    c = state.merge_batches(spark, [flights], scratch_path(spark, "test-state-c"))
    for x, y in ((a, b), (a, c)):
        assert x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()
    assert a.count() == flights.select("flight_id").distinct().count()


def test_csv_export_round_trip(spark, data_dir):
    summary = jobs.result_csv_export(spark, f"{data_dir}/sf0.001").collect()
    assert len(summary) == 8
    counts = {r.report: int(r.rows) for r in summary}
    assert counts["top_airline"] == jobs.top_airline(spark, f"{data_dir}/sf0.001").count()
    assert counts["top_models_by_origin_country"] == jobs.top_models_by_origin_country(
        spark, f"{data_dir}/sf0.001").count()


def test_report_run_reports_one_fetch(spark, data_dir):
    summary = {r.report: int(r.rows) for r in jobs.flight_report_run(spark, f"{data_dir}/sf0.001").collect()}
    assert summary["top_airline"] == 1 and summary["longest_flight"] == 1
    assert summary["top_regional_airline"] >= 1
