"""Plan shapes that matter at scale: no cross products, no row-at-a-time Python, pruned scans, early limits."""

from __future__ import annotations

import pytest

from plumeline.config import RunConfig
from plumeline.plans.exports import feed
from plumeline.plans.fleet import refreshed_minutes
from plumeline.sources.tables import FleetTables
from tests.registry import job

READ_ONLY_JOBS = (
    "hourly_rollup", "hourly_qc", "status_histogram", "sensor_day_coverage", "hourly_gap_fill", "outage_episodes",
    "pm_availability_by_temp", "day_pm_counts", "calibrate_hourly", "calibration_by_sensor", "effective_curves",
    "colocation_pairs", "monitor_current", "monthly_drift", "sensor_status", "latest_per_sensor", "store_span",
    "status_timeline", "fleet_roster_check", "parse_readings", "rejected_records", "guard_pm", "parse_wind",
    "guard_wind", "sensor_day_grid", "fetch_outcomes", "ingest_health", "wind_ingest_report", "pull_reliability",
    "fetch_window_backlog", "repull_changes", "late_arrivals", "pm_guard_report", "day_inventory",
    "compare_store_archive", "wind_hourly_circular", "wind_rose", "pollution_rose", "hourly_30d_extract",
    "fit_pooled_pm25_curve", "raw_o3_drift", "channel_coverage", "calibrated_error_by_temp",
)


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cross_products_or_row_python(spark, sf0001, name):
    plan = physical(job(name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_trailing_window_reaches_the_scan(spark, sf0001):
    t = FleetTables(spark, sf0001)
    plan = physical(feed(refreshed_minutes(t), RunConfig()))
    assert "GreaterThanOrEqual(timestamp" in plan


def test_newest_row_is_limited_before_the_shuffle(spark, sf0001):
    plan = physical(job("latest_per_sensor")(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_merge_and_rollup_aggregate_by_hash(spark, sf0001):
    for name in ("status_histogram", "sensor_status", "store_span", "repull_changes", "late_arrivals"):
        plan = physical(job(name)(spark, sf0001))
        assert "SortAggregate" not in plan, name
