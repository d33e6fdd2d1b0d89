"""Reference SQL (DuckDB dialect) stating what some jobs return, over the tables as views.

Each ``sql/<name>.sql`` file is one query. A file whose first line reads
``-- uses: <other>`` is prefixed with that file's common table expressions.
Times are returned as UTC timestamps without zone.
"""

from __future__ import annotations

from importlib import resources

NAMES = (
    "hourly_rollup", "day_pm_counts", "pm_availability_by_temp",
    "day_inventory", "monitor_current", "duplicate_curves", "sensor_day_grid", "fetch_outcomes",
    "pull_reliability", "sensor_day_coverage", "parse_readings", "rejected_records", "guard_pm", 
    "effective_curves", 
    "ingest_readings", "repair_gap", "ingest_health", "parse_wind", "guard_wind",
    "stream_wind_refresh", "ingest_wind", "export_wind", "wind_hourly_circular", "wind_rose", "pollution_rose",
    "export_feed", "repull_changes", "late_arrivals",
    "pm_guard_report", "fleet_roster_check", "fetch_window_backlog", "restore_store", "archive_days",
    "archive_wind_days", "compare_store_archive", "status_timeline", "wind_ingest_report", "stream_status",
    "load_curves", "write_manifest", "export_dashboard", "channel_coverage",
    "stream_refresh", "store_span", "sensor_status", "latest_per_sensor",
    "compact_landing", "withdraw_bad_pulls", "first_published_hours",
)


def _text(name: str) -> str:
    return resources.files("plumeline.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The full SQL of ``name``, with the shared expressions it uses prefixed."""
    text = _text(name)
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        base = reference_sql(first.split(":", 1)[1].strip())
        return base + "\n" + "\n".join(text.splitlines()[1:])
    return text


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in NAMES}
