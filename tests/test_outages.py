"""Gap filling and outage episodes on rows built here."""

from __future__ import annotations

from plumeline.operators.hourly import hourly_gap_fill, hourly_qc, outage_episodes
from plumeline.schemas import MINUTE_COLUMNS, MINUTE_SCHEMA
from tests.conftest import ts


def minutes(spark, items):
    out = []
    for sn, t, pm25, temp in items:
        r = {c: None for c in MINUTE_COLUMNS}
        r.update(sn=sn, timestamp=ts(t), pm25=pm25, temp=temp, ingested_at=ts("2025-05-01 00:00:00"))
        out.append(tuple(r[c] for c in MINUTE_COLUMNS))
    return spark.createDataFrame(out, MINUTE_SCHEMA)


def test_gap_fill_and_episodes(spark):
    df = minutes(spark, [
        ("A", "2025-05-01 00:10:00", None, 50.0),   # hot, PM later that day: thermal_cutoff
        ("A", "2025-05-01 01:10:00", None, 50.0),
        ("A", "2025-05-01 02:10:00", None, 20.0),   # cool: no_pm, a new episode
        ("A", "2025-05-01 04:10:00", 3.0, 20.0),    # ok; hour 3 is empty: offline
        ("A", "2025-05-01 05:59:59", None, None),   # last grid hour, no_pm, cut at the edge
    ])
    sensors = spark.createDataFrame([("A",), ("SILENT",)], "sn string")
    start, end = ts("2025-05-01 00:00:00"), ts("2025-05-01 05:00:00")
    filled = hourly_gap_fill(hourly_qc(df), sensors, start, end)
    grid = {(r.sn, r.hour_utc.hour): (r.pm_status, r.n_obs, r.hour_complete) for r in filled.collect()}
    assert len(grid) == 12
    assert [grid[("A", h)][0] for h in range(6)] == ["thermal_cutoff", "thermal_cutoff", "no_pm", "offline", "ok", "no_pm"]
    assert grid[("A", 3)] == ("offline", 0, False)
    assert {grid[("SILENT", h)][0] for h in range(6)} == {"offline"}
    eps = sorted((r.sn, r.status, r.start_hour.hour, r.end_hour.hour, r.n_hours)
                 for r in outage_episodes(filled).collect())
    assert eps == [("A", "no_pm", 2, 2, 1), ("A", "no_pm", 5, 5, 1), ("A", "offline", 3, 3, 1),
                   ("A", "thermal_cutoff", 0, 1, 2), ("SILENT", "offline", 0, 5, 6)]
