"""Late arrivals and re-pull changes on rows built here."""

from __future__ import annotations

from plumeline.operators.landing_audit import late_arrivals, repull_changes
from tests.conftest import ts

COLS = ("pull_id long, pos int, pulled_at timestamp, sn string, timestamp timestamp, pm1 double, pm25 double, "
        "pm10 double, co double, no double, no2 double, o3 double, rh double, temp double")


def rows(spark, items):
    out = [(p, q, ts(at), sn, ts(t), None, pm, None, None, None, None, None, None, None) for p, q, at, sn, t, pm in items]
    return spark.createDataFrame(out, COLS)


def test_late_boundary(spark):
    df = rows(spark, [
        (1, 0, "2025-05-13 00:00:00", "A", "2025-05-10 12:00:00", 1.0),   # first landed exactly at the cut: late
        (1, 1, "2025-05-12 23:59:59", "A", "2025-05-10 13:00:00", 1.0),   # one second earlier: on time
        (2, 0, "2025-05-20 00:00:00", "A", "2025-05-10 13:00:00", 2.0),   # a later re-pull does not make it late
    ])
    (r,) = late_arrivals(df).collect()
    assert (r.n_keys, r.n_late) == (2, 1)
    assert r.max_delay_h == 60.0


def test_repull_versions(spark):
    df = rows(spark, [
        (1, 0, "2025-05-10 14:00:00", "A", "2025-05-10 12:00:00", None),
        (1, 5, "2025-05-10 14:00:00", "A", "2025-05-10 12:00:00", None),  # repeated in the same pull
        (2, 0, "2025-05-11 14:00:00", "A", "2025-05-10 12:00:00", 3.0),   # PM filled in late
        (1, 1, "2025-05-10 14:00:00", "A", "2025-05-10 12:01:00", 2.0),
        (2, 1, "2025-05-11 14:00:00", "A", "2025-05-10 12:01:00", 2.0),   # unchanged on re-pull
        (1, 2, "2025-05-10 14:00:00", "A", "2025-05-10 12:02:00", 5.0),
    ])
    (r,) = repull_changes(df).collect()
    assert (r.n_keys, r.multi_pull, r.changed, r.pm_filled) == (3, 2, 1, 1)
