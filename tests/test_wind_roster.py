"""Circular wind means, wind sectors, and roster reconciliation on rows built here."""

from __future__ import annotations

import pytest

from plumeline.operators.status import fleet_roster_check
from plumeline.operators.wind import wind_hourly_circular, wind_rose
from tests.conftest import ts


def wind(spark, items):
    return spark.createDataFrame([(sn, ts(t), ws, wd) for sn, t, ws, wd in items],
                                 "sn string, timestamp timestamp, ws double, wd double")


def test_circular_mean(spark):
    df = wind(spark, [("A", "2025-05-01 00:01:00", 2.0, 350.0), ("A", "2025-05-01 00:02:00", 4.0, 10.0),
                      ("B", "2025-05-01 00:01:00", 1.0, 90.0), ("B", "2025-05-01 00:02:00", 1.0, 270.0),
                      ("C", "2025-05-01 00:01:00", 1.0, 270.0), ("C", "2025-05-01 00:02:00", None, 0.0)])
    got = {r.sn: r for r in wind_hourly_circular(df).collect()}
    assert got["A"].wd_mean == pytest.approx(0.0, abs=1e-9) and got["A"].ws_mean == 3.0 and got["A"].n == 2
    assert got["B"].wd_mean is None and got["B"].resultant == pytest.approx(0.0, abs=1e-12)
    assert got["C"].n == 1 and got["C"].wd_mean == pytest.approx(270.0)


def test_rose_sectors_and_classes(spark):
    df = wind(spark, [("A", "2025-05-01 00:01:00", 0.4, 349.0), ("A", "2025-05-01 00:02:00", 0.5, 11.24),
                      ("A", "2025-05-01 00:03:00", 8.0, 11.25), ("A", "2025-05-01 00:04:00", 6.0, 90.0)])
    got = sorted((r.sector, r.speed_class, r.n, r.share) for r in wind_rose(df).collect())
    assert got == [(0, 0, 1, 0.25), (0, 1, 1, 0.25), (1, 5, 1, 0.25), (4, 4, 1, 0.25)]


def test_roster_findings(spark):
    roster = spark.createDataFrame(
        [("AQS-000001", None), ("AQS-000002", None), ("AQS-000003", ts("2025-04-01 00:00:00")),
         ("AQS-000004", ts("2025-04-01 00:00:00"))], "sn string, retired_at timestamp")
    readings = spark.createDataFrame(
        [("AQS-000001", ts("2025-05-01 00:00:00")), ("aqs-000001", ts("2025-05-01 00:01:00")),
         ("AQS-000004", ts("2025-05-02 00:00:00"))], "sn string, timestamp timestamp")
    got = {r.sn: (r.in_roster, r.active, r.n_rows, r.finding) for r in fleet_roster_check(roster, readings).collect()}
    assert got == {"AQS-000001": (True, True, 1, "ok"), "AQS-000002": (True, True, 0, "never_reported"),
                   "AQS-000003": (True, False, 0, "retired"), "AQS-000004": (True, False, 1, "retired_reporting"),
                   "aqs-000001": (False, False, 1, "unknown_serial")}
