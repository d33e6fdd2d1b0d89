"""Fetch backlog and reliability on attempt rows built here."""

from __future__ import annotations

import datetime as dt

from plumeline.operators.fetch import fetch_outcomes, fetch_window_backlog, pull_reliability
from plumeline.schemas import ATTEMPT_SCHEMA
from tests.conftest import ts

D1, D2, D3 = dt.date(2025, 5, 1), dt.date(2025, 5, 2), dt.date(2025, 5, 3)


def test_backlog_and_reliability(spark):
    at = ts("2025-05-03 01:00:00")
    rows = [
        (10, "A", D1, "processed", 1, at, True, None, 5),
        (20, "A", D2, "processed", 1, at, False, "first run failed", None),
        (21, "A", D2, "processed", 2, at, False, "first run failed again", None),
        (30, "A", D2, "processed", 1, at, False, "second run failed", None),
        (40, "A", D2, "raw", 1, at, True, None, 0),
        (50, "A", D3, "raw", 1, at, True, None, 7),
    ]
    attempts = spark.createDataFrame(rows, ATTEMPT_SCHEMA)
    roster = spark.createDataFrame([("A", None), ("GONE", ts("2025-04-01 00:00:00"))], "sn string, retired_at timestamp")
    outcomes = fetch_outcomes(attempts)
    got = {r.day: (r.n_failed, r.last_error) for r in fetch_window_backlog(roster, outcomes, D1, D3).collect()}
    assert got == {D2: (2, "second run failed"), D3: (0, None)}
    rel = {r.endpoint: (r.attempts, r.failed_attempts, r.fetches, r.retried, r.failed_fetches, r.empty_fetches, r.fail_rate)
           for r in pull_reliability(attempts, outcomes).collect()}
    assert rel == {"processed": (4, 3, 3, 1, 2, 0, 2 / 3), "raw": (2, 0, 2, 0, 0, 1, 0.0)}
