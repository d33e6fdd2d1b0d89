"""The distributed fetch: retries, recorded failures, empty payloads, and a landing the parser reads."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from plumeline.operators.fetch import fetch_outcomes
from plumeline.sources.fetch import fetch_sensor_days, land_fetches, quarantined_payloads
from plumeline.sources.landing import parse_readings

DAY = dt.date(2025, 5, 30)


class FakeVendor:
    """A made-up vendor for the test: fixed payloads and scripted failures, no network."""

    def __init__(self):
        self.flaky = {}

    def __call__(self, sn, day, endpoint):
        if sn == "DOWN":
            raise ConnectionError("vendor unreachable")
        if sn == "FLAKY":
            n = self.flaky.get(day, 0)
            self.flaky[day] = n + 1
            if n == 0:
                raise TimeoutError("timed out")
        if sn == "EMPTY":
            return "[]"
        recs = [{"sn": sn, "timestamp": f"{day.isoformat()}T00:0{i}:00Z", "pm25": 1.5 + i} for i in range(3)]
        return json.dumps(recs)


def test_fetch_and_land(spark):
    grid = spark.createDataFrame([(s, DAY) for s in ("OK", "FLAKY", "DOWN", "EMPTY")], "sn string, day date")
    fetched = fetch_sensor_days(grid, FakeVendor(), wait_s=0.0, concurrency=2, sleep=lambda s: None)
    attempts, pulls = land_fetches(spark, fetched, tempfile.mkdtemp(prefix="plumeline-fetch-"))
    out = {r.sn: (r.attempts, r.ok, r.n_records, r.last_error) for r in fetch_outcomes(attempts).collect()}
    assert out["OK"] == (1, True, 3, None)
    assert out["FLAKY"][:3] == (2, True, 3) and out["FLAKY"][3].startswith("TimeoutError")
    assert out["DOWN"][:3] == (3, False, None) and "unreachable" in out["DOWN"][3]
    assert out["EMPTY"] == (1, True, 0, None)
    parsed = parse_readings(pulls).collect()
    assert len(parsed) == 6 and {r.sn for r in parsed} == {"OK", "FLAKY"}
    assert attempts.select("pull_id").distinct().count() == attempts.count()


def test_cut_off_payloads_are_retried_and_kept(spark, tmp_path):
    whole = json.dumps([{"sn": "S", "timestamp": "2025-05-30T00:00:00Z"}] * 3)

    def vendor(sn, day, endpoint, answers):  # made up: each sensor's answers in order, some cut off
        return answers.pop(0)

    answers = {"LATE": [whole[:40], whole], "CUT": [whole[:-1]] * 3, "TEXT": ['"busy"', '{"error": 1}', "[1]"], "NONE": [""]}
    left = {}
    grid = spark.createDataFrame([(sn, DAY, a) for sn, a in answers.items()], "sn string, day date, answers array<string>")
    fetched = fetch_sensor_days(grid, lambda sn, day, endpoint, a: vendor(sn, day, endpoint, left.setdefault(sn, list(a))), wait_s=0.0, sleep=lambda s: None)
    attempts, pulls = land_fetches(spark, fetched, str(tmp_path))
    out = {r.sn: (r.attempts, r.ok, r.n_records) for r in fetch_outcomes(attempts).collect()}
    assert out == {"LATE": (2, True, 3), "CUT": (3, False, None), "TEXT": (3, False, None), "NONE": (1, True, 0)}
    assert pulls.count() == 3
    kept = sorted((r.sn, r.payload) for r in quarantined_payloads(spark, str(tmp_path)).collect())
    assert kept == sorted([("LATE", whole[:40]), *[("CUT", whole[:-1])] * 3, *[("TEXT", a) for a in answers["TEXT"]]])
