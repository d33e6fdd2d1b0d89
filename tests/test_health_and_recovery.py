"""Health values, fleet drift, the worklist and recoveries on made-up rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import median

from plumeline.config import RunConfig
from plumeline.operators.archive import recovery_account
from plumeline.operators.health import DRIFT_CHANNELS, daily_health_values, fleet_drift
from plumeline.operators.status import service_worklist
from plumeline.plans.archive import archive_restore_roundtrip, recover_store
from plumeline.schemas import MINUTE_SCHEMA
from plumeline.sources.store import read_store
from tests.conftest import ts

HOUR = dt.timedelta(hours=1)
START = ts("2025-05-01 00:00:00")


def _minutes(spark, rows):
    """Minute rows from dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in MINUTE_SCHEMA.fieldNames()) for r in rows], MINUTE_SCHEMA)


def test_daily_values_equal_a_search_of_every_period(spark):
    rng = random.Random(3)
    hours = {(sn, START + h * HOUR): (rng.choice([None, rng.randint(0, 99) / 4]), rng.choice([None, *[rng.randint(-9, 99) / 8] * 4]))
             for sn in ("A", "B") for h in range(120) if rng.random() < 0.85 and not (sn == "B" and 30 < h < 70)}
    df = spark.createDataFrame([(sn, h, *v) for (sn, h), v in hours.items()], "sn string, hour_utc timestamp, pm25_cal double, o3_cal double")
    want = []
    for sn, day in {(sn, (h - 7 * HOUR).date()) for sn, h in hours}:
        pm = [p for (s, h), (p, _) in hours.items() if s == sn and (h - 7 * HOUR).date() == day and p is not None]
        midnight, means = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + 7 * HOUR, []
        for start in range(24):
            o3 = [hours.get((sn, midnight + (start + k) * HOUR), (None, None))[1] for k in range(8)]
            o3 = [x for x in o3 if x is not None]
            means += [sum(o3) / len(o3)] if len(o3) >= 6 else []
        want.append((sn, day, len(pm), sum(pm) / len(pm) if pm else None, len(means), max(means, default=None)))
    assert sorted(map(tuple, daily_health_values(df, -7).collect())) == sorted(want)
    assert len({w[4] for w in want}) > 3


def test_drift_from_the_fleet(spark):
    rng = random.Random(4)
    rows = [{"sn": sn, "timestamp": START + h * HOUR + dt.timedelta(minutes=m), **{c: rng.choice([None, rng.randint(0, 60) / 4]) for c in DRIFT_CHANNELS}}
            for sn in "ABCDE" for h in range(60) for m in (1, 31) if rng.random() < 0.6]
    want = {}
    for c in DRIFT_CHANNELS:
        minutes, fleet, days = defaultdict(list), defaultdict(list), defaultdict(list)
        for r in rows:
            if r[c] is not None:
                minutes[r["sn"], r["timestamp"].replace(minute=0)].append(r[c])
        for (_, h), v in minutes.items():
            fleet[h].append(sum(v) / len(v))
        for (sn, h), v in minutes.items():
            if len(fleet[h]) >= 3:
                days[sn, h.date()].append((sum(v) / len(v) - median(fleet[h]), v))
        for (sn, day), found in days.items():
            values = [x for _, v in found for x in v]
            want[sn, day, c] = (len(found), median(d for d, _ in found), max(values) - min(values))
    read = lambda df: {(r.sn, r.day, r.channel): (r.n_hours, r.median_diff, r.minute_range) for r in fleet_drift(df).collect()}
    assert read(_minutes(spark, rows)) == want
    shifted = [{k: v + 8.0 if k in DRIFT_CHANNELS and v is not None else v for k, v in r.items()} for r in rows]
    assert read(_minutes(spark, shifted)) == want


def test_worklist_names_who_needs_what(spark):
    now = RunConfig().as_of
    rows = [("HOT", 1, None, 60.0), ("HOT", 8, 5.0, 20.0), ("OK", 1, 3.0, 20.0), ("GONE", 5, 3.0, 20.0), ("DEAD", 1, None, 60.0), ("DEAD", 80, 2.0, 9.0),
            ("ODD", 1, None, 20.0), ("ODD", 9, 1.0, 20.0), ("OLD", 50, 3.0, 1.0), ("silent", 1, 3.0, 20.0)]
    readings = _minutes(spark, [{"sn": sn, "timestamp": now - h * HOUR, "pm25": pm, "temp": t} for sn, h, pm, t in rows])
    roster = [(sn, f"at {sn}", None, None) for sn in ("HOT", "OK", "GONE", "DEAD", "ODD", "SILENT")]
    roster += [("OLD", "x", "d", now - HOUR), ("LATER", "x", "d", now + HOUR)]
    got = service_worklist(spark.createDataFrame(roster, "sn string, site string, district string, retired_at timestamp"), readings).collect()
    at = lambda h: (now - h * HOUR).replace(tzinfo=None)
    assert [(r.sn, r.status, r.action, r.last_seen, r.last_pm) for r in got] == [
        ("LATER", "offline", "site visit", None, None), ("SILENT", "offline", "site visit", None, None),
        ("DEAD", "opc_down", "service call", at(1), at(80)), ("ODD", "no_pm", "investigate", at(1), at(9)), ("GONE", "offline", "site visit", at(5), at(5))]
    assert (got[0].site, got[0].district, got[1].site) == ("x", "d", "at SILENT")


def test_a_lost_store_comes_back_from_archive_and_records(spark, tmp_path):
    row = lambda day, minute, value: {"sn": "A", "timestamp": START + dt.timedelta(days=day, minutes=minute), "pm25": value}
    lost = _minutes(spark, [row(0, 1, 1.0), row(0, 2, 1.0), row(1, 1, 1.0), row(2, 1, 1.0)])
    archive = _minutes(spark, [row(0, 1, 1.0), row(0, 2, 1.0)])
    landed = _minutes(spark, [row(0, 2, 5.0), row(1, 1, 5.0), row(1, 7, 5.0)]).drop("ingested_at").selectExpr("*", "1L as pull_id", "0 as pos")
    for _ in range(2):  # recovering again adds nothing
        recovered = recover_store(spark, archive, landed, str(tmp_path / "store"))
        values = sorted((r.timestamp.day, r.timestamp.minute, r.pm25) for r in read_store(spark, str(tmp_path / "store"), MINUTE_SCHEMA).collect())
        assert values == [(1, 1, 1.0), (1, 2, 5.0), (2, 1, 5.0), (2, 7, 5.0)]
        if not _:
            account = sorted(tuple(r)[1:] for r in recovery_account(lost, recovered).collect())
            assert account == [(1, 0, 0, 1), (1, 0, 2, 0), (2, 2, 0, 0)]


def test_archive_restores_what_was_written(spark, sf001):
    days = archive_restore_roundtrip(spark, sf001).collect()
    assert {r.action for r in days} >= {"write", "skip_incomplete"}
    for r in days:
        assert (r.n_restored, r.n_identical) == ((r.n_store, r.n_store) if r.action == "write" else (0, 0))
