"""Pollution events, whole payloads and corrections of the landing log on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from pyspark.sql import functions as F

from plumeline.operators.corrections import needed_records
from plumeline.operators.events import neighbours, pollution_events
from plumeline.operators.groups import linked_groups
from plumeline.operators.hourly import hourly_qc
from plumeline.operators.merge import upsert_readings
from plumeline.plans.landing import withdraw_pulls, withdrawn_path
from plumeline.plans.research import described_hours
from plumeline.schemas import CURVE_SCHEMA, MINUTE_SCHEMA, PULL_SCHEMA
from plumeline.sources.landing import parse_readings
from plumeline.sources.payloads import PAYLOAD_SCHEMA, land_payloads
from plumeline.sources.store import read_store, write_days
from tests.conftest import ts

HOUR = dt.timedelta(hours=1)
START = ts("2025-05-01 00:00:00")


def _joined(items, linked):
    """Sets of items linked through others, by search."""
    left, found = set(items), []
    while left:
        todo = [left.pop()]
        group = set(todo)
        while todo:
            a = todo.pop()
            new = {b for b in left if linked(a, b)}
            left -= new
            group |= new
            todo += new
        found.append(group)
    return found


def test_groups_of_long_chains_and_stars(spark):
    rng = random.Random(5)
    names = rng.sample(range(1000), 300)
    links = list(zip(names[:150], names[1:150])) + [(names[200], n) for n in names[201:260]] + [(names[270], names[270])]
    got = linked_groups(spark.createDataFrame([(n,) for n in names], "id long"), spark.createDataFrame(links, "a long, b long"))
    pairs = set(links) | {(b, a) for a, b in links}
    want = {n: min(g) for g in _joined(names, lambda a, b: (a, b) in pairs) for n in g}
    assert {r.id: r.group for r in got.collect()} == want


def _km(a, b):
    x, y = ([math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])), math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])), math.sin(math.radians(p[0]))] for p in (a, b))
    return 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))


def test_events_equal_a_search_over_all_hours(spark):
    rng = random.Random(6)
    places = {f"S{i}": (35 + rng.random() * 0.6, -106 + rng.random() * 0.6) for i in range(9)}
    places |= {"DATELINE-W": (0.0, 179.95), "DATELINE-E": (0.0, -179.95), "NOWHERE": (None, -106.0)}
    roster = spark.createDataFrame([(sn, *p) for sn, p in places.items()], "sn string, lat double, lon double")
    near = lambda a, b: a == b or (None not in (*places.get(a, (None,)), *places.get(b, (None,))) and _km(places[a], places[b]) <= 20)
    pairs = {(r.sn, r.near_sn) for r in neighbours(roster, 20.0).collect()}
    assert pairs == {(a, b) for a in places for b in places if a != b and near(a, b)} and ("DATELINE-W", "DATELINE-E") in pairs
    hours = {(sn, START + h * HOUR): rng.choice([None, math.nan, 9.0, 3.0, 3.0, 3.0, 9.5, rng.uniform(9, 50)]) for sn in [*places, "UNLISTED"] for h in range(60)}
    high = {k: v for k, v in hours.items() if v is not None and v > 9}
    want = []
    for event in _joined(high, lambda a, b: abs(a[1] - b[1]) <= HOUR and near(a[0], b[0])):
        start = min(h for _, h in event)
        want.append((start.replace(tzinfo=None), min(sn for sn, h in event if h == start), max(h for _, h in event).replace(tzinfo=None),
                     len({sn for sn, _ in event}), len(event), max(high[k] for k in event)))
    got = pollution_events(spark.createDataFrame([(*k, v) for k, v in hours.items()], "sn string, hour_utc timestamp, pm25_cal double"), roster)
    assert sorted(map(tuple, got.collect())) == sorted(want) and max(w[3] for w in want) > 2


def test_broken_payloads_are_kept_whole_and_never_landed(spark, tmp_path):
    day = dt.date(2025, 5, 1)
    # Deliberately damaged texts, made up for this test.
    texts = {1: '[{"a":1},{"a":2}]', 2: '[{"a":1}', 3: "[]", 4: '[{"a":3}] x', 5: "[1]]", 6: '{"a":1}', 7: "", 8: None, 9: "[NaN]", 10: ' [{"b":"]"}] '}
    payloads = spark.createDataFrame([(k, "A" if k < 4 else "B", day, text) for k, text in texts.items()], PAYLOAD_SCHEMA)
    landing, broken = str(tmp_path / "landing"), str(tmp_path / "broken")
    for _ in range(2):  # landing again adds nothing
        got = land_payloads(spark, payloads.unionByName(payloads.where("pull_id = 1")), landing, broken).collect()
        assert sorted(map(tuple, got)) == [("A", day, 3, 1, 2, False), ("B", day, 7, 6, 1, False)]
        assert {(r.pull_id, r.pos): json.loads(r.record) for r in spark.read.parquet(landing).collect()} == {(1, 0): {"a": 1}, (1, 1): {"a": 2}, (10, 0): {"b": "]"}}
        assert {r.pull_id: r.payload for r in spark.read.parquet(broken).collect()} == {k: texts[k] for k in (2, 4, 5, 6, 7, 8, 9)}
        assert spark.read.parquet(landing).count() == 3 and spark.read.parquet(broken).count() == 7


def _pulls(spark, rows):
    """Landed records from (pull, place, minute, PM2.5, latitude)."""
    record = lambda m, pm, lat: json.dumps({"sn": "A", "timestamp": (START + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%SZ"), "pm25": pm, "geo": {"lat": lat}})
    return spark.createDataFrame([(pull, pos, "A", START.date(), START + pull * HOUR, record(m, pm, lat)) for pull, pos, m, pm, lat in rows], PULL_SCHEMA)


def _values(store):
    return sorted((r.timestamp, r.pm25, r.geo_lat, r.ingested_at) for r in store.collect())


def test_a_compacted_log_rebuilds_the_same_store(spark):
    rng = random.Random(7)
    pulls = _pulls(spark, [(p, i, rng.randint(0, 9), rng.choice([None, p + i / 8]), p * 1.0) for p in range(1, 9) for i in range(6)])
    pulls = pulls.unionByName(pulls.where("pos = 1"))
    kept = needed_records(pulls, parse_readings(pulls))
    assert 10 <= kept.count() <= 20 and kept.columns == pulls.columns
    assert needed_records(kept, parse_readings(kept)).count() == kept.count()
    stored = spark.createDataFrame([("A", START, *[1.0] * 11, START)], MINUTE_SCHEMA)
    for store in (stored, stored.limit(0)):
        whole, small = (upsert_readings(store, parse_readings(p), START) for p in (pulls, kept))
        assert _values(whole) == _values(small)


def test_withdrawn_pulls_leave_no_trace(spark, tmp_path):
    late = 24 * 60  # a day that only the withdrawn pull has
    pulls = _pulls(spark, [(1, 0, 1, 5.0, 1.0), (1, 1, 2, 5.0, 1.0), (2, 0, 1, 7.0, 2.0), (2, 1, 2, 5.0, 2.0), (2, 2, 3, 7.0, 2.0), (2, 3, 4, 7.0, 2.0), (2, 4, late, 7.0, 2.0)])
    base = spark.createDataFrame([("A", START + dt.timedelta(minutes=m), 1.0, *[None] * 3, 3.0, *[None] * 6, START) for m in (4, 5)], MINUTE_SCHEMA)
    base = base.withColumn("pm25", F.lit(3.0))
    store, hourly = str(tmp_path / "minutes"), str(tmp_path / "hours")
    write_days(upsert_readings(base, parse_readings(pulls), START), store)
    write_days(hourly_qc(read_store(spark, store, MINUTE_SCHEMA)), hourly, time_col="hour_utc", sort=("sn", "hour_utc"))
    want = _values(upsert_readings(base, parse_readings(pulls.where("pull_id = 1")), START))
    for changes in ((2, 2, 1), (0, 0, 5)):
        account = withdraw_pulls(spark, store, hourly, base, pulls, F.col("pull_id") == 2).collect()
        assert tuple(sum(r[i] for r in account) for i in (3, 4, 5)) == changes and sum(r.n_keys for r in account) == 5
        assert [v[:3] for v in _values(read_store(spark, store, MINUTE_SCHEMA))] == [v[:3] for v in want]
        hours = read_store(spark, hourly, hourly_qc(base).schema).collect()
        assert [(r.n_obs, r.pm25) for r in hours] == [(4, 4.0)]
        assert spark.read.parquet(withdrawn_path(store)).count() == 5


def test_described_hours_keep_every_hour_once(spark):
    minutes = spark.createDataFrame([(sn, START + h * HOUR, *[1.0] * 11, START) for sn in ("A", "B", "C") for h in range(3)], MINUTE_SCHEMA)
    curves = spark.createDataFrame([(1, "A", None, None, "PM2.5", None, None, None, None, 1.0, 2.0, *[0.0] * 2, None, *[0.0] * 2, *[None] * 4)], CURVE_SCHEMA)
    roster = spark.createDataFrame([("A", "M", "d", START), ("A", "old", "d", START - HOUR), ("B", "M", None, START)], "sn string, site string, district string, deployed_at timestamp")
    wind = spark.createDataFrame([("A", START, 2.0, 90.0, START)], "sn string, timestamp timestamp, ws double, wd double, ingested_at timestamp")
    monitor = spark.createDataFrame([("M", START, 8.0, 0.1, "V", START), ("M", START + HOUR, 8.0, 0.1, "V", START), ("M", START + HOUR, 9.0, 0.1, "I", START + HOUR)],
                                    "site string, hour_utc timestamp, pm25 double, o3 double, qualifier string, reported_at timestamp")
    got = {(r.sn, r.hour_utc.hour): (r.site, r.pm25_cal, r.pm25_curve, r.ws_mean, r.ref_pm25) for r in described_hours(hourly_qc(minutes), curves, roster, wind, monitor).collect()}
    assert len(got) == 9
    assert got["A", 0][:3] == ("M", 3.0, "own") and got["A", 0][3:] == (2.0, 8.0) and got["A", 1][3:] == (None, None)
    assert got["B", 0] == ("M", None, "none", None, 8.0) and got["C", 0] == (None, None, "none", None, None)
