"""The declarative replay against a plain run-by-run simulation of store and archive."""

from __future__ import annotations

import datetime as dt

from plumeline.operators.fetch import fetch_outcomes
from plumeline.plans.archive import readable_archive
from plumeline.plans.fleet import guarded_readings
from plumeline.plans.replay import replay, run_numbers
from plumeline.sources.tables import FleetTables


def test_replay_matches_sequential_simulation(spark, sf001):
    t = FleetTables(spark, sf001)
    runs = run_numbers(t.attempts).toPandas()
    starts = runs.groupby("run_no").run_start.min().sort_index()
    landed = guarded_readings(t).select("pull_id", "sn", "timestamp").toPandas().merge(
        runs[["pull_id", "run_no"]], on="pull_id")
    store = {(r.sn, r.timestamp) for r in readable_archive(t).select("sn", "timestamp").collect()}
    files = {r.archive_day: r.readable for r in t.archive_files.collect()}
    archived = {}
    for r in readable_archive(t).collect():
        d = r.timestamp.date()
        archived[d] = archived.get(d, 0) + 1
    archive = {d: (archived.get(d, 0) if ok else None) for d, ok in files.items()}
    failed = {}
    run_of = dict(zip(runs.pull_id, runs.run_no))
    for r in fetch_outcomes(t.attempts).where("endpoint = 'processed' and not ok").collect():
        failed[run_of[r.first_pull_id]] = failed.get(run_of[r.first_pull_id], 0) + 1
    expected = []
    for run_no, start in starts.items():
        if failed.get(run_no) and not (landed.run_no == run_no).any():
            expected.append((run_no, 0, len(store), 0, 0, 0))  # a failed run stops before it archives
            continue
        keys = set(zip(landed[landed.run_no == run_no].sn, landed[landed.run_no == run_no].timestamp))
        added = keys - store
        store |= keys
        per_day, last = {}, {}
        for sn, ts in store:
            d = ts.date()
            per_day[d] = per_day.get(d, 0) + 1
            last[d] = max(last.get(d, ts), ts)
        today = start.date()
        acts = {"write": 0, "replace": 0, "skip": 0}
        for d in per_day:
            if d >= today or last[d].time() < dt.time(23):
                acts["skip"] += 1
            elif d in archive and archive[d] is not None and archive[d] >= per_day[d]:
                acts["skip"] += 1
            else:
                acts["replace" if d in archive else "write"] += 1
                archive[d] = per_day[d]
        expected.append((run_no, len(added), len(store), acts["write"], acts["replace"], acts["skip"]))
    got = [(r.run_no, r.keys_added, r.store_rows, r.days_written, r.days_replaced, r.days_skipped)
           for r in replay(t).collect()]
    assert got == expected
