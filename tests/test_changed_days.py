"""The scheduled run relabels and calibrates only the days whose minutes changed."""

from __future__ import annotations

import datetime as dt

from plumeline.config import RunConfig
from plumeline.operators.calibration import calibrate_hourly
from plumeline.operators.hourly import hourly_qc
from plumeline.plans.refresh import RunPaths, update_hourly
from plumeline.schemas import CALIBRATED_HOURLY_COLUMNS, CALIBRATED_HOURLY_SCHEMA, CURVE_SCHEMA, MINUTE_SCHEMA
from plumeline.sources.store import read_store, replace_days

DAYS = [dt.date(2025, 5, d) for d in (1, 2, 3)]


def _minutes(spark, days, pm25):
    rows = [{"sn": sn, "timestamp": dt.datetime(d.year, d.month, d.day, h, 5), "pm25": pm25, "pm1": 1.0, "pm10": 9.0, "rh": 40.0, "temp": 50.0}
            for sn in ("A", "B") for d in days for h in (3, 4)]
    return spark.createDataFrame([tuple(r.get(c) for c in MINUTE_SCHEMA.fieldNames()) for r in rows], MINUTE_SCHEMA)


def _sheet(spark, intercept):
    line = {"line_no": 1, "sensor_id": "A", "pollutant": "PM2.5", "b_intercept": intercept,
            "b_pm25_raw": 2.0, "b_pm1_raw": 0.0, "b_pm10_raw": 0.0, "b_met_rh": 0.0, "b_met_temp": 0.0}
    return spark.createDataFrame([tuple(line.get(c) for c in CURVE_SCHEMA.fieldNames())], CURVE_SCHEMA)


def test_only_changed_days_are_rebuilt_and_equal_a_full_rebuild(spark, tmp_path):
    paths, cfg, sheet = RunPaths.under(str(tmp_path)), RunConfig(), _sheet(spark, 1.0)

    def as_rebuilt(sheet):
        table = read_store(spark, paths.hourly, CALIBRATED_HOURLY_SCHEMA).select(*CALIBRATED_HOURLY_COLUMNS)
        whole = calibrate_hourly(hourly_qc(read_store(spark, paths.store, MINUTE_SCHEMA), cfg), sheet, cfg)
        return sorted(table.collect()) == sorted(whole.select(*CALIBRATED_HOURLY_COLUMNS).collect()) and table.count() > 0

    replace_days(spark, _minutes(spark, DAYS, 5.0), paths.store)
    assert update_hourly(spark, sheet, paths, cfg) == DAYS and as_rebuilt(sheet)
    assert update_hourly(spark, sheet, paths, cfg) == []
    replace_days(spark, _minutes(spark, DAYS[1:2], None), paths.store)
    replace_days(spark, _minutes(spark, [dt.date(2025, 5, 4)], 7.0), paths.store)  # two merges before the next run
    assert update_hourly(spark, sheet, paths, cfg) == [DAYS[1], dt.date(2025, 5, 4)] and as_rebuilt(sheet)
    revised = _sheet(spark, 3.0)
    assert len(update_hourly(spark, revised, paths, cfg)) == 4 and as_rebuilt(revised)
    assert len(update_hourly(spark, revised, paths, cfg.with_(thermal_c=60.0))) == 4
