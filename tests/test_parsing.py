"""Parsing landed records: timestamps, serial fallback, number leaves, dotted wind keys, rejects."""

from __future__ import annotations

import datetime as dt

from plumeline.functions import padded_serial
from plumeline.schemas import PULL_SCHEMA
from plumeline.sources.landing import parse_readings, parse_wind, rejected_records

DAY = dt.date(2024, 1, 10)
AT = dt.datetime(2024, 1, 10, 12, tzinfo=dt.timezone.utc)


def pulls(spark, records):
    rows = [(1, i, "REQ-1", DAY, AT, r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, PULL_SCHEMA)


def test_timestamps_sn_and_numbers(spark):
    df = pulls(spark, [
        '{"sn":"S01","timestamp":"2024-01-10T10:00:05.5Z","pm25":"1.5","pm10":20,"geo":{"lat":32.25}}',
        '{"sn":"S01","timestamp":"junk","pm25":1}',
        '{"sn":"S01","pm25":1}',
        '{"timestamp":"2024-01-10T10:01:00","pm25":"NaN","met":{"rh":30,"temp":"25.5"}}',
        '{"sn":"s01 ","timestamp":"2024-1-10T10:02:00"}',
        '{"sn":"S01","timestamp":"2024-02-30T00:00:00"}',
        '{"sn":"S01","timestamp":null}',
        '{"sn":"S01","timestamp":"2024-01-10T10:03:00Z","pm25":true,"o3":"1e2","extra":{"x":1}}',
    ])
    got = {r["pos"]: r for r in parse_readings(df).collect()}
    assert sorted(got) == [0, 3, 7]
    assert got[0]["timestamp"] == dt.datetime(2024, 1, 10, 10, 0, 5)
    assert got[0]["pm25"] == 1.5 and got[0]["pm10"] == 20.0 and got[0]["pm1"] is None
    assert got[0]["geo_lat"] == 32.25 and got[0]["geo_lon"] is None
    assert got[3]["sn"] == "REQ-1" and got[3]["pm25"] is None
    assert got[3]["rh"] == 30.0 and got[3]["temp"] == 25.5
    assert got[7]["pm25"] is None and got[7]["o3"] == 100.0
    reasons = {r["pos"]: (r["reason"], r["raw_timestamp"]) for r in rejected_records(df).collect()}
    assert reasons == {1: ("invalid", "junk"), 2: ("absent", None), 4: ("invalid", "2024-1-10T10:02:00"),
                       5: ("invalid", "2024-02-30T00:00:00"), 6: ("absent", None)}


def test_rows_landed_twice_count_once(spark):
    rec = '{"sn":"S01","timestamp":"2024-01-10T10:00:00","pm25":2}'
    df = pulls(spark, [rec])
    twice = df.unionByName(df)
    assert parse_readings(twice).count() == 1
    assert parse_readings(twice, dedupe=False).count() == 2


def test_wind_reads_literal_dotted_keys(spark):
    df = pulls(spark, [
        '{"sn":"S01","timestamp":"2024-01-10T00:00:00","met.ws":3.5,"met.wd":"350"}',
        '{"sn":"S01","timestamp":"2024-01-10T00:01:00","met":{"ws":1.0,"wd":10}}',
        '{"sn":"S01","timestamp":"2024-01-10T00:02:00"}',
    ])
    got = {r["pos"]: (r["ws"], r["wd"]) for r in parse_wind(df).collect()}
    assert got == {0: (3.5, 350.0), 1: (None, None), 2: (None, None)}


def test_padded_serials(spark):
    df = spark.createDataFrame([(417,), (100001,)], "n int")
    assert [r[0] for r in df.select(padded_serial("AQS", "n")).collect()] == ["AQS-000417", "AQS-100001"]
