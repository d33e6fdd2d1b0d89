"""Table schemas and column lists of the stores, records and extracts."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, DATE = T.TimestampType(), T.DateType()

KEY = ("sn", "timestamp")

# The nine measurements an upsert replaces, and the two coordinates it keeps.
MEASUREMENTS = ("pm1", "pm25", "pm10", "co", "no", "no2", "o3", "rh", "temp")
COORDINATES = ("geo_lat", "geo_lon")
PM_CHANNELS = ("pm1", "pm25", "pm10")

MINUTE_COLUMNS = (
    "sn", "timestamp", "geo_lat", "geo_lon", "pm1", "pm25", "pm10",
    "co", "no", "no2", "o3", "rh", "temp", "ingested_at",
)
WIND_COLUMNS = ("sn", "timestamp", "ws", "wd", "ingested_at")

MINUTE_SCHEMA = T.StructType(
    [T.StructField("sn", S), T.StructField("timestamp", TS)]
    + [T.StructField(c, D) for c in MINUTE_COLUMNS[2:13]]
    + [T.StructField("ingested_at", TS)]
)
WIND_SCHEMA = T.StructType([
    T.StructField("sn", S), T.StructField("timestamp", TS), T.StructField("ws", D),
    T.StructField("wd", D), T.StructField("ingested_at", TS),
])

# Landing log of either endpoint: one row per record per successful pull.
PULL_SCHEMA = T.StructType([
    T.StructField("pull_id", L), T.StructField("pos", I), T.StructField("requested_sn", S),
    T.StructField("requested_day", DATE), T.StructField("pulled_at", TS), T.StructField("record", S),
])

# Processed-endpoint record. Every leaf is read as text so that quoted numbers,
# "NaN" and junk can be judged by one rule afterwards.


def _leaf(name: str) -> T.StructField:
    return T.StructField(name, S)


READING_RECORD_SCHEMA = T.StructType(
    [_leaf("sn"), _leaf("timestamp"), T.StructField("geo", T.StructType([_leaf("lat"), _leaf("lon")]))]
    + [_leaf(c) for c in ("pm1", "pm25", "pm10", "co", "no", "no2", "o3")]
    + [T.StructField("met", T.StructType([_leaf("rh"), _leaf("temp")]))]
)
# Raw-endpoint record: wind arrives under the literal dotted keys "met.ws" and "met.wd".
WIND_RECORD_SCHEMA = T.StructType([_leaf("sn"), _leaf("timestamp"), _leaf("met.ws"), _leaf("met.wd")])

PARSED_READING_COLUMNS = (
    "pull_id", "pos", "pulled_at", "sn", "timestamp", "geo_lat", "geo_lon",
    "pm1", "pm25", "pm10", "co", "no", "no2", "o3", "rh", "temp",
)
PARSED_WIND_COLUMNS = ("pull_id", "pos", "pulled_at", "sn", "timestamp", "ws", "wd")

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("pull_id", L), T.StructField("sn", S), T.StructField("requested_day", DATE),
    T.StructField("endpoint", S), T.StructField("attempt", I), T.StructField("requested_at", TS),
    T.StructField("ok", B), T.StructField("error", S), T.StructField("n_records", L),
])

CURVE_SCHEMA = T.StructType([
    T.StructField("line_no", L), T.StructField("sensor_id", S), T.StructField("site", S),
    T.StructField("district", S), T.StructField("pollutant", S), T.StructField("model", S),
    T.StructField("n_coloc_hours", I), T.StructField("insample_r2", D),
    T.StructField("expected_field_r2", D), T.StructField("b_intercept", D),
    T.StructField("b_pm25_raw", D), T.StructField("b_pm1_raw", D), T.StructField("b_pm10_raw", D),
    T.StructField("b_o3_ppm", D), T.StructField("b_met_rh", D), T.StructField("b_met_temp", D),
    T.StructField("input_units", S), T.StructField("output_units", S), T.StructField("formula", S),
    T.StructField("notes", S),
])
CURVE_REQUIRED = ("sensor_id", "pollutant", "b_intercept")
PM_COEFFICIENTS = ("b_intercept", "b_pm25_raw", "b_pm1_raw", "b_pm10_raw", "b_met_rh", "b_met_temp")

HOURLY_COLUMNS = (
    "sn", "hour_utc", "n_obs", "n_pm25", "pm25", "pm10", "pm1", "o3", "co", "no2",
    "rh", "temp", "temp_max", "geo_lat", "geo_lon",
)
LABELLED_HOURLY_COLUMNS = HOURLY_COLUMNS + ("pm_status", "hour_complete")
CALIBRATED_HOURLY_COLUMNS = LABELLED_HOURLY_COLUMNS + ("pm25_cal", "o3_cal")

LATEST_COLUMNS = ("sn", "timestamp", "geo_lat", "geo_lon", "pm1", "pm25", "pm10", "o3", "co", "no2", "rh", "temp")
STATUS_COLUMNS = ("sn", "last_seen", "last_pm25", "temp_recent", "pm_24h", "status")
HOURLY_EXTRACT_COLUMNS = (
    "sn", "hour_utc", "pm25", "pm25_cal", "pm10", "pm1", "o3", "o3_cal", "co", "no2",
    "rh", "temp", "n_obs", "pm_status", "hour_complete",
)
FEED_COLUMNS = ("sn", "timestamp", "geo_lat", "geo_lon", "co", "no", "no2", "o3", "pm1", "pm10", "pm25", "rh", "temp")
WIND_EXTRACT_COLUMNS = ("sn", "timestamp", "ws", "wd")

LABELLED_HOURLY_SCHEMA = T.StructType([
    T.StructField(c, {"sn": S, "hour_utc": TS, "n_obs": L, "n_pm25": L, "pm_status": S, "hour_complete": B}.get(c, D))
    for c in LABELLED_HOURLY_COLUMNS
])
CALIBRATED_HOURLY_SCHEMA = T.StructType([*LABELLED_HOURLY_SCHEMA.fields, T.StructField("pm25_cal", D), T.StructField("o3_cal", D)])
