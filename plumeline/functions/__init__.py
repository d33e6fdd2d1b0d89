"""Column expressions shared by the operators (all JVM-side built-ins)."""

from plumeline.functions.columns import (
    as_of_lit,
    differs,
    in_range,
    json_number,
    padded_serial,
    record_timestamp,
    sector16,
    speed_class,
    ts_text,
    utc_day,
    utc_hour,
    version_order,
)

__all__ = [
    "as_of_lit", "differs", "in_range", "json_number", "padded_serial", "record_timestamp", "sector16",
    "speed_class", "ts_text", "utc_day", "utc_hour", "version_order",
]
