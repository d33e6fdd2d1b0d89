"""Column expressions.

Hour and day boundaries are computed from epoch seconds, so they are UTC
whatever the session zone. Text renderings of times use the fixed-width
``yyyy-MM-dd HH:mm:ss`` form, which keeps ``00:00:00`` at midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_TEXT = "yyyy-MM-dd HH:mm:ss"

# A JSON leaf counts as a number when its text is a plain decimal number,
# optionally signed and with an exponent; "NaN", "Infinity" and other text do not.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A record timestamp must start with a zero-padded yyyy-MM-ddTHH:mm:ss.
_PADDED_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_lit(as_of: dt.datetime) -> Column:
    """The run instant as a TIMESTAMP literal."""
    return F.lit(as_of.astimezone(dt.timezone.utc)).cast("timestamp")


def utc_hour(c: str | Column) -> Column:
    """Start of the UTC hour holding the instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(c)) / 3600) * 3600)


def utc_day(c: str | Column) -> Column:
    """UTC calendar date of the instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(c)) / 86400).cast("int"))


def ts_text(c: str | Column) -> Column:
    """Fixed-width text of a time (the session zone is pinned to UTC)."""
    return F.date_format(col_(c), TS_TEXT)


def json_number(c: str | Column) -> Column:
    """A text leaf as a double; NULL unless it holds a decimal number (never NaN)."""
    c = F.trim(col_(c))
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def record_timestamp(c: str | Column) -> Column:
    """First 19 characters as zero-padded ``yyyy-MM-ddTHH:mm:ss`` in UTC, else NULL.

    A trailing ``Z`` or fraction is ignored; unpadded or impossible dates give NULL.
    """
    c = col_(c)
    head = F.substring(c, 1, 19)
    parsed = F.try_to_timestamp(F.concat(head, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
    return F.when(c.rlike(_PADDED_TS), parsed)


def in_range(c: str | Column, lo: float, hi: float) -> Column:
    """The value when it lies in [lo, hi], else NULL (NULL stays NULL)."""
    c = col_(c)
    return F.when((c >= F.lit(lo)) & (c <= F.lit(hi)), c)


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, counting NULL against a value as a difference."""
    return ~a.eqNullSafe(b)


def version_order(pull_id: str = "pull_id", pos: str = "pos") -> Column:
    """One scalar that orders rows by (pull_id, pos).

    A decimal keeps ``max_by``/``min_by`` buffers fixed-width, so the
    aggregation stays hash-based with map-side combining.
    """
    return F.col(pull_id).cast("decimal(38,0)") * F.lit(2147483648) + F.col(pos)


def sector16(wd: str | Column) -> Column:
    """Sixteen 22.5-degree sectors centred on north: 0 = north, 4 = east."""
    return F.floor(F.pmod(col_(wd) + F.lit(11.25), F.lit(360.0)) / F.lit(22.5)).cast("int")


def speed_class(ws: str | Column) -> Column:
    """Wind speed classes: <0.5, [0.5,2), [2,4), [4,6), [6,8), >=8 m/s."""
    ws = col_(ws)
    return (
        F.when(ws < 0.5, 0).when(ws < 2, 1).when(ws < 4, 2).when(ws < 6, 3).when(ws < 8, 4)
        .when(ws >= 8, 5).cast("int")
    )


def padded_serial(prefix: str, number: str | Column, width: int = 6) -> Column:
    """A fleet serial such as ``AQS-000417``: prefix, dash, and the number zero-padded to ``width``."""
    return F.format_string(f"{prefix}-%0{width}d", col_(number).cast("int"))
