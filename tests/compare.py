"""Comparing a Spark result with a DuckDB result of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "sensor_roster", "curve_rows", "sensor_minutes", "reading_pulls", "pull_attempts",
    "wind_minutes", "wind_pulls", "archived_minutes", "archive_files", "monitor_hours",
)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff(spark_df, folder: str, sql: str, ordered: bool = False, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: spark {got_cols} vs sql {cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    if len(got) != len(exp):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(exp)}")
    for i, (g, e) in enumerate(zip(got, exp)):
        if not _close(g, e, rel):
            problems.append(f"row {i}: spark {g} vs sql {e}")
            if len(problems) >= limit:
                break
    return problems
