"""Keyed merges: landed batches into a store (upsert) and an archive into a store (restore).

Plain Parquet has no ``MERGE INTO``. A merge here is one aggregation over the
union of store rows and batch rows, each carrying a version: measurements
come from the highest version, coordinates from the lowest. Stored rows get
version -1, so for measurements any landed row beats them and for
coordinates they beat every landed row; landed rows are ordered by
``(pull_id, pos)``. The merge is commutative and idempotent, which makes
streaming increments independent of their boundaries, order and replays, and
it shuffles once on the key with map-side combining. Jobs read only the
touched days of a store and overwrite only those day partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions import as_of_lit, version_order
from plumeline.schemas import COORDINATES, KEY, MEASUREMENTS, MINUTE_COLUMNS, WIND_COLUMNS

MV, GV = "_mv", "_gv"          # measurement version (highest wins), coordinate version (lowest wins)


def _stored_version():
    return F.lit(-1).cast("decimal(38,0)")


def as_state(store: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Store rows with the versions of rows already stored."""
    return store.select(*columns).withColumns({MV: _stored_version(), GV: _stored_version()})


def landed_state(batch: DataFrame, as_of: dt.datetime, columns: Sequence[str]) -> DataFrame:
    """Landed rows in store columns, versioned by ``(pull_id, pos)`` and stamped ``ingested_at = as_of``."""
    v = version_order()
    present = set(batch.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast("double").alias(c) for c in columns if c != "ingested_at"]
    return batch.select(*cols, as_of_lit(as_of).alias("ingested_at"), v.alias(MV), v.alias(GV)).select(
        *columns, MV, GV)


def merge_states(rows: DataFrame, update_cols: Sequence[str], keep_cols: Sequence[str],
                 columns: Sequence[str], key: Sequence[str] = KEY, keep_versions: bool = False) -> DataFrame:
    """Collapse versioned rows to one per key.

    ``update_cols`` and ``ingested_at`` from the highest measurement version,
    ``keep_cols`` from the lowest coordinate version, NULLs included.
    """
    mv, gv = F.col(MV), F.col(GV)
    aggs = [F.max_by(c, mv).alias(c) for c in (*update_cols, "ingested_at")]
    aggs += [F.max_by(c, mv).alias(c) for c in columns if c not in (*key, *update_cols, *keep_cols, "ingested_at")]
    aggs += [F.min_by(c, gv).alias(c) for c in keep_cols]
    if keep_versions:
        aggs += [F.max(mv).alias(MV), F.min(gv).alias(GV)]
    out = rows.groupBy(*key).agg(*aggs)
    return out.select(*columns, *((MV, GV) if keep_versions else ()))


def upsert(store: DataFrame, batch: DataFrame, as_of: dt.datetime, update_cols: Sequence[str],
           keep_cols: Sequence[str] = (), columns: Sequence[str] = MINUTE_COLUMNS) -> DataFrame:
    """Insert new keys and, on a match, replace ``update_cols`` and ``ingested_at``.

    An incoming NULL overwrites a stored value; within the batch the row with
    the highest ``(pull_id, pos)`` wins. ``keep_cols`` keep the stored value
    when the key was stored (even NULL), otherwise the batch row with the
    lowest ``(pull_id, pos)`` gives them. Keys only in the store are unchanged.
    """
    rows = as_state(store, columns).unionByName(landed_state(batch, as_of, columns))
    return merge_states(rows, update_cols, keep_cols, columns)


def upsert_readings(store: DataFrame, batch: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge guarded minute rows into the minute store; coordinates keep their first value."""
    return upsert(store, batch, as_of, MEASUREMENTS, COORDINATES, MINUTE_COLUMNS)


def upsert_wind(store: DataFrame, batch: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge guarded wind rows into the wind store, replacing speed and direction."""
    return upsert(store, batch, as_of, ("ws", "wd"), (), WIND_COLUMNS)


def restore(store: DataFrame, archive: DataFrame, as_of: dt.datetime, key: Sequence[str] = KEY) -> DataFrame:
    """Add archived rows whose key the store lacks; stored rows win.

    Restored rows keep their values except ``ingested_at``, which becomes
    ``as_of``. A second restore over the result adds nothing.
    """
    cols = store.columns
    missing = archive.select(*cols).join(store.select(*key), list(key), "left_anti")
    return store.unionByName(missing.withColumn("ingested_at", as_of_lit(as_of)).select(*cols))
