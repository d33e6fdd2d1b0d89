"""Day-partitioned Parquet stores: the minute store, the wind store and the hourly table.

A store folder holds ``day=YYYY-MM-DD`` partitions, as ``write_days`` writes them. ``replace_days`` never touches files
that a reader may hold: it writes the new days beside the old ones, under ``_versions``, and then publishes one small
file in ``_current`` that says which version of each day is in force. Publishing is a single rename, so readers see all
replaced days or none, and a crash before it changes nothing. Each day is written once.

Jobs read only the days they touch. Versions that this process wrote and that were replaced are deleted one commit
later, so readers have time to finish; those of other processes are left to the owner of the store.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumeline.functions import utc_day

DAY = "day"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def with_day(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    return df.withColumn(DAY, utc_day(time_col))


@dataclass(frozen=True)
class Commit:
    """What is in force in a store: the version of each replaced day, and what the writer noted."""

    number: int = 0
    days: dict[str, str | None] = field(default_factory=dict)  # None: the day was removed
    note: dict = field(default_factory=dict)
    superseded: list[str] = field(default_factory=list)  # folders that the commit before this one had in force


#: Version folders of days, and commit files, that this process wrote.
_own_files: set[str] = set()


def _files(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _commit_file(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/_current/{number:012d}"


def current_commit(spark: SparkSession, path: str) -> Commit:
    """The store's newest commit; a store without any has plain day partitions at most."""
    fs, pattern = _files(spark, f"{path.rstrip('/')}/_current/[0-9]*")
    newest = max((f.getPath() for f in fs.globStatus(pattern) or []), key=lambda p: p.getName(), default=None)
    if newest is None:
        return Commit()
    stream = fs.open(newest)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return Commit(**json.loads(text))


def _publish(spark: SparkSession, path: str, commit: Commit) -> None:
    fs, draft = _files(spark, f"{path.rstrip('/')}/_current/_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    out.write(bytearray(json.dumps(asdict(commit)).encode()))
    out.close()
    _, final = _files(spark, _commit_file(path, commit.number))
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"{path} was changed by another writer meanwhile")
    _own_files.add(_commit_file(path, commit.number))


def _delete_own(spark: SparkSession, paths: Iterable[str]) -> None:
    for path in set(paths) & _own_files:
        fs, p = _files(spark, path)
        fs.delete(p, True)
        _own_files.discard(path)


def _day_folder(path: str, day: str, version: str) -> str:
    return f"{path.rstrip('/')}/_versions/version={version}/{DAY}={day}"


def day_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Every day of a store with the version in force; plain partitions, written once before any commit, have the empty one."""
    fs, pattern = _files(spark, f"{path.rstrip('/')}/{DAY}=*")
    plain = {f.getPath().getName().split("=")[1]: "" for f in fs.globStatus(pattern) or []}
    return {d: v for d, v in (plain | current_commit(spark, path).days).items() if v is not None}


def read_store(spark: SparkSession, path: str, schema: T.StructType, days: Iterable[dt.date] | None = None,
               since: dt.date | None = None, skip_unreadable: bool = False) -> DataFrame:
    """Rows of a store, optionally only of ``days`` or of days from ``since``; a missing store has no rows.

    ``skip_unreadable`` leaves out files that cannot be read instead of failing. Days that are not asked for are never
    read.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(DAY, T.DateType())])
    wanted = None if days is None else {d.isoformat() for d in days}
    found = {d: v for d, v in day_versions(spark, path).items()
             if (wanted is None or d in wanted) and (since is None or d >= since.isoformat())}
    reader = spark.read.option("ignoreCorruptFiles", skip_unreadable).schema(full)
    plain = [f"{path.rstrip('/')}/{DAY}={d}" for d, v in sorted(found.items()) if not v]
    versioned = [_day_folder(path, d, v) for d, v in sorted(found.items()) if v]
    parts = []
    if plain:
        parts.append(reader.option("basePath", path).parquet(*plain).select(*full.fieldNames()))
    if versioned:
        parts.append(reader.option("basePath", f"{path.rstrip('/')}/_versions").parquet(*versioned).select(*full.fieldNames()))
    if not parts:
        return spark.createDataFrame([], full).drop(DAY)
    return reduce(DataFrame.unionByName, parts).drop(DAY)


def write_days(df: DataFrame, path: str, time_col: str = "timestamp", sort: Sequence[str] = ("sn", "timestamp"),
               files_per_day: int | None = None) -> None:
    """Replace the day partitions present in ``df``; other days are left untouched.

    ``files_per_day=1`` writes each day as one sorted file; ``None`` lets the
    rows keep their partitioning so large days are written in parallel.
    """
    d = with_day(df, time_col)
    if files_per_day == 1:
        d = d.repartition(DAY)
    elif files_per_day:
        d = d.repartition(DAY, (F.xxhash64(*sort) % files_per_day))
    d = d.sortWithinPartitions(DAY, *sort)
    (d.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy(DAY).parquet(path))


def replace_days(spark: SparkSession, df: DataFrame, path: str, time_col: str = "timestamp", sort: Sequence[str] | None = None,
                 whole: bool = False, note: dict | None = None, emptied: Iterable[dt.date] = ()) -> DataFrame:
    """Put the days of ``df`` in force in the store at ``path``; with ``whole``, all others go.

    Days of ``emptied`` go too, unless ``df`` has rows of them.

    Rows are dealt to tasks by day, large days to several, so the number of files follows the data. ``note`` is kept with
    the commit (default: the last one's). ``df`` may read the store itself. Returns the written rows.
    """
    before, version, root = current_commit(spark, path), uuid.uuid4().hex, path.rstrip("/")
    folder = f"{root}/_versions/version={version}"
    rows = with_day(df, time_col).hint("rebalance", DAY).sortWithinPartitions(DAY, *(sort or ("sn", time_col)))
    rows.write.option("compression", "zstd").partitionBy(DAY).parquet(folder)
    fs, pattern = _files(spark, f"{folder}/{DAY}=*")
    written = {f.getPath().getName().split("=")[1]: version for f in fs.globStatus(pattern) or []}
    _own_files.update(_day_folder(path, d, v) for d, v in written.items())
    gone = day_versions(spark, path) if whole else [d.isoformat() for d in emptied]
    days = ({} if whole else before.days) | dict.fromkeys(gone) | written
    superseded = [_day_folder(path, d, v) for d, v in before.days.items() if v and days.get(d) != v]
    _publish(spark, path, Commit(before.number + 1, days, before.note if note is None else note, superseded))
    _delete_own(spark, [*before.superseded, _commit_file(path, before.number - 1)])
    if not written:
        return spark.createDataFrame([], df.schema)
    full = T.StructType([*df.schema.fields, T.StructField(DAY, T.DateType())])
    return spark.read.schema(full).parquet(folder).drop(DAY)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of a versioned table's newest complete version."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((f.getPath().getParent().toString() for f in found or []), default=None)


def write_version(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write the next version of a small table beside the earlier ones.

    Readers see it once it is complete, so a crash leaves the version before it in force. Earlier versions stay.
    """
    last = latest_version(spark, path)
    number = int(os.path.basename(last).split("-")[0]) + 1 if last else 0
    df.repartition(1).write.parquet(f"{path}/{number:09d}-{uuid.uuid4().hex[:8]}")


def days_of(df: DataFrame, time_col: str = "timestamp") -> list[dt.date]:
    """The distinct UTC days of a batch (a short list: the days a run touches)."""
    return [r[0] for r in df.select(utc_day(time_col).alias("d")).distinct().collect()]
