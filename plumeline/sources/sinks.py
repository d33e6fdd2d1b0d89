"""Extract writers: CSV (optionally gzipped), sorted ZSTD Parquet and the JSON manifest.

Every timestamp of a text extract is rendered beforehand as fixed-width
``yyyy-MM-dd HH:mm:ss`` text, and NULL is written as ``NA``. Per-sensor
extracts are small and are written as single files; the feed keeps its
parallelism and is written as range-sorted part files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumeline.functions import ts_text


def render_times(df: DataFrame) -> DataFrame:
    """Timestamps as fixed-width text, keeping 00:00:00 at midnight."""
    return df.select(*[
        ts_text(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ])


def _counted(df: DataFrame, name: str):
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


def write_csv(df: DataFrame, path: str, order: Sequence[str], single_file: bool = True, gzip: bool = False) -> int:
    """Write a CSV extract with a header, no index, NULL as NA; returns rows written."""
    out = render_times(df)
    out = out.coalesce(1).sortWithinPartitions(*order) if single_file else out.orderBy(*order)
    out, obs = _counted(out, path)
    w = out.write.mode("overwrite").option("header", True).option("nullValue", "NA").option("emptyValue", "")
    if gzip:
        w = w.option("compression", "gzip")
    w.csv(path)
    return int(obs.get["n"])


def write_parquet(df: DataFrame, path: str, order: Sequence[str], single_file: bool = False) -> int:
    """Write sorted ZSTD Parquet keeping column types; returns rows written."""
    out = df.coalesce(1).sortWithinPartitions(*order) if single_file else df.orderBy(*order)
    out, obs = _counted(out, path)
    out.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return int(obs.get["n"])


def write_json_object(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a single JSON object."""
    df.coalesce(1).write.mode("overwrite").json(path)
