"""Intermediate results that every executor can read again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from plumeline.session import run_folder


def stored(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write a result to the session's shared folder and read it back; also returns its folder.

    This cuts the lineage, so a lost executor costs one re-read, not the work before it.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def written(df: DataFrame, label: str) -> DataFrame:
    """A result written to the session's shared folder and read back."""
    return stored(df, label)[0]


def small_or_shuffled(stored: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table of a few short columns for broadcast if it is within a size bound; else joins shuffle it."""
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def fresh(name: str, *frames: DataFrame) -> str:
    """A column name that none of the frames has."""
    taken = {c.lower() for df in frames for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def chosen(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, under the operator's own names; others cannot clash."""
    return df.select(*(F.col(f"`{c}`").alias(name) for name, c in columns.items()))


def text_digest(text: Column) -> Column:
    """A digest of the exact text, null read as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
