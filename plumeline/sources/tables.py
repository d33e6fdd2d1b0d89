"""Reading the fleet's stored tables from a folder of Parquet files."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.operators.calibration import load_curves
from plumeline.schemas import CURVE_SCHEMA
from plumeline.session import pin_utc

TABLES = (
    "sensor_roster", "curve_rows", "sensor_minutes", "reading_pulls", "pull_attempts",
    "wind_minutes", "wind_pulls", "archived_minutes", "archive_files", "monitor_hours",
)


def read_curve_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a calibration sheet from one CSV file, its lines numbered from 1 in file order.

    Quoted commas, quotes and line breaks stay in their field. ``NA`` is NULL, and so is an empty number; empty text
    stays empty, and ``\\NA`` is the text NA. The file is read by one task, which keeps its order: a sheet has a few lines
    per sensor.
    """
    sheet = spark.read.csv(path, header=True, multiLine=True, escape='"')
    text = {f.name for f in CURVE_SCHEMA.fields if f.dataType.typeName() == "string"}
    cells = [F.when(F.col(f"`{c}`").isNull() & F.lit(c in text), F.lit("")).when(F.col(f"`{c}`") != "NA", F.regexp_replace(f"`{c}`", r"^\\(\\*NA)$", "$1")).alias(c)
             for c in sheet.columns]
    return load_curves(sheet.select(*cells, (F.monotonically_increasing_id() + 1).alias("line_no")))


def write_curve_sheet(curves: DataFrame, path: str) -> None:
    """Write a calibration sheet as one CSV file in the order of ``line_no``, which is left out.

    ``read_curve_sheet`` returns every field as it was: NULL is written as ``NA``, and a text NA (or one with backslashes
    before it) with one more backslash.
    """
    text = lambda c: F.coalesce(F.regexp_replace(F.col(c).cast("string"), r"^(\\*NA)$", r"\\$1"), F.lit("NA")).alias(c)
    lines = curves.coalesce(1).sortWithinPartitions("line_no").select(*(text(c) for c in curves.columns if c != "line_no"))
    lines.write.csv(path, header=True, quoteAll=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


class FleetTables:
    """Lazy access to the tables of one folder, ``<folder>/<name>.parquet``.

    Each property is a plain Parquet scan, so filters and column choices of the
    jobs reach the reader (``PushedFilters`` / ``ReadSchema`` in the plan).
    """

    def __init__(self, spark: SparkSession, folder: str):
        pin_utc(spark)
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    @cached_property
    def roster(self) -> DataFrame:
        return self.read("sensor_roster")

    @cached_property
    def curve_rows(self) -> DataFrame:
        return self.read("curve_rows")

    @cached_property
    def minutes(self) -> DataFrame:
        return self.read("sensor_minutes")

    @cached_property
    def reading_pulls(self) -> DataFrame:
        return self.read("reading_pulls")

    @cached_property
    def attempts(self) -> DataFrame:
        return self.read("pull_attempts")

    @cached_property
    def wind(self) -> DataFrame:
        return self.read("wind_minutes")

    @cached_property
    def wind_pulls(self) -> DataFrame:
        return self.read("wind_pulls")

    @cached_property
    def archived(self) -> DataFrame:
        return self.read("archived_minutes")

    @cached_property
    def archive_files(self) -> DataFrame:
        return self.read("archive_files")

    @cached_property
    def monitor(self) -> DataFrame:
        return self.read("monitor_hours")
