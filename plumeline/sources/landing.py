"""Parsing landed payloads of the two vendor endpoints into typed rows.

A landing log holds one row per record per successful pull, keyed by
``(pull_id, pos)``; a row landed twice is a copy. The JSON text is parsed once
in the JVM with a schema whose leaves are all text, then each leaf is judged by
one rule (:func:`plumeline.functions.json_number`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions import json_number, record_timestamp
from plumeline.schemas import (
    PARSED_READING_COLUMNS,
    PARSED_WIND_COLUMNS,
    READING_RECORD_SCHEMA,
    WIND_RECORD_SCHEMA,
)

LANDING_KEY = ("pull_id", "pos")


def spread(pulls: DataFrame) -> DataFrame:
    """Hash-distribute a landing scan by ``(pull_id, pos)`` when it has fewer partitions than cores.

    A few large files give a few scan tasks, and JSON parsing is the costly
    step, so it is spread before parsing. The hash layout also serves the
    removal of landed copies, which then needs no shuffle of its own. A scan that is already wide is left as it is.
    """
    cores = pulls.sparkSession.sparkContext.defaultParallelism
    if pulls.rdd.getNumPartitions() >= cores:
        return pulls
    return pulls.repartition(cores, *LANDING_KEY)


def _decoded(pulls: DataFrame, schema) -> DataFrame:
    # Parsed inside a generator: a later filter on a parsed field cannot be
    # pushed below it, so each record is parsed once, not once per use.
    return spread(pulls).select("*", F.inline(F.array(F.struct(F.from_json("record", schema).alias("r")))))


def _typed_rows(decoded: DataFrame, columns: tuple[str, ...], keep_request: bool, dedupe: bool) -> DataFrame:
    """Typed columns of the rows with a valid timestamp.

    Rows landed twice are exact copies, so a plain ``distinct`` is exact. It
    runs on the typed columns: the record text is never grouped or shuffled.
    """
    cols = list(columns) + (["requested_sn", "requested_day"] if keep_request else [])
    rows = decoded.where(F.col("timestamp").isNotNull()).select(*cols)
    return rows.distinct() if dedupe else rows


def _sn_and_time(r: str = "r") -> dict:
    return {
        "sn": F.coalesce(F.col(f"{r}.sn"), F.col("requested_sn")),
        "timestamp": record_timestamp(F.col(f"{r}.timestamp")),
    }


def decode_readings(pulls: DataFrame) -> DataFrame:
    """Every landed record of the processed endpoint with its typed fields, landed copies included.

    ``timestamp`` is NULL where it is absent or invalid; :func:`parse_readings`
    and :func:`rejects_of` split on it. Only such rows keep their record text.
    """
    r = F.col("r")
    fields = {
        **_sn_and_time(),
        "geo_lat": json_number(r.getField("geo").getField("lat")),
        "geo_lon": json_number(r.getField("geo").getField("lon")),
        **{c: json_number(r.getField(c)) for c in ("pm1", "pm25", "pm10", "co", "no", "no2", "o3")},
        "rh": json_number(r.getField("met").getField("rh")),
        "temp": json_number(r.getField("met").getField("temp")),
        "raw_timestamp": r.getField("timestamp"),
    }
    rejected = F.when(F.col("timestamp").isNull(), F.col("record"))
    return _decoded(pulls, READING_RECORD_SCHEMA).withColumns(fields).withColumn("record", rejected).drop("r")


def parse_readings(pulls: DataFrame, keep_request: bool = False, dedupe: bool = True) -> DataFrame:
    """Typed minute rows, one per distinct landed record with a valid timestamp.

    ``dedupe=False`` keeps landed copies, for consumers such as the merge that
    are unaffected by them and so save a shuffle.
    """
    return _typed_rows(decode_readings(pulls), PARSED_READING_COLUMNS, keep_request, dedupe)


def rejects_of(decoded: DataFrame) -> DataFrame:
    """Rejected rows of an already decoded landing: ``absent`` when the record has no
    timestamp or it is JSON null, else ``invalid``."""
    return decoded.where(F.col("timestamp").isNull()).select(
        "pull_id", "pos", "requested_sn",
        F.when(F.col("raw_timestamp").isNull(), F.lit("absent")).otherwise(F.lit("invalid")).alias("reason"),
        F.col("raw_timestamp"),
        "record",
    )


def rejected_records(pulls: DataFrame) -> DataFrame:
    """The distinct landed records that parsing drops, with the reason."""
    return rejects_of(decode_readings(pulls)).distinct()


def parse_wind(pulls: DataFrame, keep_request: bool = False, dedupe: bool = True) -> DataFrame:
    """Typed wind rows from the literal dotted keys ``met.ws`` and ``met.wd``.

    A nested ``met`` object is not read, so it gives NULL speed and direction.
    """
    r = F.col("r")
    fields = {
        **_sn_and_time(),
        "ws": json_number(r.getField("met.ws")),
        "wd": json_number(r.getField("met.wd")),
    }
    return _typed_rows(_decoded(pulls, WIND_RECORD_SCHEMA).withColumns(fields), PARSED_WIND_COLUMNS, keep_request, dedupe)
