"""Landing whole vendor payloads that already arrived as text, such as a backfill delivered in files."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumeline.sources.store import path_exists

PAYLOAD_SCHEMA = T.StructType([T.StructField("pull_id", T.LongType()), T.StructField("sn", T.StringType()),
                               T.StructField("requested_day", T.DateType()), T.StructField("payload", T.StringType())])
RECORD_SCHEMA = "pull_id long, pos int, requested_sn string, requested_day date, record string"


def _no_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def _whole_arrays(payloads: pa.Array) -> pa.Array:
    def is_whole(text: str | None) -> bool:
        try:
            return isinstance(json.loads(text or "", parse_constant=_no_json), list)
        except (ValueError, RecursionError):
            return False

    return pa.array([is_whole(p.as_py()) for p in payloads], pa.bool_())


def _new(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Rows of payloads that the table at ``path`` has nothing of yet."""
    if not path_exists(spark, path):
        return rows
    return rows.join(spark.read.schema(rows.schema).parquet(path).select("pull_id").distinct(), "pull_id", "left_anti")


def land_payloads(spark: SparkSession, payloads: DataFrame, landing: str, quarantine: str) -> DataFrame:
    """Split payloads into records under ``landing`` and keep broken ones, with their whole text, under ``quarantine``.

    ``payloads`` has ``pull_id``, ``sn``, ``requested_day`` and ``payload``. A payload is broken unless its entire text is one valid JSON
    array (NULL and empty text are broken, an empty array is whole); nothing of it is landed. Records carry their place
    in the payload. Landing a ``pull_id`` again adds nothing, also after a run that stopped half-way.

    Returns, per requested sensor-day, its payloads, broken ones and landed records, and whether it must be fetched again,
    because its newest payload is broken.
    """
    whole = F.arrow_udf(_whole_arrays, "boolean")
    arrived = payloads.select(*PAYLOAD_SCHEMA.fieldNames()).dropDuplicates(["pull_id"]).withColumn("whole", whole("payload")).checkpoint()
    records = arrived.where("whole").select(
        "pull_id", F.posexplode(F.from_json("payload", T.ArrayType(T.StringType()))).alias("pos", "record"),
        F.col("sn").alias("requested_sn"), "requested_day").select("pull_id", "pos", "requested_sn", "requested_day", "record")
    _new(spark, records, landing).write.mode("append").option("compression", "zstd").parquet(landing)
    _new(spark, arrived.where("not whole").drop("whole"), quarantine).write.mode("append").option("compression", "zstd").parquet(quarantine)
    landed = spark.read.schema(RECORD_SCHEMA).parquet(landing).groupBy("pull_id").agg(F.count(F.lit(1)).alias("n"))
    return arrived.join(landed, "pull_id", "left").groupBy("sn", "requested_day").agg(
        F.count(F.lit(1)).alias("n_payloads"), F.count_if(~F.col("whole")).alias("n_broken"),
        F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("n_records"), F.max_by(~F.col("whole"), "pull_id").alias("refetch"))
