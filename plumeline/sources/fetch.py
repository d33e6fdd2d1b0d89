"""Fetching sensor-days from the vendor as a distributed source.

The grid of sensor-days is spread over ``concurrency`` tasks (the number of
requests in flight); each task calls the caller's ``fetch(sn, day, endpoint)``
for its rows, retrying a failure up to ``attempts`` times with a wait of
``wait_s`` times the attempt number. A failure is recorded with its error and
never stops the other sensor-days; an empty payload is a success. A payload that is
no JSON list of records, such as one cut off on the way, is a failed attempt
whose text is kept (:func:`quarantined_payloads`).

Fetching has side effects and Spark may rerun a task, so the outcome rows are
written once (:func:`land_fetches`) and every later step reads what was landed.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumeline.schemas import ATTEMPT_SCHEMA

FetchFn = Callable[..., str]

#: Characters of payloads that a task holds before it hands them on.
HELD_CHARACTERS = 16_000_000


class VendorError(Exception):
    """An error that the vendor reported; its text is recorded as it is."""


class BadPayload(ValueError):
    """A payload that is no JSON list of records."""


FETCHED_SCHEMA = T.StructType(
    [f for f in ATTEMPT_SCHEMA.fields if f.name != "n_records"] + [T.StructField("payload", T.StringType())]
)


def checked_payload(payload: str | None) -> str:
    """The payload, an empty one as an empty list; raises :class:`BadPayload` unless it holds a list of records."""
    try:
        records = json.loads(payload or "[]")
    except ValueError as exc:
        raise BadPayload(str(exc)) from exc
    if not isinstance(records, list) or not all(isinstance(r, dict) for r in records):
        raise BadPayload("not a list of records")
    return payload or "[]"


def _attempt_rows(fetch: FetchFn, endpoint: str, attempts: int, wait_s: float, clock, sleep):
    def run(batches):
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        if part >= 1 << 16:
            raise ValueError("a fetch can have 65,536 tasks at most")
        pull_id = 0
        for pdf in batches:
            out, held = [], 0
            for sn, day, *request in pdf.itertuples(index=False):
                for k in range(1, attempts + 1):
                    at = clock()
                    # Milliseconds, then the task (16 bits), then the request within the millisecond (6 bits).
                    pull_id = max(pull_id + 1, int(at * 1000) << 22 | part << 6)
                    when = dt.datetime.fromtimestamp(at, dt.timezone.utc)
                    payload = None
                    try:
                        payload = fetch(sn, day, endpoint, *request)
                        payload, error = checked_payload(payload), None
                    except Exception as exc:  # every failure is recorded, none stops the grid
                        error = str(exc) if isinstance(exc, VendorError) else f"{type(exc).__name__}: {exc}"
                    out.append((pull_id, sn, day, endpoint, k, when, error is None, error, payload))
                    held += len(payload or "")
                    if held > HELD_CHARACTERS:
                        yield pd.DataFrame(out, columns=FETCHED_SCHEMA.fieldNames())
                        out, held = [], 0
                    if error is None:
                        break
                    if k < attempts:
                        sleep(wait_s * k)
            yield pd.DataFrame(out, columns=FETCHED_SCHEMA.fieldNames())

    return run


def fetch_sensor_days(grid: DataFrame, fetch: FetchFn, endpoint: str = "processed", attempts: int = 3,
                      wait_s: float = 2.0, concurrency: int | None = None, clock=time.time,
                      sleep=time.sleep) -> DataFrame:
    """One row per attempt over ``grid`` (``sn``, ``day``), with the payload text received.

    Further columns of the grid, such as an address or a token, follow as arguments of ``fetch``.
    """
    n = concurrency or grid.sparkSession.sparkContext.defaultParallelism
    spread = grid.select("sn", "day", *(c for c in grid.columns if c not in ("sn", "day"))).repartition(n)
    return spread.mapInPandas(_attempt_rows(fetch, endpoint, attempts, wait_s, clock, sleep), FETCHED_SCHEMA)


def land_fetches(spark: SparkSession, fetched: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the fetch outcomes once, then derive the attempt log and the landing log from these rows alone.

    Returns ``(attempts, pulls)`` in the layouts of ``pull_attempts`` and
    ``reading_pulls``: one attempt row each, and one landing row per record
    of each successful payload with its position in the payload.
    """
    path = os.path.join(root, "fetched", f"fetch={uuid.uuid4().hex}")
    fetched.write.parquet(path)
    landed = spark.read.schema(FETCHED_SCHEMA).parquet(path)
    records = F.from_json("payload", T.ArrayType(T.StringType()))
    attempts = landed.select(*[c for c in FETCHED_SCHEMA.fieldNames() if c != "payload"],
                             F.when(F.col("ok"), F.size(records).cast("long")).alias("n_records"))
    pulls = landed.where(F.col("ok")).select(
        "pull_id", F.col("sn").alias("requested_sn"), F.col("requested_day"),
        F.col("requested_at").alias("pulled_at"), F.posexplode(records).alias("pos", "record"),
    ).select("pull_id", F.col("pos").cast("int").alias("pos"), "requested_sn", "requested_day", "pulled_at", "record")
    return attempts.select(*ATTEMPT_SCHEMA.fieldNames()), pulls


def quarantined_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The whole payloads under ``root`` that were received but could not be read, with the reason."""
    landed = spark.read.schema(FETCHED_SCHEMA).parquet(os.path.join(root, "fetched"))
    return landed.where(~F.col("ok") & F.col("payload").isNotNull())
