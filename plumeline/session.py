"""Session helpers: a UTC session, and a shared work folder for outputs.

All hour and day boundaries are UTC. Jobs pin the session zone to UTC so that
``date_format`` and friends agree with the zone-independent helpers in
:mod:`plumeline.functions`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "plumeline", master: str | None = None, partitions: int = 8) -> SparkSession:
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    pin_utc(spark)
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Make every time rendering and calendar function of the session UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When no checkpoint folder is configured, a folder in the session's warehouse is
    registered, which all machines of a cluster see.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/plumeline-work"
    sc.setCheckpointDir(root)
    return root


#: Folders that this process has named for its own outputs.
_own_folders: set[str] = set()


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint root for one run's outputs."""
    path = os.path.join(checkpoint_root(spark), "plumeline", f"{label}-{uuid.uuid4().hex[:12]}")
    _own_folders.add(path)
    return path


def drop_run_folder(spark: SparkSession, path: str) -> None:
    """Delete an intermediate result that nothing reads any more. Only folders that ``run_folder`` named in this process can be deleted."""
    if path not in _own_folders:
        raise ValueError(f"{path} was not made by this run")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _own_folders.remove(path)
