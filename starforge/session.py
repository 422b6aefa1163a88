"""Session construction and the shared work folder.

Jobs that store tables (the warehouse builds, snapshots, keyed tables) write them
under the folder the cluster names in ``spark.checkpoint.dir``.  Each call takes a
fresh, uniquely named sub-folder, so no job ever overwrites or deletes a path it did
not create in the same run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}


def build_session(master: str | None = None, app_name: str = "starforge",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with UTC time, AQE and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on: UTC timestamps and a checkpoint folder."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    shared_folder(spark)


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints.

    That is ``spark.checkpoint.dir``, or else the context's own checkpoint folder.  Where neither
    is set, a session with a local master gets a new temporary folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if base is None and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(base or tempfile.mkdtemp(prefix="starforge-"))
    return (base or sc.getCheckpointDir()).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder for one run of job ``name``."""
    path = f"{shared_folder(spark)}/starforge-runs/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def table_path(source_dir: str, name: str) -> str:
    """Path of input table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str):
    """Read one input table of a source folder."""
    return spark.read.parquet(table_path(source_dir, name))
