"""Session construction and shared working folders.

Jobs that write intermediate tables (staged merges, the analyzed table, the
day store) put them under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session may fall back to a fresh
temporary folder, because on a cluster every executor must see the same path.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "boardlens", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC wall clock, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="boardlens-")
    sc.setCheckpointDir(base)
    return (sc.getCheckpointDir() or base).rstrip("/")


_short_lived: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run's intermediate table."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if (made := _short_lived.get()) is not None:
        made.append(path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def short_lived_folders(spark: SparkSession):
    """Scratch folders made within the block are removed at its end; nothing may read them later."""
    made: list[str] = []
    token = _short_lived.set(made)
    try:
        yield
    finally:
        _short_lived.reset(token)
        for path in made:
            remove_folder(spark, path)


def scratch_database(spark: SparkSession, name: str = "boardlens") -> str:
    """Create a fresh catalog database whose managed tables live under the shared folder."""
    db = f"{name}_{uuid.uuid4().hex[:12]}"
    location = scratch_path(spark, db)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return db
