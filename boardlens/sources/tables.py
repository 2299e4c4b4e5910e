"""Readers for the monitor's Parquet tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from boardlens.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (``post_store``, ``board_pages`` ...) from a folder of Parquet files."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give per-row heavy work at least one partition per core.

    Large inputs already arrive in many splits and pass through unchanged;
    a small table stored as a single row group would otherwise run on one
    task, so it is dealt round-robin across the cores first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
