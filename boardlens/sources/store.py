"""The day-keyed article store as a catalog table partitioned by ``day``.

A day partition is created by its first write.  Updates replace only the
touched days (dynamic partition overwrite) from rows staged in a separate
folder first, because a table cannot be overwritten while it is being read.
Retention drops whole partitions through the catalog.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.schemas import POST_STORE, STORE_COLUMNS
from boardlens.session import scratch_path


@contextmanager
def dynamic_overwrite(spark: SparkSession):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def by_day(rows: DataFrame) -> DataFrame:
    """Rebalance rows on ``day`` before a partitioned write.

    Adaptive execution splits a large day into several tasks and packs small
    days together, so each day is written as a few well-sized files rather
    than one file per input task.
    """
    return rows.hint("rebalance", "day")


def save_by_day(rows: DataFrame, table: str) -> str:
    """Create a table partitioned by day; it and its later writes are compressed with zstd, as posts are mostly text."""
    rows.write.format("parquet").option("compression", "zstd").partitionBy("day").saveAsTable(table)
    return table


def create_empty_store(spark: SparkSession, table: str) -> str:
    return save_by_day(spark.createDataFrame([], POST_STORE), table)


def create_store(spark: SparkSession, table: str, rows: DataFrame) -> str:
    """Create the store table from ``rows``, one row per ``(day, article_id)``.

    Dealt out by ranges of the key, posts move once: repeats meet, and a task holds few days.
    """
    key = ["day", "article_id"]
    return save_by_day(rows.select(*STORE_COLUMNS).repartitionByRange(*key).dropDuplicates(key), table)


def read_store(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*STORE_COLUMNS)


def store_days(spark: SparkSession, table: str) -> list[dt.date]:
    """Days that have a partition, from catalog metadata only."""
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return sorted(dt.date.fromisoformat(p.split("=", 1)[1]) for p in parts)


def distinct_days(df: DataFrame) -> list[dt.date]:
    """The distinct non-null days of ``df``: one value for each calendar day, so that only their partitions are read."""
    return sorted(r.day for r in df.where(F.col("day").isNotNull()).select("day").distinct().collect())


def stage(spark: SparkSession, rows: DataFrame, name: str = "staged") -> DataFrame:
    """Write rows to a fresh folder under the shared directory and read them back, cutting lineage.

    Also pins a result computed from a table that is about to change.
    """
    path = scratch_path(spark, name)
    rows.write.mode("overwrite").parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def replace_days(spark: SparkSession, table: str, rows: DataFrame, staged: bool = False,
                 sorted_days: bool = False) -> list[dt.date]:
    """Replace the partitions of the days present in ``rows``; other days are not touched.

    The rows are staged first (``staged=True`` says the caller already wrote
    them), so the overwrite never reads the table it replaces, and a failure
    before the final insert leaves the table as it was.  Rows staged in order
    of their days (``sorted_days=True``) are written without moving them again.
    """
    source = rows if staged else stage(spark, rows.select(*STORE_COLUMNS), "store-staged")
    days = distinct_days(source)
    if days:
        with dynamic_overwrite(spark):
            found = source.select(*spark.table(table).columns)
            (found if sorted_days else by_day(found)).write.insertInto(table, overwrite=True)
    return days


def drop_days(spark: SparkSession, table: str, days: list[dt.date]) -> None:
    """Drop the partitions of ``days`` that exist."""
    if not days:
        return
    specs = ", ".join(f"PARTITION (day = DATE'{d.isoformat()}')" for d in days)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def day_counts(spark: SparkSession, table: str, days: list[dt.date]) -> DataFrame:
    """Row counts of the given days, reading only their partitions."""
    if not days:
        return spark.createDataFrame([], "day date, n_rows bigint")
    return (spark.table(table).where(F.col("day").isin(days))
            .groupBy("day").agg(F.count(F.lit(1)).alias("n_rows")))

