"""Cutting a long job into steps whose results are kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from boardlens.session import scratch_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """The rows of df, written to path, or else to a new folder of the shared one, and read from there.

    They are computed once, survive a lost executor, and have a known size by which Spark picks joins.
    The shuffle files of the step are given up as soon as its table stands.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.parquet(path)


def some_rows(df: DataFrame, key: Column, size: int) -> DataFrame:
    """The size rows with the least hash of key, or all if there are fewer.

    A limit on the hash picks about twice as many before any row moves, however many partitions there are.
    """
    share = 2 * size / max(1, df.count())
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    return df.where(place <= int(share * (1 << 30)) + 1).orderBy(place, key).limit(size)


def few_rows(df: DataFrame, size: int) -> DataFrame:
    """size rows chosen by chance, or all if there are fewer.

    About twice as many are chosen before any row moves or is worked on, however many partitions there are.
    """
    return df.sample(min(1.0, 2 * size / max(1, df.count())), seed=0).limit(size)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position``, counted from 0 within each group in the given order, and ``members``, the group's rows.

    Rows are dealt out by ranges of group and order, so a group of any size is spread over many tasks.  Each
    task numbers its own rows; how many rows of their group lie in earlier tasks is added afterwards.  Null is
    a group like others, and comes first in an order.  Rows that are equal in order get different positions.
    """
    keys = [group, *order, "__tie"]
    rows = written(rows.withColumn("__tie", F.monotonically_increasing_id()), "unnumbered")
    rows = written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("__tie")
                   .withColumn("__at", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("__task", F.shiftright("__at", 33))
    runs = rows.groupBy(F.col(group).alias("__group"), F.col("__task").alias("__run")).agg(
        F.min("__at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("__group")
    earlier = F.sum("n").over(whole.orderBy("__run").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("__group", "__run", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("__shift"),
                       F.sum("n").over(whole).alias("members"))
    same = F.col(group).eqNullSafe(F.col("__group")) & (F.col("__task") == F.col("__run"))
    return (rows.join(runs, same).withColumn("position", F.col("__at") + F.col("__shift"))
            .drop("__at", "__task", "__group", "__run", "__shift"))
