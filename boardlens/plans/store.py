"""Store maintenance jobs: validation, routing, upsert, partition writes and retention.

Production jobs take the name of the store table.  The ``(spark, tables_dir)``
entry points first copy the folder's ``post_store`` snapshot into a fresh
store table under the shared directory, since the snapshot itself is
read-only, and then run the same job against that table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.operators import items as ops
from boardlens.plans.defaults import AS_OF
from boardlens.schemas import STORE_COLUMNS
from boardlens.session import scratch_database, scratch_path
from boardlens.sources import store as day_store
from boardlens.sources.tables import read_table

RETENTION_DAYS = 7


# ---------------------------------------------------------------------------
# Library jobs against a store table.

def quarantine(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Append rejected items with their reason to the quarantine folder."""
    rejects.select("ingest_seq", "article_id", "title", "author", "date", "push_count", "url",
                   "reject_reason").write.mode("append").parquet(path)


def valid_items(spark: SparkSession, items: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """The items that the store accepts; the others go to the quarantine folder, if there is one."""
    validated = ops.validate_items(items)
    if quarantine_path:
        quarantine(spark, ops.rejected(validated), quarantine_path)
    return ops.accepted(validated)


def upsert_batch(spark: SparkSession, table: str, items: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Validate a batch of items and merge the valid ones into the store table.

    Only the days the valid items fall on are read and rewritten.  Returns the
    merged rows of those days, with ``_stored`` and ``_changed`` flags.
    """
    valid = valid_items(spark, items, quarantine_path)
    days = day_store.distinct_days(valid)
    if not days:
        return spark.createDataFrame([], ops.merge_into_store(day_store.read_store(spark, table), valid).schema)
    stored = day_store.read_store(spark, table).where(F.col("day").isin(days))
    merged = day_store.stage(spark, ops.merge_into_store(stored, valid), "merged")
    day_store.replace_days(spark, table, merged, staged=True)
    return merged


def expire_days(spark: SparkSession, table: str, as_of: dt.date, keep: int = RETENTION_DAYS,
                exact: bool = False) -> DataFrame:
    """Drop the days at or before ``as_of - keep`` (only that day when ``exact``); report their row counts."""
    cutoff = as_of - dt.timedelta(days=keep)
    present = day_store.store_days(spark, table)
    doomed = [d for d in present if (d == cutoff if exact else d <= cutoff)]
    counts = day_store.stage(spark, day_store.day_counts(spark, table, doomed), "expired")
    day_store.drop_days(spark, table, doomed)
    return counts


def expire_exact(spark: SparkSession, table: str, as_of: dt.date, keep: int = RETENTION_DAYS) -> DataFrame:
    """Drop only the day exactly ``keep`` days old; a failure is reported as a row, not raised."""
    try:
        return expire_days(spark, table, as_of, keep, exact=True).withColumn("error", F.lit(None).cast("string"))
    except Exception as exc:
        day = as_of - dt.timedelta(days=keep)
        logging.getLogger(__name__).exception("day %s could not be removed from %s", day, table)
        return spark.createDataFrame([(day, None, str(exc)[:500])], "day date, n_rows bigint, error string")


# ---------------------------------------------------------------------------
# Entry points over a folder of tables.

def working_store(spark: SparkSession, tables_dir: str) -> str:
    """A fresh store table loaded from the folder's ``post_store`` snapshot."""
    db = scratch_database(spark, "store")
    return day_store.create_store(spark, f"{db}.post_store", read_table(spark, tables_dir, "post_store"))


def validate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item with the store's verdict: created_at and day when accepted, else a reject reason."""
    v = ops.validate_items(read_table(spark, tables_dir, "post_items"))
    return v.select("ingest_seq", "article_id", "created_at", "day", "reject_reason")


def partition_days(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The storage day and day-table suffix each item is routed to."""
    return ops.partition_days(read_table(spark, tables_dir, "post_items"), as_of)


def collapse_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid item versions reduced to one row per (day, article_id)."""
    return ops.collapse_versions(ops.accepted(ops.validate_items(read_table(spark, tables_dir, "post_items"))))


def upsert_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole store after merging every valid item; rejects go to a quarantine folder."""
    table = working_store(spark, tables_dir)
    upsert_batch(spark, table, read_table(spark, tables_dir, "post_items"), scratch_path(spark, "quarantine"))
    return day_store.read_store(spark, table)


def upsert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store day after the merge: keys inserted, updated, unchanged and the total."""
    store = read_table(spark, tables_dir, "post_store").dropDuplicates(["day", "article_id"])
    valid = ops.accepted(ops.validate_items(read_table(spark, tables_dir, "post_items")))
    days = day_store.distinct_days(valid)
    in_batch = F.col("day").isin(days)
    merged = ops.merge_into_store(store.where(in_batch), valid)
    touched = merged.groupBy("day").agg(
        F.count_if(~F.col("_stored")).alias("inserted"),
        F.count_if(F.col("_changed")).alias("updated"),
        F.count_if(F.col("_stored") & ~F.col("_changed")).alias("unchanged"),
        F.count(F.lit(1)).alias("total"))
    untouched = (store.where(~in_batch).groupBy("day").agg(F.count(F.lit(1)).alias("total"))
                 .select("day", F.lit(0).cast("long").alias("inserted"), F.lit(0).cast("long").alias("updated"),
                         F.col("total").alias("unchanged"), "total"))
    return touched.unionByName(untouched)


def write_day_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store rows into a new day-partitioned table and report each written day."""
    db = scratch_database(spark, "days")
    table = day_store.create_empty_store(spark, f"{db}.post_store")
    day_store.replace_days(spark, table, read_table(spark, tables_dir, "post_store"))
    return (day_store.read_store(spark, table).groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("article_id").alias("n_ids")))


def expire_old_days(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Drop every store day at or before as_of - 7 and report the dropped days' row counts."""
    return expire_days(spark, working_store(spark, tables_dir), as_of)


def expire_exact_day(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Drop only the store day exactly seven days before as_of; a failed removal is logged and gives no row."""
    return expire_exact(spark, working_store(spark, tables_dir), as_of).where("error is null").select("day", "n_rows")


# ---------------------------------------------------------------------------
# DuckDB statements.

_TIME_OK = r"regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')"
VALIDATED_SQL = f"""
SELECT *, CASE WHEN reject_reason IS NULL THEN _ts END AS created_at,
          CASE WHEN reject_reason IS NULL THEN CAST(_ts AS DATE) END AS day
FROM (
  SELECT *, CASE WHEN article_id IS NULL THEN 'null_id'
                 WHEN length(article_id) > 50 THEN 'long_id'
                 WHEN coalesce(length(title), 0) > 255 THEN 'long_title'
                 WHEN coalesce(length(author), 0) > 100 THEN 'long_author'
                 WHEN coalesce(length(push_count), 0) > 10 THEN 'long_push'
                 WHEN _ts IS NULL THEN 'no_time' END AS reject_reason
  FROM (SELECT *, CASE WHEN {_TIME_OK} THEN TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S') END AS _ts
        FROM post_items))"""
VALIDATE_ITEMS_SQL = f"SELECT ingest_seq, article_id, created_at, day, reject_reason FROM ({VALIDATED_SQL})"
PARTITION_DAYS_SQL = r"""
SELECT ingest_seq, day, strftime(day, '%Y%m%d') AS table_suffix FROM (
  SELECT ingest_seq, coalesce(CASE WHEN regexp_matches(split_part(date, ' ', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                              THEN TRY_CAST(split_part(date, ' ', 1) AS DATE) END, DATE '2026-06-03') AS day
  FROM post_items)"""
VALID_UNIQUE_SQL = f"SELECT DISTINCT * FROM ({VALIDATED_SQL}) WHERE reject_reason IS NULL"
# Fields are picked through structs: arg_max and arg_min skip null values.
COLLAPSE_VERSIONS_SQL = f"""
SELECT article_id, lst.t AS title, fst.a AS author, fst.c AS created_at, lst.p AS push_count, fst.u AS url,
       fst.x AS content, day, first_seq, last_seq, n_versions
FROM (SELECT article_id, day, arg_max({{'t': title, 'p': push_count}}, ingest_seq) AS lst,
             arg_min({{'a': author, 'c': created_at, 'u': url, 'x': content}}, ingest_seq) AS fst,
             min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq, count(*) AS n_versions
      FROM ({VALID_UNIQUE_SQL}) GROUP BY day, article_id)"""

# The merge stated the long way: drop items at or below the stored last_seq, then pick per field.
_MERGE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM post_store),
v AS (SELECT i.* FROM ({VALID_UNIQUE_SQL}) i LEFT JOIN s ON s.day = i.day AND s.article_id = i.article_id
      WHERE s.last_seq IS NULL OR i.ingest_seq > s.last_seq),
versions AS (
  SELECT day, article_id, 1 AS st, first_seq AS f, last_seq AS l, title, push_count, author, created_at, url, content
  FROM s
  UNION ALL
  SELECT day, article_id, 0, ingest_seq, ingest_seq, title, push_count, author, created_at, url, content FROM v)
SELECT article_id, arg_max({{'t': title, 'p': push_count}}, l * 2 + st) AS lst,
       arg_min({{'a': author, 'c': created_at, 'u': url, 'x': content}}, f) AS fst,
       day, min(f) AS first_seq, max(l) AS last_seq, max(st) AS stored,
       arg_max({{'t': title, 'p': push_count}}, st) AS bef
FROM versions GROUP BY day, article_id"""
MERGED_POSTS_SQL = f"""
SELECT article_id, lst.t AS title, fst.a AS author, fst.c AS created_at, lst.p AS push_count, fst.u AS url,
       fst.x AS content, day, first_seq, last_seq,
       CASE WHEN stored = 0 THEN 'added'
            WHEN lst.t IS DISTINCT FROM bef.t OR lst.p IS DISTINCT FROM bef.p THEN 'updated' ELSE 'same' END AS change
FROM ({_MERGE_SQL})"""
UPSERT_POSTS_SQL = f"SELECT * EXCLUDE (change) FROM ({MERGED_POSTS_SQL})"
UPSERT_SUMMARY_SQL = f"""
SELECT day, count(*) FILTER (WHERE stored = 0) AS inserted,
       count(*) FILTER (WHERE stored = 1 AND (lst.t IS DISTINCT FROM bef.t OR lst.p IS DISTINCT FROM bef.p)) AS updated,
       count(*) FILTER (WHERE stored = 1 AND lst.t IS NOT DISTINCT FROM bef.t
                        AND lst.p IS NOT DISTINCT FROM bef.p) AS unchanged,
       count(*) AS total
FROM ({_MERGE_SQL}) GROUP BY day"""
WRITE_DAY_PARTITIONS_SQL = ("SELECT day, count(*) AS n_rows, count(DISTINCT article_id) AS n_ids "
                            "FROM post_store GROUP BY day")
EXPIRE_OLD_DAYS_SQL = ("SELECT day, count(*) AS n_rows FROM post_store "
                       "WHERE day <= DATE '2026-06-03' - INTERVAL 7 DAY GROUP BY day")
EXPIRE_EXACT_DAY_SQL = ("SELECT day, count(*) AS n_rows FROM post_store "
                        "WHERE day = DATE '2026-06-03' - INTERVAL 7 DAY GROUP BY day")
