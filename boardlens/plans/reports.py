"""Operational reports over the item stream and the store.

All are grouped aggregates.  Repeated deliveries are removed by one shuffle
on ``ingest_seq`` (uniformly spread), after which the per-article and per-day
aggregates combine map-side, so the re-scraped pinned thread does not pile
onto one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.operators import items as ops
from boardlens.plans.store import VALIDATED_SQL
from boardlens.sources.tables import read_table

# Binary logarithm of the distinct-count sketch's registers per day.  Its relative standard
# deviation is about 0.4 %, so a tolerance of 2 % is several of them wide.
SKETCH_SIZE = 16


def _validated_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unique_deliveries(ops.validate_items(read_table(spark, tables_dir, "post_items")))


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct articles per validation outcome ('accepted' or the reject reason)."""
    v = _validated_unique(spark, tables_dir)
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome")
    return v.groupBy(outcome).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("article_id").alias("n_ids"))


def cross_day_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles stored on two or more days, with those days in order."""
    store = read_table(spark, tables_dir, "post_store").select("article_id", "day")
    per_id = store.groupBy("article_id").agg(F.sort_array(F.collect_set("day")).alias("days"))
    return (per_id.select("article_id", F.size("days").cast("long").alias("n_days"), "days")
            .where(F.col("n_days") >= 2))


def item_version_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: versions, sequence and scrape-time range, distinct titles and the last push count."""
    items = read_table(spark, tables_dir, "post_items").where(F.col("article_id").isNotNull())
    versions = ops.unique_deliveries(items)
    return versions.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
        F.min("scraped_at").alias("first_scraped"),
        F.max("scraped_at").alias("last_scraped"),
        F.count_distinct("title").alias("n_titles"),
        F.max_by("push_count", "ingest_seq").alias("last_push"),
    )


def late_item_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per storage day: valid versions, those scraped more than a day late, and the largest lateness."""
    valid = ops.accepted(_validated_unique(spark, tables_dir))
    lateness = F.datediff(F.to_date("scraped_at"), F.col("day"))
    return (valid.select("day", lateness.alias("lateness")).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("lateness") > 1).alias("n_late"),
        F.max("lateness").cast("int").alias("max_lateness")))


def approx_daily_volume(spark: SparkSession, tables_dir: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct articles with valid items per day, from a HyperLogLog sketch per day."""
    valid = ops.accepted(ops.validate_items(read_table(spark, tables_dir, "post_items")))
    return valid.groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("article_id", size)).alias("est_articles"))


# ---------------------------------------------------------------------------
# DuckDB statements.

_UNIQUE_VALIDATED = f"SELECT DISTINCT * FROM ({VALIDATED_SQL})"
REJECT_REPORT_SQL = f"""
SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*) AS n_rows, count(DISTINCT article_id) AS n_ids
FROM ({_UNIQUE_VALIDATED}) GROUP BY 1"""
CROSS_DAY_DUPLICATES_SQL = """
SELECT article_id, count(DISTINCT day) AS n_days, list_sort(list(DISTINCT day)) AS days
FROM post_store GROUP BY article_id HAVING count(DISTINCT day) >= 2"""
ITEM_VERSION_SUMMARY_SQL = """
SELECT article_id, count(*) AS n_versions, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
       min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped, count(DISTINCT title) AS n_titles,
       arg_max({'p': push_count}, ingest_seq).p AS last_push
FROM (SELECT DISTINCT * FROM post_items WHERE article_id IS NOT NULL) GROUP BY article_id"""
LATE_ITEM_DAYS_SQL = f"""
SELECT day, count(*) AS n_items, count(*) FILTER (WHERE lateness > 1) AS n_late, max(lateness)::INTEGER AS max_lateness
FROM (SELECT day, date_diff('day', day, CAST(scraped_at AS DATE)) AS lateness
      FROM ({_UNIQUE_VALIDATED}) WHERE reject_reason IS NULL) GROUP BY day"""
EXACT_DAILY_VOLUME_SQL = f"""
SELECT day, count(DISTINCT article_id) AS est_articles FROM ({VALIDATED_SQL})
WHERE reject_reason IS NULL GROUP BY day"""
