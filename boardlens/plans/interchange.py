"""Interchange jobs: the hand-off CSV and the token-list text it carries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions.text import format_token_list, parse_token_list
from boardlens.plans.defaults import AS_OF
from boardlens.plans.enrich import ENRICH_RECENT_POSTS_SQL, enrich_recent_posts
from boardlens.session import scratch_path
from boardlens.sources.handoff import export_csv, load_csv


def export_analyzed_csv(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                        path: str | None = None) -> DataFrame:
    """Write the recent analyzed rows as the eleven-column CSV; returns the field texts written."""
    out = path or scratch_path(spark, "analyzed-csv")
    export_csv(enrich_recent_posts(spark, tables_dir, as_of), out)
    return spark.read.schema(", ".join(f"`{c}` string" for c in _FIELDS)).options(
        header="true", multiLine="true", escape='"', quote='"', nullValue="\u0000",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(out).na.fill("")


_FIELDS = ["article_id", "title", "author", "created_at", "push_count", "url", "content", "clean_content",
           "tokens", "sentiment_label", "sentiment_score"]


def import_analyzed_csv(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Export the recent analyzed rows and load them back as typed rows."""
    path = scratch_path(spark, "analyzed-csv")
    export_csv(enrich_recent_posts(spark, tables_dir, as_of), path)
    return load_csv(spark, path)


def parse_token_lists(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Tokens recovered from the list text the CSV carries for each recent analyzed row."""
    rows = enrich_recent_posts(spark, tables_dir, as_of)
    return rows.select("article_id", "day", parse_token_list(format_token_list(F.col("tokens"))).alias("tokens"))


# ---------------------------------------------------------------------------
# DuckDB statements.

_TOKEN_TEXT = "'[' || array_to_string(list_transform(tokens, lambda t: '''' || t || ''''), ', ') || ']'"
EXPORT_ANALYZED_CSV_SQL = f"""
SELECT coalesce(article_id, '') AS article_id, coalesce(title, '') AS title, coalesce(author, '') AS author,
       coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S'), '') AS created_at,
       coalesce(push_count, '') AS push_count, coalesce(url, '') AS url, coalesce(content, '') AS content,
       clean_content, coalesce({_TOKEN_TEXT}, '') AS tokens, coalesce(sentiment_label, '') AS sentiment_label,
       coalesce(CAST(sentiment_score AS VARCHAR), '') AS sentiment_score
FROM ({ENRICH_RECENT_POSTS_SQL})"""
IMPORT_ANALYZED_CSV_SQL = f"""
SELECT nullif(article_id, '') AS article_id, nullif(title, '') AS title, nullif(author, '') AS author,
       created_at AS date, nullif(push_count, '') AS push_count, nullif(url, '') AS url,
       nullif(content, '') AS content, clean_content, tokens, sentiment_label, sentiment_score
FROM ({ENRICH_RECENT_POSTS_SQL})"""
PARSE_TOKEN_LISTS_SQL = f"SELECT article_id, day, tokens FROM ({ENRICH_RECENT_POSTS_SQL})"
