"""Dashboard queries: the time window and title search, then one panel each.

Panels read store rows filtered by window and keyword, which test store
columns and so reach the Parquet scan, and then analyzed; or the rows of a
table analyzed before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from boardlens.operators import dashboard as ops
from boardlens.operators.analyze import analyze
from boardlens.plans.defaults import NOW
from boardlens.plans.enrich import ANALYZED_SQL, store_segmenter
from boardlens.sources.store import stage
from boardlens.sources.tables import read_table, spread

SELECTED_COLUMNS = ["article_id", "day", "created_at", "title", "sentiment_label", "sentiment_score"]
PANEL_COLUMNS = [*SELECTED_COLUMNS, "tokens", "author"]


def chosen_store_rows(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                      now: dt.datetime = NOW) -> DataFrame:
    """Store rows inside the window whose title matches the keyword."""
    store = read_table(spark, tables_dir, "post_store")
    return ops.search_titles(ops.filter_time_window(store, window, now), keyword)


def selection(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
              now: dt.datetime = NOW, analyzed: DataFrame | None = None) -> DataFrame:
    """The window's and keyword's rows with their analysis, lazily: only the columns a panel reads are computed.

    Every panel job takes an ``analyzed`` table, such as ``enrich`` writes, and then analyzes nothing itself.
    """
    if analyzed is not None:
        return ops.search_titles(ops.filter_time_window(analyzed, window, now), keyword)
    return analyze(spread(chosen_store_rows(spark, tables_dir, window, keyword, now)),
                   store_segmenter(spark, tables_dir))


def selected_rows(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                  now: dt.datetime = NOW, columns: list[str] = PANEL_COLUMNS,
                  analyzed: DataFrame | None = None) -> DataFrame:
    """The selection, written for panels that share it or that filter on a derived column (label, tokens).

    Reading those from a written copy keeps Spark from pushing such a filter below the analysis and
    computing the analysis twice.  Rows of an ``analyzed`` table are stored already and not written again.
    """
    rows = selection(spark, tables_dir, window, keyword, now, analyzed).select(*columns)
    return rows if analyzed is not None else stage(spark, rows, "selected")


def filter_time_window(spark: SparkSession, tables_dir: str, window: str = "all",
                       now: dt.datetime = NOW, analyzed: DataFrame | None = None) -> DataFrame:
    """Analyzed rows of the chosen window: all, 24h, 7d or 30d before ``now``, no upper bound."""
    return selection(spark, tables_dir, window, "", now, analyzed).select(*SELECTED_COLUMNS)


def search_titles(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                  now: dt.datetime = NOW, analyzed: DataFrame | None = None) -> DataFrame:
    """The window's rows whose title matches ``keyword`` as a case-insensitive regex."""
    return selection(spark, tables_dir, window, keyword, now, analyzed).select(*SELECTED_COLUMNS)


def count_posts(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                now: dt.datetime = NOW, analyzed: DataFrame | None = None) -> DataFrame:
    """Discussion volume: one row with the number of selected posts."""
    return ops.count_posts(selection(spark, tables_dir, window, keyword, now, analyzed))


def sentiment_kpis(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                   now: dt.datetime = NOW, analyzed: DataFrame | None = None) -> DataFrame:
    """Headline figures: total, positive, negative and their percentages."""
    return ops.sentiment_kpis(selection(spark, tables_dir, window, keyword, now, analyzed))


def daily_trend(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                now: dt.datetime = NOW, analyzed: DataFrame | None = None) -> DataFrame:
    """Selected posts per calendar day and label."""
    return ops.daily_trend(selected_rows(spark, tables_dir, window, keyword, now, SELECTED_COLUMNS, analyzed))


def label_distribution(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                       now: dt.datetime = NOW, analyzed: DataFrame | None = None) -> DataFrame:
    """Each label's count and share, for the donut chart."""
    return ops.label_distribution(selected_rows(spark, tables_dir, window, keyword, now, SELECTED_COLUMNS, analyzed))


def detail_rows(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                now: dt.datetime = NOW, n: int = 20, analyzed: DataFrame | None = None) -> DataFrame:
    """The 20 newest selected posts for the spot-check table."""
    if analyzed is not None:
        return ops.detail_rows(selection(spark, tables_dir, window, keyword, now, analyzed), n)
    newest = chosen_store_rows(spark, tables_dir, window, keyword, now).orderBy(
        F.desc_nulls_last("created_at"), "article_id", "day").limit(n)
    return ops.detail_rows(analyze(newest, store_segmenter(spark, tables_dir)), n)


def keyword_watchlist_kpis(spark: SparkSession, tables_dir: str, keywords: list[str],
                           window: str = "all", now: dt.datetime = NOW, analyzed: DataFrame | None = None) -> DataFrame:
    """Headline figures for every watched title pattern in one scan."""
    return ops.keyword_kpis(selection(spark, tables_dir, window, "", now, analyzed), keywords)


def ticker_mentions_daily(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                          now: dt.datetime = NOW, analyzed: DataFrame | None = None) -> DataFrame:
    """Per day and four-digit ticker code: posts and mentions, and how many of those posts lean each way."""
    return ops.ticker_mentions_daily(selected_rows(spark, tables_dir, window, keyword, now, analyzed=analyzed))


def author_activity(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                    now: dt.datetime = NOW, analyzed: DataFrame | None = None) -> DataFrame:
    """Per author: posts, positive and negative posts, first and last post time."""
    return ops.author_activity(selection(spark, tables_dir, window, keyword, now, analyzed))


# ---------------------------------------------------------------------------
# DuckDB statements for the default window ('all') and keyword ('').

FILTER_TIME_WINDOW_SQL = f"SELECT {', '.join(SELECTED_COLUMNS)} FROM ({ANALYZED_SQL})"
SEARCH_TITLES_SQL = FILTER_TIME_WINDOW_SQL
COUNT_POSTS_SQL = "SELECT count(*) AS total FROM post_store"
SENTIMENT_KPIS_SQL = f"""
SELECT total, positive, negative,
       positive / greatest(1, total)::DOUBLE * 100 AS positive_pct,
       negative / greatest(1, total)::DOUBLE * 100 AS negative_pct
FROM (SELECT count(*) AS total,
             count(*) FILTER (WHERE contains(sentiment_label, 'Positive')) AS positive,
             count(*) FILTER (WHERE contains(sentiment_label, 'Negative')) AS negative
      FROM ({ANALYZED_SQL}))"""
DAILY_TREND_SQL = f"""
SELECT CAST(created_at AS DATE) AS trend_day, sentiment_label, count(*) AS n FROM ({ANALYZED_SQL})
WHERE created_at IS NOT NULL AND sentiment_label IS NOT NULL GROUP BY 1, 2"""
LABEL_DISTRIBUTION_SQL = f"""
SELECT sentiment_label, n, n / sum(n) OVER () AS share FROM (
  SELECT sentiment_label, count(*) AS n FROM ({ANALYZED_SQL}) WHERE sentiment_label IS NOT NULL GROUP BY 1)"""
DETAIL_ROWS_SQL = f"""
SELECT rank, created_at, title, sentiment_label, sentiment_score, article_id, day FROM (
  SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, article_id, day)::INTEGER AS rank
  FROM ({ANALYZED_SQL})
) WHERE rank <= 20"""
TICKER_MENTIONS_DAILY_SQL = f"""
SELECT trend_day, ticker, count(*) AS posts, CAST(sum(m) AS BIGINT) AS mentions,
       count(*) FILTER (WHERE contains(sentiment_label, 'Positive')) AS positive,
       count(*) FILTER (WHERE contains(sentiment_label, 'Negative')) AS negative
FROM (SELECT trend_day, ticker, day, article_id, count(*) AS m, first(sentiment_label) AS sentiment_label
      FROM (SELECT CAST(created_at AS DATE) AS trend_day, day, article_id, sentiment_label,
                   unnest(tokens) AS ticker FROM ({ANALYZED_SQL}) WHERE created_at IS NOT NULL)
      WHERE regexp_matches(ticker, '^[0-9]{{4}}$') GROUP BY ALL)
GROUP BY trend_day, ticker"""
AUTHOR_ACTIVITY_SQL = f"""
SELECT author, count(*) AS posts, count(*) FILTER (WHERE contains(sentiment_label, 'Positive')) AS positive,
       count(*) FILTER (WHERE contains(sentiment_label, 'Negative')) AS negative,
       min(created_at) AS first_post, max(created_at) AS last_post
FROM ({ANALYZED_SQL}) WHERE author IS NOT NULL GROUP BY author"""
