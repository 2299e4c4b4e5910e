"""Word-cloud and topic jobs over the dashboard's selected posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.operators import terms as ops
from boardlens.operators import bursts, search, vocabulary
from boardlens.operators.analyze import RECENT_DAYS, analyze, recent_days
from boardlens.plans.dashboard import selected_rows
from boardlens.plans.cleaning import clean_posts
from boardlens.plans.defaults import AS_OF, NOW
from boardlens.plans.enrich import (ANALYZED_SQL, STOPWORDS_SQL, analyzed_rows, load_stopwords, load_user_dictionary,
                                    segment_posts_library, store_segmenter)
from boardlens.sources.store import stage
from boardlens.sources.tables import read_table, spread

TOP_TERMS = 80
DAILY_TOP = 10


def stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.stop_table(load_stopwords(spark, tables_dir))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each analyzed post's tokens without stop words (ignoring case); the stored tokens are not changed."""
    rows = analyzed_rows(spark, tables_dir).select("article_id", "day", "tokens")
    return ops.remove_stopwords(rows, stopwords(spark, tables_dir))


def term_counts(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                now: dt.datetime = NOW, analyzed: DataFrame | None = None) -> DataFrame:
    """Occurrences of each exact term over the selected posts, stop words and numbers removed."""
    rows = selected_rows(spark, tables_dir, window, keyword, now, analyzed=analyzed)
    return ops.term_counts(rows, stopwords(spark, tables_dir))


def normalize_terms(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                    now: dt.datetime = NOW, analyzed: DataFrame | None = None) -> DataFrame:
    """Term counts with case variants and simple plurals merged under the commonest spelling."""
    return ops.normalize_terms(term_counts(spark, tables_dir, window, keyword, now, analyzed=analyzed))


def collocations(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                 now: dt.datetime = NOW, analyzed: DataFrame | None = None) -> DataFrame:
    """Word-cloud frequencies: words and strongly associated pairs promoted to terms."""
    rows = selected_rows(spark, tables_dir, window, keyword, now, analyzed=analyzed)
    return ops.collocations(rows, stopwords(spark, tables_dir))


def top_terms(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
              now: dt.datetime = NOW, k: int = TOP_TERMS, analyzed: DataFrame | None = None) -> DataFrame:
    """The word cloud's data: the 80 most frequent terms and their relative weights."""
    return ops.top_k(collocations(spark, tables_dir, window, keyword, now, analyzed=analyzed), k)


def approx_top_terms(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                     now: dt.datetime = NOW, k: int = TOP_TERMS, analyzed: DataFrame | None = None) -> DataFrame:
    """The 80 most frequent terms estimated from a sketch, never counting the whole vocabulary."""
    rows = selected_rows(spark, tables_dir, window, keyword, now, analyzed=analyzed)
    return ops.approx_top_terms(rows, stopwords(spark, tables_dir), k)


def term_trend_daily(spark: SparkSession, tables_dir: str, window: str = "all", keyword: str = "",
                     now: dt.datetime = NOW, k: int = DAILY_TOP, analyzed: DataFrame | None = None) -> DataFrame:
    """Each day's ten most frequent normalized terms among the selected posts."""
    rows = selected_rows(spark, tables_dir, window, keyword, now, analyzed=analyzed)
    dated = rows.where(F.col("created_at").isNotNull()).withColumn("trend_day", F.to_date("created_at"))
    counts = ops.term_counts(dated, stopwords(spark, tables_dir), keys=("trend_day",))
    normalized = ops.normalize_terms(counts, keys=("trend_day",))
    return ops.top_terms_per_group(normalized, ["trend_day"], k).select("trend_day", "rank", "term", "n")


def topic_mood_shifts(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                      analyzed: DataFrame | None = None) -> DataFrame:
    """Terms of this week's and last week's posts, and how their share of negative posts moved."""
    rows = analyzed if analyzed is not None else read_table(spark, tables_dir, "post_store")
    rows = recent_days(rows, as_of, 2 * RECENT_DAYS)
    if analyzed is None:
        rows = analyze(spread(rows), store_segmenter(spark, tables_dir))
    this_week = F.col("day") > F.lit(as_of - dt.timedelta(days=RECENT_DAYS))
    posts = rows.select("tokens", this_week.alias("now"),
                        F.coalesce(F.col("sentiment_label") == "Negative", F.lit(False)).alias("negative"))
    return ops.mood_shifts(stage(spark, posts, "two-weeks"), stopwords(spark, tables_dir))


def rising_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days in which clearly more posts than usual use a term; steadily frequent terms stay out."""
    posts = stage(spark, segment_posts_library(spark, tables_dir).select("day", "tokens"), "segmented")
    return bursts.rising_terms(posts, stopwords(spark, tables_dir))


def search_posts(spark: SparkSession, tables_dir: str, queries: list[str] | None = None, k: int = 10) -> DataFrame:
    """The most relevant posts for each watched text; by default every word of the user dictionary is watched."""
    posts = stage(spark, segment_posts_library(spark, tables_dir), "segmented")
    watched = (load_user_dictionary(spark, tables_dir).select(F.col("word").alias("query")) if queries is None
               else spark.createDataFrame([(q,) for q in queries], "query string"))
    return search.search_posts(posts, watched, k)


def suggest_dictionary_words(spark: SparkSession, tables_dir: str, least_count: int = 20, least_cohesion: float = 10,
                             least_freedom: float = 2) -> DataFrame:
    """Character sequences that posts use like words and the user dictionary lacks."""
    words = vocabulary.word_candidates(clean_posts(spark, tables_dir), "clean_content", least_count, least_cohesion,
                                       least_freedom)
    return words.join(load_user_dictionary(spark, tables_dir).select("word"), "word", "left_anti")


# ---------------------------------------------------------------------------
# DuckDB statements for the default selection (all posts).

_STOP_LOWER = f"SELECT DISTINCT lower(word) AS stop FROM ({STOPWORDS_SQL})"
REMOVE_STOPWORDS_SQL = f"""
SELECT article_id, day,
       CASE WHEN tokens IS NULL THEN NULL ELSE list_filter(tokens, lambda t: NOT list_contains(stops, lower(t))) END
         AS tokens
FROM ({ANALYZED_SQL}) a, (SELECT coalesce(list(stop), []) AS stops FROM ({_STOP_LOWER})) s"""
_KEPT_SQL = f"""
SELECT * FROM (SELECT created_at, unnest(tokens) AS term FROM ({ANALYZED_SQL}))
WHERE NOT regexp_matches(term, '^[0-9]+$') AND lower(term) NOT IN (SELECT stop FROM ({_STOP_LOWER}))"""
TERM_COUNTS_SQL = f"SELECT term, count(*) AS n FROM ({_KEPT_SQL}) GROUP BY term"


def _normalized_sql(counts: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}, stem" if keys else "PARTITION BY stem"
    return f"""
SELECT {k}arg_min(spelling, (-sn, spelling)) AS term, CAST(sum(sn) AS BIGINT) AS n FROM (
  SELECT {k}grp, spelling, CAST(sum(n) AS BIGINT) AS sn FROM (
    SELECT {k}n, CASE WHEN plural AND has_singular THEN stem WHEN plural THEN low ELSE stem END AS grp,
           CASE WHEN plural AND has_singular THEN left(term, length(term) - 1) ELSE term END AS spelling
    FROM (SELECT *, max(CASE WHEN low = stem THEN 1 ELSE 0 END) OVER ({part}) = 1 AS has_singular FROM (
      SELECT *, lower(term) AS low,
             lower(term) LIKE '%s' AND lower(term) NOT LIKE '%ss' AS plural,
             CASE WHEN lower(term) LIKE '%s' AND lower(term) NOT LIKE '%ss'
                  THEN left(lower(term), length(lower(term)) - 1) ELSE lower(term) END AS stem
      FROM ({counts}))))
  GROUP BY {k}grp, spelling)
GROUP BY {k}grp"""


NORMALIZE_TERMS_SQL = _normalized_sql(TERM_COUNTS_SQL)
TERM_TREND_DAILY_SQL = f"""
SELECT trend_day, rank, term, n FROM (
  SELECT *, row_number() OVER (PARTITION BY trend_day ORDER BY n DESC, term)::INTEGER AS rank FROM (
    {_normalized_sql(f"SELECT CAST(created_at AS DATE) AS trend_day, term, count(*) AS n FROM ({_KEPT_SQL}) "
                     f"WHERE created_at IS NOT NULL GROUP BY 1, 2", "trend_day")}))
WHERE rank <= 10"""
TOPIC_MOOD_SHIFTS_SQL = f"""
SELECT term, posts_now, negative_now, posts_before, negative_before, shift,
       CASE WHEN p > 0 AND p < 1 THEN shift / sqrt(p * (1 - p) * (1 / posts_now + 1 / posts_before)) END AS z
FROM (
  SELECT *, negative_now / posts_now - negative_before / posts_before AS shift,
         (negative_now + negative_before) / (posts_now + posts_before) AS p
  FROM (
    SELECT term, count(*) FILTER (WHERE now) AS posts_now, count(*) FILTER (WHERE now AND negative) AS negative_now,
           count(*) FILTER (WHERE NOT now) AS posts_before,
           count(*) FILTER (WHERE NOT now AND negative) AS negative_before
    FROM (SELECT DISTINCT day, article_id, day > DATE '2026-06-03' - INTERVAL 7 DAY AS now,
                 sentiment_label = 'Negative' AS negative, lower(unnest(tokens)) AS term
          FROM ({ANALYZED_SQL}) WHERE day BETWEEN DATE '2026-06-03' - INTERVAL 13 DAY AND DATE '2026-06-03')
    WHERE NOT regexp_matches(term, '^[0-9]+$') AND term NOT IN (SELECT stop FROM ({_STOP_LOWER}))
    GROUP BY term)
  WHERE posts_now > 0 AND posts_before > 0)"""
