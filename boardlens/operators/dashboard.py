"""Monitoring-dashboard panels over analyzed rows.

Filters are plain predicates, so they reach the Parquet scan.  Headline
figures are one global aggregate (partial counts per task, one tiny final
merge), never a collect of the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOWS = {"all": None, "24h": dt.timedelta(days=1), "7d": dt.timedelta(days=7), "30d": dt.timedelta(days=30)}

KPI_COLUMNS = ["total", "positive", "negative", "positive_pct", "negative_pct"]


def filter_time_window(df: DataFrame, window: str, now: dt.datetime) -> DataFrame:
    """Rows with ``created_at >= now - window``; 'all' keeps every row, nulls included."""
    if window not in WINDOWS:
        raise ValueError(f"window must be one of {sorted(WINDOWS)}")
    span = WINDOWS[window]
    if span is None:
        return df
    start = (now - span).strftime("%Y-%m-%d %H:%M:%S.%f")
    return df.where(F.col("created_at") >= F.lit(start).cast("timestamp_ntz"))


def title_matches(keyword: str) -> Column:
    """Case-insensitive regular-expression search of the title; '' matches every row."""
    if keyword == "":
        return F.lit(True)
    return F.coalesce(F.col("title").rlike(f"(?iu){keyword}"), F.lit(False))


def search_titles(df: DataFrame, keyword: str) -> DataFrame:
    if keyword == "":
        return df
    return df.where(title_matches(keyword))


def _kpi_exprs(selected: Column) -> list[Column]:
    total = F.count_if(selected)
    pos = F.count_if(selected & F.coalesce(F.col("sentiment_label").contains("Positive"), F.lit(False)))
    neg = F.count_if(selected & F.coalesce(F.col("sentiment_label").contains("Negative"), F.lit(False)))
    return [total, pos, neg]


def with_percentages(df: DataFrame) -> DataFrame:
    denom = F.greatest(F.lit(1), F.col("total")).cast("double")
    return df.select(*[c for c in df.columns if c not in KPI_COLUMNS], "total", "positive", "negative",
                     (F.col("positive") / denom * 100).alias("positive_pct"),
                     (F.col("negative") / denom * 100).alias("negative_pct"))


def sentiment_kpis(df: DataFrame) -> DataFrame:
    """One row: total, positive, negative and their unrounded percentages of max(1, total)."""
    total, pos, neg = _kpi_exprs(F.lit(True))
    return with_percentages(df.agg(total.alias("total"), pos.alias("positive"), neg.alias("negative")))


def count_posts(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total"))


def keyword_kpis(df: DataFrame, keywords: list[str]) -> DataFrame:
    """Headline figures per keyword: every post names the keywords its title matches, and these are counted.

    Each keyword is a pattern of its own in the plan, so that Java compiles it once and not for every title.
    """
    watched = df.sparkSession.createDataFrame([(k,) for k in dict.fromkeys(keywords)], "keyword string")
    matching = F.array_compact(F.array(*(F.when(F.lit(k == "") | title_matches(k), F.lit(k)) for k in dict.fromkeys(keywords))))
    found = df.select("sentiment_label", F.explode(matching.cast("array<string>")).alias("keyword"))
    total, pos, neg = _kpi_exprs(F.lit(True))
    counts = found.groupBy("keyword").agg(total.alias("total"), pos.alias("positive"), neg.alias("negative"))
    return with_percentages(watched.join(counts, "keyword", "left").fillna(0, ["total", "positive", "negative"]))


def daily_trend(df: DataFrame) -> DataFrame:
    """Rows per calendar day of ``created_at`` and label, no zero fill, ordered by day then label."""
    keyed = df.where(F.col("created_at").isNotNull() & F.col("sentiment_label").isNotNull())
    return (keyed.groupBy(F.to_date("created_at").alias("trend_day"), "sentiment_label")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy("trend_day", "sentiment_label"))


def label_distribution(df: DataFrame) -> DataFrame:
    """Count and share of each non-null label, largest first.

    The share's denominator is a window over the aggregated rows, one per
    distinct label, so it never moves article rows.
    """
    counts = (df.where(F.col("sentiment_label").isNotNull())
              .groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("n")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select("sentiment_label", "n", share.alias("share")).orderBy(F.desc("n"), "sentiment_label")


def newest_order() -> list[Column]:
    return [F.col("created_at").desc_nulls_last(), F.col("article_id").asc(), F.col("day").asc()]


def newest_rows(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest rows with their rank; a top-k, so only ``n`` rows per task leave the scan."""
    top = df.orderBy(*newest_order()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*newest_order())))


def detail_rows(df: DataFrame, n: int = 20) -> DataFrame:
    return newest_rows(df, n).select("rank", "created_at", "title", "sentiment_label", "sentiment_score",
                                     "article_id", "day")


TICKER = "^[0-9]{4}$"


def _label_counts(selected: Column) -> list[Column]:
    pos = F.count_if(selected & F.coalesce(F.col("sentiment_label").contains("Positive"), F.lit(False)))
    neg = F.count_if(selected & F.coalesce(F.col("sentiment_label").contains("Negative"), F.lit(False)))
    return [pos.alias("positive"), neg.alias("negative")]


def ticker_mentions_daily(df: DataFrame) -> DataFrame:
    """Per calendar day and four-digit ticker code: posts mentioning it, mentions, and their sentiment.

    Mentions are first counted per post, so a post counts once per ticker in
    the daily figures; both steps combine map-side.
    """
    dated = df.where(F.col("created_at").isNotNull()).select(
        "day", "article_id", F.to_date("created_at").alias("trend_day"), "sentiment_label",
        F.explode_outer("tokens").alias("ticker"))
    per_post = (dated.where(F.col("ticker").rlike(TICKER))
                .groupBy("trend_day", "ticker", "day", "article_id")
                .agg(F.count(F.lit(1)).alias("m"), F.first("sentiment_label").alias("sentiment_label")))
    return per_post.groupBy("trend_day", "ticker").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("m").alias("mentions"), *_label_counts(F.lit(True)))


def author_activity(df: DataFrame) -> DataFrame:
    """Per author: posts, how many lean positive or negative, and the first and last post times."""
    return df.where(F.col("author").isNotNull()).groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"), *_label_counts(F.lit(True)),
        F.min("created_at").alias("first_post"), F.max("created_at").alias("last_post"))
