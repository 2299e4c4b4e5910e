"""Turn stored articles into analyzed rows: cleaned text, tokens and a sentiment label."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.functions.text import clean_content
from boardlens.operators.sentiment import lexicon_sentiment
from boardlens.schemas import STORE_COLUMNS

RECENT_DAYS = 7
ANALYSIS = ["clean_content", "tokens", "sentiment_label", "sentiment_score"]


def recent_days(store: DataFrame, as_of: dt.date, days: int = RECENT_DAYS) -> DataFrame:
    """Store rows of ``as_of`` and the ``days - 1`` days before it; a filter on the partition column."""
    start = as_of - dt.timedelta(days=days - 1)
    return store.where(F.col("day").between(F.lit(start), F.lit(as_of)))


def analyze(store: DataFrame, segment: Callable[[Column], Column],
            sentiment: Callable[[Column], Column] = lexicon_sentiment) -> DataFrame:
    """Add ``clean_content``, ``tokens``, ``sentiment_label`` and ``sentiment_score`` to store rows.

    Every step is per row, so a filter on the result is pushed below it and
    only the columns a query reads are computed.
    """
    cleaned = store.select(*STORE_COLUMNS, clean_content(F.col("content")).alias("clean_content"))
    scored = cleaned.select("*", segment(F.col("clean_content")).alias("tokens"),
                            sentiment(F.col("clean_content")).alias("_sentiment"))
    return scored.select(*STORE_COLUMNS, "clean_content", "tokens",
                         F.col("_sentiment.sentiment_label").alias("sentiment_label"),
                         F.col("_sentiment.sentiment_score").alias("sentiment_score"))


def analyze_unknown(posts: DataFrame, segment: Callable[[Column], Column],
                    sentiment: Callable[[Column], Column] = lexicon_sentiment) -> DataFrame:
    """Analyze the posts whose ``known`` struct is null; the others' analysis is taken from it."""
    unknown = F.col("known").isNull()
    cleaned = posts.withColumn("_clean", F.when(unknown, clean_content(F.col("content"))))
    scored = cleaned.withColumns({"_tokens": F.when(unknown, segment(F.col("_clean"))),
                                  "_sentiment": F.when(unknown, sentiment(F.col("_clean")))})
    found = ["_clean", "_tokens", "_sentiment.sentiment_label", "_sentiment.sentiment_score"]
    return scored.select(*posts.drop("known").columns, *[
        F.when(unknown, F.col(new)).otherwise(F.col(f"known.{name}")).alias(name) for name, new in zip(ANALYSIS, found)])
