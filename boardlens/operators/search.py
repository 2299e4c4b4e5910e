"""Full-text search for many watched texts at once, ranked by relevance (BM25)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions.text import WS

SATURATION = 1.2  # how soon further occurrences of a word stop to matter
LENGTH_SHARE = 0.75  # how much long posts are held back


def search_posts(posts: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k most relevant posts for each distinct ``query``: ``query, rank, day, article_id, score``.

    posts has ``day``, ``article_id`` and ``tokens``.  A query's words are its parts between blanks; they match whole
    tokens, ignoring case.  Only occurrences of watched words are shuffled, already added up for each post.
    """
    texts = queries.select("query").distinct()
    words = texts.select("query", F.explode(F.array_distinct(F.split(F.lower("query"), f"[{WS}]+"))).alias("word"))
    words = words.where("word <> ''")
    size = F.size("tokens")
    whole = posts.agg(F.count(F.lit(1)).alias("all_posts"), F.avg(size).alias("mean_size"))
    found = posts.select("day", "article_id", size.alias("size"), F.explode("tokens").alias("token")).select(
        "day", "article_id", "size", F.lower("token").alias("word")).join(
        words.select("word").distinct(), "word", "left_semi").groupBy("word", "day", "article_id", "size").agg(
        F.count(F.lit(1)).alias("f"))
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("p"))
    rarity = F.log(1 + (F.col("all_posts") - F.col("p") + 0.5) / (F.col("p") + 0.5))
    held = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / F.col("mean_size"))
    score = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + held)
    # A query's words are added up in their order, so that equal posts get equal scores.
    scored = found.join(spread, "word").crossJoin(F.broadcast(whole)).select(  # whole is a single row
        "word", "day", "article_id", score.alias("score")).join(words, "word").groupBy("query", "day", "article_id").agg(
        F.aggregate(F.array_sort(F.collect_list(F.struct("word", "score"))), F.lit(0.0),
                    lambda total, part: total + part["score"]).alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.desc("day"), "article_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query", "rank", "day", "article_id", "score")
