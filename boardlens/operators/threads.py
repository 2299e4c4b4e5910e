"""Discussions: posts and the replies that follow them, and how a discussion's mood turned.

A reply carries its post's title with ``Re:`` before it.  The same title may be used
again, so a reply belongs to the latest earlier post of that title.  One title may hold
a large share of all posts.  So posts are dealt out by ranges of title and time, each
task numbers the threads it sees, and what a task has to know of the ones before it,
how many threads a title had and its last post, is added from a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions.text import WS, strip_ws
from boardlens.sources.store import stage

LEADING_RE = rf"^(?:[{WS}]*[Rr][Ee]:)+"


def discussion_posts(posts: DataFrame, *more: str) -> DataFrame:
    """``topic``, ``article_id``, ``created_at``, ``label``, ``is_reply`` and more columns of the posts.

    A post stored on several days counts once.
    """
    once = posts.where("title is not null and created_at is not null").groupBy("article_id").agg(
        F.min_by(F.struct("title", "created_at", "sentiment_label", *more), F.struct("created_at", "day")).alias("p"))
    title = F.col("p.title")
    return once.select(strip_ws(F.regexp_replace(title, LEADING_RE, "")).alias("topic"), "article_id", "p.created_at",
                       F.col("p.sentiment_label").alias("label"), title.rlike(LEADING_RE).alias("is_reply"),
                       *(F.col(f"p.{name}") for name in more))


def threaded(posts: DataFrame, carried: str = "label") -> DataFrame:
    """Add ``thread_no`` and ``before``, with one column of the post just before in its topic (null struct for the first)."""
    order = ["topic", "created_at", "article_id"]
    dealt = stage(posts.sparkSession, posts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "by-topic").withColumn("task", F.shiftright("place", 33))
    own = F.struct(carried)
    opened = F.count_if(~F.col("is_reply"))
    here = Window.partitionBy("topic", "task").orderBy("place")
    rows = dealt.withColumns({"opened": opened.over(here), "near": F.lag(own).over(here)})
    runs = dealt.groupBy("topic", "task").agg(opened.alias("n"), F.max_by(own, "place").alias("last"))
    tasks = Window.partitionBy("topic").orderBy("task")
    runs = runs.select("topic", "task", F.lag("last").over(tasks).alias("far"),
                       (F.sum("n").over(tasks) - F.col("n")).alias("earlier"))
    return rows.join(runs, ["topic", "task"]).withColumns({
        "thread_no": F.col("opened") + F.col("earlier"), "before": F.coalesce("near", "far")})


def discussion_threads(posts: DataFrame) -> DataFrame:
    """One row per thread of each topic, numbered from 1; replies before a topic's first post are thread 0.

    ``turns`` counts the replies labelled differently from the post just before them in the thread.
    """
    rows = threaded(discussion_posts(posts))
    reply, label = F.col("is_reply"), F.col("label")
    turned = reply & F.col("before").isNotNull() & ~label.eqNullSafe(F.col("before.label"))
    opener = F.max(F.when(~reply, F.struct("article_id", "label")))
    return rows.groupBy("topic", "thread_no").agg(
        opener["article_id"].alias("opener_id"), opener["label"].alias("opener_label"), F.count_if(reply).alias("replies"),
        F.count_if(reply & (label == "Positive")).alias("positive"), F.count_if(reply & (label == "Negative")).alias("negative"),
        F.count_if(turned).alias("turns"), F.max("created_at").alias("last_at"))
