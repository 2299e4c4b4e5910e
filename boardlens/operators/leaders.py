"""Opinion leaders: authors ranked by the answers their posts draw.

An answer counts more if its author is much answered too.  So an author weighs one plus a
part of the weights of those who answered, each shared out over all answers that author
gave.  Scores are weights as shares of their sum.  This is the rank of a reader who mostly
goes on from an author to one whom that author answered, and now and then to anyone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.operators.threads import discussion_posts, threaded
from boardlens.sources.store import stage

PASSED_ON = 0.85  # the part of an author's weight that goes to those the author answered
STEPS = 6  # taken before a table is written


def answers(posts: DataFrame) -> DataFrame:
    """``giver``, ``taker`` and ``n``: how often one author's reply came right after the other's post in a thread.

    Answers to oneself and those with an unknown author on either side don't count.
    """
    replies = threaded(discussion_posts(posts, "author"), "author").where("is_reply")
    return replies.select(F.col("author").alias("giver"), F.col("before.author").alias("taker")).where(
        "giver != taker").groupBy("giver", "taker").agg(F.count(F.lit(1)).alias("n"))


def weights(pairs: DataFrame, given: DataFrame, error: float) -> DataFrame:
    """``author`` and ``weight`` of those who were answered; all others weigh 1.

    After k steps a weight holds what came over at most k answers.  Once a step adds at most e to every weight,
    all that is still to come is at most e / (1 - e) of a weight, as no weight is below 1.
    """
    spark = pairs.sparkSession
    shares = stage(spark, pairs.join(given, F.col("giver") == F.col("author")).select(
        F.col("giver").alias("author"), "taker", (PASSED_ON * F.col("n") / F.col("given")).alias("share")), "shares")
    found = given.select("author").union(pairs.select("taker")).distinct().select(
        "author", F.lit(1.0).alias("weight"), F.lit(1.0).alias("added"))
    while True:
        for _ in range(STEPS):
            found = shares.join(found, "author", "left").groupBy(F.col("taker").alias("author")).agg(
                (1 + F.sum(F.col("share") * F.coalesce("weight", F.lit(1.0)))).alias("weight"),
                F.sum(F.col("share") * F.coalesce("added", F.lit(0.0))).alias("added"))
        found = stage(spark, found, "weights")
        if (found.agg(F.max("added")).first()[0] or 0) <= error / 2:
            return found.select("author", "weight")


def opinion_leaders(posts: DataFrame, error: float = 1e-4) -> DataFrame:
    """Every author who gave or received an answer: ``given``, ``received`` and ``score``.

    Scores sum to 1, and each is within error, as a share of it, of the exact one.
    """
    pairs = stage(posts.sparkSession, answers(posts), "answers")
    given = pairs.groupBy(F.col("giver").alias("author")).agg(F.sum("n").alias("given"))
    received = pairs.groupBy(F.col("taker").alias("author")).agg(F.sum("n").alias("received"))
    ranked = given.join(received, "author", "full").join(weights(pairs, given, error), "author", "left").select(
        "author", F.coalesce("given", F.lit(0)).alias("given"), F.coalesce("received", F.lit(0)).alias("received"),
        F.coalesce("weight", F.lit(1.0)).alias("weight"))
    total = ranked.agg(F.sum("weight")).first()[0]
    return ranked.select("author", "given", "received", (F.col("weight") / F.lit(total)).alias("score"))
