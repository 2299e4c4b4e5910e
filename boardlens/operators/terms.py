"""Term statistics for the word cloud and the topic trend.

Counts are occurrences over the selected posts.  Tokens are exploded and
counted with partial aggregation, so a very common term is combined inside
each task before the shuffle.  Stop words leave by an anti-join, whatever the
length of the list; Spark broadcasts a short one.

Normalization merges case variants and simple plurals under the commonest
spelling.  Collocations score adjacent pairs with Dunning's log-likelihood
ratio and promote strong pairs to two-word terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions.text import is_all_digits
from boardlens.sources.store import stage

# Dunning score above which an adjacent pair becomes a term.
COLLOCATION_THRESHOLD = 30.0
LOG_FLOOR = 1e-10
# Terms the approximate count keeps track of; its error is below 3.5 / this number of all occurrences.
TRACKED_TERMS = 10_000


def stop_table(words: DataFrame) -> DataFrame:
    """Distinct lower-cased stop words in a column ``stop``."""
    return words.select(F.lower("word").alias("stop")).distinct()


def drop_stopwords(df: DataFrame, stop: DataFrame, col: str = "term") -> DataFrame:
    """Rows of ``df`` whose ``col`` is not a stop word, ignoring case."""
    return df.join(stop, F.lower(F.col(col)) == stop["stop"], "left_anti")


def remove_stopwords(rows: DataFrame, stop: DataFrame) -> DataFrame:
    """Each row's tokens without stop words; order and repeats kept, null stays null.

    A stop list is written by hand and so is short; as a set within the filter it saves taking the rows apart.
    """
    words = [r.stop for r in stop.collect()]
    return rows.withColumn("tokens", F.filter("tokens", lambda t: ~F.lower(t).isin(words)))


def term_counts(rows: DataFrame, stop: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each exact term (per ``keys``), without digits-only tokens and stop words."""
    terms = rows.select(*keys, F.explode("tokens").alias("term")).where(~is_all_digits(F.col("term")))
    return drop_stopwords(terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n")), stop)


def _drop_last(c: Column) -> Column:
    return F.substring(c, F.lit(1), F.char_length(c) - 1)


def term_groups(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per exact term: its group (lower-case form, plurals folded into an existing singular) and spelling."""
    lower = F.lower("term")
    plural = lower.endswith("s") & ~lower.endswith("ss")
    stem = F.when(plural, _drop_last(lower)).otherwise(lower)
    df = counts.select(*keys, "term", "n", lower.alias("lower"), plural.alias("plural"), stem.alias("stem"))
    has_singular = F.max((F.col("lower") == F.col("stem")).cast("int")).over(
        Window.partitionBy(*keys, "stem")) == 1
    merged = F.col("plural") & has_singular
    return df.select(*keys, "term", "n", "lower",
                     F.when(merged | ~F.col("plural"), F.col("stem")).otherwise(F.col("lower")).alias("group"),
                     F.when(merged, _drop_last(F.col("term"))).otherwise(F.col("term")).alias("spelling"))


def commonest(df: DataFrame, keys: list[str], spelling: str = "spelling", n: str = "n") -> DataFrame:
    """Per group: the total and the spelling with the largest count, ties to the smallest in code-point order."""
    per_spelling = df.groupBy(*keys, spelling).agg(F.sum(n).alias("_n"))
    return per_spelling.groupBy(*keys).agg(
        F.min_by(F.col(spelling), F.struct(-F.col("_n"), F.col(spelling))).alias("term"),
        F.sum("_n").alias("n"))


def normalize_terms(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Case variants and simple plurals merged; one row per group with its commonest spelling."""
    groups = term_groups(counts, keys)
    return commonest(groups, [*keys, "group"]).select(*keys, "term", "n")


def _loglik(k: Column, n: Column, x: Column) -> Column:
    return k * F.log(F.greatest(x, F.lit(LOG_FLOOR))) + (n - k) * F.log(F.greatest(1 - x, F.lit(LOG_FLOOR)))


def dunning_score(c12: Column, c1: Column, c2: Column, total: Column) -> Column:
    """Dunning (1993) log-likelihood ratio of a pair; 0 when either word covers the whole text."""
    c12, c1, c2, total = (c.cast("double") for c in (c12, c1, c2, total))
    p = c2 / total
    p1 = c12 / c1
    p2 = F.try_divide(c2 - c12, total - c1)
    s = (_loglik(c12, c1, p) + _loglik(c2 - c12, total - c1, p)
         - _loglik(c12, c1, p1) - _loglik(c2 - c12, total - c1, p2))
    return F.when((total <= c1) | (total <= c2), F.lit(0.0)).otherwise(-2 * s)


def collocations(rows: DataFrame, stop: DataFrame, threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """Final word-cloud frequencies: words and promoted two-word terms with ``n > 0``.

    The selected tokens and their counts feed several branches (totals, word
    groups, pairs), so each is written once and read back rather than
    recomputed from the posts.
    """
    spark = rows.sparkSession
    rows = stage(spark, rows.select("tokens"), "tokens")
    counts = stage(spark, term_counts(rows, stop), "term-counts")
    groups = term_groups(counts)
    unigrams = commonest(groups, ["group"])
    # lower-case form of every word -> its group's standard spelling and count
    lookup = groups.select("lower", "group").distinct().join(unigrams, "group").select(
        "lower", F.col("term").alias("std"), F.col("n").alias("c"))
    total = counts.agg(F.sum("n")).first()[0] or 0

    tokens = F.filter("tokens", lambda t: ~is_all_digits(t))
    size = F.size(tokens)
    pairs = F.when(size >= 2, F.zip_with(F.slice(tokens, 1, size - 1), F.slice(tokens, 2, size - 1),
                                         lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
    adjacent = rows.select(F.explode(pairs).alias("p")).select("p.a", "p.b")
    adjacent = adjacent.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    adjacent = drop_stopwords(drop_stopwords(adjacent, stop, "a"), stop, "b")
    pair_rows = adjacent.select(F.lower("a").alias("la"), F.lower("b").alias("lb"),
                                F.concat_ws(" ", "a", "b").alias("spelling"), "n")
    pair_counts = commonest(pair_rows, ["la", "lb"])
    l1 = lookup.select(F.col("lower").alias("la"), F.col("std").alias("std1"), F.col("c").alias("c1"))
    l2 = lookup.select(F.col("lower").alias("lb"), F.col("std").alias("std2"), F.col("c").alias("c2"))
    scored = pair_counts.join(l1, "la").join(l2, "lb").withColumn(
        "score", dunning_score(F.col("n"), F.col("c1"), F.col("c2"), F.lit(total)))
    promoted = scored.where(F.col("score") > threshold).select("term", "n", "std1", "std2")

    used = (promoted.select(F.col("std1").alias("term"), "n")
            .unionByName(promoted.select(F.col("std2").alias("term"), "n"))
            .groupBy("term").agg(F.sum("n").alias("used")))
    words = (unigrams.join(used, "term", "left")
             .select("term", (F.col("n") - F.coalesce("used", F.lit(0))).alias("n"), F.lit(False).alias("is_pair")))
    return words.unionByName(promoted.select("term", "n", F.lit(True).alias("is_pair"))).where(F.col("n") > 0)


def top_k(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest counts with rank and weight relative to the largest; a top-k, not a full sort."""
    order = [F.col("n").desc(), F.col("term").asc()]
    top = counts.orderBy(*order).limit(k)
    whole = Window.partitionBy(F.lit(0))
    return top.select(F.row_number().over(whole.orderBy(*order)).alias("rank"), "term", "n",
                      (F.col("n") / F.max("n").over(whole)).alias("weight"))


def approx_top_terms(rows: DataFrame, stop: DataFrame, k: int = 80, tracked: int = TRACKED_TERMS) -> DataFrame:
    """The ``k`` most frequent terms from a frequent-items sketch per task, merged; the vocabulary is never shuffled.

    Estimates differ from exact counts by at most ``3.5 / tracked`` of all
    occurrences, and terms never seen are never reported.
    """
    terms = rows.select(F.explode("tokens").alias("term")).where(~is_all_digits(F.col("term")))
    top = drop_stopwords(terms, stop).agg(F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top"))
    return top_k(top.select(F.inline("top")).select(F.col("item").alias("term"), F.col("count").alias("n")), k)


def top_terms_per_group(counts: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Rank terms within each group; the rank filter is applied before the shuffle where Spark can."""
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)


def mood_shifts(posts: DataFrame, stop: DataFrame) -> DataFrame:
    """How each term's share of negative posts moved between two periods, for terms found in both.

    posts has ``tokens``, ``negative`` and ``now`` (later period or earlier).  A term, in lower case, counts once
    for each post.  ``z`` is the two-proportion z score of ``shift``; it is null if all or none of the posts are
    negative.
    """
    spoken = F.array_distinct(F.transform("tokens", lambda t: F.lower(t)))
    terms = posts.select("now", "negative", F.explode(spoken).alias("term")).where(~is_all_digits(F.col("term")))
    now, negative = F.col("now"), F.col("negative")
    counts = drop_stopwords(terms.groupBy("term").agg(
        F.count_if(now).alias("posts_now"), F.count_if(now & negative).alias("negative_now"),
        F.count_if(~now).alias("posts_before"), F.count_if(~now & negative).alias("negative_before")), stop)
    p = F.expr("(negative_now + negative_before) / (posts_now + posts_before)")
    shifts = counts.where("posts_now > 0 and posts_before > 0").withColumn(
        "shift", F.expr("negative_now / posts_now - negative_before / posts_before"))
    return shifts.withColumn("z", F.when((p > 0) & (p < 1), F.col("shift") / F.sqrt(
        p * (1 - p) * F.expr("1 / posts_now + 1 / posts_before"))))
