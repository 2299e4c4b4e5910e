"""Scraped items on their way into the day-keyed article store.

* ``validate_items`` tags each item with the first rule the store would
  refuse it for, instead of failing the run.
* ``collapse_versions`` reduces re-scraped versions to one row per key.
* ``merge_into_store`` is the upsert: stored rows and new items are unioned
  as versions and reduced by one aggregation per ``(day, article_id)``.

Both reductions are ``min_by`` / ``max_by`` aggregates, which Spark combines
map-side before the shuffle, so a thread re-scraped thousands of times sends
one partial row per task rather than all of its versions to a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.schemas import STORE_COLUMNS

# Column limits of the store (characters); longer values are rejected.
MAX_ID, MAX_TITLE, MAX_AUTHOR, MAX_PUSH = 50, 255, 100, 10

KEY = ["day", "article_id"]
FIRST_WINS = ["author", "created_at", "url", "content"]
LAST_WINS = ["title", "push_count"]

_TIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
_DATE_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def parse_item_time(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` as a zone-free timestamp; anything else, or an impossible date, gives null."""
    part = [F.regexp_extract(text, _TIME_TEXT, i).cast("int") for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5].cast("decimal(16,6)"))
    return F.when(text.rlike(_TIME_TEXT), ts)


def parse_item_date(text: Column) -> Column:
    """``YYYY-MM-DD`` as a date; anything else gives null."""
    part = [F.regexp_extract(text, _DATE_TEXT, i).cast("int") for i in range(1, 4)]
    ts = F.try_make_timestamp_ntz(part[0], part[1], part[2], F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    return F.when(text.rlike(_DATE_TEXT), F.to_date(ts))


def reject_reason(created_at: Column) -> Column:
    """The first store rule an item breaks, or null."""
    return (F.when(F.col("article_id").isNull(), F.lit("null_id"))
            .when(F.char_length("article_id") > MAX_ID, F.lit("long_id"))
            .when(F.coalesce(F.char_length("title"), F.lit(0)) > MAX_TITLE, F.lit("long_title"))
            .when(F.coalesce(F.char_length("author"), F.lit(0)) > MAX_AUTHOR, F.lit("long_author"))
            .when(F.coalesce(F.char_length("push_count"), F.lit(0)) > MAX_PUSH, F.lit("long_push"))
            .when(created_at.isNull(), F.lit("no_time")))


def validate_items(items: DataFrame) -> DataFrame:
    """Items with ``reject_reason`` and, for accepted rows, ``created_at`` and ``day``."""
    ts = parse_item_time(F.col("date"))
    tagged = items.withColumn("reject_reason", reject_reason(ts))
    ok = F.col("reject_reason").isNull()
    return (tagged.withColumn("created_at", F.when(ok, ts))
            .withColumn("day", F.when(ok, F.to_date(ts))))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNotNull())


def partition_days(items: DataFrame, as_of: dt.date) -> DataFrame:
    """The storage day each item is routed to: the date part of ``date`` if real, else ``as_of``."""
    day = F.coalesce(parse_item_date(F.substring_index(F.col("date"), " ", 1)), F.lit(as_of))
    return items.select("ingest_seq", day.alias("day"), F.date_format(day, "yyyyMMdd").alias("table_suffix"))


def unique_deliveries(items: DataFrame) -> DataFrame:
    """One row per ``ingest_seq``; a delivery seen twice is an exact copy."""
    return items.dropDuplicates(["ingest_seq"])


def collapse_versions(valid: DataFrame) -> DataFrame:
    """One row per key: last title and push count, first of everything else, sequence range and version count."""
    # Repeats are exact copies, so only the count has to leave them out; it reads no post bodies.
    counts = valid.select(*KEY, "ingest_seq").distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_versions"))
    agg = valid.groupBy(*KEY).agg(
        F.max_by(F.struct(*LAST_WINS), "ingest_seq").alias("last"),
        F.min_by(F.struct(*FIRST_WINS), "ingest_seq").alias("first"),
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
    )
    return agg.join(counts, KEY).select(
        "article_id", "last.title", "first.author", "first.created_at", "last.push_count", "first.url",
        "first.content", "day", "first_seq", "last_seq", "n_versions")


def merge_into_store(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """Merge valid items into stored rows of the same days; one row per key of either side.

    A stored row is one version ordered by ``first_seq`` for first-wins
    fields and by ``last_seq`` for last-wins fields; items are ordered by
    ``ingest_seq`` and ignored at or below their key's stored ``last_seq``.
    Because a stored row wins every tie and precedes every item for the
    first-wins fields, that rule needs no join: a stale item can never win.
    Items that share an ``ingest_seq`` are ordered by title and push count.

    Besides the store columns the result carries ``_stored`` (the key was
    stored before), ``_changed`` (title or push count differ from the stored
    values, nulls compared as values) and ``_touched`` (at least one item
    carried the key).
    """
    s = stored.select(*KEY, F.lit(1).alias("_stored"), F.col("first_seq").alias("_first"),
                      F.col("last_seq").alias("_last"), *LAST_WINS, *FIRST_WINS)
    i = valid.select(*KEY, F.lit(0).alias("_stored"), F.col("ingest_seq").alias("_first"),
                     F.col("ingest_seq").alias("_last"), *LAST_WINS, *FIRST_WINS)
    first_order = F.struct(1 - F.col("_stored"), F.col("_first"))
    agg = s.unionByName(i).groupBy(*KEY).agg(
        F.max("_stored").alias("_stored"),
        F.min("_stored").alias("_item_free"),
        F.max_by(F.struct(*LAST_WINS), F.struct("_last", "_stored", *LAST_WINS)).alias("last"),
        F.max_by(F.struct(*LAST_WINS), F.col("_stored")).alias("before"),
        F.min_by(F.struct(*FIRST_WINS), first_order).alias("first"),
        F.min_by(F.col("_first"), first_order).alias("first_seq"),
        F.max("_last").alias("last_seq"),
    )
    changed = ~(F.col("last.title").eqNullSafe(F.col("before.title"))
                & F.col("last.push_count").eqNullSafe(F.col("before.push_count")))
    return agg.select("article_id", "last.title", "first.author", "first.created_at", "last.push_count",
                      "first.url", "first.content", "day", "first_seq", "last_seq",
                      (F.col("_stored") == 1).alias("_stored"),
                      ((F.col("_stored") == 1) & changed).alias("_changed"),
                      (F.col("_item_free") == 0).alias("_touched"))


def merge_with_analysis(stored: DataFrame, valid: DataFrame, known: DataFrame) -> DataFrame:
    """``merge_into_store`` of a store without repeated keys, which also brings each post's ``known`` analysis along.

    Items are first reduced to one row per key.  Then all three tables are dealt out by ranges of the key, so
    posts move once and come out in order of their days.  Besides the store columns and the columns of
    ``known`` as a struct, null for posts without, the result has ``change``: added, updated or null.
    """
    versions = valid.groupBy(*KEY).agg(
        F.max_by(F.struct(*LAST_WINS), F.struct("ingest_seq", *LAST_WINS)).alias("last"),
        F.min_by(F.struct(*FIRST_WINS), "ingest_seq").alias("first"),
        F.min("ingest_seq").alias("first_seq"), F.max("ingest_seq").alias("last_seq"))
    old = stored.select(*KEY, F.struct(F.struct(*LAST_WINS).alias("last"), F.struct(*FIRST_WINS).alias("first"),
                                       "first_seq", "last_seq").alias("old"))
    new = versions.select(*KEY, F.struct("last", "first", "first_seq", "last_seq").alias("new"))
    known = known.select(*KEY, F.struct(*[c for c in known.columns if c not in KEY]).alias("known"))
    sides = old.unionByName(new, allowMissingColumns=True).unionByName(known, allowMissingColumns=True)
    rows = sides.repartitionByRange(*KEY).groupBy(*KEY).agg(
        *[F.first(side, ignorenulls=True).alias(side) for side in ("old", "new", "known")])
    is_new = F.col("old").isNull()
    newer = is_new | F.coalesce(F.col("new.last_seq") > F.col("old.last_seq"), F.lit(False))
    rows = rows.where("old is not null or new is not null").select(
        *KEY, "old", "known", F.when(newer, F.col("new.last")).otherwise(F.col("old.last")).alias("last"),
        F.when(is_new, F.col("new.first")).otherwise(F.col("old.first")).alias("first"),
        F.coalesce("old.first_seq", "new.first_seq").alias("first_seq"),
        F.greatest("old.last_seq", "new.last_seq").alias("last_seq"))
    change = F.when(is_new, "added").when(~F.col("last").eqNullSafe(F.col("old.last")), "updated")
    return rows.select("article_id", "last.title", "first.author", "first.created_at", "last.push_count", "first.url",
                       "first.content", "day", "first_seq", "last_seq", "known", change.alias("change"))


def store_columns(df: DataFrame) -> DataFrame:
    return df.select(*STORE_COLUMNS)
