"""The collection walk over stored index pages, as Spark joins.

A crawl starts at its newest index page (``page_seq`` 0) and moves to the
previous page while the current one lists a post dated on or after the
target day.  Each page has at most one previous link, so the walk is a chain;
it is computed by doubling the number of steps known from every page, so a walk
of a thousand pages takes about ten rounds of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.functions.crawl import (article_id_from_url, default_push_count, header_time, list_date,
                                       resolve_url)
from boardlens.operators.items import validate_items
from boardlens.sources.store import stage


def first_fetches(pages: DataFrame, host: str) -> DataFrame:
    """``crawl_id``, ``url`` and ``page_id`` of the earliest fetch of each URL of ``host`` within a crawl."""
    return on_host(pages, host).groupBy("crawl_id", "url").agg(
        F.min_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))


def on_host(pages: DataFrame, host: str) -> DataFrame:
    return pages.where(F.lower(F.try_parse_url(F.col("url"), F.lit("HOST"))) == host.lower())


def keep_pages(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """Pages whose ``page_id`` is wanted; a shuffled hash semi-join moves their HTML once and never sorts it."""
    return pages.join(wanted.select("page_id").hint("shuffle_hash"), "page_id", "left_semi")


def scan_board_pages(pages: DataFrame, host: str) -> DataFrame:
    """Pages of ``host`` (any case), keeping the earliest fetch of each URL within a crawl.

    The earliest fetch is found on key columns alone.
    """
    return keep_pages(on_host(pages, host), first_fetches(pages, host))


def index_rows(parsed_index: DataFrame) -> DataFrame:
    """One row per listed post of the parsed index pages, in document order."""
    return (parsed_index.select("page_id", "crawl_id", "page_seq", "page_url", "prev_href",
                                F.explode("rows").alias("r"))
            .select("page_id", "crawl_id", "page_seq", "page_url", "r.row_no", "r.has_link", "r.href",
                    "r.title", "r.author", "r.date_text", "r.push_text", "prev_href"))


def linked_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("has_link"))


def with_list_dates(rows: DataFrame, runs: DataFrame, nearest_year: bool = False) -> DataFrame:
    dated = rows.join(runs.select("crawl_id", "target_day"), "crawl_id", "left")
    return dated.withColumn("list_date", list_date(F.col("date_text"), F.col("target_day"), nearest_year))


def page_frontier(parsed_index: DataFrame, runs: DataFrame, nearest_year: bool = False) -> DataFrame:
    """Per readable index page: whether the walk continues, and the previous page's absolute URL.

    The test runs over the page's row array, so it needs no grouping shuffle.
    """
    p = parsed_index.join(runs.select("crawl_id", "target_day"), "crawl_id", "left")
    newer = F.exists("rows", lambda r: r["has_link"]
                     & (list_date(r["date_text"], F.col("target_day"), nearest_year) >= F.col("target_day")))
    follow = F.coalesce(newer, F.lit(False)) & F.col("prev_href").isNotNull()
    return p.select("page_id", "crawl_id", "page_seq", "page_url", follow.alias("follow"),
                    resolve_url(F.col("page_url"), F.col("prev_href")).alias("prev_url"))


def pages_in_scope(frontier: DataFrame) -> DataFrame:
    """Pages each crawl's walk visits, with their depth from the newest page.

    Every round knows the pages of the first 2^k steps and where 2^k steps lead from any page, and so finds
    those of the next 2^k steps in one join.  A round without new pages is the last, also when links loop.
    """
    spark = frontier.sparkSession
    # Written first: both sides of the join read it, and must not parse the pages again.
    pages = stage(spark, frontier.select("crawl_id", "page_id", "page_seq", "page_url", "follow", "prev_url"), "frontier")
    previous = pages.select("crawl_id", F.col("page_url").alias("prev_url"), F.col("page_id").alias("to"))
    leads = stage(spark, pages.where("follow").join(previous, ["crawl_id", "prev_url"]).select("page_id", "to"), "links")
    walked = pages.where("page_seq = 0").select(F.col("page_id").alias("start"), "page_id", F.lit(0).alias("depth"))
    steps, known = 1, walked.count()
    while True:
        further = walked.join(leads, "page_id").select("start", F.col("to").alias("page_id"), F.col("depth") + steps)
        walked = stage(spark, walked.union(further).groupBy("start", "page_id").agg(F.min("depth").alias("depth")), "walk")
        found = walked.count()
        if found == known:
            return walked.join(pages, "page_id").select("crawl_id", "page_id", "page_url", "depth")
        twice = leads.select(F.col("page_id").alias("to"), F.col("to").alias("end"))
        leads = stage(spark, leads.join(twice, "to").select("page_id", F.col("end").alias("to")), "links")
        steps, known = 2 * steps, found


def resolved_rows(linked: DataFrame) -> DataFrame:
    url = resolve_url(F.col("page_url"), F.col("href"))
    return linked.withColumn("url", url).withColumn("article_id", article_id_from_url(F.col("url")))


def target_day_rows(rows: DataFrame, scope: DataFrame, runs: DataFrame, nearest_year: bool = False) -> DataFrame:
    """Linked rows on visited pages whose list date is the crawl's target day."""
    on_walk = linked_rows(rows).join(scope.select("page_id"), "page_id", "left_semi")
    dated = with_list_dates(on_walk, runs, nearest_year)
    target = dated.where(F.col("list_date") == F.col("target_day"))
    return (resolved_rows(target)
            .select("crawl_id", "page_id", "row_no", "url", "article_id", "title", "author", "date_text",
                    default_push_count(F.col("push_text")).alias("push_count")))


def article_bodies(parsed_articles: DataFrame) -> DataFrame:
    return parsed_articles.select("page_id", "crawl_id", "url", "n_meta",
                                  header_time(F.col("meta4")).alias("header_time"), "content")


def assemble_items(target_rows: DataFrame, bodies: DataFrame) -> DataFrame:
    """Pair each target row with its crawl's article page; the page id orders the versions."""
    b = bodies.select("crawl_id", "url", F.col("page_id").alias("ingest_seq"), "header_time", "content")
    paired = target_rows.join(b, ["crawl_id", "url"], "inner")
    date = F.coalesce(F.date_format("header_time", "yyyy-MM-dd HH:mm:ss"), F.col("date_text"))
    return paired.select("ingest_seq", "crawl_id", "article_id", "title", "author", date.alias("date"),
                         "content", "push_count", "url")


def crawl_coverage(runs: DataFrame, scope: DataFrame, target_rows: DataFrame, items: DataFrame) -> DataFrame:
    """Per crawl run: pages walked, target rows, items, valid items and target rows lost."""
    rows = F.count(F.lit(1))
    valid = F.count_if(F.col("reject_reason").isNull())
    out = runs.select("crawl_id", "target_day", F.col("finished_at").isNull().alias("stopped"))
    for df, figures in ((scope, [rows.alias("index_pages")]), (target_rows, [rows.alias("target_rows")]),
                        (validate_items(items), [rows.alias("items"), valid.alias("valid_items")])):
        out = out.join(df.groupBy("crawl_id").agg(*figures), "crawl_id", "left")
    counts = ["index_pages", "target_rows", "items", "valid_items"]
    out = out.select("crawl_id", "target_day", "stopped", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])
    return out.withColumn("missing", F.col("target_rows") - F.col("items"))
