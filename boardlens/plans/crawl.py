"""Collection jobs over stored crawl pages: from raw responses to scraped items.

Pages are read with a declared schema and restricted to the board's host.
Index and article pages are parsed once each per job; later steps are
native expressions, joins and the recursive walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions.crawl import article_id_from_url, header_time
from boardlens.operators import crawl as ops
from boardlens.operators.extract import parse_article_pages, parse_comments, parse_index_pages, readable
from boardlens.plans.defaults import BOARD_HOST
from boardlens.sources.tables import read_table


def _pages(spark: SparkSession, tables_dir: str, host: str = BOARD_HOST) -> DataFrame:
    return ops.scan_board_pages(read_table(spark, tables_dir, "board_pages"), host)


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_runs")


def scan_board_pages(spark: SparkSession, tables_dir: str, host: str = BOARD_HOST) -> DataFrame:
    """The board host's stored responses, one per URL within each crawl (earliest fetch)."""
    return _pages(spark, tables_dir, host)


def extract_index_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed post of every readable index page, with the page's previous link."""
    return ops.index_rows(parse_index_pages(_pages(spark, tables_dir)))


def keep_linked_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index rows that link to an article (deleted posts dropped)."""
    return ops.linked_rows(extract_index_rows(spark, tables_dir))


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute article URL and article id of each linked row."""
    return ops.resolved_rows(keep_linked_rows(spark, tables_dir)).select("page_id", "row_no", "url", "article_id")


def default_push_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up-vote display text of each linked row, '0' when absent."""
    from boardlens.functions.crawl import default_push_count as push
    return keep_linked_rows(spark, tables_dir).select("page_id", "row_no",
                                                      push(F.col("push_text")).alias("push_count"))


def parse_list_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linked row's M/DD list date in its crawl's target year."""
    dated = ops.with_list_dates(keep_linked_rows(spark, tables_dir), _runs(spark, tables_dir))
    return dated.select("page_id", "row_no", "crawl_id", "list_date")


def page_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable index page: does the walk continue, and to which URL."""
    frontier = ops.page_frontier(parse_index_pages(_pages(spark, tables_dir)), _runs(spark, tables_dir))
    return frontier.select("page_id", "crawl_id", "page_url", "follow", "prev_url")


def pages_in_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index pages each crawl's walk visits, with their depth."""
    frontier = ops.page_frontier(parse_index_pages(_pages(spark, tables_dir)), _runs(spark, tables_dir))
    return ops.pages_in_scope(frontier)


class CrawlPlan:
    """The collection steps of a set of crawls, sharing one parse of the index pages."""

    def __init__(self, spark: SparkSession, pages: DataFrame, runs: DataFrame, host: str = BOARD_HOST,
                 nearest_year: bool = False):
        from boardlens.sources.store import stage
        self.spark, self.runs = spark, runs
        self.pages, self.host = pages, host
        self.parsed = stage(spark, parse_index_pages(ops.scan_board_pages(pages, host)), "index-pages")
        self.rows = ops.index_rows(self.parsed)
        self.scope = ops.pages_in_scope(ops.page_frontier(self.parsed, runs, nearest_year))
        self.target = ops.target_day_rows(self.rows, self.scope, runs, nearest_year)

    def bodies(self) -> DataFrame:
        """Article bodies of the pages that target rows point at; other article pages are never parsed."""
        wanted = ops.first_fetches(self.pages, self.host).join(
            self.target.select("crawl_id", "url").distinct(), ["crawl_id", "url"], "left_semi")
        return ops.article_bodies(parse_article_pages(ops.keep_pages(self.pages, wanted)))

    def items(self) -> DataFrame:
        return ops.assemble_items(self.target, self.bodies())


def crawl_plan(spark: SparkSession, tables_dir: str, crawl_ids: list[int] | None = None,
               host: str = BOARD_HOST, nearest_year: bool = False) -> CrawlPlan:
    """The collection steps of the chosen crawls; ``nearest_year`` reads list dates across a year boundary."""
    runs = _runs(spark, tables_dir)
    pages = read_table(spark, tables_dir, "board_pages")
    if crawl_ids is not None:
        runs = runs.where(F.col("crawl_id").isin(crawl_ids))
        pages = pages.where(F.col("crawl_id").isin(crawl_ids))
    return CrawlPlan(spark, pages, runs, host, nearest_year)


def select_target_day_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked rows dated on their crawl's target day, from the pages the walk visits."""
    return crawl_plan(spark, tables_dir).target


def extract_article_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header value count, header time and body text of every readable article page."""
    return ops.article_bodies(parse_article_pages(_pages(spark, tables_dir)))


def parse_header_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourth header value of every readable article page, read as a timestamp."""
    parsed = parse_article_pages(_pages(spark, tables_dir))
    return parsed.select("page_id", header_time(F.col("meta4")).alias("header_time"))


def assemble_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target-day rows paired with their article pages into scraped items."""
    return crawl_plan(spark, tables_dir).items()


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run: walk length, target rows, items, valid items and posts lost."""
    plan = crawl_plan(spark, tables_dir)
    return ops.crawl_coverage(_runs(spark, tables_dir), plan.scope, plan.target, plan.items())


def post_reactions(spark: SparkSession, tables_dir: str, host: str = BOARD_HOST) -> DataFrame:
    """How readers received each post, from the comments on its newest stored page over all crawls.

    The newest page is found on key columns, so older copies are never parsed.
    """
    pages = ops.on_host(read_table(spark, tables_dir, "board_pages"), host)
    newest = readable(pages.where(F.col("page_seq").isNull())).groupBy("url").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return parse_comments(ops.keep_pages(pages, newest)).select(
        "url", article_id_from_url(F.col("url")).alias("article_id"), "page_id", "up", "down", "neutral", "writers")


# ---------------------------------------------------------------------------
# DuckDB statement of the page scan.

SCAN_BOARD_PAGES_SQL = """
SELECT page_id, crawl_id, url, page_seq, fetched_at, status, html FROM (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, url ORDER BY fetched_at, page_id) AS rn
  FROM board_pages
  WHERE lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) = 'bbs.example.com'
) WHERE rn = 1"""
