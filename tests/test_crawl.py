"""Collection steps on hand-written pages, brute-force checks of the native parsers, and the page scan."""

import datetime as dt
import gc
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from boardlens.operators import crawl as ops
from boardlens.operators.batches import ROWS_AT_ONCE
from boardlens.operators.extract import ARTICLE_FIELDS, COMMENT_FIELDS, INDEX_FIELDS, article_page_fields, \
    comment_counts, index_page_fields, parse_article_pages, parse_batches, parse_html, parse_index_pages
from boardlens.plans import crawl
from boardlens.schemas import BOARD_PAGES, CRAWL_RUNS
from boardlens.sources.store import stage
from tests.oracle import assert_matches

# Board pages made up for the test.
INDEX = """<div class="btn-group-paging"><a href="/bbs/Stock/index1.html">oldest</a><a href="/bbs/Stock/index9.html">prev</a></div>
<div class="r-ent"><div class="nrec"></div><div class="title"><a href="/bbs/Stock/M.1.A.html">[標的] 台積電</a></div>
  <div class="meta"><div class="author">u1</div><div class="date"> 6/02</div></div></div>
<div class="r-ent"><div class="nrec"><span>12</span></div><div class="title"><a href="/bbs/Stock/M.2.A.html">newer</a></div>
  <div class="meta"><div class="author">u2</div><div class="date"> 6/03</div></div></div>
<div class="r-ent"><div class="nrec"></div><div class="title">(deleted)</div>
  <div class="meta"><div class="author">-</div><div class="date"> 6/02</div></div></div>"""

ARTICLE = ('<div id="main-content"><div><span class="article-meta-value">u1</span><span class="article-meta-value">'
           'Stock</span><span class="article-meta-value">t</span><span class="article-meta-value">Tue Jun  2 12:34:56 '
           '2026</span></div>看多<span>紅字</span>台積電 &amp; 航運<br>ok<div class="push">推</div></div>')
BASE = "https://bbs.example.com/bbs/Stock/"


def _pages(spark, rows):
    full = [(pid, 1, url, seq, dt.datetime(2026, 6, 3, 1, 0, pid % 60), 200, html) for pid, url, seq, html in rows]
    return spark.createDataFrame(full, BOARD_PAGES)


def _runs(spark):
    return spark.createDataFrame([(1, "Stock", BASE + "index.html", dt.date(2026, 6, 2),
                                   dt.datetime(2026, 6, 3), None, None)], CRAWL_RUNS)


def test_index_and_article_fields():
    prev, rows = index_page_fields(INDEX)
    assert prev == "/bbs/Stock/index9.html"
    assert [(r["has_link"], r["title"], r["author"], r["date_text"], r["push_text"]) for r in rows] == [
        (True, "[標的] 台積電", "u1", "6/02", None), (True, "newer", "u2", "6/03", "12"),
        (False, None, "-", "6/02", None)]
    n, meta4, content = article_page_fields(ARTICLE)
    assert (n, meta4, content) == (4, "Tue Jun  2 12:34:56 2026", "看多台積電 & 航運ok")
    assert article_page_fields("<p>no container") == (0, None, "")


def test_collection_steps_on_hand_written_pages(spark):
    three_meta = ARTICLE.replace('<span class="article-meta-value">t</span>', "")
    pages = _pages(spark, [(1, BASE + "index.html", 0, INDEX), (2, BASE + "index9.html", 1, "<html></html>"),
                           (3, BASE + "M.1.A.html", None, ARTICLE), (4, BASE + "M.2.A.html", None, three_meta)])
    runs = _runs(spark)
    plan = crawl.CrawlPlan(spark, pages, runs)
    frontier = {r.page_id: (r.follow, r.prev_url) for r in ops.page_frontier(parse_index_pages(pages), runs).collect()}
    assert frontier == {1: (True, BASE + "index9.html"), 2: (False, None)}
    assert sorted((r.page_id, r.depth) for r in plan.scope.collect()) == [(1, 0), (2, 1)]
    target = plan.target.collect()
    assert [(r.article_id, r.author, r.push_count) for r in target] == [("M.1.A", "u1", "0")]
    items = plan.items().collect()
    assert [(r.ingest_seq, r.date, r.content) for r in items] == [(3, "2026-06-02 12:34:56", "看多台積電 & 航運ok")]
    bodies = {r.page_id: r.header_time for r in ops.article_bodies(parse_article_pages(pages)).collect()}
    assert bodies == {3: dt.datetime(2026, 6, 2, 12, 34, 56), 4: None}


def test_walk_visits_each_page_once_when_links_loop(spark):
    loop = '<div class="btn-group-paging"><a>x</a><a href="/bbs/Stock/index8.html">p</a></div>' \
           '<div class="r-ent"><div class="title"><a href="/bbs/Stock/M.9.A.html">t</a></div>' \
           '<div class="meta"><div class="date">6/02</div></div></div>'
    back = loop.replace("index8.html", "index.html")
    pages = _pages(spark, [(1, BASE + "index.html", 0, loop), (2, BASE + "index8.html", 1, back)])
    scope = ops.pages_in_scope(ops.page_frontier(parse_index_pages(pages), _runs(spark)))
    assert sorted((r.page_id, r.depth) for r in scope.collect()) == [(1, 0), (2, 1)]


HREFS = ["/bbs/Stock/M.1.A.html", "M.2.A.html", "../x/y.html", "./a/./b/../c.html", "https://other.example/z",
         "//cdn.example/q?x=1", "?page=2", "#frag", "", "../../../../up", "a/b/..", "/a/b/../../c/.",
         "https://h.example/a/../b/./c", "g;x?y#s", "index9.html?x=1#top"]
BASES = ["https://bbs.example.com/bbs/Stock/index.html", "https://bbs.example.com/bbs/Stock/",
         "https://bbs.example.com", "http://a.example/b/c/d;p?q"]


def test_long_walks_and_loops_take_few_rounds(spark, monkeypatch):
    """Chains of pages made up for the test: one of 1000, one that loops back, one that stops early, one unlinked."""
    rows = [(1, i, i, f"p{i}", True, f"p{i + 1}") for i in range(1000)]
    rows += [(2, 2000 + i, i, f"p{i}", True, f"p{i + 1 if i < 6 else 3}") for i in range(7)]
    rows += [(3, 3000 + i, i, f"p{i}", i != 2, f"p{i + 1}") for i in range(5)]
    rows += [(4, 4000, 0, "p0", True, "elsewhere"), (4, 4001, 1, "p1", True, None), (5, 5000, 1, "p0", True, "p1")]
    frontier = spark.createDataFrame(rows, "crawl_id long, page_id long, page_seq int, page_url string, follow boolean, prev_url string")
    rounds = []
    monkeypatch.setattr(ops, "stage", lambda spark, df, name: rounds.append(name) or stage(spark, df, name))
    got = {(r.crawl_id, r.page_id, r.depth) for r in ops.pages_in_scope(frontier).collect()}
    assert got == {(1, i, i) for i in range(1000)} | {(2, 2000 + i, i) for i in range(7)} | {
        (3, 3000 + i, i) for i in range(3)} | {(4, 4000, 0)}
    assert rounds.count("walk") <= 11


def test_parsers_survive_malformed_pages(spark):
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    pages = raw.select("page_id", F.lit(1).cast("long").alias("crawl_id"), "url",
                       F.lit(None).cast("int").alias("page_seq"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                       F.lit(200).alias("status"), "html")
    assert parse_article_pages(pages).count() == raw.where("html is not null").count()
    assert parse_index_pages(pages.withColumn("page_seq", F.lit(0))).count() == raw.where("html is not null").count()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_scan_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches(crawl.scan_board_pages(spark, tables_dir), tables_dir, crawl.SCAN_BOARD_PAGES_SQL)


def test_coverage_accounts_for_every_target_row(spark, sf01):
    rows = crawl.crawl_coverage(spark, sf01).collect()
    assert rows and all(r.items + r.missing == r.target_rows and r.valid_items <= r.items for r in rows)


def test_text_with_bare_angle_bracket_and_unfinished_markup():
    """Pages made up for the test, some cut inside markup."""
    from boardlens.operators.extract import article_page_fields, index_page_fields
    page = '<div class="r-ent"><div class="title"><a href="/x">TSMC < 900 ?</a></div></div>'
    assert index_page_fields(page)[1][0]["title"] == "TSMC < 900 ?"
    for end in ('<span class="x', "</di", "<!-- note", "<a title='a>b"):
        assert article_page_fields(f'<div id="main-content">body{end}')[2] == "body"


def test_comments_by_kind_and_writer():
    def comment(mark, writer):  # made up for the test
        return f'<div class="push"><span class="hl push-tag">{mark} </span><span class="push-userid">{writer}</span></div>'
    page = comment("推", "ann") + comment("噓", "Ann") + comment("→", "ann ") + comment("&#25512;", "<b>b</b>ob")
    assert comment_counts(page) == (2, 1, 1, 3)
    assert comment_counts(page + '<div class="push">no spans</div><div class="push"><span class="push-tag">噓') == (2, 2, 2, 3)
    assert comment_counts("") == (0, 0, 0, 0)


def test_reactions_come_from_the_newest_page(spark, tmp_path):
    url, push = BASE + "M.1.A.html", '<div class="push"><span class="push-tag">推</span></div>'
    times = [dt.datetime(2026, 6, 2, hour) for hour in (1, 3, 3, 4)]
    pages = [(i, i, url, None, time, 200 if i < 3 else 503, push * i if i < 3 else None) for i, time in enumerate(times)]
    pages += [(7, 0, url + "?x", None, times[0], 200, "plain"), (8, 0, url, 0, times[3], 200, push)]
    spark.createDataFrame(pages, BOARD_PAGES).write.parquet(str(tmp_path / "board_pages.parquet"))
    got = {tuple(r) for r in crawl.post_reactions(spark, str(tmp_path)).collect()}
    assert got == {(url, "M.1.A", 2, 2, 0, 0, 0), (url + "?x", "M.1.A?x", 7, 0, 0, 0, 0)}


@pytest.mark.parametrize("inside, text", [
    ("one<span/>two</span>three", "onethree"),  # the slash doesn't close a span
    ("<div>in</span>side</div>out", "out"), ("one</span>two", "onetwo"),  # stray end tags
    ("<div>a</p>b</div>c", "c"), ("<p>a<div>b</div>c", "c"), ("<p>a<p>b</p>c", "c"), ("one<br/>two", "onetwo"),
    ("<table><tr><td>a</div>b</td></tr></table>c", "c")])
def test_tags_open_and_close_as_in_browsers(inside, text):
    page = f'<html><body><span><p><div id="main-content">{inside}</div>after</body></html>'
    assert article_page_fields(page)[2] == text


@pytest.mark.parametrize("parse, fields, html", [
    (index_page_fields, INDEX_FIELDS, INDEX), (article_page_fields, ARTICLE_FIELDS, ARTICLE),
    (comment_counts, COMMENT_FIELDS, ARTICLE)])
def test_few_parsed_pages_are_held_at_once(parse, fields, html):
    read = []

    def counted(page):
        read.append(page)
        return parse(page)

    n = 2 * ROWS_AT_ONCE + 1
    parts = parse_batches(iter([pa.RecordBatch.from_pydict({"page_id": range(n), "html": [html] * n})]), counted, fields)
    first = next(parts)
    assert first.num_rows == len(read) == ROWS_AT_ONCE
    rows = [row for part in (first, *parts) for row in part.to_pylist()]
    assert [row.pop("page_id") for row in rows] == list(range(n))
    assert all(tuple(row.values()) == tuple(parse(html)) for row in rows)


def test_a_parsed_page_is_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        assert parse_html(ARTICLE).find("span") is not None
        assert gc.collect() == 0
    finally:
        gc.enable()
