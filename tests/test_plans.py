"""Physical plans: native cleaning, pruned store scans, pushed filters, map-side combining."""

import datetime as dt

from pyspark.sql import functions as F

from boardlens.operators.analyze import recent_days
from boardlens.plans import cleaning, crawl, dashboard, store, terms
from boardlens.sources import store as day_store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, sf01):
    plan = _plan(cleaning.clean_posts(spark, sf01))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_store_scan_prunes_day_partitions(spark, sf01):
    table = store.working_store(spark, sf01)
    df = recent_days(day_store.read_store(spark, table), dt.date(2026, 6, 3))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert {r.day for r in df.select("day").distinct().collect()} <= {
        dt.date(2026, 6, 3) - dt.timedelta(days=i) for i in range(7)}


def test_window_and_keyword_reach_the_scan(spark, sf01):
    plan = _plan(dashboard.chosen_store_rows(spark, sf01, "7d", "tsmc"))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "created_at" in scan.split("PushedFilters")[1]


def test_stop_words_leave_by_an_anti_join(spark, sf01):
    assert "LeftAnti" in _plan(terms.term_counts(spark, sf01))


def test_figures_need_no_segmentation(spark, sf01):
    assert "regexp_extract_all" not in _plan(dashboard.sentiment_kpis(spark, sf01))


def test_watchlist_plan_does_not_grow_with_keywords(spark, sf01):
    few, many = (_plan(dashboard.keyword_watchlist_kpis(spark, sf01, [str(i) for i in range(n)])) for n in (2, 100))
    assert few.count("\n") == many.count("\n") and many.count("count_if") == few.count("count_if")


def test_article_html_is_shuffled_once(spark, sf01):
    bodies = _plan(crawl.crawl_plan(spark, sf01).bodies())
    assert sum("html" in line for line in bodies.split("\n") if "FileScan" in line) == 1


def test_version_collapse_combines_before_the_shuffle(spark, sf01):
    plan = _plan(store.collapse_versions(spark, sf01))
    assert "partial_max_by" in plan and "partial_min_by" in plan


def test_count_reads_only_needed_columns(spark, sf01):
    df = dashboard.count_posts(spark, sf01, "7d")
    scan = [line for line in _plan(df).split("\n") if "FileScan" in line][0]
    assert "content" not in scan.split("ReadSchema")[1]
    assert df.first().total == spark.read.parquet(f"{sf01}/post_store.parquet").where(
        F.col("created_at") >= F.lit(dt.datetime(2026, 5, 27))).count()
