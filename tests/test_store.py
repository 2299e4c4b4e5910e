"""Store jobs: DuckDB statements, the hand-built upsert case, replays and retention."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boardlens.operators import items as ops
from boardlens.plans import store
from boardlens.schemas import POST_ITEMS, POST_STORE
from boardlens.session import scratch_database
from boardlens.sources import store as day_store
from tests.oracle import assert_matches

ORACLES = [
    (store.validate_items, store.VALIDATE_ITEMS_SQL),
    (store.partition_days, store.PARTITION_DAYS_SQL),
    (store.collapse_versions, store.COLLAPSE_VERSIONS_SQL),
    (store.upsert_posts, store.UPSERT_POSTS_SQL),
    (store.upsert_summary, store.UPSERT_SUMMARY_SQL),
    (store.write_day_partitions, store.WRITE_DAY_PARTITIONS_SQL),
    (store.expire_old_days, store.EXPIRE_OLD_DAYS_SQL),
    (store.expire_exact_day, store.EXPIRE_EXACT_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql)


def _items(spark, rows):
    """Scraped items made up for the test."""
    full = [(seq, aid, title, "u", date, content, push, "https://bbs.example.com/x", dt.datetime(2026, 6, 3))
            for seq, aid, date, title, push, content in rows]
    return spark.createDataFrame(full, POST_ITEMS)


def test_versions_collapse_and_reject(spark):
    items = _items(spark, [
        (1, "A", "2026-06-02 09:00:00", "t1", "1", "c1"),
        (2, "A", "2026-06-02 10:00:00", None, "9", "c2"),
        (3, "A", "2026-06-01 09:00:00", "t3", "2", "c3"),
        (4, "A", "2026-06-02 11:00:00", "x" * 256, "5", "c4"),
        (4, "A", "2026-06-02 11:00:00", "x" * 256, "5", "c4"),
        (5, "B", "6/02", "t", "1", "c"),
        (6, "C", "2026-02-30 10:00:00", "t", "1", "c"),
    ])
    v = ops.validate_items(items)
    reasons = sorted((r.ingest_seq, r.reject_reason) for r in v.collect())
    assert reasons == [(1, None), (2, None), (3, None), (4, "long_title"), (4, "long_title"),
                       (5, "no_time"), (6, "no_time")]
    rows = {(r.day, r.article_id): r for r in ops.collapse_versions(ops.accepted(v)).collect()}
    a2 = rows[(dt.date(2026, 6, 2), "A")]
    assert (a2.created_at, a2.title, a2.push_count, a2.content, a2.first_seq, a2.last_seq, a2.n_versions) == (
        dt.datetime(2026, 6, 2, 9), None, "9", "c1", 1, 2, 2)
    assert rows[(dt.date(2026, 6, 1), "A")].title == "t3"


def test_merge_ignores_stale_versions_and_replays(spark):
    stored = spark.createDataFrame([("A", "old", "au", dt.datetime(2026, 6, 2, 8), "3", "u", "body",
                                     dt.date(2026, 6, 2), 10, 20)], POST_STORE)
    items = ops.accepted(ops.validate_items(_items(spark, [
        (5, "A", "2026-06-02 07:00:00", "stale", "1", "older body"),
        (20, "A", "2026-06-02 07:00:00", "same-seq", "1", "x"),
        (25, "A", "2026-06-02 07:00:00", None, "7", "newer body"),
        (30, "B", "2026-06-02 07:00:00", "b", "1", "b body"),
    ])))
    merged = {r.article_id: r for r in ops.merge_into_store(stored, items).collect()}
    a = merged["A"]
    assert (a.title, a.push_count, a.author, a.content, a.first_seq, a.last_seq, a._stored, a._changed) == (
        None, "7", "au", "body", 10, 25, True, True)
    assert merged["B"]._stored is False and merged["B"].first_seq == 30
    again = {r.article_id: tuple(r) for r in ops.merge_into_store(
        ops.store_columns(ops.merge_into_store(stored, items)), items).collect()}
    assert again["A"][:10] == tuple(a)[:10]
    assert again["A"][11] is False and again["A"][12] is True


def test_upsert_rewrites_only_touched_days(spark, sf01):
    table = store.working_store(spark, sf01)
    before = {r.day: r.n for r in spark.table(table).groupBy("day").agg(F.count("*").alias("n")).collect()}
    items = spark.read.parquet(f"{sf01}/post_items.parquet")
    touched = set(day_store.distinct_days(ops.accepted(ops.validate_items(items))))
    loc = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(loc).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def mtimes():
        out = {}
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(loc)):
            name = st.getPath().getName()
            if name.startswith("day="):
                out[name] = st.getModificationTime()
        return out
    first = mtimes()
    store.upsert_batch(spark, table, items)
    after = store.upsert_batch(spark, table, items).count()
    assert after > 0
    second = mtimes()
    untouched = [d for d in before if d not in touched]
    assert untouched
    for d in untouched:
        assert first[f"day={d.isoformat()}"] == second[f"day={d.isoformat()}"]
    replay = {tuple(r) for r in day_store.read_store(spark, table).collect()}
    store.upsert_batch(spark, table, items)
    assert replay == {tuple(r) for r in day_store.read_store(spark, table).collect()}


def test_expire_catches_up_and_is_idempotent(spark, sf01):
    table = store.working_store(spark, sf01)
    first = store.expire_days(spark, table, dt.date(2026, 6, 3)).collect()
    assert first and all(r.day <= dt.date(2026, 5, 27) for r in first)
    assert store.expire_days(spark, table, dt.date(2026, 6, 3)).count() == 0
    assert min(day_store.store_days(spark, table)) == dt.date(2026, 5, 28)


def test_new_store_days_are_created_on_first_write(spark, sf01):
    db = scratch_database(spark, "t")
    table = day_store.create_empty_store(spark, f"{db}.s")
    assert day_store.store_days(spark, table) == []
    rows = spark.read.schema(POST_STORE).parquet(f"{sf01}/post_store.parquet")
    day_store.replace_days(spark, table, rows.where("day = DATE'2026-05-01'"))
    day_store.replace_days(spark, table, rows.where("day = DATE'2026-05-02'"))
    assert day_store.store_days(spark, table) == [dt.date(2026, 5, 1), dt.date(2026, 5, 2)]
    got = {tuple(r) for r in day_store.read_store(spark, table).collect()}
    want = {tuple(r) for r in rows.where("day in (DATE'2026-05-01', DATE'2026-05-02')").collect()}
    assert got == want
