"""Properties of the store merge: it equals the literal rule, and replays or split batches change nothing."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from boardlens.operators import items as ops
from boardlens.schemas import POST_STORE

DAYS = [dt.date(2026, 6, 1), dt.date(2026, 6, 2)]
IDS = ["A", "B", "C"]
TITLES = [None, "t1", "t2"]


def literal_merge(stored, items):
    """The rule as written: ignore items at or below the stored last_seq, then pick fields per key."""
    out = {}
    keys = {(r[7], r[0]) for r in stored} | {(i["day"], i["article_id"]) for i in items}
    for key in keys:
        row = next((r for r in stored if (r[7], r[0]) == key), None)
        versions = [i for i in items if (i["day"], i["article_id"]) == key]
        if row is not None:
            versions = [v for v in versions if v["seq"] > row[9]]
        cands_last = [(v["seq"], 0, v["title"], v["push"]) for v in versions]
        cands_first = [(v["seq"], v["author"], v["content"]) for v in versions]
        if row is not None:
            cands_last.append((row[9], 1, row[1], row[4]))
            first = (row[8], row[2], row[6])
        else:
            first = min(cands_first)
        last = max(cands_last, key=lambda c: (c[0], c[1]))
        seqs = [v["seq"] for v in versions] + ([row[8], row[9]] if row else [])
        out[key] = (key[1], last[2], first[1], last[3], first[2], key[0], first[0] if row else min(seqs), max(seqs))
    return out


def to_items(spark, items):
    rows = [(i["seq"], i["article_id"], i["title"], i["author"], f"{i['day']} 10:00:00", i["content"], i["push"],
             "u", dt.datetime(2026, 6, 3)) for i in items]
    df = spark.createDataFrame(rows, "ingest_seq long, article_id string, title string, author string, date string, "
                                     "content string, push_count string, url string, scraped_at timestamp_ntz")
    return ops.accepted(ops.validate_items(df))


def spark_merge(spark, stored, items):
    s = spark.createDataFrame(stored, POST_STORE)
    got = ops.merge_into_store(s, to_items(spark, items)).collect()
    return {(r.day, r.article_id): (r.article_id, r.title, r.author, r.push_count, r.content, r.day, r.first_seq,
                                    r.last_seq) for r in got}


def merge_with_analysis(spark, stored, items):
    """The merge that brings analyses along; A has one, and so has a post that neither side holds."""
    known = spark.createDataFrame([(DAYS[0], "A", "clean"), (DAYS[0], "gone", "x")], "day date, article_id string, clean_content string")
    got = ops.merge_with_analysis(spark.createDataFrame(stored, POST_STORE), to_items(spark, items), known).collect()
    assert all((r.known and r.known.clean_content) == ("clean" if (r.day, r.article_id) == (DAYS[0], "A") else None) for r in got)
    before = {(r[7], r[0]): (r[1], r[4]) for r in stored}
    for r in got:
        same = before.get((r.day, r.article_id)) == (r.title, r.push_count)
        assert r.change == ("added" if (r.day, r.article_id) not in before else None if same else "updated")
    return {(r.day, r.article_id): (r.article_id, r.title, r.author, r.push_count, r.content, r.day, r.first_seq,
                                    r.last_seq) for r in got}


item = st.fixed_dictionaries({
    "article_id": st.sampled_from(IDS), "day": st.sampled_from(DAYS), "title": st.sampled_from(TITLES),
    "author": st.sampled_from(["u1", "u2"]), "content": st.sampled_from(["c1", "c2", None]),
    "push": st.sampled_from(["1", "爆", None]),
})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=st.lists(item, min_size=1, max_size=12), seqs=st.permutations(list(range(1, 40))),
       stored_last=st.integers(min_value=5, max_value=30))
def test_merge_equals_literal_rule_and_is_replayable(spark, raw, seqs, stored_last):
    items = [dict(i, seq=s) for i, s in zip(raw, seqs)]
    stored = [("A", "st", "sa", dt.datetime(2026, 6, 1, 9), "3", "u", "sc", DAYS[0], 4, stored_last)]
    merged = spark_merge(spark, stored, items)
    assert merged == literal_merge(stored, items) == merge_with_analysis(spark, stored, items)
    # replaying the same batch against the merged store changes nothing
    again_store = [(v[0], v[1], v[2], dt.datetime(2026, 6, 1, 9), v[3], "u", v[4], v[5], v[6], v[7])
                   for v in merged.values()]
    replay = spark_merge(spark, again_store, items)
    assert {k: (v[1], v[3], v[6], v[7]) for k, v in replay.items()} == \
        {k: (v[1], v[3], v[6], v[7]) for k, v in merged.items()}
    # two batches in arrival order give the same store as one
    ordered = sorted(items, key=lambda i: i["seq"])
    half = len(ordered) // 2
    first = spark_merge(spark, stored, ordered[:half]) if half else literal_merge(stored, [])
    mid_store = [(v[0], v[1], v[2], dt.datetime(2026, 6, 1, 9) if k == (DAYS[0], "A") else
                  dt.datetime.fromisoformat(f"{v[5]} 10:00:00"), v[3], "u", v[4], v[5], v[6], v[7])
                 for k, v in first.items()]
    second = spark_merge(spark, mid_store, ordered[half:])
    assert {k: (v[1], v[2], v[3], v[4], v[6], v[7]) for k, v in second.items()} == \
        {k: (v[1], v[2], v[3], v[4], v[6], v[7]) for k, v in merged.items()}
