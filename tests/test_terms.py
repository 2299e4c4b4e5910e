"""Term jobs: DuckDB statements, a brute-force word-cloud count, and the approximate top-k tolerance."""

import math
from collections import Counter

import pytest

from boardlens.operators import terms as ops
from boardlens.plans import terms
from boardlens.plans.dashboard import selected_rows
from tests.oracle import assert_matches

ORACLES = [
    (terms.remove_stopwords, terms.REMOVE_STOPWORDS_SQL),
    (terms.term_counts, terms.TERM_COUNTS_SQL),
    (terms.normalize_terms, terms.NORMALIZE_TERMS_SQL),
    (terms.term_trend_daily, terms.TERM_TREND_DAILY_SQL),
    (terms.topic_mood_shifts, terms.TOPIC_MOOD_SHIFTS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql)


def _normalize(counts: Counter, plurals: bool = True):
    groups: dict[str, Counter] = {}
    for term, n in counts.items():
        groups.setdefault(term.lower(), Counter())[term] += n
    if plurals:
        for key in list(groups):
            if key.endswith("s") and not key.endswith("ss") and key[:-1] in groups:
                for spelling, n in groups.pop(key).items():
                    groups[key[:-1]][spelling[:-1]] += n
    out, std = {}, {}
    for key, spellings in groups.items():
        best = min(spellings.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        out[best] = sum(spellings.values())
        std[key] = best
    return out, std


def _score(c12, c1, c2, total):
    if total <= c1 or total <= c2:
        return 0.0

    def ll(k, n, x):
        return k * math.log(max(x, 1e-10)) + (n - k) * math.log(max(1 - x, 1e-10))
    p, p1, p2 = c2 / total, c12 / c1, (c2 - c12) / (total - c1)
    return -2 * (ll(c12, c1, p) + ll(c2 - c12, total - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, total - c1, p2))


def brute_force_cloud(token_lists, stop):
    stop = {s.lower() for s in stop}
    unigrams, pairs = Counter(), Counter()
    for tokens in token_lists:
        if tokens is None:
            continue
        words = [t for t in tokens if not t.isdigit()]
        unigrams.update(w for w in words if w.lower() not in stop)
        pairs.update(f"{a} {b}" for a, b in zip(words, words[1:])
                     if a.lower() not in stop and b.lower() not in stop)
    counts, std = _normalize(unigrams)
    for key in {t.lower() for t in unigrams}:
        if key not in std:
            std[key] = std[key[:-1]]
    orig = dict(counts)
    total = sum(unigrams.values())
    pair_counts, _ = _normalize(pairs, plurals=False)
    for pair, c12 in pair_counts.items():
        a, b = pair.split(" ")
        w1, w2 = std[a.lower()], std[b.lower()]
        if _score(c12, orig[w1], orig[w2], total) > 30:
            counts[w1] -= c12
            counts[w2] -= c12
            counts[pair] = c12
    return {t: n for t, n in counts.items() if n > 0}, counts, unigrams


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_collocations_and_top_terms_match_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    tokens = [r.tokens for r in selected_rows(spark, tables_dir).select("tokens").collect()]
    stop = [r.word for r in terms.load_stopwords(spark, tables_dir).collect()]
    want, _, _ = brute_force_cloud(tokens, stop)
    got = {r.term: r.n for r in terms.collocations(spark, tables_dir).collect()}
    assert got == want
    assert any(" " in t for t in got)
    top = terms.top_terms(spark, tables_dir).collect()
    expected = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:80]
    assert [(r.rank, r.term, r.n) for r in top] == [(i + 1, t, n) for i, (t, n) in enumerate(expected)]
    assert top[0].weight == 1.0


def test_case_variants_and_plurals_merge(spark):
    counts = spark.createDataFrame([("stock", 5), ("Stock", 2), ("stocks", 4), ("bus", 3), ("glass", 2),
                                    ("glas", 1), ("多頭", 7)], "term string, n long")
    got = {r.term: r.n for r in ops.normalize_terms(counts).collect()}
    assert got == {"stock": 11, "bus": 3, "glass": 2, "glas": 1, "多頭": 7}
    assert sum(got.values()) == 24


def test_plural_only_merges_into_an_existing_singular(spark):
    counts = spark.createDataFrame([("Stocks", 3), ("bus", 3), ("ETFs", 2), ("etf", 1)], "term string, n long")
    got = {r.term: r.n for r in ops.normalize_terms(counts).collect()}
    assert got == {"Stocks": 3, "bus": 3, "ETF": 3}


def test_dunning_score_matches_formula(spark):
    from pyspark.sql import functions as F
    cases = [(5, 10, 12, 1000), (1, 1, 1, 2), (3, 10, 10, 10), (50, 60, 70, 5000)]
    df = spark.createDataFrame(cases, "a long, b long, c long, d long")
    got = [r.s for r in df.select(ops.dunning_score(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("s")).collect()]
    for g, case in zip(got, cases):
        assert g == pytest.approx(_score(*case), rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_top_terms_within_tolerance(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    exact = {r.term: r.n for r in terms.term_counts(spark, tables_dir).collect()}
    total = sum(exact.values())
    # few tracked terms so that the summary really drops terms here
    rows = selected_rows(spark, tables_dir)
    approx = ops.approx_top_terms(rows, terms.stopwords(spark, tables_dir), k=80, tracked=1000).collect()
    assert len(approx) <= 80
    tol = total / 201
    for r in approx:
        assert exact.get(r.term, 0) > 0
        assert abs(r.n - exact[r.term]) <= tol
    ranked = sorted(exact.values(), reverse=True)
    n80 = ranked[79] if len(ranked) >= 80 else 0
    present = {r.term for r in approx}
    assert all(t in present for t, n in exact.items() if n > n80 + 2 * tol)
    full = terms.approx_top_terms(spark, tables_dir).collect()
    assert all(abs(r.n - exact[r.term]) <= 0.001 * total for r in full)


def test_stop_words_leave_tokens_in_order(spark):
    rows = spark.createDataFrame([(1, ["b", "The", "a", "b"]), (2, ["the"]), (3, []), (4, None)], "id int, tokens array<string>")
    stop = ops.stop_table(spark.createDataFrame([("THE",), ("a",), ("A",)], "word string"))
    assert {r.id: r.tokens for r in ops.remove_stopwords(rows, stop).collect()} == {1: ["b", "b"], 2: [], 3: [], 4: None}


def test_empty_selection_gives_empty_typed_results(spark, sf01):
    import datetime as dt

    from boardlens.plans import enrich
    none = "no title holds this keyword"
    for job in (terms.top_terms, terms.approx_top_terms, terms.term_trend_daily, terms.term_counts):
        assert job(spark, sf01, keyword=none).count() == 0
    empty = enrich.enrich_recent_posts(spark, sf01, as_of=dt.date(2020, 1, 1))
    assert empty.count() == 0 and empty.columns[-4:] == ["clean_content", "tokens", "sentiment_label",
                                                         "sentiment_score"]
