"""Enrichment and dashboard panels: DuckDB statements, golden rows and laws."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from boardlens.operators import dashboard as ops
from boardlens.operators.segment import longest_match_tokens, segment_regex, segment_udf
from boardlens.plans import dashboard, enrich
from tests.oracle import assert_matches

ORACLES = [
    (enrich.load_user_dictionary, enrich.DICTIONARY_SQL),
    (enrich.load_stopwords, enrich.STOPWORDS_SQL),
    (enrich.segment_posts, enrich.SEGMENT_POSTS_SQL),
    (enrich.score_sentiment_lexicon, enrich.SCORE_SENTIMENT_LEXICON_SQL),
    (enrich.scan_recent_days, enrich.SCAN_RECENT_DAYS_SQL),
    (enrich.enrich_recent_posts, enrich.ENRICH_RECENT_POSTS_SQL),
    (enrich.preview_rows, enrich.PREVIEW_ROWS_SQL),
    (dashboard.filter_time_window, dashboard.FILTER_TIME_WINDOW_SQL),
    (dashboard.count_posts, dashboard.COUNT_POSTS_SQL),
    (dashboard.sentiment_kpis, dashboard.SENTIMENT_KPIS_SQL),
    (dashboard.daily_trend, dashboard.DAILY_TREND_SQL),
    (dashboard.label_distribution, dashboard.LABEL_DISTRIBUTION_SQL),
    (dashboard.detail_rows, dashboard.DETAIL_ROWS_SQL),
    (dashboard.ticker_mentions_daily, dashboard.TICKER_MENTIONS_DAILY_SQL),
    (dashboard.author_activity, dashboard.AUTHOR_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql)


def test_dictionary_line_forms(spark):
    from boardlens.sources.wordlists import parse_dictionary
    lines = spark.createDataFrame(
        [(1, "X 5 n"), (2, "Y"), (3, "Z five"), (4, "W\t5"), (5, "# note"), (9, "# 自訂詞"), (6, "  "), (7, "Y 3\r"), (8, "a b c")],
        "line_no int, line string")
    got = {r.word: (r.freq, r.tag) for r in parse_dictionary(lines).collect()}
    assert got == {"X": (5, "n"), "Y": (3, None), "Z": (None, "five"), "W\t5": (None, None),
                   "#": (None, "note"), "# 自訂詞": (None, None), "a b": (None, "c")}


def test_segmenter_example(spark):
    words = ["今天", "股神王", "股神", "澄岱電"]
    df = spark.createDataFrame([("今天股神王買澄岱電 a KPX 2330",), ("",)], "t string")
    got = [r.s for r in df.select(segment_regex(F.col("t"), words).alias("s")).collect()]
    assert got == [["今天", "股神王", "澄岱電", "KPX", "2330"], []]


def test_regex_and_udf_segmenters_agree(spark, sf01):
    rows = enrich.analyzed_rows(spark, sf01).select("clean_content", "tokens")
    words = [r.word for r in enrich.load_user_dictionary(spark, sf01).collect()]
    udf = segment_udf(spark, words)
    both = rows.select("tokens", udf(F.col("clean_content")).alias("alt")).collect()
    assert both and all(r.tokens == r.alt for r in both)
    vocab = frozenset(words)
    sample = rows.limit(50).collect()
    assert all(longest_match_tokens(r.clean_content, vocab, 8) == r.tokens for r in sample)


def test_lexicon_sentiment_cases(spark):
    from boardlens.operators.sentiment import lexicon_sentiment
    texts = ["", "多頭多頭空頭", "割韭菜", "無關", "多頭" + "x" * 299 + "空頭空頭"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [tuple(r.s) for r in df.select("i", lexicon_sentiment(F.col("t")).alias("s")).orderBy("i").collect()]
    assert got == [("NEUTRAL", 0.5), ("Positive", 0.6), ("Negative", 2 / 3), ("Positive", 0.5), ("Positive", 2 / 3)]


def test_model_path_isolates_failing_rows(spark):
    from boardlens.operators.sentiment import model_sentiment

    def factory():
        def score(texts):
            if any("boom" in t for t in texts):
                raise RuntimeError("made-up failure for the test")
            return [("Positive", 0.9)] * len(texts)
        return score

    df = spark.createDataFrame([(1, "ok"), (2, "boom"), (3, ""), (4, "fine")], "i int, t string")
    got = [tuple(r.s) for r in df.select("i", model_sentiment(factory)(F.col("t")).alias("s")).orderBy("i").collect()]
    assert got == [("Positive", 0.9), ("ERROR", 0.0), ("NEUTRAL", 0.5), ("Positive", 0.9)]


def test_model_scores_few_texts_at_once():
    from boardlens.operators.sentiment import TEXTS_AT_ONCE, model_sentiment
    sizes = []

    def factory():
        def score(texts):
            sizes.append(len(texts))
            return [("Positive", float(text)) for text in texts]
        return score

    n = 2 * TEXTS_AT_ONCE + 1
    parts = [*model_sentiment(factory).func(iter([pd.Series(map(str, range(n)))]))]
    assert sizes == [TEXTS_AT_ONCE, TEXTS_AT_ONCE, 1]
    assert pd.concat(parts)["sentiment_score"].tolist() == list(range(n))


@pytest.fixture()
def dash_rows(spark):
    # posts made up for the test
    return spark.createDataFrame([
        ("1", dt.datetime(2026, 6, 2, 0, 0, 0), "[標的] TSMC", "Positive"),
        ("2", dt.datetime(2026, 6, 1, 23, 59, 59), "tsmc 目標價", "Negative"),
        ("3", dt.datetime(2026, 6, 4, 8, 0, 0), None, "NEUTRAL"),
        ("4", dt.datetime(2026, 5, 10, 8, 0, 0), "航運", "ERROR"),
        ("5", None, "x", "Positive"),
    ], "article_id string, created_at timestamp_ntz, title string, sentiment_label string")


def test_windows_and_search(dash_rows):
    now = dt.datetime(2026, 6, 3)

    def ids(df):
        return sorted(r.article_id for r in df.collect())
    assert ids(ops.filter_time_window(dash_rows, "24h", now)) == ["1", "3"]
    assert ids(ops.filter_time_window(dash_rows, "7d", now)) == ["1", "2", "3"]
    assert ids(ops.filter_time_window(dash_rows, "30d", now)) == ["1", "2", "3", "4"]
    assert ids(ops.filter_time_window(dash_rows, "all", now)) == ["1", "2", "3", "4", "5"]
    assert ids(ops.search_titles(dash_rows, "tsmc")) == ["1", "2"]
    assert ids(ops.search_titles(dash_rows, "[標的]")) == ["1", "2"]
    assert ids(ops.search_titles(dash_rows, "")) == ["1", "2", "3", "4", "5"]


def test_kpis_and_empty_input(dash_rows):
    four = dash_rows.where("article_id <> '5'")
    assert tuple(ops.sentiment_kpis(four).first()) == (4, 1, 1, 25.0, 25.0)
    assert tuple(ops.sentiment_kpis(four.where("false")).first()) == (0, 0, 0, 0.0, 0.0)
    assert ops.label_distribution(four.where("false")).count() == 0
    shares = [r.share for r in ops.label_distribution(dash_rows).collect()]
    assert abs(sum(shares) - 1) < 1e-12


def test_watchlist_equals_single_keyword_runs(dash_rows):
    kws = ["tsmc", "[標的]", "", "nomatch", "tsmc"]
    got = {r.keyword: tuple(r)[1:] for r in ops.keyword_kpis(dash_rows, kws).collect()}
    assert len(got) == 4
    for kw in set(kws):
        assert got[kw] == tuple(ops.sentiment_kpis(ops.search_titles(dash_rows, kw)).first())
    assert ops.keyword_kpis(dash_rows, []).count() == 0


def test_invalid_pattern_is_an_error(dash_rows):
    with pytest.raises(Exception):
        ops.search_titles(dash_rows, "(unclosed").collect()


def test_trie_pattern_takes_the_longest_word():
    import random
    import re

    from boardlens.operators.segment import trie_pattern
    rng = random.Random(7)
    alphabet = "ab.股神"
    for _ in range(300):
        words = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(1, 8))}
        pattern = re.compile(trie_pattern(sorted(words)))
        text = "".join(rng.choice(alphabet) for _ in range(12))
        for i in range(len(text)):
            m = pattern.match(text, i)
            best = max((w for w in words if text.startswith(w, i)), key=len, default=None)
            assert (m.group(0) if m else None) == best


def test_segmenters_agree_on_a_random_dictionary(spark):
    import random
    rng = random.Random(5)
    # A made-up dictionary and made-up cleaned texts for the test.
    alphabet = "多頭空股神電航ab1.+ "
    words = sorted({"".join(rng.choice(alphabet.strip()) for _ in range(rng.randint(1, 5))) for _ in range(400)})
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select("i", segment_regex(F.col("t"), words).alias("r"),
                    segment_udf(spark, words)(F.col("t")).alias("u")).orderBy("i").collect()
    vocab = frozenset(words)
    for row, t in zip(out, texts):
        expected = longest_match_tokens(t, vocab, 5)
        assert row.r == expected and row.u == expected


def test_stored_model_labels_posts_as_it_does_single_texts(spark, sf001):
    scorer = enrich.stored_classifier(spark, sf001)()
    posts = {(r.article_id, r.day): r.clean_content for r in enrich.analyzed_rows(spark, sf001).collect()}
    labels = enrich.score_sentiment_model(spark, sf001).collect()
    assert len(labels) == len(posts) and {"Positive", "Negative"} <= {r.sentiment_label for r in labels}
    for r in labels:
        text = posts[r.article_id, r.day][:300]
        label, score = scorer([text])[0] if text else ("NEUTRAL", 0.5)
        assert r.sentiment_label == label and r.sentiment_score == pytest.approx(score, abs=1e-5)
