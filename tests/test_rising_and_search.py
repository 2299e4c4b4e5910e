"""Rising terms against all state sequences, and full-text search against a plain ranking."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np

from boardlens.operators import bursts
from boardlens.operators.bursts import rising_states, rising_terms
from boardlens.operators.search import search_posts

DAY = dt.date(2026, 5, 1)


def test_states_cost_the_least():
    rng = np.random.default_rng(4)
    calm, rising = rng.random((40, 7)) * 3, rng.random((40, 7)) * 3
    for row, states in enumerate(rising_states(calm, rising, 1.1)):
        def cost(states):
            turns = sum(b and not a for a, b in itertools.pairwise([False, *states]))
            return turns * 1.1 + sum(np.where(states, rising[row], calm[row]))
        assert math.isclose(cost(states), min(map(cost, itertools.product([False, True], repeat=7))))


def test_planted_bursts_are_found(spark):
    rng = random.Random(1)
    posts = []
    for day in range(20):
        for i in range(50):
            tokens = ["Steady"] * (i < 20) + ["often"] * (i < 30) + ["the", "2330", f"w{rng.randrange(400)}"]
            tokens += ["Ordana", "ordana"] * (i < (12 if day in (5, 6, 7, 15) else 1)) + ["rare"] * (day == 3 and i < 3)
            posts.append((DAY + dt.timedelta(day), tokens))
    df = spark.createDataFrame([*posts, (DAY, None), (DAY, [])], "day date, tokens array<string>")
    stop = spark.createDataFrame([("the",)], "stop string")
    got = sorted(rising_terms(df, stop).collect())
    assert [tuple(r)[:4] for r in got] == [("ordana", DAY + dt.timedelta(a), DAY + dt.timedelta(b), n)
                                           for a, b, n in [(5, 7, 36), (15, 15, 12)]]
    p = (16 + 48) / 1002

    def gain(r, d):
        return r * math.log(2) + (d - r) * (math.log(1 - 2 * p) - math.log(1 - p))

    assert math.isclose(got[0].weight, 3 * gain(12, 50)) and math.isclose(got[1].weight, gain(12, 50))
    assert rising_terms(df.limit(0), stop).count() == 0


def test_search_matches_a_plain_ranking(spark):
    rng = random.Random(2)
    posts = [(DAY + dt.timedelta(i % 5), f"M.{i}", rng.choices(["ETF", "etf", "股神", "多頭", "x", "y"], k=rng.randint(0, 9)))
             for i in range(80)]
    queries = ["ETF", "股神 多頭", "ETF  etf", "none", " ", "x　y"]
    mean = sum(len(t) for *_, t in posts) / len(posts)
    want = set()
    for query in queries:
        scores = defaultdict(float)
        for word in {w.lower() for w in query.split()}:
            counts = {p[:2]: (Counter(map(str.lower, p[2]))[word], len(p[2])) for p in posts}
            having = sum(f > 0 for f, _ in counts.values())
            for post, (f, size) in counts.items():
                if f:
                    scores[post] += math.log(1 + (80 - having + 0.5) / (having + 0.5)) * 2.2 * f / (
                        f + 1.2 * (0.25 + 0.75 * size / mean))
        best = sorted(scores, key=lambda p: (-round(scores[p], 9), -p[0].toordinal(), p[1]))[:10]
        want |= {(query, rank, *post, round(scores[post], 9)) for rank, post in enumerate(best, start=1)}
    df = spark.createDataFrame(posts, "day date, article_id string, tokens array<string>")
    asked = spark.createDataFrame([(q,) for q in [*queries, "ETF"]], "query string")
    got = search_posts(df, asked).collect()
    assert {(*tuple(r)[:4], round(r.score, 9)) for r in got} == want and len(got) == len(want)


def test_terms_are_worked_out_in_parts(spark, monkeypatch):
    # Posts made up for the test: each term bursts on one of the days, and one post has no day.
    posts = [(DAY + dt.timedelta(day), [f"t{i:02}"] * (i % 20 == day)) for day in range(20) for i in range(40) for _ in range(9)]
    df = spark.createDataFrame([*posts, (None, ["t00"])], "day date, tokens array<string>")
    stop = spark.createDataFrame([], "stop string")
    whole = sorted(map(tuple, rising_terms(df, stop).collect()))
    assert [row[:4] for row in whole] == [
        (f"t{i:02}", None if i == 0 else DAY + dt.timedelta(i % 20), DAY + dt.timedelta(i % 20), 9 + (i == 0)) for i in range(40)]
    monkeypatch.setattr(bursts, "MATRIX_CELLS", 3 * 21)
    assert sorted(map(tuple, rising_terms(df, stop).collect())) == whole
