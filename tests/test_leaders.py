"""Opinion leaders against the exact solution of their equations."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from boardlens.operators.leaders import opinion_leaders

SCHEMA = "title string, created_at timestamp_ntz, article_id string, day date, author string, sentiment_label string"


def exact_scores(counts):
    authors = sorted({a for pair in counts for a in pair})
    at = {a: i for i, a in enumerate(authors)}
    given = Counter()
    for (giver, _), n in counts.items():
        given[giver] += n
    size = len(authors)
    moves = np.zeros((size, size))
    for (giver, taker), n in counts.items():
        moves[at[taker], at[giver]] = n / given[giver]
    for a in authors:
        if not given[a]:
            moves[:, at[a]] = 1 / size  # who answered nobody passes on to all
    return dict(zip(authors, np.linalg.solve(np.eye(size) - 0.85 * moves, np.full(size, 0.15 / size))))


def test_scores_solve_their_equations(spark):
    rng = random.Random(6)
    start = dt.datetime(2026, 5, 1)
    posts, counts, last = [], Counter(), {}
    for i in range(900):
        topic = rng.choices(["hot", "b", "c", "d"], [20, 2, 2, 1])[0]
        author = rng.choice(["star", None, *(f"u{int(rng.paretovariate(0.5)) % 80}" for _ in range(6))])
        reply = rng.random() < 0.9
        posts.append((f"Re: {topic}" if reply else topic, start + dt.timedelta(minutes=i), f"M.{i:04}", start.date(), author, "NEUTRAL"))
        if reply and topic in last and author and last[topic] and author != last[topic]:
            counts[author, last[topic]] += 1
        last[topic] = author
    df = spark.createDataFrame(posts, SCHEMA)
    got = {r.author: r for r in opinion_leaders(df.union(df.limit(5)).repartition(5)).collect()}
    want = exact_scores(counts)
    assert {a: r.score for a, r in got.items()} == pytest.approx(want, rel=1e-4) and len(want) > 30
    for author, r in got.items():
        assert r.given == sum(n for (giver, _), n in counts.items() if giver == author)
        assert r.received == sum(n for (_, taker), n in counts.items() if taker == author)


def test_two_who_only_answer_each_other_and_no_answers(spark):
    start = dt.datetime(2026, 5, 1)
    posts = [("a" if i == 0 else "Re: a", start + dt.timedelta(minutes=i), f"M.{i}", start.date(), "xy"[i % 2], None) for i in range(4)]
    df = spark.createDataFrame(posts, SCHEMA)
    assert {(r.author, r.given, r.received) for r in opinion_leaders(df).collect()} == {("x", 1, 2), ("y", 2, 1)}
    assert opinion_leaders(df.limit(1)).count() == 0
