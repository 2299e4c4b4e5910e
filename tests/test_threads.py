"""Threads against a plain walk through each title's posts."""

import datetime as dt
import random
import re

from boardlens.operators.threads import discussion_threads


def plain_threads(posts):
    first = {}
    for title, time, article, day, label in posts:
        if title is not None and time is not None:
            first[article] = min(first.get(article, (time, day, title, label)), (time, day, title, label))
    out, last = {}, {}
    for article, (time, _, title, label) in sorted(first.items(), key=lambda p: (p[1][0], p[0])):
        reply = title.strip().lower().startswith("re:")
        topic = re.sub(r"(?i)^(\s*re:)+", "", title).strip()
        number, before = last.get(topic, (0, None))
        if not reply:
            number += 1
            out[topic, number] = [article, label, 0, 0, 0, 0, time]
        row = out.setdefault((topic, number), [None, None, 0, 0, 0, 0, time])
        if reply:
            row[2] += 1
            row[3] += label == "Positive"
            row[4] += label == "Negative"
            row[5] += before is not None and label != before
        row[6] = time
        last[topic] = number, label
    return {(*key, *row) for key, row in out.items()}


def test_threads_match_a_plain_walk(spark):
    rng = random.Random(3)
    titles = ["[標的] 2330", "Re: [標的] 2330", " re:Re: [標的] 2330　", "RE:", "Regular", "Re: gone", "re:  Regular ", None]
    weights = [4, 60, 20, 2, 2, 3, 9, 1]  # one title holds most posts
    posts = [(rng.choices(titles, weights)[0], dt.datetime(2026, 5, 1, rng.randrange(24), rng.randrange(60)) if rng.random() < 0.97 else None,
              f"M.{rng.randrange(600)}", dt.date(2026, 5, rng.randint(1, 3)), rng.choice(["Positive", "Negative", "NEUTRAL"]))
             for _ in range(700)]
    posts = list({(p[2], p[3]): p for p in posts}.values())
    df = spark.createDataFrame(posts, "title string, created_at timestamp_ntz, article_id string, day date, sentiment_label string")
    got = discussion_threads(df.repartition(5)).collect()
    want = plain_threads(posts)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 10
    assert discussion_threads(df.limit(0)).count() == 0
