"""Suggested dictionary words against a direct count over all sequences."""

import math
from collections import Counter

from boardlens.operators.vocabulary import word_candidates


def test_candidates_match_a_direct_count(spark):
    # made up for the test: 股票 between changing characters, and a long run that repeats
    texts = [f"{a}股票{b} {b}漲停板{a}x股票" for a in "天地玄黃宇宙洪荒" for b in "日月盈昃辰宿列張"] + ["", None, "股票股票", "abc 1"]
    runs = [run for text in texts for run in "".join(c if "一" <= c <= "龥" else " " for c in text or "").split()]
    n = Counter(run[i:i + size] for run in runs for size in range(1, 5) for i in range(len(run) - size + 1))
    total = sum(map(len, runs))
    want = {}
    for word in (w for w in n if len(w) > 1 and n[w] >= 5):
        cohesion = min(n[word] * total / (n[word[:i]] * n[word[i:]]) for i in range(1, len(word)))
        sides = Counter(), Counter()
        for run in runs:
            for i in range(len(run)):
                if run.startswith(word, i):
                    sides[0][run[i - 1] if i else ""] += 1
                    sides[1][run[i + len(word):i + len(word) + 1]] += 1
        freedom = min(-sum(c / n[word] * math.log(c / n[word]) for c in side.values()) for side in sides)
        if cohesion >= 3 and freedom >= 0.5:
            want[word] = (n[word], round(cohesion, 6), round(freedom, 6))
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: (r.n, round(r.cohesion, 6), round(r.freedom, 6)) for r in word_candidates(df, "text", 5, 3, 0.5).collect()}
    assert got == want and "股票" in got and "漲停板" in got
