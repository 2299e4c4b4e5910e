"""Menus of any length go, copied pages stay."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from boardlens.llm.boilerplate import described_lines, drop_boilerplate, line_digest

SCHEMA = "doc_id long, text string, source string"


def text(rng, words):
    return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(words))


@pytest.mark.parametrize("share", [50, 80, 90, 95])
def test_menus_of_any_length_go(spark, share):
    rng = random.Random(share)
    menu = [text(rng, 10) for _ in range(30 * share // (100 - share) // 10)]
    bodies = [text(rng, 30) for _ in range(500)]
    docs = spark.createDataFrame([(i, "\n".join([*menu, body]), "a") for i, body in enumerate(bodies)], SCHEMA)
    assert {(r.doc_id, r.text) for r in drop_boilerplate(docs).collect()} == set(enumerate(bodies))


def test_near_copies_stay_whole(spark):
    rng = random.Random(9)
    lines = [text(rng, 25).split() for _ in range(12)]
    pages = [text(rng, 60) for _ in range(400)]
    for i in range(300):  # every copy has other words changed
        copy = [list(line) for line in lines]
        for _ in range(6):
            copy[rng.randrange(12)][rng.randrange(25)] = "changed"
        pages.append("\n".join(map(" ".join, copy)))
    got = drop_boilerplate(spark.createDataFrame([(i, page, None) for i, page in enumerate(pages)], SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(pages))


def test_lines_match_a_count_of_own_texts(spark):
    rng = random.Random(5)
    notices = [text(rng, rng.randint(1, 12)) for _ in range(30)]
    pages = []
    for i in range(900):
        own = [text(rng, 20)] if rng.random() < 0.9 else []
        shown = [notice for n, notice in enumerate(notices) if rng.random() < 0.002 * n]
        pages.append(("ab"[i % 2], shown + own or [text(rng, 9)]))
    pages += [pages[4]] * 40
    own = [(host, frozenset(lines) - set(notices), lines) for host, lines in pages]
    total = Counter(host for host, _ in pages)
    seen = defaultdict(set)
    for host, rest, lines in own:
        for line in lines:
            seen[host, line].add(rest)
    gone = {key for key, rests in seen.items() if len(rests) >= 4 and len(rests) > 0.01 * total[key[0]]}
    want = {i: [x for x in lines if (host, x) not in gone] or lines for i, (host, lines) in enumerate(pages)}
    docs = spark.createDataFrame([(i, "\n".join(lines), host) for i, (host, lines) in enumerate(pages)], SCHEMA)
    assert {r.doc_id: r.text.split("\n") for r in drop_boilerplate(docs).collect()} == want and len(gone) > 10


def test_digests_equal_sparks(spark):
    lines = ["a", " padded\t", "é漢字 with words", "x" * 100]
    want = {r[0] for r in spark.createDataFrame([(x,) for x in lines], "x string").select(line_digest(F.col("x"))).collect()}
    assert set(described_lines("\n".join([*lines, " ", ""]))[0].tolist()) == want
