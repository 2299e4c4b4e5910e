"""Cleaning rules on hand-built posts, including the board's odd cases."""

import pytest
from pyspark.sql import functions as F

from boardlens.functions import text

# Posts made up for the test, some deliberately malformed (escape codes, odd whitespace).
GOLDEN = [
    (None, ""),
    ("!!!", ""),
    ("看多\n--\n簽名", "看多"),
    ("看多\n--", "看多"),
    ("--\n簽名", "簽名"),
    ("a\n--\nb\n--\nc", "a\n\nb"),
    ("a\n--\nb\n--", "a"),
    ("a\n-- me\nb", "a"),
    ("a\n--\n1\n2\n3\n4\n5\n6\n7\n8\n9\n0\n1\n2\n3", "a"),
    ("a\n--\n1\n2\n3\n4\n5\n6\n7\n8\n9\n0\n1\n2\n3\n4", "a\n\n1\n2\n3\n4\n5\n6\n7\n8\n9\n0\n1\n2\n3\n4"),
    ("a ※ 編輯: me\nb", "a \nb"),
    ("a\n> q\n > r\n: s", "a\n  r\n s"),
    ("> a\rb\nc", "c"),
    ("看https://x.tw/a很好 ok", "看 ok"),
    ("www.x.tw　漲", "漲"),
    ("漲3.5%，café ２", "漲35caf"),
    ("\u001b[1;31m紅", "131m紅"),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.o for r in df.select("i", fn(F.col("s")).alias("o")).orderBy("i").collect()]


def test_clean_content_golden_cases(spark):
    got = _apply(spark, text.clean_content, [g[0] for g in GOLDEN])
    assert got == [g[1] for g in GOLDEN]


def test_clean_is_idempotent_and_only_keeps_text(spark):
    once = _apply(spark, text.clean_content, [g[0] for g in GOLDEN] + ["  　 x \r\n"])
    twice = _apply(spark, text.clean_content, once)
    assert once == twice
    for s in once:
        assert s == s.strip()


@pytest.mark.parametrize("fn,src,expected", [
    (text.strip_signature, "a\n--\nb\n--\nc", "a\n--\nb"),
    (text.strip_signature, "a\n--\nb\n--", "a"),
    (text.strip_signature, "a\n--\r\nb", "a"),
    (text.strip_signature, "only", "only"),
    (text.strip_banners, "x※ 發信站: t\ny", "x\ny"),
    (text.strip_banners, "x※ 發信站：t", "x※ 發信站：t"),
    (text.strip_banners, "x※發信站: t", "x※發信站: t"),
    (text.strip_quotes, "a\n> q\n > r", "a\n > r"),
    (text.strip_quotes, "> a\n> b\nc", "\nc"),
    (text.strip_urls, "HTTP://x y http://z w", "HTTP://x y  w"),
    (text.keep_text_chars, " 漲3.5%，café ２ ", "漲35caf"),
])
def test_single_rules(spark, fn, src, expected):
    assert _apply(spark, fn, [src]) == [expected]


def test_null_passes_through_single_rules(spark):
    for fn in (text.strip_signature, text.strip_banners, text.strip_quotes, text.strip_urls,
               text.keep_text_chars):
        assert _apply(spark, fn, [None]) == [None]


def test_token_list_round_trip(spark):
    df = spark.createDataFrame([(["多頭", "ETF"],), ([],), (None,)], "t array<string>")
    rows = df.select(text.format_token_list(F.col("t")).alias("s")).collect()
    assert [r.s for r in rows] == ["['多頭', 'ETF']", "[]", None]
    back = df.select(text.parse_token_list(text.format_token_list(F.col("t"))).alias("b")).collect()
    assert [r.b for r in back] == [["多頭", "ETF"], [], None]


# Lines of made-up posts and what the cleaning rules leave of each; None: the line goes with its line end.
LINES = [
    ("看多 ABC1", "看多 ABC1"), ("漲3.5%，買！", "漲35買"), ("> 引用的話", None), (" > 不是引用", "不是引用"), (": x", "x"),
    ("漲 http://x.tw/a?b=1 好", "漲 好"), ("見www.x.tw/好", "見"), ("※ 編輯: someone 06/02", ""), ("※ 編輯：全形冒號", "編輯全形冒號"),
    ("\x1b[1;31m紅", "131m紅"), ("😀", ""), ("", ""),
]


def test_cleaning_of_posts_built_from_known_lines(spark):
    import random
    rng = random.Random(11)
    posts = []
    for _ in range(1000):
        lines = [rng.choice(LINES) for _ in range(rng.randint(0, 12))]
        signature = rng.choice(["", "\n--\n簽名", "\n-- \n簽名\n第二行"])
        left = " ".join(" ".join(clean for _, clean in lines if clean is not None).split())
        posts.append(("\n".join(raw for raw, _ in lines) + signature, left))
    got = _apply(spark, text.clean_content, [raw for raw, _ in posts])
    for (raw, left), cleaned in zip(posts, got):
        if raw.startswith("\n--"):
            continue  # a post of a signature alone
        assert " ".join(cleaned.split()) == left, raw
        assert cleaned == cleaned.strip()
