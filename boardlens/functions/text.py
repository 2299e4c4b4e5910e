"""Column expressions that clean post bodies and handle token lists.

All of them are native Spark expressions (regular expressions and array
lambdas), so cleaning runs inside the JVM with no Python round trip.

Java's ``\\s`` and ``trim`` do not cover the whitespace a post may contain, so
the patterns spell out the 29 code points that Python's ``str.isspace``
accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace code points of Python's str.isspace, as a character-class body.
WS = r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Board furniture patterns.
BANNER = r"※ (?:發信站|文章網址|編輯):[^\n]*"
QUOTE_LINE = r"(?:^|\n)>[^\n]*"
URL = rf"(?:https?://|www\.)[^{WS}]+"
# Runs of everything but Han U+4E00..U+9FA5, ASCII letters and digits, and whitespace.
NON_TEXT_CHAR = rf"[^\x{{4e00}}-\x{{9fa5}}a-zA-Z0-9{WS}]+"
EDGE_WS = rf"^[{WS}]+|[{WS}]+\z"
NON_BLANK = rf"[^{WS}]"

# Signature separators are looked for among the last 14 lines, never line 0.
SIGNATURE_WINDOW = 15
# The sentiment scorer sees this many leading characters.
MODEL_INPUT_CHARS = 300


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace (the full 29-point set, unlike ``trim``)."""
    return F.regexp_replace(c, EDGE_WS, "")


def _is_separator(line: Column) -> Column:
    s = strip_ws(line)
    return (s == F.lit("--")) | s.startswith("-- ")


def strip_signature(c: Column) -> Column:
    """Cut the text at the lowest '--' separator near the end that has non-blank text below it.

    Only the last lines can hold the separator, so the fold runs over that
    tail alone, from the bottom up, carrying whether text was seen below.
    Nothing inside the fold refers back to the whole text, which keeps the
    cost linear in the text's length.
    """
    lines = F.split(c, "\n", -1)
    n = F.size(lines)
    k = F.least(n, F.lit(SIGNATURE_WINDOW))
    tail = F.reverse(F.slice(lines, -k, k))
    # Tail position j (0 = its first line) is line n - k + j; every j >= 1 is a candidate.
    zero = F.struct((k - 1).alias("j"), F.lit(False).alias("seen"), F.lit(-1).alias("found"))

    def step(acc, line):
        hit = (acc["found"] < 0) & acc["seen"] & (acc["j"] >= 1) & _is_separator(line)
        return F.struct((acc["j"] - 1).alias("j"), (acc["seen"] | line.rlike(NON_BLANK)).alias("seen"),
                        F.when(hit, acc["j"]).otherwise(acc["found"]).alias("found"))

    found = F.aggregate(tail, zero, step)["found"]
    cut = n - k + found
    return F.when(found >= 1, F.array_join(F.slice(lines, 1, cut), "\n")).otherwise(c)


def strip_banners(c: Column) -> Column:
    """Remove posting-station, article-address and edit banners up to the end of their line."""
    return F.regexp_replace(c, BANNER, "")


def strip_quotes(c: Column) -> Column:
    """Remove lines starting with '>' together with the line feed before them."""
    return F.regexp_replace(c, QUOTE_LINE, "")


def strip_urls(c: Column) -> Column:
    """Remove web addresses and any non-whitespace glued to them."""
    return F.regexp_replace(c, URL, "")


def keep_text_chars(c: Column) -> Column:
    """Delete all but Han, ASCII letters, digits and whitespace, then strip the ends."""
    return strip_ws(F.regexp_replace(c, NON_TEXT_CHAR, ""))


def clean_content(c: Column) -> Column:
    """The full cleaning chain; null or empty input gives ''."""
    text = F.coalesce(c, F.lit(""))
    return keep_text_chars(strip_urls(strip_quotes(strip_banners(strip_signature(text)))))


def model_input(c: Column, n: int = MODEL_INPUT_CHARS) -> Column:
    """The leading characters of cleaned text that a sentiment scorer sees."""
    return F.substring(c, 1, n)


def keep_long_tokens(tokens: Column, min_chars: int = 2) -> Column:
    """Keep tokens of at least ``min_chars`` characters, in order with repeats."""
    return F.filter(tokens, lambda t: F.char_length(t) >= min_chars)


def format_token_list(tokens: Column) -> Column:
    """Write tokens as a bracketed list of quoted words: ['多頭', 'ETF'], or []."""
    inner = F.array_join(F.transform(tokens, lambda t: F.concat(F.lit("'"), t, F.lit("'"))), ", ")
    return F.when(tokens.isNull(), F.lit(None)).otherwise(F.concat(F.lit("["), inner, F.lit("]")))


def parse_token_list(text: Column) -> Column:
    """Recover tokens from list text: delete brackets, quotes and commas, split on spaces, drop empties."""
    bare = F.translate(text, "[]',", "")
    return F.when(text.isNull(), F.lit(None)).otherwise(F.array_remove(F.split(bare, " ", -1), ""))


def is_all_digits(c: Column) -> Column:
    return c.rlike("^[0-9]+$")
