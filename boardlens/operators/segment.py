"""Dictionary-driven word segmentation by forward longest match.

At each position the longest dictionary word starting there wins; failing
that a maximal run of ASCII letters and digits; failing that the single
non-whitespace character.  Tokens shorter than two characters are dropped.

There are two methods with identical tokens, and the caller picks one.  By
default the dictionary compiles to one regular expression, shaped as a prefix
trie, that runs inside the JVM.  Java tries the alternatives at a position in
turn, so its cost grows with the dictionary; for a general-purpose one,
``lookup`` finds words in a broadcast set from an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlens.functions.text import WS, keep_long_tokens

_REGEX_META = set("\\^$.|?*+()[]{}")


def escape_word(word: str) -> str:
    """Escape regex metacharacters so a word matches literally in Java and RE2 alike."""
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in word)


def trie_pattern(words: list[str]) -> str:
    """A regex matching the longest of ``words`` at a position, built as a prefix trie."""
    trie: dict = {}
    for w in {w for w in words if w}:
        node = trie
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = {}

    def build(node: dict) -> str:
        branches = [escape_word(ch) + build(child) for ch, child in sorted(node.items()) if ch != ""]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        if "" in node:
            return (body if len(branches) > 1 else "(?:" + body + ")") + "?"
        return body

    return build(trie)


def segmentation_pattern(words: list[str]) -> str:
    """Dictionary words (longest first, through the trie), then ASCII runs, then any non-space character."""
    alternatives = [p for p in [trie_pattern(words)] if p] + ["[A-Za-z0-9]+", f"[^{WS}]"]
    return "(" + "|".join(alternatives) + ")"


def segment_regex(text: Column, words: list[str]) -> Column:
    """Native segmentation by one regular expression."""
    return keep_long_tokens(F.regexp_extract_all(text, F.lit(segmentation_pattern(words)), 1))


def longest_match_tokens(text: str, words: frozenset, max_len: int) -> list[str]:
    """Forward longest match of one text; the per-row helper of the pandas path."""
    out: list[str] = []
    i, n = 0, len(text)
    while i < n:
        hit = 0
        for size in range(min(max_len, n - i), 0, -1):
            if text[i:i + size] in words:
                hit = size
                break
        if hit:
            out.append(text[i:i + hit])
            i += hit
            continue
        ch = text[i]
        if ch.isascii() and ch.isalnum():
            j = i + 1
            while j < n and text[j].isascii() and text[j].isalnum():
                j += 1
            out.append(text[i:j])
            i = j
            continue
        if not ch.isspace():
            out.append(ch)
        i += 1
    return [t for t in out if len(t) >= 2]


def segment_udf(spark: SparkSession, words: list[str]):
    """Arrow-batched segmentation with the dictionary broadcast once to every executor."""
    shared = spark.sparkContext.broadcast(sorted({w for w in words if w}))

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def segment_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = frozenset(shared.value)
        max_len = max((len(w) for w in vocab), default=1)
        for texts in batches:
            yield texts.map(lambda t: None if t is None else longest_match_tokens(t, vocab, max_len))

    return segment_batches


def segmenter(spark: SparkSession, dictionary: DataFrame, lookup: bool = False):
    """A Column -> Column function that segments by the dictionary; ``lookup`` suits large dictionaries."""
    words = [r.word for r in dictionary.select("word").collect()]
    return segment_udf(spark, words) if lookup else lambda c: segment_regex(c, words)
