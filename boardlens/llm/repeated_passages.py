"""Removing passages that stand more than once in a corpus, by recompression.

A passage counts as repeated if a window of so many words, 35 by default, starts
anywhere else too.  To count every window of a corpus would move it many times
over; names of longer stretches find the few windows worth counting.

Naming: every text is first written as its runs of equal words, then shortened in
rounds.  A round divides all symbols into left and right ones by their digest and
joins each left one to a right one that follows; the pair's name is the digest of
both names.  Names follow from content alone, so equal stretches get equal names
in all documents without any exchange.  A symbol of LONG words joins no more.

At the ends of a repeated stretch the names can differ, as they depend on words
outside.  So each symbol carries its support, the words that decided how it came
about.  A window that holds a symbol's support holds that symbol wherever it stands.
Hence, if a window is repeated, so are all symbols that it supports.

1. Count the symbols of some length (and the rare windows that support none).
2. Count those windows in which no symbol is unique; they are hardly more than
   the repeated ones.
3. Take out the words that repeated windows cover.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from boardlens.llm.steps import written
from boardlens.llm.words import PRIME, in_pieces, mix, window_digests, word_digests
from boardlens.sources.tables import table_path

ROUNDS = 6
LONG = 8  # words from which a symbol joins no more
TELLING = 5  # words from which a symbol is counted
OUTSIDE = 1 << 40  # a support that reaches beyond its text


def join_up(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The symbols of texts that lie one after another; texts gives the text of each word.

    Returns name, start and end of each symbol, and start and end of its support, in words.
    """
    n = len(words)
    first = np.ones(n, bool)
    first[1:] = (words[1:] != words[:-1]) | (texts[1:] != texts[:-1])
    start = np.flatnonzero(first)
    end = np.append(start[1:], n)[:len(start)]
    text = texts[start]
    name = mix(words[start] * PRIME + (end - start).astype(np.uint64))
    joined = np.append(text[1:] == text[:-1], False)[:len(start)]  # to the next symbol, by being of one text
    low = np.where(np.append(False, joined[:-1])[:len(start)], start - 1, -OUTSIDE)  # a run ends where another word stands
    high = np.where(joined, end + 1, OUTSIDE)
    for turn in range(1, ROUNDS + 1):
        if not len(name):
            break
        short = end - start < LONG
        left = mix(name ^ mix(np.array([turn], np.uint64))) >> np.uint64(63) == 1
        after = np.append(text[1:] == text[:-1], False)
        before = np.append(False, after[:-1])
        pair = short & left & after & np.append((short & ~left)[1:], False)
        second = np.append(False, pair[:-1])
        alone = short & ~pair & ~second
        new_low, new_high = low.copy(), high.copy()
        i = np.flatnonzero(alone & left & after)  # looked at the next symbol in vain
        new_low[i], new_high[i] = np.minimum(low[i], low[i + 1]), np.maximum(high[i], high[i + 1])
        i = np.flatnonzero(alone & ~left & before)
        new_low[i], new_high[i] = np.minimum(low[i], low[i - 1]), np.maximum(high[i], high[i - 1])
        new_high[alone & left & ~after] = OUTSIDE
        new_low[alone & ~left & ~before] = -OUTSIDE
        i = np.flatnonzero(pair)
        name[i] = mix(name[i] * PRIME + name[i + 1])
        end[i] = end[i + 1]
        new_low[i], new_high[i] = np.minimum(low[i], low[i + 1]), np.maximum(high[i], high[i + 1])
        name, start, end, text, low, high = (x[~second] for x in (name, start, end, text, new_low, new_high))
    return name, start, end, low, high


class Passages:
    """The windows of some texts and the telling symbols that they support."""

    def __init__(self, texts: list[str | None], window: int):
        digests = [word_digests(text) for text in texts]
        self.sizes = np.array([len(d) for d in digests], np.int64)
        self.texts = np.repeat(np.arange(len(texts)), self.sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        words = np.concatenate(digests) if digests else np.zeros(0, np.uint64)
        self.window = window
        self.count = max(0, len(words) - window + 1)
        self.digests = window_digests(words, window)
        self.whole = self.texts[:self.count] == self.texts[len(words) - self.count:]  # does not cross into the next text
        name, start, end, low, high = join_up(words, self.texts)
        telling = (end - start >= TELLING) & (high - low <= window)
        self.names, self.low, self.high = name[telling], low[telling], high[telling]
        self.bare = self.whole & ~self.holding(np.ones(len(self.names), bool))

    def holding(self, symbols: np.ndarray) -> np.ndarray:
        """Which windows hold the support of any of the chosen symbols."""
        change = np.zeros(self.count + 1, np.int64)
        np.add.at(change, np.clip(self.high[symbols] - self.window, 0, self.count), 1)
        np.add.at(change, np.clip(self.low[symbols] + 1, 0, self.count), -1)
        return np.cumsum(change[:-1]) > 0

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and digest of everything counted in the first step."""
        windows = np.flatnonzero(self.bare)
        return (np.concatenate([self.texts[self.low], self.texts[windows]]),
                np.concatenate([self.names, self.digests[windows]]))

    def candidates(self, repeated: np.ndarray) -> np.ndarray:
        """The windows that may be repeated, given (text, digest) rows of the marks that are."""
        known = np.zeros(0, np.uint64) if not len(repeated) else np.unique(repeated)
        unique = ~np.isin(self.names, known)
        return np.flatnonzero(self.whole & ~self.holding(unique) & (~self.bare | np.isin(self.digests, known)))


def repeated_only(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs more than once, counting ``n`` for each row."""
    often = rows.groupBy(key).agg(F.sum("n").alias("n")).where("n > 1").select(key)
    return rows.join(often, key, "left_semi")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``row`` and ``starts``, the places of the repeated windows, for each text with any; docs has ``row`` and ``text``."""
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_pieces(batch, 300):
                texts, digests = Passages(part["text"].to_list(), window).marks()
                rows = pd.DataFrame({"row": part["row"].to_numpy()[texts], "mark": digests.view(np.int64)})
                yield rows.groupby(["row", "mark"], as_index=False, sort=False).size().rename(columns={"size": "n"})

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_pieces(batch, 300):
                passages = Passages(part["text"].to_list(), window)
                known = np.concatenate([np.asarray(m, np.int64) for m in part["marks"]]).view(np.uint64)
                found = passages.candidates(known)
                text = passages.texts[found]
                yield pd.DataFrame({"row": part["row"].to_numpy()[text], "start": found - passages.starts[text],
                                    "digest": passages.digests[found].view(np.int64), "n": 1})

    marks = written(docs.mapInPandas(mark, "row long, mark long, n long"), "marks")
    marked = written(repeated_only(marks, "mark").groupBy("row").agg(F.collect_list("mark").alias("marks")), "marked")
    windows = written(docs.join(marked, "row").select("row", "text", "marks").mapInPandas(
        choose, "row long, start int, digest long, n int"), "windows")
    return written(repeated_only(windows, "digest").groupBy("row").agg(F.collect_set("start").alias("starts")), "repeated")


def cut_windows(text: str, starts: np.ndarray, window: int) -> tuple[str, int]:
    """The text without the words that windows at these places cover, and how many those are.

    What lay apart is put on lines of its own; otherwise the text between kept words stays as it is.
    """
    words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    runs = np.split(kept, np.flatnonzero(np.diff(kept) > 1) + 1) if len(kept) else []
    return "\n".join(text[words[run[0]][0]:words[run[-1]][1]] for run in runs), len(words) - len(kept)


def drop_repeated_passages(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Take every word out that a repeated window of words covers; adds ``words_removed``.

    Windows are judged on the texts as given, so all copies of a passage go.  All rows and other columns
    stay; a text without repeated windows is unchanged, and a null text stays null.  Repeated rows are
    copies of each other.  Words are compared as they are, by 64-bit digests of their windows.
    """
    # rows are told apart by their content: ids may be null or repeated, and equal rows have equal results
    keyed = docs.withColumn("__row", F.xxhash64(*(c for c, kind in docs.dtypes if "map" not in kind)))
    repeated = repeated_windows(keyed.select(F.col("__row").alias("row"), F.col(text).alias("text")).where(
        "text is not null"), window)

    @F.pandas_udf("text string, removed long")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(value, 0) if at is None else cut_windows(value, np.asarray(at), window)
                             for value, at in zip(texts, starts)], columns=["text", "removed"])

    joined = keyed.join(repeated.toDF("__row", "__starts"), "__row", "left").withColumn(
        "__cut", cut(F.col(text), F.col("__starts")))
    return joined.select(*(F.col("__cut.text").alias(c) if c == text else F.col(c) for c in docs.columns
                           if c != "words_removed"),
                         F.col("__cut.removed").alias("words_removed"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of words before, the number removed, and a digest of the words that are left."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return drop_repeated_passages(docs).withColumn("words", words).select(
        "doc_id", (F.size("words") + F.col("words_removed")).alias("n_words"), F.col("words_removed").alias("n_removed"),
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"))
