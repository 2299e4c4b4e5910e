"""URL allow and block lists, answered from a sorted array of 64-bit digests.

A rule is a host and a path prefix, written ``example.net/en/``.  It fits a URL
whose host is the rule's host or one of its subdomains and whose path starts
with the rule's path; the longest fitting rule decides.

The list is written once as two files: the sorted xxhash digests of all rules,
and the rule strings in the same order.  ``addFile`` hands both to every
executor, whose Python workers map them into memory, so all workers of a machine
share one copy however long the list is.  A URL is judged by looking up its few
candidate strings (each parent domain with each path length that rules use) in
the digest array by binary search, a batch at a time.  A digest that is found
counts only if the stored string is equal, so collisions cannot misjudge a URL.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from boardlens.sources.tables import table_path

EXAMPLE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_host(url: F.Column) -> F.Column:
    """The text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: F.Column) -> F.Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def write_digests(rules: Iterable[tuple[str, str]], folder: str, name: str) -> None:
    """Write the sorted digest array and, in the same order, the rules' strings and verdicts.

    A rule given twice keeps its last verdict.
    """
    verdicts = dict(rules)
    keyed = sorted((xxhash.xxh3_64_intdigest(rule), rule) for rule in verdicts)
    entries = [f"{verdicts[rule][0]}{rule}".encode() for _, rule in keyed]
    np.save(os.path.join(folder, f"{name}-digests.npy"), np.array([d for d, _ in keyed], np.uint64))
    np.save(os.path.join(folder, f"{name}-ends.npy"), np.cumsum([0, *map(len, entries)], dtype=np.int64))
    np.save(os.path.join(folder, f"{name}-strings.npy"), np.frombuffer(b"".join(entries), np.uint8))


class DigestIndex:
    """A memory-mapped rule list: exact string lookups by vectorised binary search."""

    def __init__(self, folder: str, name: str):
        self.digests, self.ends, self.strings = (
            np.load(os.path.join(folder, f"{name}-{part}.npy"), mmap_mode="r") for part in ("digests", "ends", "strings"))

    def find(self, keys: list[str]) -> np.ndarray:
        """The position of each key in the list, or -1."""
        found = np.full(len(keys), -1, np.int64)
        if not len(keys) or not len(self.digests):
            return found
        wanted = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, wanted)
        hits = np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted)
        for i in hits:
            j = at[i]
            while j < len(self.digests) and self.digests[j] == wanted[i]:  # equal digests stand side by side
                if self.rule(j)[0] == keys[i]:
                    found[i] = j
                    break
                j += 1
        return found

    def rule(self, j: int) -> tuple[str, str]:
        entry = self.strings[self.ends[j]:self.ends[j + 1]].tobytes().decode()
        return entry[1:], "allow" if entry[0] == "a" else "block"


def longest_rules(index: DigestIndex, path_lengths: list[int], hosts: list[str], paths: list[str]) -> list[tuple]:
    """For each URL the longest fitting rule and its verdict, or two nulls.

    Equally long rules: the one with the longer host wins.
    """
    best: list[tuple] = [(None, None)] * len(hosts)
    size = [0] * len(hosts)
    suffixes = list(hosts)
    live = [i for i, host in enumerate(hosts) if host]
    while live:
        owners, keys = [], []
        for i in live:
            for n in path_lengths:
                if len(paths[i]) >= n:
                    owners.append(i)
                    keys.append(suffixes[i] + paths[i][:n])
        for k in np.flatnonzero((found := index.find(keys)) >= 0):
            if len(keys[k]) > size[owners[k]]:
                size[owners[k]], best[owners[k]] = len(keys[k]), index.rule(found[k])
        live = [i for i in live if "." in suffixes[i]]
        for i in live:
            suffixes[i] = suffixes[i].partition(".")[2]
    return best


def filter_urls(df: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    rules: pairs of a rule and ``allow`` or ``block``.  A URL that no rule fits gets the default
    verdict and a null rule; so does a null URL or one without ``://``, whose host and path are empty.
    Columns of the input that bear one of the four names are replaced.
    """
    rules = [(rule if "/" in rule else f"{rule}/", verdict) for rule, verdict in rules]
    lengths = sorted({len(rule) - rule.index("/") for rule, _ in rules})
    spark = df.sparkSession
    folder = tempfile.mkdtemp(prefix="url-rules-")
    name = os.path.basename(folder)
    write_digests(rules, folder, name)
    for part in ("digests", "ends", "strings"):
        spark.sparkContext.addFile(os.path.join(folder, f"{name}-{part}.npy"))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = DigestIndex(SparkFiles.getRootDirectory(), name)
        for hosts, paths in batches:
            yield pd.DataFrame(longest_rules(index, lengths, list(hosts), list(paths)), columns=["rule", "verdict"])

    judged = df.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).withColumn(
        "rule", judge("host", "path"))
    return judged.withColumns({"verdict": F.coalesce("rule.verdict", F.lit(default)), "rule": F.col("rule.rule")})


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page's URL judged by the example list."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    return filter_urls(pages, EXAMPLE_RULES).select("page_id", "host", "path", "rule", "verdict")
