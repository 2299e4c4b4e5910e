"""Removing lines that a site repeats on many of its pages.

A line is boilerplate where it stands on more than a given share of the pages of
one host: menus, notices and licence lines.  The same line may be content
elsewhere, so each host is judged by its own pages.

The lines of a page that a host holds in many copies are repeated too, but they are
its content.  So pages count by what they have of their own, once all frequent lines
are taken out: copies have nothing left and count once, while pages under a common
menu count fully, however long the menu is.  In near copies a frequent line may be
slightly changed; it counts as that line, not as a page's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boardlens.llm.steps import written
from boardlens.llm.words import PRIME, mix, word_digests
from boardlens.sources.tables import table_path

BLANKS = " \t\r\x0b\x0c"
KEYS = 6  # changed lines are told by any of so many keys
OWN_SHARE = 0.04  # a page's own text has this share of its words at least,
OWN_WORDS = 8  # and so many words, or half of them
SPARK_SEED = 42  # of Spark's xxhash64


def line_digest(line: Column) -> Column:
    """Lines count as equal without the blanks around them; null for a blank line."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(bare != "", F.xxhash64(bare))


def described_lines(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, number of words and keys of each distinct line; lines that share most pairs of words share a key."""
    lines = {bare: word_digests(bare, lower=True) for line in text.split("\n") if (bare := line.strip(BLANKS))}
    digests = np.array([xxhash.xxh64_intdigest(x.encode("utf-8", "surrogatepass"), SPARK_SEED) for x in lines], np.uint64)
    sizes = np.array([len(words) for words in lines.values()], np.int32)
    if not len(digests):
        return digests.view(np.int64), sizes, np.zeros((0, KEYS), np.int64)
    words = np.concatenate(list(lines.values()))
    following = np.append(words[1:], np.uint64(0))
    following[np.cumsum(sizes) - 1] = 0
    pairs, starts = mix(words * PRIME + following), np.cumsum(sizes) - sizes
    orders = mix(np.arange(1, KEYS + 1, dtype=np.uint64) * PRIME) | np.uint64(1)
    keys = np.stack([np.minimum.reduceat(pairs * order, starts) + order for order in orders], 1)
    return digests.view(np.int64), sizes, keys.view(np.int64)


def page_lines(docs: DataFrame, host: str, text: str) -> DataFrame:
    """``host``, ``page``, ``line``, ``words`` and ``keys`` of each distinct line of each page."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [described_lines(page) for page in batch.column(2).to_pylist()]
            of = np.repeat(np.arange(len(found)), [len(sizes) for _, sizes, _ in found])
            line, words, keys = (np.concatenate(part) for part in zip(*found))
            keys = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, KEYS), pa.int32()), pa.array(keys.ravel()))
            yield pa.record_batch([batch.column(0).take(pa.array(of)), batch.column(1).take(pa.array(of)),
                                   pa.array(line), pa.array(words), keys], ["host", "page", "line", "words", "keys"])

    pages = docs.where(F.col(text).isNotNull()).select(
        F.col(host).cast("string").alias("host"), F.monotonically_increasing_id().alias("page"), text)
    return pages.mapInArrow(describe, "host string, page long, line long, words int, keys array<long>")


def boilerplate_lines(docs: DataFrame, host: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    """Per host the digests of its boilerplate lines.

    A host has fewer than (lines per page / max_ratio) of them, whatever its size.
    """
    lines = written(page_lines(docs, host, text).withColumn("host", F.coalesce(F.concat(F.lit("/"), "host"), F.lit(""))), "lines")
    totals = written(lines.groupBy("host", "page").agg(F.lit(1)).groupBy("host").agg(F.count(F.lit(1)).alias("pages")), "totals")

    def frequent(rows: DataFrame, column: str) -> DataFrame:
        return rows.groupBy("host", column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages).join(
            totals, "host").where(F.col("n") > max_ratio * F.col("pages")).select("host", column)

    by_key = lines.select("host", "page", "line", "words", F.explode("keys").alias("key"))
    known = written(frequent(by_key, "key").withColumn("known", F.lit(True)), "frequent-keys")
    own = by_key.join(known, ["host", "key"], "left").groupBy("host", "page", "line").agg(
        F.first("words").alias("words"), F.max("known").alias("known"))
    unknown = F.col("known").isNull()
    rest, whole = F.sum(F.when(unknown, F.col("words")).otherwise(0)), F.sum("words")
    enough = (rest >= OWN_SHARE * whole) & ((rest >= OWN_WORDS) | (2 * rest >= whole))
    pages = written(own.groupBy("host", "page").agg(F.when(enough, F.xxhash64(F.sort_array(F.collect_list(
        F.when(unknown, F.col("line")))))).otherwise(0).alias("own")), "pages")
    often = lines.select("host", "page", "line").join(frequent(lines, "line"), ["host", "line"], "left_semi")
    found = frequent(often.join(pages, ["host", "page"]).select("host", "line", "own").distinct(), "line")
    return found.groupBy("host").agg(F.collect_set("line").alias("lines")).select(
        F.when(F.col("host") != "", F.substring("host", 2, 2 ** 31 - 1)).alias("host"), "lines")


def drop_boilerplate(docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.01,
                     min_pages: int = 4) -> DataFrame:
    """Take lines out of texts that stand on more than max_ratio of their host's pages.

    Adds ``lines_removed``; all other columns and all rows stay, and a text without such lines is unchanged.
    So is a text that has no other lines, since nothing would be left of it.  Lines on fewer than min_pages
    pages always stay, so hosts with a few pages keep their text; from min_pages / max_ratio pages on, the ratio
    alone decides.  A null host is a host of its own, a null text stays null with 0 lines removed, and copies and
    near copies count as one page.  Lines are told apart by 64-bit digests.
    """
    # the written table's size is known, so the join broadcasts it only where it is small
    found = written(boilerplate_lines(docs, host, text, max_ratio, min_pages), "boilerplate").select(
        F.col("host").alias("__host"), F.col("lines").alias("__lines"))
    joined = docs.join(found, docs[host].eqNullSafe(found["__host"]), "left")
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.coalesce(
        F.array_contains("__lines", line_digest(line)), F.lit(False)))
    joined = joined.withColumn("__kept", F.when(F.col("__lines").isNotNull(), kept))
    cut = F.exists("__kept", lambda line: line_digest(line).isNotNull())
    return joined.withColumns({
        "lines_removed": F.when(cut, F.size(F.split(text, "\n")) - F.size("__kept")).otherwise(0),
        text: F.when(cut, F.array_join("__kept", "\n")).otherwise(F.col(text))}).drop("__host", "__lines", "__kept")


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return drop_boilerplate(docs).select("doc_id", "source", "lines_removed", "text")
