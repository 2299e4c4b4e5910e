"""Groups of near-duplicate texts: a similarity join over sets of word n-grams.

Two texts are linked if their shingle sets have a Jaccard similarity of at least
the threshold; linked texts form a group, directly or through others.

Index lists: each set is entered under MINIMA of its own shingles, the smallest by
as many hash orders.  Two sets at 0.8 share a list but for a chance of 0.2^16, less
than one in a hundred thousand million, so what shares no list needs no comparison.

A list of n similar texts has n^2 pairs.  Most are skipped by what is known of
sets already:

* equal sets are one set;
* sets whose sizes differ too much are passed over;
* every set is first compared with one other of the list, the same for all.  Those
  linked to it are in its group, whatever a comparison among them would say.  Each of
  a set's lists has another such member, so few of a group stay apart from it;
* only the rest of a list is compared with all others in it, and only across groups,
  by blocks of bounded size.

Before sets are fetched and compared exactly, their sketches must agree as much as
those of linked sets do.  A sketch divides all digests into 256 ranges and keeps one
byte of the smallest in each.

Many texts can be just short of the threshold, such as those that wrap one long passage
in words of their own.  So the last comparison takes a block of sets at once and gives
only links that connect them, never a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType

from boardlens.llm.steps import written
from boardlens.llm.words import PRIME, in_pieces, mix, shingles
from boardlens.sources.tables import table_path

MINIMA = 16
RANGES = np.arange(257, dtype=object) << 56
SKETCH_SHARE = 0.62  # sketches of linked sets agree less than once in a thousand million times
BLOCK = 512  # members of a list that are compared at once, at most about as many
BLOCK_SHINGLES = 1 << 21  # and their shingles
COLUMNS = 2048
KEY = ["order", "least"]


def sketch(values: np.ndarray) -> bytes:
    """One byte for each range of digests: 0 if the sorted set has none there, else made from the smallest."""
    at = np.append(np.searchsorted(values, RANGES[:-1].astype(np.uint64)), len(values))
    full = at[1:] > at[:-1]
    out = np.zeros(len(full), np.uint8)
    out[full] = values[at[:-1][full]] % np.uint64(255) + np.uint64(1)
    return out.tobytes()


def describe_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per text ``id``, set size ``n``, a digest of the set in ``a`` and ``b``, its ``minima`` and its ``sketch``."""
    orders = mix(np.arange(1, MINIMA + 1, dtype=np.uint64) * PRIME) | np.uint64(1)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_pieces(batch, 500):
                sets = [shingles(text, words) for text in part["text"]]
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                minima = np.zeros((len(sets), MINIMA), np.uint64)
                digest = np.zeros((len(sets), 2), np.uint64)
                if len(full):
                    values = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    for i, order in enumerate(orders):
                        minima[full, i] = np.minimum.reduceat(values * order, starts)
                    digest[full, 0] = np.add.reduceat(mix(values), starts)
                    digest[full, 1] = np.add.reduceat(mix(values ^ PRIME), starts)
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(), "n": sizes, "a": digest[:, 0].view(np.int64),
                    "b": digest[:, 1].view(np.int64), "minima": list(minima.view(np.int64)),
                    "sketch": [sketch(s) for s in sets]})

    return docs.select("id", "text").mapInPandas(
        describe, "id long, n long, a long, b long, minima array<long>, sketch binary")


def agree(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether sketches, along the last axis, agree enough for their sets to be linked."""
    return ((left == right) & (left > 0)).sum(-1) >= SKETCH_SHARE * ((left > 0) | (right > 0)).sum(-1)


def dealt_in_blocks(lists: DataFrame, blocks: Column, columns: list[str]) -> DataFrame:
    """Every list's members, dealt into blocks: a row for each pair of blocks ``a``, ``b``, with arrays of the columns.

    So every two members of a list meet, and no task holds a whole list.
    """
    dealt = lists.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return dealt.groupBy(*KEY, F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b")).agg(
        *(F.collect_list(c).alias(c) for c in ["block", *columns]))


def members_to_compare(lists: DataFrame, percent: int) -> DataFrame:
    """Members of lists whose sketch agrees with that of a member of another group: ``order``, ``least`` and ``id``.

    lists has ``order``, ``least``, ``size``, ``id``, ``n``, ``sketch``, ``group`` and ``apart``.  Of two members from
    different groups, one at least is apart from the list's first.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, groups, sizes, apart, blocks = map(np.asarray, (row.id, row.group, row.n, row.apart, row.block))
                sketches = np.frombuffer(b"".join(row.sketch), np.uint8).reshape(len(ids), -1)
                agreeing = np.zeros(len(ids), bool)
                for i in np.flatnonzero(apart):
                    other = (groups != groups[i]) & ((blocks != blocks[i]) | (row.a == row.b))
                    other &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
                    j = np.flatnonzero(other)
                    j = j[agree(sketches[i], sketches[j])]
                    agreeing[j] = True
                    agreeing[i] |= len(j) > 0
                found = ids[agreeing]
                yield pd.DataFrame({"order": np.full(len(found), row.order), "least": np.full(len(found), row.least), "id": found})

    return (dealt_in_blocks(lists, F.ceil(F.col("size") / BLOCK), ["id", "group", "n", "apart", "sketch"])
            .where(F.exists("apart", lambda x: x)).mapInPandas(compare, "order int, least long, id long").distinct())


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share, as a square table."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    first = np.append(True, values[1:] != values[:-1])
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1
    owners, column = owners[shared], np.cumsum(first[shared]) - 1
    out = np.zeros((len(sets), len(sets)))
    for at in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        here = slice(*np.searchsorted(column, (at, at + COLUMNS)))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owners[here], column[here] - at] = 1
        out += holds @ holds.T
    return out


def spanning_links(similar: np.ndarray) -> Iterator[tuple[int, int]]:
    """As few of the links in a square table as connect all that they connect."""
    unseen = np.ones(len(similar), bool)
    for root in range(len(similar)):
        reached = [root] if unseen[root] else []
        unseen[root] = False
        for i in reached:
            new = np.flatnonzero(similar[i] & unseen)
            unseen[new] = False
            reached.extend(new)
            yield from ((i, j) for j in new)


def links_in_lists(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``x``, ``y`` between members of the same list, enough of them to connect all that are linked.

    A block's sets are compared all at once, through the shingles that they share, and no pair is written down
    but for those links.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples():
                sets = [np.frombuffer(s, np.uint64) for s in row.set]
                sizes, common = np.array([len(s) for s in sets]), shared_shingles(sets)
                similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
                found += [(row.id[i], row.id[j]) for i, j in spanning_links(similar)]
            yield pd.DataFrame(found, columns=["x", "y"], dtype="int64")

    sets = sets_of(docs, members, words).withColumn("n", F.length("set") / 8)
    members = members.join(sets, "id")
    blocks = members.groupBy(*KEY).agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    return dealt_in_blocks(members.join(blocks, KEY), F.col("blocks"), ["id", "set"]).mapInPandas(
        compare, "x long, y long").distinct()


def sets_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id`` and sorted ``set`` of the texts whose ``id`` is among ids."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_pieces(batch, 500):
                yield pd.DataFrame({"id": part["id"], "set": [shingles(text, words).tobytes() for text in part["text"]]})

    involved = written(ids.select("id").distinct(), "involved")
    return written(docs.join(involved, "id", "left_semi").dropDuplicates(["id"]).select("id", "text").mapInPandas(
        describe, "id long, set binary"), "sets")


def linked_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the candidate pairs ``x``, ``y`` whose sets are similar enough."""
    @F.pandas_udf(BooleanType())
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            both = np.sort(np.frombuffer(x + y, np.uint64))
            common = np.count_nonzero(both[1:] == both[:-1])
            out.append(100 * common >= percent * (len(both) - common))
        return pd.Series(out, dtype=bool)

    sets = sets_of(docs, pairs.select(F.explode(F.array("x", "y")).alias("id")), words)
    left, right = (sets.select(F.col("id").alias(side), F.col("set").alias(f"{side}_set")) for side in "xy")
    return pairs.join(left, "x").join(right, "y").where(similar("x_set", "y_set")).select("x", "y")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in the links ``x``, ``y``.

    Each round hangs every id's neighbours on its smallest one, first the larger and then the smaller
    neighbours; the number of rounds grows with the logarithm of the longest chain.
    """
    edges = written(links.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).where("u != v").distinct(),
                    "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        new = written(small.select("e.*").where("u != v").distinct(), "links")
        if new.count() == edges.count() and new.exceptAll(edges).isEmpty():
            break
        edges = new
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    component_id is the smallest doc_id of the document's group.  Texts without words, null texts and null
    ids are linked with nothing.  Rows that repeat a doc_id are described once each and share a group
    where their sets are linked.  Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sets = written(describe_sets(docs, words), "sets")
    same = ["n", "a", "b"]
    classes = written(sets.where("n > 0 and id is not null").groupBy(*same).agg(
        F.min(F.struct("id", "minima", "sketch")).alias("s")).select(*same, "s.*"), "classes")

    # every list with the set that all others are compared with, another one in each order
    entries = classes.select("id", "n", F.posexplode("minima").alias("order", "least"))
    firsts = entries.groupBy(*KEY).agg(
        F.min(F.struct(F.xxhash64("order", "id"), "n", "id")).alias("first"), F.count(F.lit(1)).alias("size"))
    lists = written(entries.join(firsts.where("size > 1"), KEY), "lists")
    sketches = classes.select("id", "sketch")

    @F.pandas_udf(BooleanType())
    def sketches_agree(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(len(side), len(RANGES) - 1) for side in (left, right))
        return pd.Series(agree(a, b), dtype=bool)

    first = (lists.where(f"id != first.id and 100 * least(n, first.n) >= {percent} * greatest(n, first.n)")
             .select(F.col("first.id").alias("x"), F.col("id").alias("y")).distinct()
             .join(sketches.toDF("x", "x_sketch"), "x").join(sketches.toDF("y", "y_sketch"), "y")
             .where(sketches_agree("x_sketch", "y_sketch")).select("x", "y"))
    links = written(linked_pairs(written(first, "pairs"), docs, words, percent), "links")
    known = components(links)

    def with_group(df: DataFrame, column: str, name: str) -> DataFrame:
        own = known.select(F.col("id").alias(column), F.col("component").alias(name))
        return df.join(own, column, "left").withColumn(name, F.coalesce(name, column))

    grouped = with_group(lists.select(*KEY, "size", "id", "n", F.col("first.id").alias("first")), "id", "group")
    grouped = with_group(grouped, "first", "first_group").withColumn("apart", F.expr("group != first_group"))
    mixed = grouped.where("apart").select(*KEY).distinct()
    members = members_to_compare(grouped.join(mixed, KEY, "left_semi").join(sketches, "id"), percent)
    more = links_in_lists(written(members, "members"), docs, words, percent)
    groups = components(links.unionByName(more))

    classes = classes.select(*same, "id").join(groups, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component"))
    return sets.select("id", *same).join(classes, same, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without words or without an id all stay.  Rows that share an id stay or go together.
    """
    groups = near_duplicate_groups(docs, doc_id, text, words, percent)
    dropped = written(groups.where("component_id != doc_id").select(F.col("doc_id").alias("__dropped")).distinct(), "dropped")
    return docs.join(dropped, F.col(doc_id) == F.col("__dropped"), "left_anti")


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
