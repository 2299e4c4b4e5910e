"""Shards that keep their rows when shards are added: a weighted tree of regions, racks and shards.

Each row walks down the tree.  At every level the children of its place draw a number
from the row's key; the heavier a child, the smaller its numbers tend to be, and the
least one wins.  A draw depends on nothing but the key, the child and its weight.  So
if a weight changes, rows move only into that child, or out of it, and no row moves
between two others: what moves is confined to the subtrees whose weights change.

A new shard therefore takes rows only into itself if it opens a region of its own.
In a region that is there already, the rows that the region gains are dealt over all
of its racks and shards, old ones too.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boardlens.llm.steps import numbered
from boardlens.sources.tables import table_path

RACK_SHARDS = 4
REGION_RACKS = 3


class Shard(NamedTuple):
    """A shard, where it stands, and the share of rows it should get relative to others."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int) -> list[Shard]:
    """Equal shards numbered from 0, four to a rack and three racks to a region; the last region may be part-filled."""
    return [Shard(i // (RACK_SHARDS * REGION_RACKS), i // RACK_SHARDS, i) for i in range(shards)]


def drawn(key: Column, level: str, parent: Column, children: dict[int, dict[int, float]]) -> Column:
    """The child of parent that wins the draw of this level."""
    choices = F.create_map(*(part for place, weights in sorted(children.items()) for part in (
        F.lit(place), F.array(*(F.struct(F.lit(child).alias("child"), F.lit(float(weight)).alias("weight"))
                                for child, weight in sorted(weights.items()))))))

    def number(choice: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), choice["child"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(even) / choice["weight"]).alias("number"), choice["child"].alias("child"))

    return F.array_min(F.transform(F.element_at(choices, parent), number))["child"]


def place(key: Column, tree: list[Shard]) -> Column:
    """The ``region``, ``rack`` and ``shard`` of a key, as a struct of integers.

    Shards without weight get no rows.  Shard numbers must differ; racks are told apart by region and number.
    """
    regions, racks, shards = (defaultdict(lambda: defaultdict(float)) for _ in range(3))
    numbers = {at: i for i, at in enumerate(sorted({(s.region, s.rack) for s in tree}))}
    for s in tree:
        if s.weight > 0:
            rack = numbers[s.region, s.rack]
            regions[0][s.region] += s.weight
            racks[s.region][rack] += s.weight
            shards[rack][s.shard] += s.weight
    region = drawn(key, "region", F.lit(0), regions)
    # Each level's result is used several times below it; a one-element array lets Spark work it out once.
    return F.transform(F.array(region), lambda r: F.transform(F.array(drawn(key, "rack", r, racks)), lambda k: F.struct(
        r.alias("region"), k.alias("rack"), drawn(key, "shard", k, shards).alias("shard")))[0])[0]


def assign_shards(docs: DataFrame, key: str, tree: list[Shard]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in it, counted from 0 by ascending key.

    All rows and columns stay; columns of these names are replaced.  Null is a key like others, so all rows
    without a key share a shard, as do rows with equal keys; each row has a slot of its own.  An empty table
    gives an empty one.
    """
    placed = docs.drop("slot").withColumn("shard", place(F.col(key), tree)["shard"])
    rows = placed.select(F.col("shard").alias("__shard"), F.col(key).alias("__key"), F.struct("*").alias("row"))
    return numbered(rows, "__shard", ["__key"]).select("row.*", F.col("position").alias("slot"))


def write_shards(docs: DataFrame, path: str, key: str, tree: list[Shard]) -> None:
    """Write one folder for each shard, ``shard=0`` and so on; large shards get several files."""
    shard = place(F.col(key), tree)["shard"]
    docs.withColumn("shard", shard).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, and the shard it would have if one more were added."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    grown = place(F.col("doc_id"), even_tree(shards + 1))["shard"].alias("grown_shard")
    return assign_shards(docs, "doc_id", even_tree(shards)).select("*", grown)
