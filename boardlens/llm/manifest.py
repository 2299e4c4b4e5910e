"""A manifest of a dataset: one root hash for all rows, and a short proof for each that it belongs to it.

Every row has a digest.  The digests of a group, such as a language, are hashed pair by
pair into a tree; the groups' roots are hashed into one more tree in the same way.  A
row's proof names the hashes beside its way to the root, so that whoever knows the root
can check the row without the others.

Only every tenth level is stored.  The levels between are worked out again when proofs
are wanted, one aligned subtree of at most 1024 nodes at a time, and then forgotten.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boardlens.llm.steps import numbered, written

STEP = 10  # levels from one stored level to the next
SIBLINGS = "array<struct<left string, right string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over all columns: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def levels_above(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes and the levels above them; each pair has one parent, and so has a last node without a partner."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def height(members: int) -> int:
    """Levels from a group's nodes to its root, or to the next stored level."""
    return min(STEP, (members - 1).bit_length())


def subtree_root(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("position")
    members, position = nodes["members"][0].as_py(), nodes["position"][0].as_py()
    return pa.table({"tree": nodes["tree"][:1], "position": [position >> STEP], "members": [-(-members >> STEP)],
                     "hash": levels_above(nodes["hash"].to_pylist(), height(members))[-1]})


def with_siblings(nodes: pa.Table) -> pa.Table:
    """Add what stands left and right of each node's way through its subtree."""
    nodes = nodes.sort_by("position")
    levels = levels_above(nodes["hash"].to_pylist(), height(nodes["members"][0].as_py()))[:-1]

    def beside(level: list[str], at: int) -> dict:
        return {"left": level[at - 1] if at % 2 else "", "right": "".join(level[at + 1:at + 2]) if at % 2 == 0 else ""}

    found = [[beside(level, i >> up) for up, level in enumerate(levels)] for i in range(len(nodes))]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return nodes.append_column("siblings", pa.array(found, kind))


def write_tree(nodes: DataFrame, order: list[str], path: str) -> int:
    """Store the nodes of all trees and every tenth level above them; returns the number of stored levels.

    nodes has ``tree``, ``hash`` and the columns of order; other columns are stored with the lowest level.
    """
    level = written(numbered(nodes, "tree", order), "level", f"{path}/0")
    stored = 1
    while (level.agg(F.max("members")).first()[0] or 0) > 1:
        parents = level.select("tree", "position", "members", "hash").groupBy(
            "tree", F.shiftright("position", STEP)).applyInArrow(
            lambda _, part: subtree_root(part),
            f"tree {level.schema['tree'].dataType.simpleString()}, position long, members long, hash string")
        level = written(parents, "level", f"{path}/{stored}")
        stored += 1
    return stored


def read_tree(spark: SparkSession, path: str, stored: int) -> DataFrame:
    """The lowest level with each node's ``top``, the root of its tree, and its ``siblings`` up to there."""
    above = spark.read.parquet(f"{path}/{stored - 1}")
    above = above.withColumns({"top": F.col("hash"), "siblings": F.array().cast(SIBLINGS)})
    for number in reversed(range(stored - 1)):
        level = spark.read.parquet(f"{path}/{number}")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in level.schema)
        inside = level.groupBy("tree", F.shiftright("position", STEP)).applyInArrow(
            lambda _, part: with_siblings(part), f"{fields}, siblings {SIBLINGS}")
        upper = above.select(F.col("tree").alias("__tree"), F.col("position").alias("__position"), "top",
                             F.col("siblings").alias("__siblings"))
        same = F.col("tree").eqNullSafe(F.col("__tree")) & (F.shiftright("position", STEP) == F.col("__position"))
        above = inside.join(upper, same).withColumn("siblings", F.concat("siblings", "__siblings")).drop(
            "__tree", "__position", "__siblings")
    return above


def prove(rows: DataFrame, path: str, group: str = "lang", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Store the manifest of rows under path and add ``subroot``, ``root`` and ``siblings`` to each row.

    leaf names the column of the rows' digests, see ``row_digest``.  Leaves ascend by key within a group, and
    groups by name; null comes first in both.  All rows and columns stay, and columns of the new names are
    replaced.  Rows with equal keys stand in the order of their leaves.  An empty table gives an empty one.
    """
    spark = rows.sparkSession
    nodes = rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("hash"),
                        F.struct(*(F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "siblings"))).alias("row"))
    stored = write_tree(nodes, ["key", "hash"], f"{path}/rows")
    tops = spark.read.parquet(f"{path}/rows/{stored - 1}").select(
        F.lit(0).alias("tree"), F.col("tree").alias("group"), "hash")
    groups = read_tree(spark, f"{path}/groups", write_tree(tops, ["group"], f"{path}/groups")).select(
        "group", F.col("top").alias("root"), F.col("siblings").alias("above"))
    found = read_tree(spark, f"{path}/rows", stored)
    return found.join(groups, found["tree"].eqNullSafe(groups["group"])).select(
        "row.*", F.col("top").alias("subroot"), "root", F.concat("siblings", "above").alias("siblings"))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to by its siblings; it equals the manifest's root if the row is genuine."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 over all siblings, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)
