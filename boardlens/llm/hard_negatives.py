"""Hard negatives: for an anchor and a row like it, the rows of other labels that are almost as similar.

A tree of split points finds them.  It is grown from a bounded sample; then every row
walks down it, at each level to the nearest of a node's split points.  Each split point
keeps the range of its distances to the rows under each of its siblings.  A window of
scores around an anchor is a ring of distances.  By the triangle inequality the rows of
the ring have distances to a split point within a range of their own; a sibling whose
stored range does not meet it is left out with all its rows.  In the leaves that remain
all rows are compared, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from boardlens.llm.steps import some_rows, written

SCALE = 256
FAN_OUT = 8
LEVELS = 2
SAMPLE_ROWS = 2048  # rows from which the split points are taken
GROUP_ROWS = 4096  # rows of a leaf, or anchors, that are compared at once


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of each vector to each point."""
    squares = (vectors ** 2).sum(1)[:, None] - 2 * vectors @ points.T + (points ** 2).sum(1)[None, :]
    return np.sqrt(np.maximum(squares, 0))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))


class SplitTree:
    """Split points of every inner node, and their distance ranges to the rows under each sibling."""

    def __init__(self, sample: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        self.sample, self.labels, self.ids = sample, labels, ids
        self.points: dict[int, np.ndarray] = {}
        self.ranges: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.norms: dict[int, tuple[float, float]] = {}
        self._grow(0, sample, LEVELS)

    def _grow(self, node: int, rows: np.ndarray, levels: int) -> None:
        """Take rows far from each other as split points, and go on with those nearest to each."""
        chosen, nearest = [0], distances(rows, rows[:1])[:, 0]
        while len(chosen) < FAN_OUT and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, distances(rows, rows[chosen[-1:]])[:, 0])
        self.points[node] = rows[chosen]
        child = distances(rows, self.points[node]).argmin(1)
        if levels > 1:
            for i in range(len(chosen)):
                self._grow(self.child(node, i), rows[child == i] if (child == i).any() else rows[chosen[i:i + 1]], levels - 1)

    @staticmethod
    def child(node: int, i: int | np.ndarray):
        return node * FAN_OUT + i + 1

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Each vector's leaf, and (node, point, child, least, greatest distance) over these vectors."""
        node, found = np.zeros(len(vectors), np.int64), []
        for _ in range(LEVELS):
            below = node.copy()
            for n in np.unique(node):
                rows = np.flatnonzero(node == n)
                apart = distances(vectors[rows], self.points[n])
                child = apart.argmin(1)
                for c in np.unique(child):
                    own = apart[child == c]
                    found += [(int(n), i, int(c), float(low), float(high))
                              for i, (low, high) in enumerate(zip(own.min(0), own.max(0)))]
                below[rows] = self.child(n, child)
            node = below
        return node, found

    def learn(self, ranges: pd.DataFrame, norms: pd.DataFrame) -> None:
        """Take over the ranges of all rows, and each leaf's least and greatest vector length."""
        for node, rows in ranges.groupby("node"):
            low = np.full((len(self.points[node]),) * 2, math.inf)
            high = np.full_like(low, -math.inf)
            low[rows["point"], rows["child"]], high[rows["point"], rows["child"]] = rows["low"], rows["high"]
            self.ranges[node] = low, high
        self.norms = {leaf: (low, high) for leaf, low, high in norms[["leaf", "low", "high"]].itertuples(index=False)}

    def leaves(self, vector: np.ndarray, low: float, high: float) -> list[int]:
        """Leaves that may hold rows whose inner product with the vector is from low to high."""
        square, least = float(vector @ vector), min(short for short, _ in self.norms.values())
        most = max(long for _, long in self.norms.values())

        room = 1e-6 * (math.sqrt(square) + most) + 1e-3  # for rounding
        inner = math.sqrt(max(square + least ** 2 - 2 * high, 0)) - room
        outer = math.sqrt(max(square + most ** 2 - 2 * low, 0)) + room
        nodes = [0]
        for _ in range(LEVELS):
            left = []
            for node in nodes:
                if node in self.ranges:
                    near, far = self.ranges[node]
                    apart = distances(vector[None], self.points[node])[0][:, None]
                    meets = (near <= apart + outer) & (far >= np.maximum(apart - outer, inner - apart))
                    left += self.child(node, np.flatnonzero(meets.all(0))).tolist()
            nodes = left
        return [leaf for leaf in nodes if leaf in self.norms]


def usable(df: DataFrame, vec_id: str, embedding: str, label: str) -> DataFrame:
    """``id``, ``label``, whole-number vector ``v`` and its length ``dim``, once for each id."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = df.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(embedding).isNotNull() & finite
                    & (F.size(embedding) > 0))
    rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.struct(
        F.col(label).cast("string").alias("label"), whole.alias("v")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.size("row.v").alias("dim"))


def grow_trees(rows: DataFrame) -> dict[int, SplitTree]:
    """A tree for each vector length, from a bounded sample and one row of each length."""
    one_each = rows.groupBy("dim").agg(F.min(F.struct("id", "label", "v")).alias("row")).select("row.*", "dim")
    sample = some_rows(rows, F.col("id"), SAMPLE_ROWS).unionByName(one_each).toPandas().drop_duplicates("id")
    return {dim: SplitTree(np.stack(part["v"]), part["label"].to_numpy(), part["id"].to_numpy())
            for dim, part in sample.groupby("dim")}


def in_leaves(rows: DataFrame, trees: dict[int, SplitTree]) -> DataFrame:
    """Write each row with its leaf, and let the trees learn the ranges of all rows."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, part in batch.groupby("dim"):
                vectors = np.stack(part["v"])
                leaf, found = trees[dim].place(vectors)
                ranges = [[] for _ in range(len(part))]
                ranges[0] = [dict(zip(("node", "point", "child", "low", "high"), r)) for r in found]
                yield part.assign(leaf=leaf, norm=np.sqrt((vectors ** 2).sum(1)), ranges=ranges)

    placed = written(rows.mapInPandas(
        place, "id long, label string, v array<double>, dim int, leaf long, norm double, "
               "ranges array<struct<node long, point int, child int, low double, high double>>"), "leaves")
    ranges = placed.select("dim", F.inline("ranges")).groupBy("dim", "node", "point", "child").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).toPandas()
    norms = placed.groupBy("dim", "leaf").agg(F.min("norm").alias("low"), F.max("norm").alias("high")).toPandas()
    for dim, tree in trees.items():
        tree.learn(ranges[ranges["dim"] == dim], norms[norms["dim"] == dim])
    return placed.drop("ranges", "norm")


def compared(anchors: DataFrame, rows: DataFrame, trees: dict[int, SplitTree], window, search, result: str) -> DataFrame:
    """Bring each anchor to the leaves its windows meet, and search them there.

    window(tree, anchor) gives the least and greatest score of interest.  search(anchor, scores, rows) yields result
    rows from the scores of a part of a leaf.  Leaves and anchors are split, so that no group outgrows a task.
    """
    sizes = rows.groupBy("dim", "leaf").count()
    parts = sizes.select("dim", "leaf", F.ceil(F.col("count") / GROUP_ROWS).alias("parts"))
    blocks = -(-max(1, anchors.count()) // GROUP_ROWS)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaves = [trees[a.dim].leaves(a.v, *window(trees[a.dim], a)) for a in batch.itertuples()]
            yield batch.assign(leaf=leaves).explode("leaf").dropna(subset="leaf").astype({"leaf": "int64"})

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)

    def all_parts(df: DataFrame, part: Column, block: Column) -> DataFrame:
        return df.join(F.broadcast(parts), ["dim", "leaf"]).withColumns({"part": part, "block": block}).drop("parts")

    def every(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1))

    left = all_parts(anchors.mapInPandas(route, f"{fields}, leaf long"), every(F.col("parts")),
                     F.pmod(F.xxhash64("id"), F.lit(blocks)))
    right = all_parts(rows, F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(0)).withColumn("block", every(F.lit(blocks)))

    def meet(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            vectors, ids, labels = np.stack(held["v"]), held["id"].to_numpy(), held["label"].to_numpy()
            for anchor in asked.itertuples():
                found += search(anchor, vectors @ anchor.v, ids, labels)
        return pd.DataFrame(found, columns=[f.split()[0] for f in result.split(", ")])

    keys = ["dim", "leaf", "part", "block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, result)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 10, low: int = 30,
                        high: int = 90) -> DataFrame:
    """For each anchor and each of its most similar rows of the same label, the most similar rows of other labels.

    A negative's score must be from low to high percent of the positive's, so that true matches with a wrong or
    missing label stay out.  Scores are inner products of floor(256 x), exact below 2^53; ties go to the smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with null, infinite or NaN components take no part, nor do empty
    vectors.  Rows that share an id count once, with the least of their labels and vectors.  Vectors are compared
    with others of their length.  A positive without negatives in its window gives no rows.
    """
    every = written(usable(rows, vec_id, embedding, label), "vectors")
    asked = written(usable(anchors, vec_id, embedding, label), "anchors")
    trees = grow_trees(every)
    placed = in_leaves(every, trees)
    asked = asked.where(F.col("dim").isin(list(trees)))

    def positive_window(tree: SplitTree, anchor) -> tuple[float, float]:
        alike = (tree.labels == anchor.label) & (tree.ids != anchor.id)  # the sample's matches bound those of all rows
        scores = np.sort(tree.sample[alike] @ anchor.v)
        return (scores[-positives] if len(scores) >= positives else -1e300), 1e300

    def positive_rows(anchor, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        alike = np.flatnonzero((labels == anchor.label) & (ids != anchor.id))
        return [(anchor.id, ids[alike[i]], int(scores[alike[i]])) for i in best(scores[alike], ids[alike], positives)]

    found = compared(asked, placed, trees, positive_window, positive_rows, "anchor_id long, positive_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id"))
    matched = found.withColumn("rank", rank).where(F.col("rank") <= positives).where("score >= 0").groupBy(
        F.col("anchor_id").alias("id")).agg(F.collect_list("positive_id").alias("positive_ids"),
                                            F.collect_list("score").alias("scores"))
    asked = written(asked.join(matched, "id"), "positives")

    def negative_window(tree: SplitTree, anchor) -> tuple[float, float]:
        seen = tree.sample[tree.labels != anchor.label] @ anchor.v
        least = []
        for score in anchor.scores:
            inside = np.sort(seen[(100 * seen >= low * score) & (100 * seen <= high * score)])
            least.append(inside[-negatives] if len(inside) >= negatives else low * score / 100)
        return min(least), max(anchor.scores) * high / 100

    def negative_rows(anchor, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        out, other = [], labels != anchor.label
        for positive, score in zip(anchor.positive_ids, anchor.scores):
            some = np.flatnonzero(other & (100 * scores >= low * score) & (100 * scores <= high * score))
            out += [(anchor.id, positive, ids[some[i]], score, int(scores[some[i]]))
                    for i in best(scores[some], ids[some], negatives)]
        return out

    found = compared(asked, placed, trees, negative_window, negative_rows,
                     "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
