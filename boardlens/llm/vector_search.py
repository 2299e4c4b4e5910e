"""Exact nearest vectors by inner product, with pivots that save most of the work.

The distances of every vector to a few pivots are known before a query comes.  By
the triangle inequality the query and a vector are at least as far apart as their
distances to any pivot differ; the largest such difference over all pivots gives a
lower bound of their distance, and so an upper bound of their inner product.
Vectors are evaluated in the order of that bound, until the best one left cannot
beat the k found.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from boardlens.sources.tables import table_path

PIVOTS = 32
SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of each vector to each pivot."""
    squares = (vectors ** 2).sum(1)[:, None] - 2 * vectors @ pivots.T + (pivots ** 2).sum(1)[None, :]
    return np.sqrt(np.maximum(squares, 0))


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray,
                  k: int, step: int = 256) -> list[tuple]:
    """(query id, vector id, score) of each query's k highest scores; ties go to the smaller vector id."""
    real, norms = vectors.astype(float), (vectors.astype(float) ** 2).sum(1)
    table, asked = distances(real, pivots), distances(queries.astype(float), pivots)
    out = []
    for n, (own, query) in enumerate(zip(query_ids, queries)):
        apart = np.abs(table - asked[n]).max(1)
        size = norms + float(query.astype(float) @ query)
        bound = (size * (1 + 1e-9) + 1 - np.maximum(apart * (1 - 1e-9) - 1e-3, 0) ** 2) / 2  # room for rounding
        order = np.argsort(-bound, kind="stable")
        best: list[tuple] = []
        for at in range(0, len(order), step):
            if len(best) == k and bound[order[at]] < -best[-1][0]:
                break
            some = order[at:at + step]
            some = some[ids[some] != own]
            best = sorted([*best, *zip((-(vectors[some] @ query)).tolist(), ids[some].tolist())])[:k]
        out += [(own, vec, -score) for score, vec in best]
    return out


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
                 embedding: str = "embedding", scale: int = 1024) -> DataFrame:
    """The k vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are first made integers, floor(scale * x), so scores are exact.  Rows with the query's own
    id are no candidates.  Null vectors and those with null, infinite or NaN components take no part;
    vectors of different length are not compared.  Queries that share an id are answered once, for the
    smallest of their vectors.

    Candidates are dealt out in shards and queries in blocks; each pair of both is one group of bounded size.
    """
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))

    def usable(df: DataFrame) -> DataFrame:
        return df.where(F.col(embedding).isNotNull() & finite).select(
            F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"),
            F.size(embedding).alias("dim"))

    def ints(column: pd.Series) -> np.ndarray:
        return np.floor(scale * np.stack(column.to_list())).astype(np.int64)

    candidates = usable(vectors)
    asked = usable(queries).groupBy("id", "dim").agg(F.min("v").alias("v"))
    shards = max(1, -(-candidates.count() // SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    sample = candidates.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = {}
    for row in sample:
        pivots.setdefault(row.dim, []).append(np.floor(scale * np.array(row.v)))

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        own = np.array(pivots.get(key[2], np.zeros((1, key[2]))))
        found = best_products(left["id"].to_numpy(), ints(left["v"]), right["id"].to_numpy(), ints(right["v"]), own, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    place = F.xxhash64("id", "v")
    asked = asked.withColumns({"block": F.pmod(place, F.lit(blocks)), "shard": F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))})
    candidates = candidates.withColumns({"shard": F.pmod(place, F.lit(shards)), "block": F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))})
    found = asked.groupBy("block", "shard", "dim").cogroup(candidates.groupBy("block", "shard", "dim")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every embedding whose id is divisible by 100, among all embeddings."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding")
    return search_top_k(vectors, vectors.where("vec_id % 100 = 0"))
