"""Exact top-k inner-product search with Fagin's threshold algorithm.

Candidates are dealt over blocks.  A block keeps one list per dimension,
sorted by that component.  A query reads all lists in step, best end first,
scores each vector it meets for the first time in full, and stops as soon as
no unseen vector can beat its k-th result: an unseen vector scores at most the
sum, over dimensions, of the query's weight times the value last read.

The number of blocks grows with the square root of the candidates, so neither
the lists of a block nor the partial results (k per query and block) grow in
proportion to the table.  Queries travel in blocks too; no pair of rows is
ever emitted except a query's k best per block.
"""

from __future__ import annotations

import math
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 8192
FIRST_DEPTH = 8


def threshold_search(ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray, query_id: int,
                     query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows other than ``query_id``, ties to smaller ids.

    ``lists`` holds, per dimension, the row numbers in ascending order of that
    component.
    """
    n = len(ids)
    up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    seen = np.zeros(n, bool)
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
    depth, done = min(FIRST_DEPTH, n), 0
    while True:
        met = np.zeros(n, bool)
        met[lists[n - depth:n - done, up]] = True
        met[lists[done:depth, down]] = True
        if depth == n:
            met[:] = True
        new = np.flatnonzero(met & ~seen)
        seen |= met
        new = new[ids[new] != query_id]
        best_ids = np.concatenate([best_ids, ids[new]])
        best = np.concatenate([best, vectors[new] @ query])
        keep = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[keep], best[keep]
        if depth == n:
            return best_ids, best
        bound = (vectors[lists[n - depth, up], up] @ query[up]
                 + vectors[lists[depth - 1, down], down] @ query[down])
        if len(best) == k and bound < best[-1]:
            return best_ids, best
        depth, done = min(2 * depth, n), depth


def _search_block(k: int):
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, np.ndarray, np.ndarray]] = []
        if len(candidates) and len(queries):
            ids = candidates["vec_id"].to_numpy(np.int64)
            vectors = np.stack(candidates["vector"].to_numpy()).astype(np.int64)
            lists = np.argsort(vectors, axis=0, kind="stable")
            for query_id, query in zip(queries["vec_id"], queries["vector"], strict=True):
                found, scores = threshold_search(ids, vectors, lists, query_id,
                                                 np.asarray(query, np.int64), k)
                out.append((query_id, found, scores))
        return pd.DataFrame({
            "query_id": np.repeat([q for q, _, _ in out], [len(f) for _, f, _ in out]).astype(np.int64),
            "vec_id": np.concatenate([f for _, f, _ in out] or [np.empty(0, np.int64)]),
            "score": np.concatenate([s for _, _, s in out] or [np.empty(0, np.int64)])})
    return search


def integer_vectors(df: DataFrame, vec_id: str, embedding: str, scale: int = 1024) -> DataFrame:
    """One row (vec_id, dims, vector) per usable vector, components floor(scale * x).

    Vectors that are null, empty, or hold a null or non-finite component are
    left out, as are rows without an id.  A repeated id keeps one vector, the
    smallest.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    values = F.col(f"`{embedding}`").cast("array<double>")
    return (df.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), values.alias("v"))
            .where(F.col("vec_id").isNotNull() & (F.size("v") > 0) & F.forall("v", finite))
            .select("vec_id", F.transform("v", lambda x: F.floor(x * F.lit(float(scale)))).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector"))
            .select("vec_id", F.size("vector").alias("dims"), "vector"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Each query's k best other vectors of the same length: query_id, rank, vec_id, score.

    ``vectors`` comes from :func:`integer_vectors`; ``is_query`` selects the
    queries among its rows.  Fewer than k candidates give fewer rows; an empty
    table gives none.
    """
    counts = vectors.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_query).alias("q")).first()
    blocks = max(1, math.ceil(math.sqrt(counts["n"]) / 4))
    query_blocks = max(1, math.ceil(counts["q"] / QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    candidates = vectors.withColumn("block", own(blocks, 1)).withColumn("query_block", every(query_blocks))
    queries = vectors.where(is_query).withColumn("query_block", own(query_blocks, 2)) \
        .withColumn("block", every(blocks))
    keys = ["dims", "block", "query_block"]
    partial = (candidates.groupBy(*keys).cogroup(queries.groupBy(*keys))
               .applyInPandas(_search_block(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches among all embeddings for every id divisible by 100."""
    vectors = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % 100 == 0)
