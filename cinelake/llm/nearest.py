"""Exact nearest vectors by inner product, without reading most of the vectors.

Vectors are scaled to integers.  For a block of candidates every dimension becomes a
list sorted by value.  A query reads all lists from the end that its own sign prefers,
some rows at a time.  For every candidate the rows read so far give a lower and an upper
bound of its score, because values not yet read lie between the last value read and the
end of their list.  Reading stops when no candidate outside the current best ``k`` can
still reach them, and the remaining scores are resolved.

Queries and candidates meet block by block: each pair of blocks is one group of bounded
size, and only the best ``k`` per query leave it.

Vectors that are null, or hold a null or a value that is not finite, take no part.
Vectors of different length never meet.  Equal scores are ordered by the smaller number,
and repeated rows take part as often as they occur.  Scores are
exact for scaled values up to 2**24.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.texts import kept_once, ship_package

SCALE = 1024
BEST = 10
#: Vectors in a block of candidates and in a block of queries.
CANDIDATES, QUERIES = 4096, 8192
#: Steps in which a query reads a whole list.
STEPS = 6


def read_lists(
    query: np.ndarray, order: np.ndarray, values: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the ``k`` best candidates, from the sorted lists of each dimension.

    ``order`` and ``values`` (dimensions x candidates) hold the places and values of the
    candidates, smallest value first.
    """
    n = len(ids)
    left = np.arange(n)
    if n > k and len(query):
        weight, down = query.astype(float)[:, None], query[:, None] > 0
        # The worst product that each list can add, and so far the lower bound of every score.
        worst = np.where(down, values[:, :1], values[:, -1:]) * weight
        lower, unread = np.full(n, worst.sum()), np.ones((len(query), n), np.float32)
        rows = np.arange(len(query))[:, None]
        step = -(-n // STEPS)
        for start in range(0, n, step):
            stop = min(n, start + step)
            ahead, back = slice(start, stop), slice(n - 1 - start, n - 1 - stop if stop < n else None, -1)
            places = np.where(down, order[:, back], order[:, ahead])
            products = np.where(down, values[:, back], values[:, ahead]) * weight
            lower += np.bincount(places.ravel(), (products - worst).ravel(), n)
            unread[rows, places] = 0
            gain = (products[:, -1:] - worst)[:, 0]
            upper = lower + gain.astype(np.float32) @ unread
            reached = np.partition(lower, n - k)[n - k]
            # The margin covers the rounding of the bounds; scores themselves are exact.
            left = np.flatnonzero(upper >= reached - 1 - abs(reached) * 1e-9 - gain.sum() * 1e-5)
            if len(left) <= max(4 * k, n // 8):
                break
    scores = vectors[left] @ query
    best = np.lexsort((ids[left], -scores))[:k]
    return ids[left][best], scores[best]


def _meet(key: tuple, queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    rows = []
    if len(queries) and len(candidates):
        vectors, ids = np.stack(candidates["vector"]).astype(np.int64), candidates["vec_id"].to_numpy()
        order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        values = np.take_along_axis(vectors.T, order, 1)
        for query_id, vector in zip(queries["vec_id"], queries["vector"], strict=True):
            # One more than asked for, or as many as repeat the query: its own rows drop out.
            more = int((ids == query_id).sum())
            found, scores = read_lists(np.asarray(vector, np.int64), order, values, vectors, ids, k + more)
            rows += [(query_id, v, s) for v, s in zip(found, scores, strict=True) if v != query_id][:k]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def scaled(embedding: Column, scale: int = SCALE) -> Column:
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best of ``vectors`` for each of ``queries``, both (vec_id, vector of integers).

    Returns query_id, rank from 1, vec_id and score; a vector is not its own neighbour.
    """
    ship_package(vectors.sparkSession)
    blocks = lambda df, size: max(1, -(-df.count() // size))
    n_queries, n_candidates = blocks(queries, QUERIES), blocks(vectors, CANDIDATES)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = queries.select("vec_id", "vector", own(n_queries).alias("a"), every(n_candidates).alias("b"))
    right = vectors.select("vec_id", "vector", every(n_queries).alias("a"), own(n_candidates).alias("b"))
    keyed = lambda df: df.withColumn("length", F.size("vector")).groupBy("length", "a", "b")
    meet = lambda key, q, c: _meet(key, q, c, k)
    found = keyed(left).cogroup(keyed(right)).applyInPandas(meet, "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best neighbours of every hundredth vector of the folder among all vectors."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    vectors = kept_once(rows.filter(usable).select("vec_id", scaled(F.col("embedding")).alias("vector")))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
