"""Centroid clustering of vectors with exact integer arithmetic.

Vectors are assigned to their nearest centroid, centroids move to the mean of their
vectors, and so on for a number of rounds.  Most distances are never computed: the
distance of each vector to a few fixed pivots is stored once, beside the vector.  By the
triangle inequality, the distances of a vector and of a centroid to the same pivot differ
by no more than the two are apart.  So a round takes the distances from the centroids to
the pivots, rules out the centroids that cannot be nearest, and computes exact squared
distances for those that are left.

Each task adds up its own vectors per centroid.  Only these sums, a bounded number per
task, are shuffled; the driver sees the centroids and nothing else.

Vectors that are null, have another length, or hold a null or non-finite component take no
part and are not in the result.  Repeated rows count as often as they occur.  If there are
fewer vectors than ``clusters``, each starts a cluster; an empty table gives an empty
result.  Scaled components are held within ``REACH``, beyond which squared distances would
not fit a long; ``inertia`` is null where a sum does not fit one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.texts import kept_once, ship_package

SCALE = 256
WIDTH = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
PIVOTS = 12
REACH = 1 << 27
#: More than the rounding error of a difference of two distances.
SLACK = 1e-5

Batches = Iterator[pa.RecordBatch]


def integer_vectors(embeddings: DataFrame, scale: int = SCALE, width: int = WIDTH) -> DataFrame:
    """``vec_id`` and ``vector``: the components of each whole vector, scaled and rounded down."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = (F.size("embedding") == width) & F.forall("embedding", finite)
    number = lambda x: F.greatest(F.lit(-REACH), F.least(F.lit(REACH), F.floor(F.lit(float(scale)) * x.cast("double"))))
    return embeddings.filter(whole).select("vec_id", F.transform("embedding", number).cast("array<int>").alias("vector"))


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    apart = vectors - others
    return np.einsum("ij,ij->i", apart, apart)


def to_points(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of each vector to each point."""
    return np.sqrt(np.stack([squared_distances(vectors, point) for point in points], axis=1))


def spread_out(points: np.ndarray, wanted: int) -> np.ndarray:
    """Up to ``wanted`` different points, each as far as can be from those before it."""
    chosen = [0]
    apart = squared_distances(points, points[0])
    while len(chosen) < wanted and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, squared_distances(points, points[chosen[-1]]))
    return points[chosen]


def nearest_centroids(
    vectors: np.ndarray, pivot_distances: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of the nearest centroid of each vector; the smaller number wins a tie."""
    bounds = np.zeros((len(vectors), len(centroids)))
    for own, theirs in zip(pivot_distances.T, to_points(centroids, pivots).T, strict=True):
        np.maximum(bounds, np.abs(own[:, None] - theirs), out=bounds)
    nearest = bounds.argmin(axis=1)
    distances = squared_distances(vectors, centroids[nearest])
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((bounds[:, number] <= np.sqrt(distances) + SLACK) & (nearest != number))
        found = squared_distances(vectors[left], centroid)
        closer = (found < distances[left]) | ((found == distances[left]) & (number < nearest[left]))
        nearest[left[closer]], distances[left[closer]] = number, found[closer]
    return nearest, distances


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The pivot table: every vector with its distance to each pivot, stored once for all rounds."""

    def run(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            found = to_points(_matrix(batch["vector"], len(batch)).astype(np.int64), pivots)
            offsets = np.arange(0, found.size + 1, len(pivots), dtype=np.int32)
            yield batch.append_column("pivot_distances", pa.ListArray.from_arrays(offsets, found.ravel()))

    return kept_once(vectors.mapInArrow(run, "vec_id long, vector array<int>, pivot_distances array<double>"))


def assigned(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector of the pivot table."""

    def run(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            vectors = _matrix(batch["vector"], len(batch)).astype(np.int64)
            nearest, distances = nearest_centroids(vectors, _matrix(batch["pivot_distances"], len(batch)), centroids, pivots)
            columns = [batch["vec_id"], pa.array(nearest, pa.int32()), pa.array(distances, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return table.mapInArrow(run, "vec_id long, cluster int, distance long")


def moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down; empty ones stay."""
    count, width = centroids.shape

    def run(batches: Batches) -> Batches:
        members, sums = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for batch in filter(len, batches):
            vectors = _matrix(batch["vector"], len(batch)).astype(np.int64)
            nearest, _ = nearest_centroids(vectors, _matrix(batch["pivot_distances"], len(batch)), centroids, pivots)
            members += np.bincount(nearest, minlength=count)
            for number in np.unique(nearest):
                sums[number] += vectors[nearest == number].sum(axis=0)
        used = np.flatnonzero(members)
        columns = [pa.array(used, pa.int32()), pa.array(members[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "members", "sums"])

    totals = [F.sum(F.col("sums")[n]) for n in range(width)]
    partial = table.mapInArrow(run, "cluster int, members long, sums array<long>")
    after = centroids.copy()
    for number, members, sums in partial.groupBy("cluster").agg(F.sum("members"), F.array(*totals)).collect():
        after[number] = [total // members for total in sums]
    return after


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, pivots: int = PIVOTS
) -> DataFrame:
    """Cluster rows of (vec_id, vector), all vectors being integers of one length.

    The first centroids are the vectors whose ids have the smallest SHA-256 after ``seed``
    and a colon.  Per vector: its ``cluster``, the squared ``distance`` to its centroid, the
    sum of these over the cluster and over all vectors, and a digest of the centroid.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    centroids = np.array([row["vector"] for row in first], np.int64)
    fixed = spread_out(centroids, pivots)
    table = with_pivot_distances(vectors, fixed)
    for _ in range(rounds):
        centroids = moved(table, centroids, fixed)
    found = kept_once(assigned(table, centroids, fixed))
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()
    whole = sum(int(row["total"]) for row in sums)
    fits = lambda total: total if total < 1 << 63 else None
    digests = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    told = [(row["cluster"], fits(int(row["total"])), fits(whole), digests[row["cluster"]]) for row in sums]
    per_cluster = spark.createDataFrame(told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster, however many vectors there are.
    return found.join(F.broadcast(per_cluster), "cluster").select([field.split()[0] for field in result.split(", ")])


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``embeddings`` clustered."""
    return cluster_vectors(integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
