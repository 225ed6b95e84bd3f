"""Clusters vectors around centroids in whole numbers, so that every run gives the same result.

Which of two centroids is nearer to a vector is told by the side of their bisecting plane
that it lies on.  The planes' normals and thresholds are whole numbers worked out once for
every pair of centroids.  A vector then plays a tournament: the winner so far meets the
next centroid, one sign test each, so that ``k`` centroids take ``k - 1`` tests and no
distance.  A test of exactly zero is a tie and goes to the smaller number.  Only the
distance to the final winner is computed.

Each round is one narrow pass over the vectors.  A task sends one sum for each cluster and
component, whatever its number of vectors, and the driver holds just the centroids.  The
table of normals grows with the square of ``k``: 130 KB for 16 centroids of 64 components,
half a GB for 1,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickforge.llm.vectors import is_finite, matrix
from tickforge.sources.tables import read_table

#: Components are measured in steps of one in so many.
STEPS = 64
#: Whole-number components below this keep every product and sum of a distance within 64 bits.
MOST = 1 << 26
#: Rows in the sums of a task that stand for its number of vectors and their total distance.
COUNT, DISTANCE = -1, -2


def whole(column: pa.ListArray, size: int) -> np.ndarray:
    """Vectors in whole steps, rounded down."""
    steps = np.floor(matrix(column, size) * STEPS)
    if steps.size and np.abs(steps).max() >= MOST:
        raise ValueError(f"vector components must lie within {MOST // STEPS} of zero")
    return steps.astype(np.int64)


class Tournament:
    """Finds the nearest of some centroids by the bisecting planes between them."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids ** 2).sum(1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best = np.where(side > 0, rival, best)
        return best

    def distances(self, vectors: np.ndarray, best: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[best]) ** 2).sum(1)


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass that adds up each cluster's components, vectors and distances within a task."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = Tournament(centroids)
        total = np.zeros((k, size + 2), np.int64)
        for batch in batches:
            vectors = whole(batch.column(0), size)
            best = field.winners(vectors)
            rows = np.column_stack([vectors, np.ones(len(vectors), np.int64), field.distances(vectors, best)])
            for cluster in np.unique(best):
                total[cluster] += rows[best == cluster].sum(0)
        parts = [np.repeat(np.arange(k), size + 2), np.tile([*range(size), COUNT, DISTANCE], k), total.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(p, pa.int64()) for p in parts], ["cluster", "part", "total"])

    return run


def _measure(vectors: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], int]:
    """Exact totals by cluster and part, over all vectors."""
    sums = vectors.select("_vector").mapInArrow(_sums(centroids), "cluster long, part long, total long")
    rows = sums.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()
    return {(r[0], r[1]): int(r[2]) for r in rows}


def _moved(centroids: np.ndarray, totals: dict[tuple[int, int], int]) -> np.ndarray:
    """Centroids at the mean of their vectors, rounded down; those without vectors stay."""
    new = centroids.copy()
    for cluster in range(len(centroids)):
        if n := totals.get((cluster, COUNT), 0):
            new[cluster] = [totals[cluster, i] // n for i in range(centroids.shape[1])]
    return new


def centroid_clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, seed: int = 1,
                      key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Cluster, squared distance and cluster figures of every vector.

    The first centroids are the ``k`` vectors whose key has the least SHA-256 together with
    ``seed``; each of ``rounds`` rounds assigns all vectors and moves the centroids.

    Vectors that are null, have another number of components than ``size``, or hold a null
    or a non-finite one are left out.  With fewer than ``k`` vectors, each is a first
    centroid; without any, the result is empty.  Copies of a vector go to the same cluster.
    Rows without a key take part, and become first centroids only after all others.
    Components of a million and more cannot be measured in 64 bits and raise an error.

    Columns: the key, ``cluster``, ``distance`` and ``cluster_inertia`` and ``inertia`` (its
    sums over the cluster and over all) in squared steps, and ``centroid_sha256``, a digest
    that tells whether two runs ended with the same centroid.
    """
    kept = vectors.where(is_finite(vector) & (F.size(vector) == size)).select(
        F.col(key), F.col(vector).alias("_vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "_vector").limit(k).toArrow()
    centroids = whole(first.column("_vector").combine_chunks(), size) if first.num_rows else np.zeros((0, size), np.int64)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(centroids, _measure(kept, centroids))
    totals = _measure(kept, centroids) if len(centroids) else {}
    within = np.array([totals[c, DISTANCE] for c in range(len(centroids))], np.int64)
    digests = np.array([hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids], object)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = Tournament(centroids)
        for batch in batches:
            rows = whole(batch.column(1), size)
            best = field.winners(rows)
            made = [pa.array(best, pa.int32()), pa.array(field.distances(rows, best)), pa.array(within[best]),
                    pa.array(np.full(len(rows), within.sum())), pa.array(digests[best], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names)

    made = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    schema = StructType([kept.schema[0], *StructType.fromDDL(made).fields])
    names = schema.names
    return kept.mapInArrow(assign, schema)


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of all stored embeddings."""
    return centroid_clusters(read_table(spark, base, "embeddings"))
