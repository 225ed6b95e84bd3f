"""Clusters and nearest neighbours of vectors made up for the tests, against plain numpy versions."""
import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from tickforge.llm import centroid_clusters as C
from tickforge.llm import nearest_vectors as N

SCHEMA = "vec_id long, embedding array<float>, cluster string"  # a column that clashes with a result
ODD = [None, [], [0.0, 0.0, 0.0], [1.0, None, 0.0], [math.nan, 1.0, 0.0], [math.inf, 1.0, 0.0]]


def frame(spark, vectors, first=0):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors, first)], SCHEMA)


def small_vectors(seed, n, size=3, most=3):
    """Vectors of few values, so that many are equal or equally near."""
    return (np.random.default_rng(seed).integers(-most, most + 1, (n, size)) / 4).astype(float).tolist()


def plain_clusters(vectors, k, rounds, size):
    kept = {i: np.floor(np.array(v) * 64).astype(int) for i, v in enumerate(vectors)
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in order]

    def nearest(v):
        return min((int(((v - c) ** 2).sum()), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = {i: nearest(v)[1] for i, v in kept.items()}
        sets = [[kept[i] for i in kept if own[i] == j] for j in range(len(centroids))]
        centroids = [sum(s) // len(s) if s else c for s, c in zip(sets, centroids)]
    best = {i: nearest(v) for i, v in kept.items()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(d for d, _ in best.values())
    return {i: (j, d, sum(x for x, y in best.values() if y == j), total, digest[j]) for i, (d, j) in best.items()}


@pytest.mark.parametrize("n, k, rounds", [(90, 7, 3), (40, 16, 0), (3, 16, 2), (0, 4, 1)])
def test_clusters_match_all_distances(spark, n, k, rounds):
    vectors = ODD + small_vectors(n, n) + [[1.0, 2.0]]
    rows = C.centroid_clusters(frame(spark, vectors), k, rounds, size=3).collect()
    got = {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in rows}
    assert len(rows) == len(got) and got == plain_clusters(vectors, k, rounds, 3)


def test_a_tie_goes_to_the_smaller_number():
    field = C.Tournament(np.array([[0, 0], [4, 0], [2, 2], [0, 0]]))
    assert field.winners(np.array([[2, 0], [0, 0], [4, 1], [3, 1]])).tolist() == [0, 0, 1, 1]


def test_clusters_without_ids_and_beyond_whole_numbers(spark):
    rows = spark.createDataFrame([(None, [1.0]), (None, [1.0]), (4, [2.0])], "vec_id long, embedding array<double>")
    assert sorted((r.cluster, r.distance) for r in C.centroid_clusters(rows, 2, 1, size=1).collect()) == [(0, 0), (1, 0), (1, 0)]
    with pytest.raises(ValueError, match="within"):
        C.whole(pa.array([[1e9]]), 1)


def plain_neighbours(vectors, queries, k):
    usable = {i: np.r_[np.array(v, float), np.zeros(3 - len(v))] for i, v in enumerate(vectors)
              if v and any(v) and all(x is not None and math.isfinite(x) for x in v)}
    for q in queries & usable.keys():
        near = sorted((-float((v * usable[q]).sum()), i) for i, v in usable.items() if i != q)
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(near[:k], 1))


@pytest.mark.parametrize("n, shard_rows", [(700, 100_000), (700, 90), (12, 5), (1, 5)])
def test_a_factor_of_one_finds_all_neighbours(spark, n, shard_rows):
    # one vector in three is the same, lengths differ, and many inner products are equal
    vectors = ODD + [[0.5, 0.25, 0.0] if i % 3 == 0 else v for i, v in enumerate(small_vectors(n, n))] + [[0.5, 0.25]]
    table = frame(spark, vectors)
    found = N.nearest_vectors(table, table.where("vec_id % 4 = 0"), k=9, shard_rows=shard_rows)
    want = sorted(plain_neighbours(vectors, set(range(0, len(vectors), 4)), 9))
    assert sorted(map(tuple, found.collect())) == want


def test_no_vectors_no_neighbours(spark):
    none = frame(spark, ODD)
    assert N.nearest_vectors(none, none).collect() == []


def test_a_larger_factor_still_finds_most(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32).astype(float)
    table = frame(spark, vectors.tolist())
    found = N.nearest_vectors(table, table.where("vec_id % 20 = 0"), factor=N.STORED_FACTOR, shard_rows=1000)
    got = {(r.query_id, r.vec_id) for r in found.collect()}
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    want = {(20 * q, i) for q, row in enumerate(scores) for i in np.argsort(-row)[:20].tolist()}
    assert len(got) == len(want) and len(got & want) >= 0.95 * len(want)
