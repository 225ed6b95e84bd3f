"""Finds the vectors with the largest inner products by vantage-point trees, one for each shard.

Inner products are no distances, so every vector gets one more component that brings all of
them to the same length, the longest vector's.  The nearest vectors by ordinary distance are
then those with the largest inner products, and the triangle inequality holds.

A tree picks a vantage point, splits the vectors into the half nearer to it and the half
farther from it, and goes on in both.  A search knows how far its query lies from the
vantage point, and so the least distance to anything in a half.  A half is skipped when that
least distance, times ``factor``, exceeds the distance of the worst result so far.  With a
factor of one nothing that belongs in the result is ever skipped; a larger one skips more.

The vectors are dealt to shards by the nearest of a few pivots, which are the first vantage
points of the search: a query first searches the shards of its own pivot, and then those of
the other pivots that can still hold a better result.  Pivots with many vectors, such as many
copies of one, have several shards.  A task sorts the vectors of a shard before the queries
that visit it, builds the tree and lets the queries stream by, so that its memory depends on
the size of a shard alone.  Pivots are drawn from all vectors by a hash; every vector is in
a tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.vectors import is_finite, matrix
from tickforge.session import checkpoint_root
from tickforge.sources.tables import read_table

#: Vectors in a shard, and pivots at most; pivots are held by the driver and sent to every task.
SHARD_ROWS, MOST_PIVOTS = 100_000, 256
#: Vectors that are compared without splitting them further, and queries that are searched together.
LEAF, TOGETHER = 256, 4096
#: Results kept beyond the wanted ones while scores are still rounded by the matrix product.
SPARE = 8


def level(vectors: np.ndarray, reach: float) -> np.ndarray:
    """The vectors with a component added that makes each as long as ``reach``."""
    rest = np.maximum(reach ** 2 - (vectors ** 2).sum(1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``."""
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0))


class VantageTree:
    """The vectors of one shard; rows that are equal share a place and keep their ids in order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, reach: float, k: int, factor: float):
        rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
        same = np.unique(rows, return_inverse=True)[1]
        order = np.lexsort((ids, same))
        ids, vectors = ids[order], vectors[order]
        new = np.diff(same[order], prepend=-1) > 0
        self.ids, self.starts = ids, np.r_[np.flatnonzero(new), len(ids)]
        self.least_ids = ids[new]
        self.vectors = vectors[new]
        self.places = level(self.vectors, reach)
        self.reach, self.k, self.factor = reach, k, factor
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(np.arange(len(self.vectors)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            self.leaves.append(rows)
            return len(self.leaves) - 1
        start = self.places[rows[:1]]
        vantage = self.places[rows[[distances(start, self.places[rows])[0].argmax()]]]
        away = distances(vantage, self.places[rows])[0]
        half = np.argpartition(away, len(rows) // 2)
        halves = half[:len(rows) // 2], half[len(rows) // 2:]
        return vantage, [(away[h].min(), away[h].max(), self._grow(rows[h])) for h in halves]

    def search(self, ids: np.ndarray, queries: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, id and score of the best ``k`` vectors of each query, its own id left out.

        ``known`` is a score that ``k`` other vectors reach; worse ones need not be found.
        """
        self.queries, self.targets = queries, np.column_stack([queries, np.zeros(len(queries))])
        self.squares = (queries ** 2).sum(1)
        self.known = known
        self.scores = np.full((len(queries), self.k + SPARE), -np.inf)
        self.found = np.full(self.scores.shape, -1)
        self.home = np.full(len(queries), -1)
        everyone = np.arange(len(queries))
        self._descend(self.root, everyone)
        self._visit(self.root, everyone, np.zeros(len(queries)))
        return self._results(ids)

    def _bounds(self, node, active: np.ndarray) -> list[np.ndarray]:
        away = distances(self.targets[active], node[0])[:, 0]
        return [np.maximum(np.maximum(low - away, away - high), 0) for low, high, _ in node[1]]

    def _descend(self, node, active: np.ndarray) -> None:
        """Search the one leaf that lies nearest, so that the search proper starts with good results."""
        if not len(active):
            return
        if isinstance(node, int):
            self._compare(node, active)
            self.home[active] = node
            return
        near, far = self._bounds(node, active)
        for side, (_, _, child) in zip((near <= far, near > far), node[1]):
            self._descend(child, active[side])

    def _visit(self, node, active: np.ndarray, least: np.ndarray) -> None:
        worst = np.maximum(self.scores[active, self.k], self.known[active])  # one more than k, for the query itself
        reached = np.sqrt(np.maximum(self.reach ** 2 + self.squares[active] - 2 * worst, 0))
        slack = 1e-6 * (self.reach + np.sqrt(self.squares[active]))  # more than rounding can amount to
        may = least * self.factor <= reached + slack
        active, least = active[may], least[may]
        if not len(active):
            return
        if isinstance(node, int):
            self._compare(node, active[self.home[active] != node])
            return
        for bound, (_, _, child) in zip(self._bounds(node, active), node[1]):
            self._visit(child, active, np.maximum(least, bound))

    def _compare(self, leaf: int, active: np.ndarray) -> None:
        rows = self.leaves[leaf]
        scores = self.queries[active] @ self.vectors[rows].T
        better = (scores >= self.scores[active, -1:]).any(1)
        active, scores = active[better], scores[better]
        scores = np.column_stack([self.scores[active], scores])
        found = np.column_stack([self.found[active], np.broadcast_to(rows, (len(active), len(rows)))])
        first = np.where(found < 0, np.iinfo(np.int64).max, self.least_ids[found])
        best = np.lexsort((first, -scores))[:, :self.k + SPARE]
        self.scores[active] = np.take_along_axis(scores, best, 1)
        self.found[active] = np.take_along_axis(found, best, 1)

    def _results(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, column = np.nonzero(self.found >= 0)
        place = self.found[query, column]
        # of equal vectors, the first k besides the query itself can be in the result
        copies = np.minimum(self.starts[place + 1] - self.starts[place], self.k + 1)
        at = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        query, place = np.repeat(query, copies), np.repeat(place, copies)
        found = self.ids[self.starts[place] + at]
        score = (self.queries[query] * self.vectors[place]).sum(1)  # by rows, so that copies get equal scores anywhere
        wanted = (found != ids[query]) & (score >= self.known[query])
        query, found, score = query[wanted], found[wanted], score[wanted]
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return query[rank < self.k], found[rank < self.k], score[rank < self.k]


def _search(width: int, reach: float, k: int, factor: float) -> Callable:
    """Search the shards of a task: each comes as its vectors, followed by the queries that visit it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, tree = None, [], None
        for batch in batches:
            marks = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
            edges = np.r_[0, np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1, len(marks)]
            ids, known = batch.column(3).to_numpy(), batch.column(5).to_numpy(zero_copy_only=False)
            for low, high in zip(edges[:-1], edges[1:]):
                if low == high:
                    continue
                if shard != (now := tuple(marks[low, :2])):
                    shard, parts, tree = now, [], None
                vectors = matrix(batch.column(4).slice(low, high - low), width)
                if not marks[low, 2]:
                    parts.append((ids[low:high], vectors))
                    continue
                if parts:
                    tree = VantageTree(*map(np.concatenate, zip(*parts)), reach, k, factor)
                    parts = []
                if tree is None:
                    continue
                for i in range(0, high - low, TOGETHER):
                    own = ids[low:high][i:i + TOGETHER]
                    query, found, score = tree.search(own, vectors[i:i + TOGETHER], known[low:high][i:i + TOGETHER])
                    yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(found), pa.array(score)],
                                                     ["query_id", "vec_id", "score"])

    return run


def _extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, greatest length and greatest number of components of a task's vectors."""
    rows, square, width = 0, 0.0, 0
    for batch in batches:
        column = batch.column(0)
        sizes = np.diff(column.offsets.to_numpy())
        if len(sizes):
            vectors = matrix(column, int(sizes.max()))
            rows, width = rows + len(sizes), max(width, int(sizes.max()))
            square = max(square, float((vectors ** 2).sum(1).max()))
    yield pa.RecordBatch.from_arrays([pa.array([rows]), pa.array([square]), pa.array([width])], ["rows", "square", "width"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, nearest first.

    Both tables have ``vec_id`` and ``embedding``.  A query is not compared with rows of its
    own id.  Ties go to the smaller id, copies of a vector included; a query with fewer than
    ``k`` other vectors gets all of them.  Vectors that are null, empty, all zero or hold a
    null or non-finite component take no part, nor do rows without an id.  A shorter vector
    counts as ending in zeros.  An id that comes twice among the queries is searched once, with
    the least of its vectors.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)

    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("vec_id").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
                          ).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))

    vectors, queries = usable(vectors), usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    extent = vectors.unionByName(queries).select("vector").mapInArrow(_extent, "rows long, square double, width long")
    rows, square, width = extent.agg(F.sum("rows"), F.max("square"), F.max("width")).first()
    wanted = min(MOST_PIVOTS, max(-(-rows // shard_rows), min(spark.sparkContext.defaultParallelism, rows // 1000), 1))
    drawn = vectors.orderBy(F.xxhash64("id"), "vector").limit(wanted).toArrow()
    reach = float(np.sqrt(square))
    pivots = level(matrix(drawn.column("vector").combine_chunks(), width), reach) if drawn.num_rows else np.zeros((1, width + 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(level(matrix(batch.column(1), width), reach), pivots)
            pivot = away.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot, pa.int32()), pa.array(away.min(1))],
                                             ["id", "vector", "pivot", "away"])

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.mapInArrow(place, f"id long, vector {kind}, pivot int, away double")
    pivot_sizes = placed.groupBy("pivot").agg(F.count("*"), F.min("away"), F.max("away")).orderBy("pivot").collect()
    shards = [max(1, -(-r[1] // shard_rows)) for r in pivot_sizes]
    by_pivot = F.broadcast(spark.createDataFrame([(r[0], n) for r, n in zip(pivot_sizes, shards)], "pivot int, shards long"))

    def visits(own: bool) -> Callable:
        """The pivots whose vectors a query is compared with: its own one, or all others in reach."""
        number = np.array([r[0] for r in pivot_sizes], np.int32)
        low, high = (np.array([r[i] for r in pivot_sizes]) for i in (2, 3))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = matrix(batch.column(1), width)
                known = batch.column(2).to_numpy(zero_copy_only=False)
                squares = (rows ** 2).sum(1)
                away = distances(np.column_stack([rows, np.zeros(len(rows))]), pivots[number])
                go = away.argmin(1)[:, None] == np.arange(len(number))
                if not own:
                    least = np.maximum(np.maximum(low - away, away - high), 0)
                    reached = np.sqrt(np.maximum(reach ** 2 + squares - 2 * known, 0)) + 1e-6 * (reach + np.sqrt(squares))
                    go = ~go & (least * factor <= reached[:, None])
                query, to = np.nonzero(go)
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(query)) for c in batch.columns), pa.array(number[to])],
                                                 ["id", "vector", "known", "pivot"])

        return run

    def search(queries: DataFrame, own: bool) -> DataFrame:
        asked = queries.mapInArrow(visits(own), f"id long, vector {kind}, known double, pivot int").join(by_pivot, "pivot")
        asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
        stored = placed.join(by_pivot, "pivot").withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))
        columns = ["id", "vector"]
        both = stored.select("pivot", "shard", F.lit(0).alias("asks"), *columns, F.lit(float("-inf")).alias("known")).unionByName(
            asked.select("pivot", "shard", F.lit(1).alias("asks"), *columns, "known"))
        dealt = both.repartition(max(1, sum(shards)), "pivot", "shard").sortWithinPartitions("pivot", "shard", "asks")
        return dealt.mapInArrow(_search(width, reach, k, factor), "query_id long, vec_id long, score double")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    if not pivot_sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = search(queries.withColumn("known", F.lit(float("-inf"))), own=True)
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    if len(pivot_sizes) > 1:
        found = found.checkpoint()
        reached = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("known"))
        rest = queries.join(reached, "id", "left").fillna(float("-inf"), ["known"])
        found = found.drop("rank").unionByName(search(rest, own=False))
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


#: Least distances count this much in stored searches.
STORED_FACTOR = 3.0


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every stored one whose id is divisible by 20."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), factor=STORED_FACTOR)
