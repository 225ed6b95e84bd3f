"""Connected components of a graph stored as edges, in a few rounds of joins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.session import checkpoint_root


#: Edges whose components one task works out by itself.
TASK_EDGES = 1_000_000


def components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every end of an edge (``a``, ``b``).

    Each task first reduces its share of the edges to trees of depth one.  If there is more
    than one task, rounds follow in which every node points its neighbours at the smallest of
    them, the larger ones first and then all, until nothing changes: about as many rounds as
    the logarithm of the longest path.  Every round is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    now = _directed(edges.select("a", "b")).distinct().checkpoint()
    tasks = max(1, -(-now.count() // task_edges))
    now = now.coalesce(tasks).mapInArrow(_trees, "a long, b long").checkpoint()
    state = None
    while tasks > 1:
        turned = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = _star(turned, F.col("b") > F.col("a"))
        now = _star(now, F.lit(True)).checkpoint()
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node of a task's edges to the least node it reaches by them."""
    up: dict[int, int] = {}

    def top(x: int) -> int:
        while (above := up.setdefault(x, x)) != x:
            up[x] = x = up[above]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = top(a), top(b)
            up[max(a, b)] = min(a, b)
    nodes = [x for x in up if top(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([top(x) for x in nodes], pa.int64())], ["a", "b"])


def _directed(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller end, loops left out."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _star(edges: DataFrame, which) -> DataFrame:
    """Link the chosen neighbours of each node, and the node itself, to the least of them all."""
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _directed(moved.unionByName(least.select("a", F.col("low").alias("b")))).distinct()
