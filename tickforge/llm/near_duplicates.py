"""Documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.75, in classes.

The join is exact.  A pair can only link if the rarest quarter of either set holds a common
shingle, so sets are first gathered into clusters that are connected by such shingles; most
documents end here, without a partner.  Equal sets count as one.

Inside a cluster the sets form blocks of bounded size.  A block has an index of shingles whose
lists are ordered by set size, so a set skips the part of each list that is too small for it.
A set much like the one before takes over that one's overlap counts and corrects them by the
few shingles in which the two differ.

A cluster larger than a block is finished by queries against all its blocks: first a few sets
from each class found so far, which unites the large classes, then every set outside the
cluster's largest class.  So no link is lost, and the pairs inside a class are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.components import components
from tickforge.llm.shingles import shared_shingles
from tickforge.session import checkpoint_root
from tickforge.sources.tables import read_table

#: Similarity in percent.
SIMILAR = 75
#: Sets in a block, about.
BLOCK_SETS = 1000
#: Sets of a class that are compared with the other blocks of a large cluster first.
SCOUTS = 4
LINKS = "a long, b long"


def links(shared: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    return 100 * shared >= SIMILAR * (size + sizes - shared)


class SetIndex:
    """Index of a block of sets, given as arrays of hashes, for overlap counts."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        self.sizes = sizes[self.order]
        sets = [sets[i] for i in self.order]
        tokens = np.concatenate([np.empty(0, np.uint64), *sets])
        by_token = np.argsort(tokens, kind="stable")
        self.members = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[by_token]
        self.tokens, self.starts = np.unique(tokens[by_token], return_index=True)
        self.ends = np.append(self.starts[1:], len(by_token))

    def count(self, tokens: np.ndarray, least: int) -> np.ndarray:
        """For every set from number ``least`` on, how many of ``tokens`` it has; 0 for those before."""
        at = np.searchsorted(self.tokens, tokens)
        at = at[at < len(self.tokens)] if not len(self.tokens) else at[
            self.tokens[np.minimum(at, len(self.tokens) - 1)] == tokens]
        lists = [self.members[self.starts[i]:self.ends[i]] for i in at]
        lists = [x[np.searchsorted(x, least):] if least and len(x) and x[0] < least else x for x in lists]
        return np.bincount(np.concatenate([np.empty(0, np.int64), *lists]), minlength=len(self.sizes))

    def partners(self, sets: list[np.ndarray], sizes: np.ndarray) -> Iterator[np.ndarray]:
        """For each set asked for, the numbers of the block's sets that link to it."""
        last, counts, from_set = None, None, 0
        for own, size in zip(sets, sizes, strict=True):
            own = np.sort(own)
            least = int(np.searchsorted(self.sizes, -(-SIMILAR * size // 100)))
            gone = more = None
            if last is not None and from_set <= least:
                both = np.isin(own, last, assume_unique=True)
                more, gone = own[~both], last[~np.isin(last, own, assume_unique=True)]
            if more is not None and len(more) + len(gone) < len(own):
                counts = counts + self.count(more, from_set) - self.count(gone, from_set)
            else:
                counts, from_set = self.count(own, least), least
            last = own
            found = np.flatnonzero(links(counts[least:], size, self.sizes[least:])) + least
            yield self.order[found]


def _sets(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    return (table.column("node").to_numpy(), [np.frombuffer(t, np.uint64) for t in table.column("tokens").to_pylist()],
            table.column("size").to_numpy())


def _link_table(a: list, b: list) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _link_block(table: pa.Table) -> pa.Table:
    """Classes within a block, as links of every set to the least node of its class."""
    nodes, sets, sizes = _sets(table)
    order = np.argsort(sizes, kind="stable")
    classes = np.arange(len(nodes))
    found = SetIndex(sets, sizes).partners([sets[i] for i in order], sizes[order])
    for i, partners in zip(order, found, strict=True):
        united = np.unique(classes[np.append(partners, i)])
        if len(united) > 1:
            classes[np.isin(classes, united)] = united[0]
    least = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(least, classes, nodes)
    return _link_table(nodes, least[classes])


def _link_queries(table: pa.Table) -> pa.Table:
    """One link from each set asked for to each class of the block that it belongs to."""
    asked = np.array(table.column("query").to_pylist(), bool)
    inside, outside = table.filter(pa.array(~asked)), table.filter(pa.array(asked))
    nodes, sets, sizes = _sets(inside)
    roots = inside.column("root").to_numpy()
    names, own, own_sizes = _sets(outside)
    order = np.argsort(own_sizes, kind="stable")
    a, b = [], []
    found = SetIndex(sets, sizes).partners([own[i] for i in order], own_sizes[order]) if len(nodes) else ()
    for i, partners in zip(order, found):
        for root in np.unique(roots[partners]):
            a.append(names[i])
            b.append(root)
    return _link_table(a, b)


def _clusters(sets: DataFrame) -> DataFrame:
    """``node`` and ``cluster``, connecting sets by the shingles among their rarest that others have too.

    ``uses`` counts documents, so a shingle used as often as there are copies of the set is its own.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, tokens = [], []
            for r in batch.to_pylist():
                known, uses = np.frombuffer(r["tokens"], np.int64), np.frombuffer(r["uses"], np.uint32)
                prefix = r["size"] + SIMILAR * r["size"] // -100 + 1  # so many of all, the unshared ones first
                prefix = max(0, prefix - (r["size"] - len(known)))
                own = known[:prefix][uses[:prefix] > r["copies"]]
                nodes.append(np.full(len(own), r["node"]))
                tokens.append(own)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *x]), pa.int64())
                                              for x in (nodes, tokens)], ["node", "token"])

    lists = sets.mapInArrow(rows, "node long, token long").checkpoint()
    heads = lists.groupBy("token").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return components(lists.join(heads, "token").select(F.col("node").alias("a"), "b")).withColumnRenamed(
        "root", "cluster")


def link_sets(sets: DataFrame, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``node`` and ``root`` of every set that links to another.

    ``sets`` has a row for each distinct set: ``node`` (long), ``copies``, ``size`` and, as
    ``shared_shingles`` gives them, ``tokens`` and ``uses``.
    """
    clusters = _clusters(sets)
    counted = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    total = counted.agg(F.sum("n"), F.max("n")).first()
    if not total[0]:
        return clusters.select("node", F.col("cluster").alias("root"))
    small = F.pmod(F.xxhash64("cluster"), F.lit(-(-total[0] // block_sets)))
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / block_sets))
    placed = (sets.join(clusters.join(counted, "cluster"), "node")
              .withColumn("large", F.col("n") > block_sets)
              .withColumn("block", F.when(F.col("large"), part).otherwise(small))
              .select("node", "size", "tokens", "cluster", "large", "block").checkpoint())
    group = F.when(F.col("large"), F.col("cluster")).otherwise(F.lit(None))
    edges = placed.groupBy(group.alias("group"), "block").applyInArrow(_link_block, LINKS).checkpoint()
    if total[1] <= block_sets:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    for scouting in (True, False):
        known = components(edges)
        large = placed.where("large").join(known, "node", "left").withColumn("root", F.coalesce("root", "node"))
        classes = large.groupBy("cluster", "root").agg(F.count("*").alias("n"))
        if scouting:
            number = F.row_number().over(Window.partitionBy("root", "block_of").orderBy(F.xxhash64("node")))
            asked = large.withColumn("block_of", F.col("block")).withColumn("i", number).where(F.col("i") <= SCOUTS)
        else:
            largest = classes.groupBy("cluster").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
            asked = large.join(largest, "cluster").where("root != main")
        asked = asked.select("cluster", "node", "size", "tokens", "root", F.lit(True).alias("query"))
        counts = asked.groupBy("cluster").agg(F.ceil(F.count("*") / block_sets).cast("int").alias("parts"))
        blocks = placed.where("large").select("cluster", "block").distinct()
        asked = (asked.join(counts, "cluster").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
                 .join(blocks, "cluster").drop("parts"))
        inside = (large.join(counts, "cluster").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .select("cluster", "node", "size", "tokens", "root", F.lit(False).alias("query"), "part", "block"))
        found = asked.unionByName(inside).groupBy("cluster", "block", "part").applyInArrow(_link_queries, LINKS)
        edges = edges.unionByName(found).checkpoint()
    return components(edges)


def near_duplicates(docs: DataFrame, text: str = "text", block_sets: int = BLOCK_SETS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id that links lead to, for each row.

    A document with one to four words is one shingle; one without words (null, empty, white
    space) has an empty set and is linked with nothing.  Rows with the same text are linked,
    repeated ids give repeated rows, and an empty table gives no rows.  Rows without an id are
    left out, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = shared_shingles(docs, SIMILAR / 100, text).checkpoint()
    sets = rows.where("tokens is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("tokens").alias("tokens"), F.first("uses").alias("uses")).checkpoint()
    roots = link_sets(sets, block_sets)
    named = sets.select("set_key", "node").join(roots, "node", "left").select(
        "set_key", F.coalesce("root", "node").alias("root"))
    alone = rows.where("tokens is null").select(
        "doc_id", "size", F.col("doc_id").alias("component_id"))
    joined = rows.where("tokens is not null").select("doc_id", "size", "set_key").join(named, "set_key").select(
        "doc_id", "size", F.col("root").alias("component_id"))
    return joined.unionByName(alone).select("doc_id", F.col("size").cast("long").alias("n_shingles"), "component_id")


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class of every stored document."""
    return near_duplicates(read_table(spark, base, "documents"))
