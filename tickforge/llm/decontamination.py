"""Benchmark decontamination with a Wu-Manber search over words.

The test items are cut into windows of 13 words (a shorter item is one window).  The
search looks at the last two words of a possible occurrence.  A shift table says how far
that pair lies from the end of every window, so most positions are never looked at;
where the shift is zero, a bucket of windows with that suffix is narrowed by their first
word, and a direct comparison confirms each occurrence.

Documents are read in place and never shuffled.  The items are loaded in blocks of
bounded size, one pass over the documents for each block, and the documents are stored
after each few passes.  A benchmark may thus be larger than the memory of a machine.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.arrow_maps import list_array, map_texts
from tickforge.session import stored
from tickforge.sources.tables import read_table

WINDOW = 13
#: A document with at least one hit word in 20 is contaminated.
HIT_SHARE = 20
#: Text of the items searched in one pass.
BLOCK_BYTES = 4 << 20
#: Passes that run at once in a task, each with its own block in memory.
PASSES = 4
#: Words are runs of digits, letters and everything beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

Item = tuple[str, bytes]


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WindowSearch:
    """Shift table and suffix buckets for windows of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.longest_shift = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[bytes, list]] = defaultdict(lambda: defaultdict(list))

    def add(self, item: int, words: list[bytes], start: int) -> None:
        size, end = self.block, start + self.length
        for i in range(start, end - size + 1):
            pair, shift = tuple(words[i:i + size]), end - size - i
            if shift < self.shifts.get(pair, self.longest_shift):
                self.shifts[pair] = shift
        same = self.buckets[tuple(words[end - size:end])][words[start]]
        for place in same:
            if place[1][place[2]:place[2] + self.length] == words[start:end]:
                place[0].add(item)
                return
        same.append(({item}, words, start))

    def occurrences(self, words: list[bytes]):
        """``(first word, items)`` for each occurrence of a window in ``words``."""
        length, size, shifts, longest = self.length, self.block, self.shifts, self.longest_shift
        end = length
        while end <= len(words):
            pair = tuple(words[end - size:end])
            shift = shifts.get(pair, longest)
            if shift == 0:
                start = end - length
                for items, own, at in self.buckets[pair].get(words[start], ()):
                    if own[at:at + length] == words[start:end]:
                        yield start, items
                shift = 1
            end += shift


class BenchmarkSearch:
    """All windows of a block of items."""

    def __init__(self, items: list[Item]):
        self.names = [name for name, _ in items]
        self.searches: dict[int, WindowSearch] = {}
        for number, (_, text) in enumerate(items):
            words = words_of(text)
            length = min(WINDOW, len(words))
            if length:
                search = self.searches.setdefault(length, WindowSearch(length))
                for start in range(len(words) - length + 1):
                    search.add(number, words, start)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, list[str]]:
        """Positions of hit words and the names of the items found."""
        hit, found = np.zeros(len(words), bool), set()
        for length, search in self.searches.items():
            for start, items in search.occurrences(words):
                hit[start:start + length] = True
                found |= items
        return np.flatnonzero(hit), sorted({self.names[i] for i in found})


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[int, Iterator[list[Item]]]:
    """Number of blocks (at least one) and the items of each, fetched one block at a time."""
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // block_bytes))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    return parts, ([(r[0], r[1].encode()) for r in items.where(block == i).collect()] for i in range(parts))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of each document that lie in a window of a test item.

    ``benchmark`` has ``item_id`` and ``text``.  Adds to the columns ``keep``:
    ``n_words`` (long), ``hits`` (positions of hit words), ``items`` (ids of the items
    found, as sorted strings) and ``contaminated``.

    Null and empty texts have no words and are clean.  Items without words match nothing,
    items without an id count as ''.  Repeated documents repeat, repeated items count
    once, and without items every document is clean.  Kept columns of the new names are
    replaced.
    """
    made = ("n_words", "hits", "items", "contaminated")
    names = [c for c in keep if c not in made]
    found = docs.select(*names, F.col(text).alias("_source"))
    parts, blocks = item_blocks(benchmark, block_bytes)
    sent = []
    for i, items in enumerate(blocks):
        if len(sent) == PASSES:
            found = stored(found, "searched-documents")
            while sent:
                sent.pop().destroy()
        shared = docs.sparkSession.sparkContext.broadcast(items)  # at most one block
        sent.append(shared)
        carried = [c for c in found.columns if c != "_source" or i + 1 < parts]
        found = map_texts(found, "_source", carried, "n_words long, _hits array<int>, _items array<string>",
                          lambda shared=shared: _searcher(shared.value))
        if i:
            found = found.withColumns({"_hits": F.array_union("hits", "_hits"), "_items": F.array_union("items", "_items")})
        found = found.drop("hits", "items").withColumnsRenamed({"_hits": "hits", "_items": "items"})
    n = F.size("hits")
    return found.select(*names, "n_words", F.array_sort("hits").alias("hits"), F.array_sort("items").alias("items"),
                        ((n > 0) & (HIT_SHARE * n >= F.col("n_words"))).alias("contaminated"))


def _searcher(items: list[Item]):
    search = BenchmarkSearch(items)

    def apply(texts: list[bytes]) -> list[pa.Array]:
        counts, hits, names = [], [], []
        for text in texts:
            words = words_of(text)
            hit, found = search.find(words)
            counts.append(len(words))
            hits.append(hit)
            names.append(found)
        return [pa.array(counts, pa.int64()), list_array(hits, pa.int32()), pa.array(names, pa.list_(pa.string()))]

    return apply


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark words, items and verdict for every stored document."""
    found = find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
