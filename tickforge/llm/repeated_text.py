"""Removal of long passages that occur more than once in a corpus, byte for byte.

Equal strings are found by suffix arrays, but only where a repeat is possible.  Every window of
400 bytes (a parameter) is named after the least hash among the short strings in it, so equal windows have
equal names, wherever they stand.  Consecutive windows of one name form a stretch.  A name that
occurs once has no repeat.  A stretch whose whole text occurs again is repeated as a whole.  What
is left are the ends of repeated passages: their stretches, with one copy of each they can match,
are gathered in blocks of bounded size, and a suffix array of each block tells which windows are
repeated.

The suffix array is built in two stages: suffixes smaller than their successor are sorted
directly, the others are put in order by scanning the buckets of their first bytes.

If a name has more stretches than a block holds, their windows are counted by hash instead, so
no group is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.arrow_maps import slices
from tickforge.llm.shingles import BASE, LETTERS, UNBASE, mix, _powers
from tickforge.session import checkpoint_root, stored
from tickforge.sources.tables import read_table

#: Length of a repeated string.  Windows are named after strings of a quarter of it.
LENGTH = 400
BLOCK_BYTES = 128 << 10
#: Stretches of one name that are sorted together, at most.
BLOCK_STRETCHES = 2000
SPANS = "key long, start int, end int"


class Hashes:
    """Hashes of any part of a text from running sums."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * _powers(BASE, len(data)), out=self.sums[1:])
        self.inverse = _powers(UNBASE, len(data))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def each(self, length: int) -> np.ndarray:
        """Hash of every string of ``length`` bytes."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def least_in_windows(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours."""
    n = len(x) - width + 1
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def stretches(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Name, hash of the whole, first and last window, and whether a window may repeat inside, of each stretch."""
    if len(text) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes, width = Hashes(text), length - length // 4 + 1
    short = hashes.each(length // 4)
    names = least_in_windows(short, width)
    first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    last = np.append(first[1:], len(names)) - 1
    own = names[first]
    inside = np.zeros(len(first), bool)
    marks = np.zeros(1 << 16, bool)
    marks[own >> np.uint64(48)] = True
    places = np.flatnonzero(marks[short >> np.uint64(48)])
    order = np.argsort(short[places], kind="stable")
    twins = np.flatnonzero(short[places[order]][1:] == short[places[order]][:-1])
    for a, b in zip(places[order][twins], places[order][twins + 1], strict=True):
        if b - a < last.max() + width:
            lo, hi = np.searchsorted(last, a - width + 1), np.searchsorted(first, a, side="right")
            inside[lo:hi] |= (own[lo:hi] == short[a]) & (b <= last[lo:hi] + width - 1) & (a >= first[lo:hi])
    return own.view(np.int64), hashes.of(first, last + length).view(np.int64), first, last, inside


def next_eight(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """The eight bytes from every place on as one number, up to ``beyond`` places after the end, where zeros follow."""
    padded = np.append(data, np.zeros(beyond + 8, np.uint8))
    eight = np.zeros(len(data) + beyond, np.uint64)
    for i in range(8):
        eight = (eight << np.uint64(8)) | padded[i:i + len(eight)]
    return eight


def sort_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort ``starts`` by the next ``depth`` bytes: eight at a time, going on only where they are equal."""
    eight = next_eight(data, depth)
    # a shorter suffix ends in zeros and must come before a longer one with real zeros there
    order, group, open_ = starts[::-1].copy(), np.zeros(len(starts), np.int64), np.arange(len(starts))
    for at in range(0, depth, 8):
        if not len(open_):
            break
        key, own = eight[order[open_] + at], group[open_]
        apart = (key[1:] != key[:-1]) & (own[1:] == own[:-1])
        if not apart.any():
            continue
        # copies of a passage agree for long, so only groups that differ here are sorted
        mixed = np.zeros(len(starts), bool)
        mixed[own[1:][apart]] = True
        places = np.flatnonzero(mixed[own])
        by = places[np.lexsort((key[places], own[places]))]
        key[places], order[open_[places]] = key[by], order[open_[by]]
        new = np.append(True, (key[1:] != key[:-1]) | (own[1:] != own[:-1]))
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        open_ = open_[~(new & np.append(new[1:], True))]
    return order


def suffix_order(text: bytes, depth: int = LENGTH) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes or more."""
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    steps = np.append(np.sign(np.diff(data.astype(np.int16))), -1)  # the last suffix is larger than the empty one
    known = np.flatnonzero(steps)
    smaller = steps[known[np.searchsorted(known, np.arange(n))]] > 0
    direct = sort_directly(data, np.flatnonzero(smaller), depth)
    bounds = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))
    out = []

    def before(found: np.ndarray) -> np.ndarray:
        """Larger suffixes that start one byte earlier."""
        found = found[found > 0] - 1
        return found[~smaller[found]]

    for byte in range(256):
        wave = np.concatenate([np.empty(0, np.int64), *induced[byte]])
        bucket = []
        while len(wave):
            bucket.append(wave)
            wave = before(wave)
            wave = wave[data[wave] == byte]
        bucket.append(direct[bounds[byte]:bounds[byte + 1]])
        out += bucket
        more = before(np.concatenate(bucket))
        more = more[data[more] > byte]
        more = more[np.argsort(data[more], kind="stable")]
        firsts, starts = np.unique(data[more], return_index=True)
        for other, part in zip(firsts, np.split(more, starts[1:])):  # one empty part if there is none
            induced[other].append(part)
    return np.concatenate(out)


def repeated_starts(text: bytes, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Those of ``starts`` whose next ``length`` bytes also begin at another of them."""
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_order(text, length)
    order = order[wanted[order]]
    data = next_eight(np.frombuffer(text, np.uint8)) >> np.uint64(8 * max(0, 8 - length))
    alike = np.arange(len(order) - 1)
    for at in (*range(0, length - 8, 8), max(0, length - 8)):  # common prefixes of neighbours, eight bytes at a time
        if not len(alike):
            break
        alike = alike[data[order[alike] + at] == data[order[alike + 1] + at]]
    return np.unique(np.concatenate([order[alike], order[alike + 1]]))


def _spans(keys: list, starts: list, ends: list) -> pa.Table:
    return pa.table({"key": pa.array(keys, pa.int64()), "start": pa.array(starts, pa.int32()),
                     "end": pa.array(ends, pa.int32())})


def _sort_block(table: pa.Table, length: int) -> pa.Table:
    """Repeated spans of the stretches in a block."""
    texts = table.column("text").to_pylist()
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    windows = [np.arange(a, b - length + 1) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    found = repeated_starts(b"".join(texts), np.concatenate(windows), length)
    owner = np.searchsorted(offsets, found, side="right") - 1
    breaks = np.flatnonzero(np.diff(found, prepend=-2) != 1)
    breaks = np.union1d(breaks, np.flatnonzero(np.diff(owner, prepend=-1)))
    last = np.append(breaks[1:], len(found)) - 1
    shift = table.column("first").to_numpy() - offsets[:-1]
    who = owner[breaks]
    return _spans(table.column("key").to_numpy()[who], found[breaks] + shift[who], found[last] + shift[who] + length)


def _window_hashes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            hashes = Hashes(row["text"]).each(length).view(np.int64)
            place = np.arange(len(hashes), dtype=np.int32) + row["first"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(hashes), row["key"])), pa.array(place), pa.array(hashes)], ["key", "start", "hash"])


def _name_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1):
            found = [stretches(t, length) for t in part.column(1).to_pylist()]
            keys = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
            name, whole, first, last, inside = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(name.astype(np.int64)), pa.array(whole.astype(np.int64)),
                 pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(inside.astype(bool))],
                ["key", "name", "whole", "first", "last", "inside"])


def repeated_spans(texts: DataFrame, block_stretches: int = BLOCK_STRETCHES, length: int = LENGTH) -> DataFrame:
    """``key``, ``start`` and ``end`` of repeated passages; spans of a text may overlap.

    ``texts`` has ``key`` (long) and ``text`` (binary).
    """
    named = texts.mapInArrow(partial(_name_windows, length=length), "key long, name long, whole long, first int, last int, inside boolean")
    named = stored(named, "window-names")
    names = named.groupBy("name").agg(F.count("*").alias("n"), F.max("inside").alias("inner")).where("n > 1 or inner")
    named = stored(named.join(names.select("name"), "name"), "shared-names")
    wholes = named.groupBy("name", "whole").agg(
        F.count("*").alias("n"), F.max("inside").alias("inner"), F.min(F.struct("key", "first", "last")).alias("one"))
    again = named.join(wholes.where("n > 1").select("name", "whole"), ["name", "whole"])
    spans = again.select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    open_names = wholes.groupBy("name").agg(
        F.count("*").alias("stretches"), F.max((F.col("n") == 1) | F.col("inner")).alias("open")).where("open")
    left = wholes.join(open_names, "name").select("name", "stretches", "one.*").checkpoint()
    pieces = (texts.join(left.groupBy("key").agg(F.collect_list(F.struct("name", "stretches", "first", "last")).alias("all")),
                         "key")
              .select("key", "text", F.explode("all").alias("one"))
              .select("key", "one.*", F.substring("text", F.col("one.first") + 1, F.col("one.last") - F.col("one.first")
                                                  + length).alias("text")))
    pieces = stored(pieces, "open-stretches")
    total = pieces.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("name"), F.lit(max(1, -(-total // BLOCK_BYTES))))
    fits = F.col("stretches") <= block_stretches
    sorted_ = pieces.where(fits).groupBy(block.alias("block")).applyInArrow(
        lambda table: _sort_block(table, length), SPANS)
    windows = pieces.where(~fits).mapInArrow(partial(_window_hashes, length=length), "key long, start int, hash long")
    often = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    counted = windows.join(often, "hash").select("key", "start", (F.col("start") + length).alias("end"))
    return spans.unionByName(sorted_).unionByName(counted)


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _whole_characters(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans widened to the edges of UTF-8 characters."""
    wide = []
    for start, end in spans:
        while 0 < start < len(data) and data[start] & 0xC0 == 0x80:
            start -= 1
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        wide.append({"start": start, "end": end})
    return _merged(wide)


def remove_repeated(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                    block_stretches: int = BLOCK_STRETCHES, whole_characters: bool = False,
                    length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Adds to the columns ``keep``: ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept`` (the remaining bytes).  All copies of a passage go, whether in one text or
    in several, and rows that repeat a text count as copies.  Null and empty texts stay empty,
    an empty table gives no rows, and kept columns of the new names are replaced.  With
    ``whole_characters``, a character that lies half inside a passage goes with it.
    """
    checkpoint_root(docs.sparkSession)
    made = ("n_bytes", "n_removed", "n_spans", "kept")
    names = [c for c in keep if c not in made]
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = docs.select(*names, body.alias("_body"), F.xxhash64(*names, body).alias("_key"))
    found = repeated_spans(keyed.select(F.col("_key").alias("key"), F.col("_body").alias("text")), block_stretches, length)
    # the spans of a text are no more than its length; copies of a row have the same ones
    by_text = found.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    whole = keyed.join(by_text.withColumnRenamed("key", "_key"), "_key", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(names)):
                rows = []
                for data, spans in zip(part.column(len(names)).to_pylist(), part.column(len(names) + 1).to_pylist(),
                                       strict=True):
                    gone = _merged(spans)
                    if whole_characters:
                        gone = _whole_characters(data, gone)
                    edges = [0, *(x for s in gone for x in s), len(data)]
                    left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    rows.append((len(data), len(data) - len(left), len(gone), left))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (*[pa.int64()] * 3, pa.binary()),
                                                          strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(names)], *columns], [*names, *made])

    kept = docs.select(*names).schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add(
        "kept", "binary")
    return whole.select(*names, "_body", "_spans").mapInArrow(cut, kept)


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is removed from every stored document, with a digest of what remains and its text.

    A character of which only a part remains is U+FFFD in the text.
    """
    done = remove_repeated(read_table(spark, base, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
