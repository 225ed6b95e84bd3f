"""Word shingles of documents as hashes, and which of them other documents share.

A shingle is worth keeping only if another document has it too.  Finding that out takes
every shingle to the place where its equals meet, so they travel packed: a slice of the
input sorts its shingles and sends each range of hashes on as one block of 8 bytes a
shingle.  A shingle that many documents of a slice have is sent once with its count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.arrow_maps import slices

SHINGLE_WORDS = 5
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: A packed shingle is 50 bits of its hash and the number of its document in the slice.
DOC_BITS = 14
DOC_MASK = np.uint64((1 << DOC_BITS) - 1)
MARKER = DOC_MASK
#: Occurrences within a slice from which on a shingle is sent once.
DENSE = 16
#: Text whose shingles meet in one group, on average.
RANGE_BYTES = 12 << 20
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
LETTERS = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SLICE_SCHEMA = "range long, slice long, packed binary, counts binary, ids binary, sizes binary, keys binary"
SHARED_SCHEMA = "doc_id long, size int, set_key binary, tokens binary, uses binary"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a hash over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def packed_shingles(texts: list[bytes]) -> np.ndarray:
    """Distinct (hash, document number) pairs of a slice, sorted.

    Words are split at white space and A-Z count as a-z.  A text of fewer than five words
    is one shingle, one without words has none.  Hashes of all shingles come from running
    sums over the slice, so the cost is that of its bytes.
    """
    words = [t.translate(LOWER).split() for t in texts]
    lengths = np.array([len(w) for w in words])
    data = np.frombuffer(b" ".join(b" ".join(w) for w in words if w), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * _powers(BASE, len(data)), out=sums[1:])
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    docs = np.repeat(np.arange(len(texts)), lengths)
    last = np.repeat(np.cumsum(lengths), lengths) - 1  # last word of the same document
    place = np.arange(len(starts))
    full = (place + SHINGLE_WORDS - 1 <= last) | (place == last - np.repeat(lengths, lengths) + 1)
    first, final = place[full], np.minimum(place + SHINGLE_WORDS - 1, last)[full]
    inverse = _powers(UNBASE, len(data))
    hashes = mix((sums[ends[final]] - sums[starts[first]]) * inverse[starts[first]])
    return np.unique((hashes & ~DOC_MASK) | docs[full].astype(np.uint64))


def _by_document(packed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that groups sorted pairs by document, and where each document begins."""
    docs = (packed & DOC_MASK).astype(np.uint16)
    return np.argsort(docs, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(docs, minlength=n))])


def _planes(x: np.ndarray) -> bytes:
    """The bytes of sorted numbers by significance; the higher ones then compress to almost nothing."""
    return x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def _numbers(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _set_keys(packed: np.ndarray, n: int) -> np.ndarray:
    """Sixteen bytes for each document that are equal for equal sets."""
    order, bounds = _by_document(packed, n)
    tokens = packed[order] >> np.uint64(DOC_BITS)
    sums = [np.append(np.uint64(0), np.cumsum(mix(tokens * np.uint64(k)), dtype=np.uint64)) for k in (3, 5)]
    return np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)


def _send(ranges: int):
    names = [c.split()[0] for c in SLICE_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for whole in slices(batch, 1):
                for at in range(0, whole.num_rows, int(MARKER)):
                    part = whole.slice(at, int(MARKER))
                    yield pa.RecordBatch.from_pylist(list(rows(part, number)), schema=_arrow(SLICE_SCHEMA))
                    number += 1

    def rows(part: pa.RecordBatch, number: int) -> Iterator[dict]:
        ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        packed = packed_shingles(part.column(1).to_pylist())
        sizes = np.bincount((packed & DOC_MASK).astype(int), minlength=len(ids)).astype(np.int32)
        tokens = packed >> np.uint64(DOC_BITS)
        first = np.flatnonzero(np.diff(tokens, prepend=np.uint64(1 << 60)))
        counts = np.diff(np.append(first, len(tokens))).astype(np.uint32)
        dense = counts >= DENSE
        many = np.repeat(dense, counts)
        row = dict.fromkeys(names)
        yield row | {"range": -1 - number, "slice": number, "ids": ids.tobytes(), "sizes": sizes.tobytes(),
                     "keys": _set_keys(packed, len(ids)).tobytes(), "packed": _planes(packed[many])}
        sent = np.concatenate([packed[~many], packed[first[dense]] | MARKER])
        times = np.concatenate([np.ones(len(sent) - dense.sum(), np.uint32), counts[dense]])
        order = np.argsort(sent)
        sent, times = sent[order], times[order]
        cuts = np.searchsorted(sent, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64))
        for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(sent)], strict=True)):
            if a < b:
                yield row | {"range": i, "slice": number, "packed": _planes(sent[a:b]), "counts": _planes(times[a:b])}

    return run


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in ddl.split(", ")])


def _meet(table: pa.Table) -> pa.Table:
    """Of one range of hashes, send back what occurs in more than one document, with the number of documents."""
    if table.column("ids")[0].is_valid:
        return table
    blocks = [_numbers(x, np.uint64) for x in table.column("packed").to_pylist()]
    counts = np.concatenate([_numbers(x, np.uint32) for x in table.column("counts").to_pylist()])
    packed, source = np.concatenate(blocks), np.repeat(np.arange(len(blocks)), [len(b) for b in blocks])
    order = np.argsort(packed >> np.uint64(DOC_BITS), kind="stable")
    tokens = packed[order] >> np.uint64(DOC_BITS)
    first = np.flatnonzero(np.diff(tokens, prepend=np.uint64(1 << 60)))
    uses = np.empty(len(packed), np.uint32)
    uses[order] = np.repeat(np.add.reduceat(counts[order], first), np.diff(np.append(first, len(tokens))))
    shared = uses > 1
    bounds = np.searchsorted(source[shared], np.arange(len(blocks) + 1))
    packed, uses = packed[shared], uses[shared]
    pairs = list(zip(bounds[:-1], bounds[1:], strict=True))
    back = {"packed": [_planes(packed[a:b]) for a, b in pairs], "counts": [_planes(uses[a:b]) for a, b in pairs]}
    for name, values in back.items():
        table = table.set_column(table.column_names.index(name), name, pa.array(values, pa.binary()))
    return table


def _collect(table: pa.Table, share: float) -> pa.Table:
    """Put together what came back for the documents of one slice."""
    rows = table.to_pylist()
    own = next(r for r in rows if r["ids"] is not None)
    back = [r for r in rows if r["ids"] is None]
    ids, sizes = np.frombuffer(own["ids"], np.int64), np.frombuffer(own["sizes"], np.int32)
    packed = np.concatenate([np.empty(0, np.uint64), *(_numbers(r["packed"], np.uint64) for r in back)])
    uses = np.concatenate([np.empty(0, np.uint32), *(_numbers(r["counts"], np.uint32) for r in back)])
    once = (packed & DOC_MASK) == MARKER
    known = np.argsort(packed[once])
    dense = _numbers(own["packed"], np.uint64)
    at = np.searchsorted(packed[once][known], dense | MARKER)
    packed, uses = np.append(packed[~once], dense), np.append(uses[~once], uses[once][known][at])
    order = np.lexsort((packed, uses, packed & DOC_MASK))
    packed, uses = packed[order], uses[order]
    bounds = np.searchsorted(packed & DOC_MASK, np.arange(len(ids) + 1, dtype=np.uint64))
    tokens = packed >> np.uint64(DOC_BITS)
    keys = own["keys"]
    out = []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        enough = b > a and b - a >= share * sizes[i]
        out.append({"doc_id": int(ids[i]), "size": int(sizes[i]), "set_key": keys[16 * i:16 * i + 16],
                    "tokens": tokens[a:b].tobytes() if enough else None, "uses": uses[a:b].tobytes() if enough else None})
    return pa.Table.from_pylist(out, schema=_arrow(SHARED_SCHEMA))


def shared_shingles(docs: DataFrame, share: float, text: str = "text") -> DataFrame:
    """Size of each document's shingle set, a key that equal sets share, and the shingles others have too.

    ``tokens`` (64-bit hashes) and ``uses`` (32-bit document counts) are ordered by rising
    count, then hash.  They are null where less than ``share`` of the set is shared.  Rows
    without ``doc_id`` cannot be referred to and are left out.
    """
    source = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    volume = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sent = source.mapInArrow(_send(max(1, -(-volume // RANGE_BYTES))), SLICE_SCHEMA)
    met = sent.groupBy("range").applyInArrow(_meet, SLICE_SCHEMA)
    return met.groupBy("slice").applyInArrow(lambda t: _collect(t, share), SHARED_SCHEMA)
