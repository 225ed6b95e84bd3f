"""Bounded training samples from labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A document in the sample is at most this long, so a sample has a size bound in bytes too.
MAX_CHARS = 50_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple]:
    """``(text, label)`` of up to ``per_class`` training documents of every class, picked by a hash of the id.

    ``labels`` has ``doc_id`` and ``label``.  The ids are chosen before any text is
    read, so at most that many rows with text reach the driver.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", label)
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    picked = None
    for value, n in sorted(counts.items()):
        # a share of the ids first, so that sorting never carries more than a few times the wanted rows
        own = known.where((F.col(label) == value) & (order < 3_000_000 * per_class / n + 1000))
        own = own.orderBy(order, "doc_id").limit(per_class)
        picked = own if picked is None else picked.unionByName(own)
    if picked is None:
        return []
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, MAX_CHARS))
    rows = texts.join(F.broadcast(picked.withColumnRenamed(label, "_label")), "doc_id").select(
        "doc_id", "text", "_label").collect()
    return [(r[1], r[2]) for r in sorted(rows, key=lambda r: (r[0], r[1]))]
