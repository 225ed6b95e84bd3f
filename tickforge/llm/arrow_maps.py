"""Narrow passes over text columns in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text handled in one go by a Python worker; a longer single text is its own slice.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, text: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose column number ``text`` holds at most ``most`` bytes."""
    start = size = 0
    for i, value in enumerate(batch.column(text)):
        n = len(value.as_buffer()) if value.is_valid else 0
        if size and size + n > most:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(docs: DataFrame, text: str, keep: list[str], schema: str,
              run: Callable[[], Callable[[list[bytes]], list[pa.Array]]]) -> DataFrame:
    """Apply a function of texts to every row, carrying the columns ``keep`` along.

    ``run`` is called once in each Python worker to load what it needs and returns
    the function, which takes texts as UTF-8 bytes (null: empty) and gives the
    arrays of ``schema``.  A kept column whose name is in ``schema`` is left out.
    """
    new = StructType.fromDDL(schema)
    keep = [c for c in dict.fromkeys(keep) if c not in new.names]
    source = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = run()
        for part in parts:
            for piece in slices(part, len(keep)):
                made = apply(piece.column(len(keep)).to_pylist())
                yield pa.RecordBatch.from_arrays([*piece.columns[:len(keep)], *made], [*keep, *new.names])

    return source.mapInArrow(batches, StructType([*source.select(*keep).schema.fields, *new.fields]))


def list_array(parts: list, kind: pa.DataType) -> pa.Array:
    """List column from one numpy array per row."""
    import numpy as np

    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*parts, np.empty(0, int)]), kind))
