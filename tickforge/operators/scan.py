"""Ordered per-key scans that do not put a whole key in one task.

A window ``partitionBy(symbol).orderBy(time)`` sends every tick of a symbol
to one task; a symbol holding a third of the data would make that task a
third of the job.  The helpers here cut each key's ordered rows into
*blocks* (a column the caller supplies: a time bucket or a sequence range) and
do the scan in two levels:

1. inside each block, an ordinary window partitioned by ``(key, block)``;
2. across blocks, a small table with one row per ``(key, block)`` carrying the
   block's summary to the blocks after it.

The block table has one row per non-empty block, so its size is bounded by
the number of time buckets (or sequence ranges), not by the data volume, and
the carry is joined back on ``(key, block)``, the same partitioning the block
windows already use.  These joins are always merge joins: the size of the
block table is far above what the optimizer expects of it, so it would be sent
whole to the driver and to every executor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AGG = {"max": F.max, "min": F.min, "sum": F.sum, "product": F.product}


def _combine(fn: str, carry: Column, inner: Column) -> Column:
    if fn == "max":
        return F.greatest(carry, inner)
    if fn == "min":
        return F.least(carry, inner)
    if fn == "sum":
        return F.when(carry.isNull() & inner.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0)))
    return F.when(carry.isNull() & inner.isNull(), F.lit(None)).otherwise(
        F.coalesce(carry, F.lit(1.0)) * F.coalesce(inner, F.lit(1.0)))


def running_aggregate(df: DataFrame, keys: list[str], block: str, order: list[str],
                      value: Column, fn: str, out: str, include_current: bool = True) -> DataFrame:
    """Add ``out``: ``fn`` over the key's rows up to (or before) each row.

    ``fn`` is one of ``max``, ``min``, ``sum``, ``product`` (associative), so
    block results combine exactly with the carried result of earlier blocks.
    ``order`` must be consistent with ``block`` (block ascending first).
    """
    agg = _AGG[fn]
    v = df.withColumn("_scan_v", value)
    frame_end = Window.currentRow if include_current else -1
    w_in = (Window.partitionBy(*keys, block).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    v = v.withColumn("_scan_in", agg("_scan_v").over(w_in))
    totals = v.groupBy(*keys, block).agg(agg("_scan_v").alias("_scan_bt"))
    w_b = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, block, agg("_scan_bt").over(w_b).alias("_scan_carry"))
    j = v.join(carry.hint("merge"), keys + [block], "left")
    return j.withColumn(out, _combine(fn, F.col("_scan_carry"), F.col("_scan_in"))) \
            .drop("_scan_v", "_scan_in", "_scan_carry")


def previous_value(df: DataFrame, keys: list[str], block: str, order: list[str],
                   value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the key in ``order``.

    Within a block this is ``lag``; the first row of a block takes the last
    value of the nearest earlier block, carried over the block table.
    """
    w_in = Window.partitionBy(*keys, block).orderBy(*order)
    v = df.withColumn("_pv_in", F.lag(value).over(w_in)) \
          .withColumn("_pv_first", F.row_number().over(w_in) == 1)
    ordering = F.struct(*[F.col(c) for c in order])
    last = v.groupBy(*keys, block).agg(F.max_by(F.col(value), ordering).alias("_pv_last"))
    w_b = Window.partitionBy(*keys).orderBy(block)
    carry = last.select(*keys, block, F.lag("_pv_last").over(w_b).alias("_pv_carry"))
    j = v.join(carry.hint("merge"), keys + [block], "left")
    res = F.when(F.col("_pv_first"), F.col("_pv_carry")).otherwise(F.col("_pv_in"))
    return j.withColumn(out, res).drop("_pv_in", "_pv_first", "_pv_carry")


def row_index(df: DataFrame, keys: list[str], block: str, order: list[str], out: str = "_idx") -> DataFrame:
    """Add ``out``: 0-based position of each row within its key, in ``order``."""
    w_in = Window.partitionBy(*keys, block).orderBy(*order)
    v = df.withColumn("_ri_in", F.row_number().over(w_in) - 1)
    sizes = v.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("_ri_n"))
    w_b = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offs = sizes.select(*keys, block, F.coalesce(F.sum("_ri_n").over(w_b), F.lit(0)).alias("_ri_off"))
    j = v.join(offs.hint("merge"), keys + [block], "left")
    return j.withColumn(out, F.col("_ri_off") + F.col("_ri_in")).drop("_ri_in", "_ri_off")


def with_halo(df: DataFrame, keys: list[str], block: str, idx: str, width: int) -> DataFrame:
    """Rows of each block plus copies of the ``width`` rows before its first row.

    Adds ``_halo`` (true for the copies).  A row can only be a copy for a
    later block if it is among the last ``width`` rows of its own block, so
    just those are expanded (``width`` candidate positions each) and matched
    to block starts with an equi-join; the extra rows per block are at most
    ``width * width``.
    """
    if width <= 0:
        return df.withColumn("_halo", F.lit(False))
    starts = df.groupBy(*keys, block).agg(F.min(idx).alias("_h_start"))
    w_rev = Window.partitionBy(*keys, block).orderBy(F.desc(idx))
    tail = df.withColumn("_h_rk", F.row_number().over(w_rev)).where(F.col("_h_rk") <= width).drop("_h_rk")
    cand = tail.withColumn("_h_target", F.explode(F.sequence(F.col(idx) + 1, F.col(idx) + width)))
    st = starts.select(*keys, F.col(block).alias("_h_block"), F.col("_h_start").alias("_h_target"))
    halo = (cand.join(st.hint("merge"), keys + ["_h_target"], "inner")
            .drop(block, "_h_target").withColumnRenamed("_h_block", block)
            .withColumn("_halo", F.lit(True)))
    return df.withColumn("_halo", F.lit(False)).unionByName(halo.select(*df.columns, "_halo"))


def exponential_average(df: DataFrame, keys: list[str], block: str, order: list[str],
                        value: str, alpha: float, out: str) -> DataFrame:
    """Add ``out``: ``e = a*x + (1-a)*e_prev`` over each key's rows, first ``e = x``.

    With ``d = 1-a``, row ``i`` of a block that is entered with ``e_in`` has
    ``e = d^i * (e_in + a * sum(x_k / d^k for k <= i))``, a running sum.  Blocks
    are cut into pieces short enough for ``d^-i`` to stay below 1e60, so values
    may reach 1e240.  A whole piece fades what lies before it by about 1e-60, far
    below the precision of a double, so a piece needs just the two before it.
    Only the value that each block is entered with is resolved in order, over
    one row a block.
    """
    a = float(alpha)
    if not 0.0 < a <= 1.0:
        raise ValueError("alpha must be above 0 and at most 1")
    if a == 1.0:
        return df.withColumn(out, F.col(value))
    d = 1.0 - a
    length = max(1, min(1 << 16, int(60 / -math.log10(d))))
    at = F.row_number().over(Window.partitionBy(*keys, block).orderBy(*order)) - 1
    v = df.withColumn("_ea_at", at).withColumn("_ea_piece", F.floor(F.col("_ea_at") / length))
    i = F.col("_ea_at") % length + 1
    w = (Window.partitionBy(*keys, block, "_ea_piece").orderBy("_ea_at")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    v = (v.withColumn("_ea_decay", F.pow(F.lit(d), i))
         .withColumn("_ea_sum", F.sum(a * F.col(value) / F.col("_ea_decay")).over(w)))
    pieces = v.groupBy(*keys, block, "_ea_piece").agg(
        F.min("_ea_decay").alias("_ea_A"),
        F.max_by(F.col("_ea_decay") * F.col("_ea_sum"), "_ea_at").alias("_ea_B"),
        F.min_by(value, "_ea_at").alias("_ea_first"))

    # a piece is entered with _ea_C * (what its block is entered with) + _ea_D
    before = Window.partitionBy(*keys, block).orderBy("_ea_piece")
    a1, b1, b2 = F.lag("_ea_A").over(before), F.lag("_ea_B").over(before), F.lag("_ea_B", 2).over(before)
    pieces = (pieces.withColumn("_ea_C", F.when(F.col("_ea_piece") == 0, 1.0).when(F.col("_ea_piece") == 1, a1)
                                .otherwise(0.0))
              .withColumn("_ea_D", F.coalesce(b1 + a1 * F.coalesce(b2, F.lit(0.0)), F.lit(0.0))))
    blocks = pieces.groupBy(*keys, block).agg(
        F.max_by(F.col("_ea_A") * F.col("_ea_C"), "_ea_piece").alias("_ea_bA"),
        F.max_by(F.col("_ea_A") * F.col("_ea_D") + F.col("_ea_B"), "_ea_piece").alias("_ea_bB"),
        F.min_by("_ea_first", "_ea_piece").alias("_ea_first"))

    def enter(pdf):
        pdf = pdf.sort_values(block)
        e, entered = pdf["_ea_first"].iloc[0], []
        for decay, add in zip(pdf["_ea_bA"].to_numpy(), pdf["_ea_bB"].to_numpy()):
            entered.append(e)
            e = decay * e + add
        return pdf[[*keys, block]].assign(_ea_in=entered)

    schema = T.StructType([blocks.schema[c] for c in (*keys, block)] + [T.StructField("_ea_in", T.DoubleType())])
    entered = (pieces.join(blocks.groupBy(*keys).applyInPandas(enter, schema).hint("merge"), [*keys, block])
               .select(*keys, block, "_ea_piece", (F.col("_ea_C") * F.col("_ea_in") + F.col("_ea_D")).alias("_ea_in")))
    return (v.join(entered.hint("merge"), [*keys, block, "_ea_piece"])
            .withColumn(out, F.col("_ea_decay") * (F.col("_ea_in") + F.col("_ea_sum")))
            .drop("_ea_at", "_ea_piece", "_ea_decay", "_ea_sum", "_ea_in"))
