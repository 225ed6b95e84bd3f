"""The volatility anomaly rule and the aggregates it is built from.

A window's flag depends only on ``lo`` and ``hi``, the least and greatest
non-NaN prices:

* no such price                    -> false
* ``lo < 0``                       -> false (negative denominator)
* ``lo = 0`` (also ``-0.0``)       -> true  (infinite relative range)
* otherwise ``(hi - lo) / lo > threshold`` in doubles, strictly, with a NaN
  ratio (both extremes infinite) comparing false.

The formula is kept in exactly this form: ``hi / lo - 1`` rounds differently
(prices 100 and 102 would be flagged).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.02


def _null_double() -> Column:
    return F.lit(None).cast("double")


def non_nan(price: Column) -> Column:
    """``price`` with NaN turned into null, for NaN-skipping min and max."""
    return F.nanvl(price, _null_double())


def window_aggregates(price: str = "price", volume: str | None = "volume") -> list[Column]:
    """Mergeable per-window aggregates: ticks, price_sum, low, high[, volume_sum]."""
    p = F.col(price)
    aggs = [F.count(F.lit(1)).alias("ticks"),
            F.sum(p).alias("price_sum"),
            F.min(non_nan(p)).alias("low"),
            F.max(non_nan(p)).alias("high")]
    if volume:
        aggs.append(F.sum(F.col(volume).cast("long")).alias("volume_sum"))
    return aggs


def relative_range(lo: Column, hi: Column) -> Column:
    """``(hi - lo) / lo``; null when ``lo`` is null or zero."""
    return F.when(lo.isNotNull() & (lo != 0), (hi - lo) / lo)


def anomaly_flag(lo: Column, hi: Column, threshold: float | Column = DEFAULT_THRESHOLD) -> Column:
    """The never-null volatility anomaly flag (see module doc)."""
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    ratio = F.nanvl((hi - lo) / lo, _null_double())
    return (F.when(lo.isNull(), F.lit(False))
            .when(lo < 0, F.lit(False))
            .when(lo == 0, F.lit(True))
            .otherwise(F.coalesce(ratio > thr, F.lit(False))))


def average(price_sum: Column, ticks: Column) -> Column:
    """Plain mean: sum over count, NaN and infinities propagating."""
    return price_sum / ticks.cast("double")
