"""Approximate and top-k statistics over ticks.

The sketches (``percentile_approx``, ``approx_count_distinct``) are fixed-size
per group and merge across partitions, so the hottest symbol or hour costs no
more memory than a quiet one.  Top-k rankings run over per-(day, symbol)
counts, never over raw ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.timestamps import hour_start, utc_day
from tickforge.operators.ingest import valid_ticks
from tickforge.operators.windows import finite_prices


def approx_price_quantiles(archive: DataFrame, clock: str = "event_ts",
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 price per symbol and UTC day (finite prices)."""
    g = finite_prices(archive).groupBy("symbol", utc_day(F.col(clock)).alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("symbol", "day", "ticks", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_active_symbols(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols per arrival hour (HyperLogLog++), exact tick count."""
    t = valid_ticks(messages)
    return t.groupBy(hour_start(F.col("arrival_ts")).alias("hour_start")).agg(
        F.approx_count_distinct("symbol", rsd).alias("active_symbols"),
        F.count(F.lit(1)).alias("ticks"))


def daily_symbol_counts(ticks: DataFrame, clock: str = "arrival_ts") -> DataFrame:
    """Ticks per (UTC day, symbol) and the day's total."""
    c = ticks.groupBy(utc_day(F.col(clock)).alias("day"), "symbol").agg(F.count(F.lit(1)).alias("ticks"))
    return c.withColumn("day_total", F.sum("ticks").over(Window.partitionBy("day")))


def top_symbols_by_ticks(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest symbols per arrival day, ties kept (competition ranking)."""
    c = daily_symbol_counts(valid_ticks(messages))
    ranked = c.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("ticks"))))
    return ranked.where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "symbol", "ticks",
        (F.col("ticks") / F.col("day_total").cast("double")).alias("share"))


def heavy_hitters(counts: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Symbols carrying at least ``threshold`` of a day's ticks, from day counts."""
    share = F.col("ticks") / F.col("day_total").cast("double")
    return counts.where(share >= threshold).select(
        "day", "symbol", F.col("ticks").alias("est_ticks"), share.alias("share"))
