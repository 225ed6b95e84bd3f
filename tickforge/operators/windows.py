"""Tumbling-window statistics and trends per symbol.

Windows are epoch-aligned and half open, ``[start, start + L)``.  The clock is
a parameter: the original job windows on arrival time, history jobs usually on
the tick's own time.

Scale notes.  Each aggregate here is one ``groupBy(symbol, window)`` whose
aggregates are all mergeable (count, sum, min, max), so Spark computes partial
aggregates before the single shuffle.  A hot symbol is split over its many
windows by the grouping key itself, so no one task receives all of its ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions import trend_rules as R
from tickforge.functions.timestamps import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, minute_end_millis, utc_day

ONE_MINUTE = "1 minute"


def window_stats(ticks: DataFrame, clock: str = "event_ts", duration: str = ONE_MINUTE,
                 price: str = "price", volume: str | None = "volume") -> DataFrame:
    """Per symbol and window: ticks, price_sum, low, high, volume_sum.

    ``low`` and ``high`` skip NaN prices; ``price_sum`` is NaN if any price is.
    """
    w = F.window(F.col(clock), duration)
    agg = ticks.groupBy("symbol", w.alias("window")).agg(*R.window_aggregates(price, volume))
    cols = ["symbol", F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"), "ticks", "price_sum", "low", "high"]
    if volume:
        cols.append("volume_sum")
    return agg.select(*cols)


def trends_from_stats(stats: DataFrame, threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """Trend rows from window statistics (window_end or windowEndTimestamp)."""
    end = (F.unix_millis(F.col("window_end")) if "window_end" in stats.columns
           else F.col("windowEndTimestamp"))
    return stats.select(
        "symbol",
        R.average(F.col("price_sum"), F.col("ticks")).alias("averagePrice"),
        R.anomaly_flag(F.col("low"), F.col("high"), threshold).alias("isVolatilityAnomaly"),
        end.alias("windowEndTimestamp"))


def market_trends(ticks: DataFrame, clock: str = "event_ts", duration: str = ONE_MINUTE,
                  threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """The trend job: average price and anomaly flag per symbol and window."""
    return trends_from_stats(window_stats(ticks, clock, duration, volume=None), threshold)


def trend_revisions(ticks: DataFrame, clock: str = "timestamp", arrival: str = "arrival_ts",
                    threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """Every version of each one-minute trend, as late ticks corrected it.

    A tick is known from the end of its window or of the minute it arrived in, whichever is
    later.  One row per symbol, window and instant from which further ticks are known: the
    trend over all ticks known by then, numbered by ``revision``.  The ticks are first
    aggregated by that instant, so a window sorts one row a minute and not its ticks.
    """
    end, seen = minute_end_millis(F.col(clock)), minute_end_millis(F.col(arrival))
    parts = ticks.groupBy("symbol", end.alias("windowEndTimestamp"), F.greatest(end, seen).alias("known_from")).agg(
        *R.window_aggregates("price", None))
    order = Window.partitionBy("symbol", "windowEndTimestamp").orderBy("known_from")
    merged = {"ticks": F.sum, "price_sum": F.sum, "low": F.min, "high": F.max}
    known = parts.select("symbol", "windowEndTimestamp", "known_from", F.row_number().over(order).alias("revision"),
                         *(merge(c).over(order).alias(c) for c, merge in merged.items()))
    return known.select("symbol", "windowEndTimestamp", "revision", "known_from", "ticks",
                        R.average(F.col("price_sum"), F.col("ticks")).alias("averagePrice"),
                        R.anomaly_flag(F.col("low"), F.col("high"), threshold).alias("isVolatilityAnomaly"))


def window_average_price(ticks: DataFrame, clock: str = "event_ts",
                         duration: str = ONE_MINUTE) -> DataFrame:
    """Plain unweighted mean price per symbol and window."""
    st = window_stats(ticks, clock, duration, volume=None)
    return st.select("symbol", "window_start",
                     R.average(F.col("price_sum"), F.col("ticks")).alias("average_price"),
                     "ticks")


def window_volatility(ticks: DataFrame, clock: str = "event_ts", duration: str = ONE_MINUTE,
                      threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """Relative price range and anomaly flag per symbol and window."""
    st = window_stats(ticks, clock, duration, volume=None)
    lo, hi = F.col("low"), F.col("high")
    return st.select("symbol", "window_start", "low", "high",
                     R.relative_range(lo, hi).alias("volatility"),
                     R.anomaly_flag(lo, hi, threshold).alias("isVolatilityAnomaly"))


def assign_tumbling_windows(ticks: DataFrame, clock: str = "event_ts",
                            duration: str = ONE_MINUTE, id_col: str = "tick_id") -> DataFrame:
    """Tag each tick with its window bounds and the window end in epoch ms."""
    w = F.window(F.col(clock), duration)
    return (ticks.select(id_col, w.alias("w"))
            .select(id_col, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"),
                    F.unix_millis(F.col("w.end")).alias("windowEndTimestamp")))


def _period_end_ms(start_col: str, unit_micros: int):
    return ((F.unix_micros(F.col(start_col)) + unit_micros) / 1000).cast("long")


def hourly_trends(ticks: DataFrame, clock: str = "event_ts",
                  threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """Minute statistics rolled up to hourly and daily trends per symbol.

    The minute aggregate is computed once; the hour and day levels merge its
    partial counts, sums and extremes, so they equal a direct window of that
    length.  Both roll-ups read the same shuffle output (exchange reuse).
    """
    minutes = window_stats(ticks, clock, ONE_MINUTE, volume=None)
    merged = [F.sum("ticks").alias("ticks"), F.sum("price_sum").alias("price_sum"),
              F.min("low").alias("low"), F.max("high").alias("high")]
    levels = []
    for level, unit in (("hour", MICROS_PER_HOUR), ("day", MICROS_PER_DAY)):
        us = F.unix_micros("window_start")
        start = F.timestamp_micros(us - F.pmod(us, F.lit(unit)))
        agg = minutes.groupBy("symbol", start.alias("period_start")).agg(*merged)
        levels.append(agg.select(
            F.lit(level).alias("level"), "symbol",
            _period_end_ms("period_start", unit).alias("windowEndTimestamp"),
            "ticks",
            R.average(F.col("price_sum"), F.col("ticks")).alias("averagePrice"),
            R.anomaly_flag(F.col("low"), F.col("high"), threshold).alias("isVolatilityAnomaly")))
    return levels[0].unionByName(levels[1])


def anomaly_rate_by_symbol(ticks: DataFrame, clock: str = "event_ts",
                           threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """Per symbol and UTC day: minutes with a trend, flagged ones and their share."""
    tr = market_trends(ticks, clock, ONE_MINUTE, threshold)
    day = F.date_from_unix_date(
        F.floor((F.col("windowEndTimestamp") - 1) / (MICROS_PER_DAY // 1000)).cast("int"))
    agg = tr.groupBy("symbol", day.alias("day")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.count(F.when(F.col("isVolatilityAnomaly"), 1)).alias("flagged"))
    return agg.withColumn("flagged_share", F.col("flagged") / F.col("minutes").cast("double"))


def _finite(price: str = "price"):
    p = F.col(price)
    return ~F.isnan(p) & (F.abs(p) != F.lit(float("inf")))


def minute_ohlcv_bars(ticks: DataFrame, clock: str = "event_ts", id_col: str = "tick_id") -> DataFrame:
    """Open, high, low, close, volume and tick count per symbol and minute.

    Open and close are picked with ``min_by``/``max_by`` on (time, id), which
    are mergeable aggregates, so the bar is computed with partial aggregation
    instead of sorting each window.
    """
    t = ticks.where(_finite())
    w = F.window(F.col(clock), ONE_MINUTE)
    order = F.struct(F.col(clock), F.col(id_col))
    agg = t.groupBy("symbol", w.alias("w")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum(F.col("volume").cast("long")).alias("volume"),
        F.count(F.lit(1)).alias("ticks"))
    return agg.select("symbol", F.col("w.start").alias("window_start"), "open", "high", "low",
                      "close", "volume", "ticks")


def window_vwap(ticks: DataFrame, clock: str = "event_ts") -> DataFrame:
    """Volume-weighted and plain average price per symbol and minute."""
    t = ticks.where(_finite())
    w = F.window(F.col(clock), ONE_MINUTE)
    vol = F.col("volume").cast("double")
    agg = t.groupBy("symbol", w.alias("w")).agg(
        F.sum(F.col("price") * vol).alias("pv"), F.sum(F.col("volume").cast("long")).alias("v"),
        F.sum("price").alias("ps"), F.count(F.lit(1)).alias("ticks"))
    return agg.select("symbol", F.col("w.start").alias("window_start"),
                      F.when(F.col("v") != 0, F.col("pv") / F.col("v").cast("double")).alias("vwap"),
                      (F.col("ps") / F.col("ticks").cast("double")).alias("average_price"),
                      "ticks")


def finite_prices(ticks: DataFrame, price: str = "price") -> DataFrame:
    return ticks.where(_finite(price))


__all__ = ["window_stats", "market_trends", "trends_from_stats", "window_average_price",
           "window_volatility", "assign_tumbling_windows", "hourly_trends",
           "anomaly_rate_by_symbol", "minute_ohlcv_bars", "window_vwap", "finite_prices",
           "MICROS_PER_MINUTE", "trend_revisions", "utc_day"]


#: DuckDB SQL for ``market_trends`` over ``tick_archive`` on event time (used as a test oracle).
MARKET_TRENDS_SQL = """
WITH w AS (
  SELECT symbol, epoch_us(event_ts) // 60000000 AS m, count(*) AS n, sum(price) AS s,
         min(CASE WHEN price <= 'infinity'::DOUBLE THEN price END) AS lo,
         max(CASE WHEN price <= 'infinity'::DOUBLE THEN price END) AS hi
  FROM tick_archive GROUP BY 1, 2)
SELECT symbol, s / n AS averagePrice,
       CASE WHEN lo IS NULL THEN false WHEN lo < 0 THEN false WHEN lo = 0 THEN true
            WHEN NOT ((hi - lo) / lo <= 'infinity'::DOUBLE) THEN false ELSE (hi - lo) / lo > 0.02 END AS isVolatilityAnomaly,
       (m + 1) * 60000 AS windowEndTimestamp
FROM w
"""
