"""Joining trends and ticks with the symbol listings.

Ticks are aggregated to one row per (symbol, day) before any join, so the
join inputs are aggregate-sized.  No side is forced into a broadcast: adaptive
execution converts a join to a broadcast from the measured size of its input,
which stays correct when a listings table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.timestamps import MICROS_PER_DAY, utc_day
from tickforge.operators.windows import finite_prices, market_trends


def enrich_trends_with_listings(trends: DataFrame, listings: DataFrame) -> DataFrame:
    """Trend rows with listing name, exchange, currency, opening price and move since open."""
    lst = listings.select("symbol", "name", "exchange", "currency", "open_price")
    j = trends.join(lst, "symbol", "left")
    move = F.when(F.col("open_price").isNotNull() & (F.col("open_price") != 0),
                  F.col("averagePrice") / F.col("open_price") - 1.0)
    return j.select("symbol", "windowEndTimestamp", "averagePrice", "name", "exchange", "currency",
                    "open_price", move.alias("change_from_open"))


def daily_symbol_summary(archive: DataFrame, listings: DataFrame, clock: str = "event_ts",
                         id_col: str = "tick_id") -> DataFrame:
    """Per symbol and UTC day: counts, volume, first/last/low/high price, flagged minutes.

    Ticks whose price is not finite only count for the flagged minutes.
    """
    t = finite_prices(archive)
    order = F.struct(F.col(clock), F.col(id_col))
    daily = t.groupBy("symbol", utc_day(F.col(clock)).alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"), F.sum(F.col("volume").cast("long")).alias("volume"),
        F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price"),
        F.min("price").alias("low"), F.max("price").alias("high"))
    tr = market_trends(archive, clock)
    tr_day = F.date_from_unix_date(
        F.floor((F.col("windowEndTimestamp") - 1) / (MICROS_PER_DAY // 1000)).cast("int"))
    flagged = (tr.where("isVolatilityAnomaly").groupBy("symbol", tr_day.alias("day"))
               .agg(F.count(F.lit(1)).alias("flagged_minutes")))
    lst = listings.select("symbol", F.trim(F.col("name")).alias("name"),
                          F.upper("exchange").alias("exchange"), F.upper("currency").alias("currency"))
    out = daily.join(flagged, ["symbol", "day"], "left").join(lst, "symbol", "left")
    return out.select("symbol", "day", "ticks", "volume", "first_price", "last_price", "low", "high",
                      F.coalesce("flagged_minutes", F.lit(0)).alias("flagged_minutes"),
                      "name", "exchange", "currency")


#: DuckDB SQL for ``enrich_trends_with_listings`` (used as a test oracle).
ENRICH_TRENDS_WITH_LISTINGS_SQL = """
SELECT t.symbol, t.windowEndTimestamp, t.averagePrice, l.name, l.exchange, l.currency, l.open_price,
       CASE WHEN l.open_price IS NULL OR l.open_price = 0 THEN NULL
            ELSE t.averagePrice / l.open_price - 1 END AS change_from_open
FROM trend_history t LEFT JOIN listings l ON t.symbol = l.symbol
"""
