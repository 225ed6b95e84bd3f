"""Per-symbol price series: compounding, returns, rolling volatility, EWMA, sessions.

All of these walk a symbol's ticks in order.  They use the blocked scans of
``tickforge.operators.scan``: ticks are cut into blocks (one-minute time
buckets, or sequence ranges for returns) that are processed in parallel, and
only a small per-block summary crosses block boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions import trend_rules as R
from tickforge.functions.timestamps import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_micros
from tickforge.operators import scan
from tickforge.operators.windows import finite_prices

#: Sequence numbers per block when compounding returns.
SEQ_BLOCK = 1 << 16


def compound_prices(returns: DataFrame, listings: DataFrame, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """Price after each return: opening price times the running product of (1 + ret).

    A null return is a factor of 1; a return of -1 zeroes this and every later
    price.  Unlisted symbols and null opening prices give a null price.
    """
    r = returns.select("seq", "symbol", "ret",
                       F.coalesce(1.0 + F.col("ret"), F.lit(1.0)).alias("_factor"),
                       F.floor(F.col("seq") / seq_block).alias("_block"))
    grown = scan.running_aggregate(r, ["symbol"], "_block", ["seq"], F.col("_factor"),
                                   "product", "_growth")
    opening = listings.select("symbol", F.col("open_price"))
    out = grown.join(opening, "symbol", "left")
    return out.select("seq", "symbol", "ret", (F.col("open_price") * F.col("_growth")).alias("price"))


def _minute_block(df: DataFrame, clock: str) -> DataFrame:
    return df.withColumn("_block", floor_micros(F.col(clock), MICROS_PER_MINUTE))


def tick_returns_from_prices(archive: DataFrame, clock: str = "event_ts", id_col: str = "tick_id") -> DataFrame:
    """Previous price and simple return per tick (finite prices, per symbol)."""
    t = _minute_block(finite_prices(archive).select(id_col, "symbol", "price", clock), clock)
    t = scan.previous_value(t, ["symbol"], "_block", [clock, id_col], "price", "prev_price")
    ret = F.when(F.col("prev_price").isNotNull() & (F.col("prev_price") != 0),
                 F.col("price") / F.col("prev_price") - 1.0)
    return t.select(id_col, "symbol", "price", "prev_price", ret.alias("ret"), clock, "_block")


def rolling_volatility(archive: DataFrame, n: int = 20, clock: str = "event_ts",
                       id_col: str = "tick_id") -> DataFrame:
    """Sample standard deviation of the returns of the last ``n`` ticks.

    The frame is ``n`` rows; rows of earlier blocks that fall inside it are
    copied into the block as a halo (at most ``n - 1`` per block).
    """
    r = tick_returns_from_prices(archive, clock, id_col)
    r = scan.row_index(r, ["symbol"], "_block", [clock, id_col], "_idx")
    h = scan.with_halo(r, ["symbol"], "_block", "_idx", n - 1)
    w = Window.partitionBy("symbol", "_block").orderBy("_idx").rowsBetween(-(n - 1), 0)
    out = (h.withColumn("n_returns", F.count("ret").over(w).cast("int"))
           .withColumn("rolling_std", F.stddev_samp("ret").over(w)))
    return (out.where(~F.col("_halo") & F.col("ret").isNotNull())
            .select(id_col, "symbol", "n_returns",
                    F.when(F.col("n_returns") >= 2, F.col("rolling_std")).alias("rolling_std")))


def ewma_price(archive: DataFrame, alpha: float = 0.1, clock: str = "event_ts",
               id_col: str = "tick_id") -> DataFrame:
    """Exponentially weighted moving average of price, tick by tick per symbol."""
    t = finite_prices(archive).select(id_col, "symbol", "price", clock)
    t = t.withColumn("_block", floor_micros(F.col(clock), MICROS_PER_HOUR))
    out = scan.exponential_average(t, ["symbol"], "_block", [clock, id_col], "price", alpha, "ewma")
    return out.select(id_col, "symbol", "price", "ewma")


def activity_sessions(ticks: DataFrame, gap_micros: int = 5 * MICROS_PER_MINUTE,
                      clock: str = "timestamp",
                      tie_break: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """Bursts of a symbol's ticks separated by quiet gaps of ``gap`` or more.

    A tick opens a session when the previous tick of its symbol is ``gap`` or
    more earlier.  The session of a tick is the latest opening at or before
    it, a running maximum; sessions are then ordinary mergeable aggregates.
    """
    order = [clock, *tie_break]
    t = _minute_block(ticks.select("symbol", "price", *order), clock)
    t = scan.previous_value(t, ["symbol"], "_block", order, clock, "_prev_ts")
    opens = F.col("_prev_ts").isNull() | (
        F.unix_micros(clock) - F.unix_micros("_prev_ts") >= gap_micros)
    t = t.withColumn("_open", F.when(opens, F.unix_micros(clock)))
    t = scan.running_aggregate(t, ["symbol"], "_block", order, F.col("_open"), "max", "_session")
    g = t.groupBy("symbol", "_session").agg(
        F.count(F.lit(1)).alias("ticks"), F.sum("price").alias("_sum"),
        F.min(R.non_nan(F.col("price"))).alias("low"), F.max(R.non_nan(F.col("price"))).alias("high"),
        F.max(F.unix_micros(clock)).alias("_last"))
    return g.select("symbol", F.timestamp_micros("_session").alias("session_start"),
                    F.timestamp_micros(F.col("_last") + gap_micros).alias("session_end"),
                    "ticks", (F.col("_sum") / F.col("ticks").cast("double")).alias("averagePrice"),
                    "low", "high")
