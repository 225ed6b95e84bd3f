"""Studies of stored prices: market index, moves after trends, risk figures, trend following.

All of them need prices in time order, but never tick by tick: each first
aggregates the ticks to one row per symbol and minute (or hour), so a window
over a symbol sorts as many rows as its history has minutes, however many
ticks a hot symbol has.

Prices that are NaN, infinite, zero or negative are no prices here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions import trend_rules as R
from tickforge.functions.timestamps import MICROS_PER_HOUR, MICROS_PER_MINUTE
from tickforge.operators import scan
from tickforge.operators.windows import market_trends
from tickforge.session import stored

#: Moves of the fund closer together than this differ by rounding alone.
ROUNDING = 1e-12


def _is_price(price: str = "price") -> Column:
    p = F.col(price)
    return ~F.isnan(p) & (p > 0) & (p < F.lit(float("inf")))


def _period(clock: str, unit_micros: int) -> Column:
    """Number of the epoch-aligned period that holds the clock's instant."""
    us = F.unix_micros(F.col(clock))
    return ((us - F.pmod(us, F.lit(unit_micros))) / unit_micros).cast("long")


def _last_price(clock: str, id_col: str) -> Column:
    """Aggregate: price of the latest tick, ties to the larger id; null without a price."""
    return F.max_by("price", F.when(_is_price(), F.struct(clock, id_col)))


def market_index(ticks: DataFrame, listings: DataFrame, clock: str = "event_ts", id_col: str = "tick_id") -> DataFrame:
    """Mean price of all listed symbols relative to their opening prices, times 100, per minute.

    A member is a listing with an opening price.  It counts 1 before its first tick and keeps its
    latest value in minutes without one, so quiet symbols weigh as much as busy ones.

    A value holds from its minute to the member's next one.  It is added to each minute of the
    hours that it covers in part and once to each hour that it covers whole.  Values are only
    ever added, never taken out of a running total, so one absurd price leaves no error behind.
    """
    members = listings.where(_is_price("open_price")).select("symbol", "open_price")
    minutes = (ticks.where(_is_price()).groupBy("symbol", _period(clock, MICROS_PER_MINUTE).alias("minute"))
               .agg(_last_price(clock, id_col).alias("price")))
    minutes = stored(minutes, "minute-prices")  # read several times below
    order = Window.partitionBy("symbol").orderBy("minute")
    held = (minutes.select("*", F.lead("minute").over(order).alias("until"), F.lag("minute").over(order).isNull().alias("first"))
            .join(members, "symbol").withColumn("value", F.col("price") / F.col("open_price")))

    per_minute = held.groupBy("minute").agg(
        F.count(F.lit(1)).alias("traded"), F.count_if("first").alias("started"),
        F.coalesce(F.sum(F.when(F.col("until").isNull(), F.col("value"))), F.lit(0.0)).alias("settled"))
    per_minute = per_minute.withColumn("hour", F.floor(F.col("minute") / 60))
    for total in ("started", "settled"):
        per_minute = scan.running_aggregate(per_minute, [], "hour", ["minute"], F.col(total), "sum", f"{total}_by_now")

    start, end = F.col("minute"), F.col("until")
    from_hour, to_hour = F.ceil(start / 60), F.floor(end / 60)
    whole = from_hour < to_hour

    def numbers(low: Column, high: Column) -> Column:
        return F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))

    single = F.when(whole, F.concat(numbers(start, from_hour * 60), numbers(to_hour * 60, end))).otherwise(numbers(start, end))
    replaced = held.where(end.isNotNull())
    in_minute = replaced.select("value", F.explode(single).alias("minute")).groupBy("minute").agg(F.sum("value").alias("in_minute"))
    in_hour = (replaced.where(whole).select("value", F.explode(numbers(from_hour, to_hour)).alias("hour"))
               .groupBy("hour").agg(F.sum("value").alias("in_hour")))

    total = (F.col("members") - F.col("started_by_now") + F.col("settled_by_now")
             + F.coalesce("in_minute", F.lit(0.0)) + F.coalesce("in_hour", F.lit(0.0)))
    return (per_minute.join(in_minute, "minute", "left").join(in_hour, "hour", "left")
            .withColumn("members", members.agg(F.count(F.lit(1))).scalar())
            .select(((F.col("minute") + 1) * 60_000).alias("windowEndTimestamp"),
                    (100.0 * total / F.col("members")).alias("index_level"), "members", "traded"))


def price_moves_after_trends(ticks: DataFrame, clock: str = "event_ts", id_col: str = "tick_id",
                             threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """What the price did 5, 15 and 60 minutes after each one-minute trend.

    ``price_at_end`` is the latest price before the window's end, however old.  A move is null
    without that price, or if the symbol had no price in between.
    """
    minutes = ticks.groupBy("symbol", _period(clock, MICROS_PER_MINUTE).alias("minute")).agg(
        *R.window_aggregates("price", None), _last_price(clock, id_col).alias("close"))
    order = Window.partitionBy("symbol").orderBy("minute")
    last = F.last("close", ignorenulls=True)
    at_end = last.over(order.rangeBetween(Window.unboundedPreceding, 0))
    later = {f"move_{m}m": last.over(order.rangeBetween(1, m)) for m in (5, 15, 60)}
    priced = minutes.select("symbol", "minute", R.anomaly_flag(F.col("low"), F.col("high"), threshold).alias("isVolatilityAnomaly"),
                            at_end.alias("price_at_end"), *(price.alias(name) for name, price in later.items()))
    return priced.select("symbol", ((F.col("minute") + 1) * 60_000).alias("windowEndTimestamp"), "isVolatilityAnomaly",
                         "price_at_end", *((F.col(name) / F.col("price_at_end") - 1.0).alias(name) for name in later))


def symbol_risk_report(ticks: DataFrame, fund: str = "QIDX", clock: str = "event_ts", id_col: str = "tick_id") -> DataFrame:
    """Volatility, worst move, deepest fall and dependence on the index fund, from hourly prices.

    A move is the logarithm of an hour's last price over that of the hour before; hours after a gap
    have none.  Symbols with fewer than two moves have no row.  ``beta`` is null if the fund's moves
    in the symbol's hours are fewer than two or all alike.
    """
    hours = (ticks.where(_is_price()).groupBy("symbol", _period(clock, MICROS_PER_HOUR).alias("hour"))
             .agg(_last_price(clock, id_col).alias("close")))
    order = Window.partitionBy("symbol").orderBy("hour")
    follows = F.lag("hour").over(order) == F.col("hour") - 1
    peak = F.max("close").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    moves = hours.select("symbol", "hour", F.when(follows, F.ln(F.col("close") / F.lag("close").over(order))).alias("move"),
                         (1.0 - F.col("close") / peak).alias("fall"))
    of_fund = moves.where((F.col("symbol") == fund) & F.col("move").isNotNull()).select("hour", F.col("move").alias("fund_move"))
    paired = moves.join(of_fund, "hour", "left").withColumn("fund_move", F.when(F.col("move").isNotNull(), F.col("fund_move")))
    varies = F.max("fund_move") - F.min("fund_move") > ROUNDING
    report = paired.groupBy("symbol").agg(
        F.count("move").alias("moves"), F.stddev_samp("move").alias("volatility"), F.min("move").alias("worst_move"),
        F.max("fall").alias("max_drawdown"),
        F.when(varies, F.covar_samp("move", "fund_move") / F.var_samp("fund_move")).alias("beta"))
    return report.where(F.col("moves") >= 2)


def trend_following_backtest(ticks: DataFrame, n: int = 20, clock: str = "event_ts") -> DataFrame:
    """Return of holding a symbol only while its minute average is above the mean of the last ``n``.

    Trading is free.  The decision of a minute uses that minute and earlier ones only.  A price must
    exceed the mean by more than rounding.  Symbols with ``n`` prices or fewer have no row.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    order = Window.partitionBy("symbol").orderBy("windowEndTimestamp")
    p = F.col("averagePrice")
    prices = market_trends(ticks, clock).where(_is_price("averagePrice")).select(
        "symbol", "windowEndTimestamp", "averagePrice", F.row_number().over(order).alias("at"), F.lead(p).over(order).alias("next"),
        (p > (1 + 1e-9) * F.avg(p).over(order.rowsBetween(1 - n, 0))).alias("held"))
    steps = prices.where((F.col("at") >= n) & F.col("next").isNotNull()).select(
        "*", F.lag("held", 1, False).over(order).alias("was_held"))
    return steps.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("steps"), F.count_if("held").alias("held_steps"),
        F.count_if(F.col("held") & ~F.col("was_held")).alias("entries"),
        F.coalesce(F.product(F.when(F.col("held"), F.col("next") / p)) - 1.0, F.lit(0.0)).alias("strategy_return"),
        (F.max_by("next", "at") / F.min_by("averagePrice", "at") - 1.0).alias("hold_return"))
