"""How far payload time trails arrival time, and what that means for windows.

The lag of a tick is ``arrival_ts - timestamp``: positive when the payload is
older than its arrival, negative when the producer clock runs ahead.  These
reports size watermark delays for event-time jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.timestamps import MICROS_PER_MINUTE, floor_micros, hour_start
from tickforge.operators.ingest import valid_ticks
from tickforge.operators.scan import running_aggregate

def _lag_us():
    return F.unix_micros(F.col("arrival_ts")) - F.unix_micros(F.col("timestamp"))


def arrival_lag_stats(messages: DataFrame) -> DataFrame:
    """Per arrival hour: ticks, mean, least and greatest lag, early and late counts."""
    t = valid_ticks(messages).select(hour_start(F.col("arrival_ts")).alias("hour_start"),
                                     _lag_us().alias("lag"))
    g = t.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("ticks"), F.avg("lag").alias("mean_us"),
        F.min("lag").alias("min_us"), F.max("lag").alias("max_us"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("early"),
        F.count(F.when(F.col("lag") >= MICROS_PER_MINUTE, 1)).alias("late_minute"))
    return g.select("hour_start", "ticks", (F.col("mean_us") / 1000.0).alias("mean_lag_ms"),
                    F.expr("min_us div 1000").alias("min_lag_ms"),
                    F.expr("max_us div 1000").alias("max_lag_ms"), "early", "late_minute")


def approx_arrival_lag_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 and p99.9 lag per arrival hour.

    ``percentile_approx`` keeps a bounded-size sketch per group (rank error
    about 1/accuracy), merged across partitions, so a busy hour costs no more
    memory than a quiet one.
    """
    t = valid_ticks(messages).select(hour_start(F.col("arrival_ts")).alias("hour_start"),
                                     (_lag_us().cast("double") / 1000.0).alias("lag_ms"))
    g = t.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.percentile_approx("lag_ms", [0.5, 0.95, 0.99, 0.999], accuracy).alias("q"))
    return g.select("hour_start", "ticks", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms"), F.col("q")[3].alias("p999_ms"))


def late_tick_report(messages: DataFrame, allowed_delay_ms: int = 0) -> DataFrame:
    """Ticks whose one-minute payload window (plus delay) closed before they arrived."""
    t = valid_ticks(messages)
    ev_end = ((floor_micros(F.col("timestamp"), MICROS_PER_MINUTE) + MICROS_PER_MINUTE) / 1000).cast("long")
    arr_start = (floor_micros(F.col("arrival_ts"), MICROS_PER_MINUTE) / 1000).cast("long")
    out = t.select("msg_partition", "msg_offset", "symbol", "timestamp", "arrival_ts",
                   F.expr("(unix_micros(arrival_ts) - unix_micros(timestamp)) div 1000").alias("lag_ms"),
                   ev_end.alias("event_window_end"), (arr_start + 60_000).alias("arrival_window_end"),
                   arr_start.alias("_arr_start"))
    return out.where(F.col("event_window_end") + allowed_delay_ms <= F.col("_arr_start")).drop("_arr_start")


def out_of_order_ticks(messages: DataFrame, block_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """Ticks older than a tick of the same symbol that arrived before them.

    The running maximum of payload time in arrival order is a blocked scan
    (see ``tickforge.operators.scan``): a hot symbol is cut into arrival-time
    blocks that are scanned in parallel and joined with the carried maximum of
    all earlier blocks, so no task sorts one symbol's whole history.
    """
    t = (valid_ticks(messages)
         .dropDuplicates(["msg_partition", "msg_offset"])
         .withColumn("_block", floor_micros(F.col("arrival_ts"), block_micros)))
    scanned = running_aggregate(
        t, keys=["symbol"], block="_block", order=["arrival_ts", "msg_partition", "msg_offset"],
        value=F.unix_micros("timestamp"), fn="max", out="_prev_max", include_current=False)
    behind = F.col("_prev_max") - F.unix_micros("timestamp")
    return (scanned.where(behind > 0)
            .select("msg_partition", "msg_offset", "symbol", "timestamp", behind.alias("behind_us")))
