"""Batch jobs over the tick tables below a base path.

Each function takes ``(spark, base)`` where ``base`` is a folder holding the
parquet tables (``tick_messages``, ``tick_archive``, ``tick_returns``,
``listings``, ``trend_history``) and returns the job's result DataFrame.  Jobs
that write (backfill, merge, publish) write below the session's checkpoint
root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import anomalies, approx, ingest, lag, listings, messages, price_history, quality, series, topic_layout, windows
from tickforge.plans import trend_table
from tickforge.functions.timestamps import utc_day
from tickforge.session import new_work_dir
from tickforge.sources.tables import read_table

ARCHIVE_CLOCK = "event_ts"


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tick_messages")


def _archive(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tick_archive")


def _trend_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trend_history")


def _listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listings")


# --- trends over the archive -------------------------------------------------

def market_trends(spark: SparkSession, base: str) -> DataFrame:
    """Average price and volatility flag per symbol and minute of tick time."""
    return windows.market_trends(_archive(spark, base), ARCHIVE_CLOCK)


def window_stats(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_stats(_archive(spark, base), ARCHIVE_CLOCK)


def window_average_price(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_average_price(_archive(spark, base), ARCHIVE_CLOCK)


def window_volatility(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_volatility(_archive(spark, base), ARCHIVE_CLOCK)


def assign_tumbling_windows(spark: SparkSession, base: str) -> DataFrame:
    return windows.assign_tumbling_windows(_archive(spark, base), ARCHIVE_CLOCK)


def hourly_trends(spark: SparkSession, base: str) -> DataFrame:
    return windows.hourly_trends(_archive(spark, base), ARCHIVE_CLOCK)


def anomaly_rate_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    return windows.anomaly_rate_by_symbol(_archive(spark, base), ARCHIVE_CLOCK)


def minute_ohlcv_bars(spark: SparkSession, base: str) -> DataFrame:
    return windows.minute_ohlcv_bars(_archive(spark, base), ARCHIVE_CLOCK)


def window_vwap(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_vwap(_archive(spark, base), ARCHIVE_CLOCK)


# --- studies of stored prices ------------------------------------------------

def market_index(spark: SparkSession, base: str) -> DataFrame:
    return price_history.market_index(_archive(spark, base), _listings(spark, base))


def price_moves_after_trends(spark: SparkSession, base: str) -> DataFrame:
    return price_history.price_moves_after_trends(_archive(spark, base))


def symbol_risk_report(spark: SparkSession, base: str) -> DataFrame:
    return price_history.symbol_risk_report(_archive(spark, base))


def trend_following_backtest(spark: SparkSession, base: str) -> DataFrame:
    return price_history.trend_following_backtest(_archive(spark, base))


# --- parsing the raw topic ---------------------------------------------------

def parse_ticks(spark: SparkSession, base: str) -> DataFrame:
    return ingest.parse_ticks(_messages(spark, base))


def strict_parse_ticks(spark: SparkSession, base: str) -> DataFrame:
    return ingest.strict_parse_ticks(_messages(spark, base))


def coerce_tick_fields(spark: SparkSession, base: str) -> DataFrame:
    return ingest.coerce_tick_fields(_messages(spark, base))


def normalize_tick_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return ingest.normalize_tick_timestamps(_messages(spark, base))


def valid_ticks(spark: SparkSession, base: str) -> DataFrame:
    return ingest.valid_ticks(_messages(spark, base))


def rejected_ticks(spark: SparkSession, base: str) -> DataFrame:
    return ingest.rejected_ticks(_messages(spark, base))


def reject_rate_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return quality.reject_rate_by_hour(_messages(spark, base))


def payload_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    return quality.payload_schema_drift(_messages(spark, base))


def alert_causes(spark: SparkSession, base: str) -> DataFrame:
    return quality.alert_causes(_messages(spark, base))


def message_key_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return quality.message_key_mismatch(_messages(spark, base))


def duplicate_messages(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_messages(_messages(spark, base))


def partition_load_skew(spark: SparkSession, base: str) -> DataFrame:
    return quality.partition_load_skew(_messages(spark, base))


def partition_offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    return quality.partition_offset_gaps(_messages(spark, base))


def silent_symbol_minutes(spark: SparkSession, base: str) -> DataFrame:
    return quality.silent_symbol_minutes(_messages(spark, base))


def unknown_symbol_ticks(spark: SparkSession, base: str) -> DataFrame:
    return quality.unknown_symbol_ticks(_messages(spark, base), _listings(spark, base))


def arrival_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    return lag.arrival_lag_stats(_messages(spark, base))


def approx_arrival_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return lag.approx_arrival_lag_quantiles(_messages(spark, base))


def trend_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of the trends on the payload clock, by the time it was known."""
    return windows.trend_revisions(ingest.valid_ticks(_messages(spark, base)))


def late_tick_report(spark: SparkSession, base: str) -> DataFrame:
    return lag.late_tick_report(_messages(spark, base))


def out_of_order_ticks(spark: SparkSession, base: str) -> DataFrame:
    return lag.out_of_order_ticks(_messages(spark, base))


def approx_active_symbols(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_active_symbols(_messages(spark, base))


def top_symbols_by_ticks(spark: SparkSession, base: str) -> DataFrame:
    return approx.top_symbols_by_ticks(_messages(spark, base))


# --- archive quality, series and reports -------------------------------------

def archive_duplicate_ticks(spark: SparkSession, base: str) -> DataFrame:
    return quality.archive_duplicate_ticks(_archive(spark, base))


def symbol_case_variants(spark: SparkSession, base: str) -> DataFrame:
    return quality.symbol_case_variants(_archive(spark, base))


def clean_tick_archive(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Rewrite the archive without re-ingested copies and with one spelling per symbol, partitioned by day.

    Large days are written by several tasks.
    """
    table = table or new_work_dir(spark, "clean-archive")
    clean = quality.clean_archive(_archive(spark, base))
    (clean.withColumn("day", utc_day(F.col(ARCHIVE_CLOCK))).hint("rebalance", "day")
     .write.mode("overwrite").partitionBy("day").parquet(table))
    return spark.read.parquet(table).select(clean.columns)


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_price_quantiles(_archive(spark, base), ARCHIVE_CLOCK)


def tick_returns_from_prices(spark: SparkSession, base: str) -> DataFrame:
    return series.tick_returns_from_prices(_archive(spark, base)).select(
        "tick_id", "symbol", "price", "prev_price", "ret")


def rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    return series.rolling_volatility(_archive(spark, base))


def ewma_price(spark: SparkSession, base: str) -> DataFrame:
    return series.ewma_price(_archive(spark, base))


def compound_prices(spark: SparkSession, base: str) -> DataFrame:
    return series.compound_prices(read_table(spark, base, "tick_returns"), _listings(spark, base))


def daily_symbol_summary(spark: SparkSession, base: str) -> DataFrame:
    return listings.daily_symbol_summary(_archive(spark, base), _listings(spark, base))


def enrich_trends_with_listings(spark: SparkSession, base: str) -> DataFrame:
    return listings.enrich_trends_with_listings(_trend_history(spark, base), _listings(spark, base))


def volatility_zscore_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return anomalies.volatility_zscore_anomalies(_archive(spark, base))


def learned_volatility_thresholds(spark: SparkSession, base: str) -> DataFrame:
    return anomalies.learned_volatility_thresholds(_archive(spark, base))


def volatility_regime_clusters(spark: SparkSession, base: str) -> DataFrame:
    return anomalies.volatility_regime_clusters(_archive(spark, base))


# --- the trend table ---------------------------------------------------------

def trend_history_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return quality.trend_history_conflicts(_trend_history(spark, base))


def dedupe_trend_history(spark: SparkSession, base: str) -> DataFrame:
    return quality.dedupe_trend_history(_trend_history(spark, base))


def arrival_trends(messages_df: DataFrame) -> DataFrame:
    """Trends of accepted ticks per symbol and one-minute arrival window."""
    return windows.market_trends(ingest.valid_ticks(messages_df), "arrival_ts")


def backfill_trends(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Recompute trends for a stored stretch of the topic and write them.

    Rejected payloads go to a quarantine folder beside the table; the trend
    table's rows for the covered windows are replaced, so a rerun leaves the
    same table.  Returns the trend rows of the covered span read back.
    """
    msgs = _messages(spark, base)
    table = table or new_work_dir(spark, "trend-table")
    quarantine = f"{table}_quarantine"
    ingest.rejected_ticks(msgs).write.mode("overwrite").parquet(quarantine)
    trends = arrival_trends(msgs)
    trend_table.merge_trends(spark, trends, table, replace="windows")
    return trend_table.read_trend_table(spark, table)


def upsert_trend_history(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Merge freshly computed trends into a working copy of the trend table."""
    table = table or new_work_dir(spark, "trend-history")
    trend_table.create_trend_table(_trend_history(spark, base), table)
    fresh = arrival_trends(_messages(spark, base))
    trend_table.merge_trends(spark, fresh, table, replace="keys")
    return trend_table.read_trend_table(spark, table)


# --- messages ----------------------------------------------------------------

def encode_ticks(spark: SparkSession, base: str) -> DataFrame:
    return messages.encode_ticks(_archive(spark, base))


def encode_trends(spark: SparkSession, base: str) -> DataFrame:
    return messages.encode_trends(_trend_history(spark, base))


def decode_trend_messages(spark: SparkSession, base: str) -> DataFrame:
    return messages.decode_trend_messages(messages.encode_trends(_trend_history(spark, base)))


def format_trends(spark: SparkSession, base: str) -> DataFrame:
    return messages.format_trends(_trend_history(spark, base))


def format_ticks(spark: SparkSession, base: str) -> DataFrame:
    return messages.format_ticks(_archive(spark, base))


def tick_feed_publish(spark: SparkSession, base: str, topic_dir: str | None = None,
                      partitions: int = 3) -> DataFrame:
    """Publish the archive to a tick topic folder, keyed by symbol, in per-key order.

    Messages are hash-partitioned by key into ``partitions`` log partitions
    and in order of (key, event time, id) inside each, the order a keyed log
    keeps.  With a broker, ``sources.messages.write_kafka`` sends the same
    frame.
    """
    from tickforge.sources.messages import publish_ticks_to_folder
    topic_dir = topic_dir or new_work_dir(spark, "tick-topic")
    arch = _archive(spark, base)
    enc = arch.where(~F.isnan("price") & (F.abs("price") != F.lit(float("inf")))).select(
        "tick_id", "event_ts", F.encode("symbol", "UTF-8").alias("key"),
        F.encode(messages.tick_payload(timestamp="event_ts"), "UTF-8").alias("value"))
    publish_ticks_to_folder(enc, topic_dir, partitions)
    return spark.read.parquet(topic_dir).select("tick_id", "key", "value")


def split_hot_symbols(spark: SparkSession, base: str, partitions: int | None = None,
                      topic_dir: str | None = None) -> DataFrame:
    """Write the topic in a new layout that splits hot keys, and return each record's new place.

    The records lie below ``topic_dir``, one folder for each new partition, with key and value unchanged.
    """
    topic_dir = topic_dir or new_work_dir(spark, "even-topic")
    dealt = topic_layout.split_hot_keys(_messages(spark, base), partitions)
    (dealt.repartitionByRange("new_partition", "new_offset").sortWithinPartitions("new_partition", "new_offset")
     .write.mode("overwrite").partitionBy("new_partition").parquet(topic_dir))
    return spark.read.parquet(topic_dir).select("topic", "msg_partition", "msg_offset", "hot", "new_partition", "new_offset")


def returns_to_tick_messages(spark: SparkSession, base: str,
                             start: str = "2026-03-02 14:30:00", spacing_ms: int = 100) -> DataFrame:
    """A replayable tick feed from compounded returns, as keyed JSON messages."""
    from tickforge.operators.scan import row_index
    prices = series.compound_prices(read_table(spark, base, "tick_returns"), _listings(spark, base))
    blocked = prices.withColumn("_block", F.floor(F.col("seq") / series.SEQ_BLOCK))
    indexed = row_index(blocked, ["symbol"], "_block", ["seq"], "_n")
    t0 = F.unix_micros(F.to_timestamp(F.lit(start)))
    ticks = (indexed.where(F.col("price").isNotNull() & ~F.isnan("price")
                           & (F.abs("price") != F.lit(float("inf"))))
             .withColumn("timestamp", F.timestamp_micros(t0 + F.col("_n") * (spacing_ms * 1000)))
             .withColumn("volume", (100 + F.pmod(F.xxhash64("symbol", "seq"), F.lit(1000))).cast("int")))
    return ticks.select("seq", F.encode("symbol", "UTF-8").alias("key"),
                        F.encode(messages.tick_payload(), "UTF-8").alias("value"), "price")
