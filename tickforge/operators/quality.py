"""Feed and table health reports.

Every report is one or two aggregations whose functions are mergeable (count,
min, max, count of distinct positions through Spark's two-phase distinct
plan), so a hot key or a large group of copies is collapsed map-side before
the shuffle and no group is ever collected into one task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions import trend_rules as R
from tickforge.functions.json_ticks import payload_text
from tickforge.functions.timestamps import MICROS_PER_MINUTE, floor_micros, hour_start, minute_end_millis
from tickforge.operators.ingest import parse_payloads, parse_ticks, spread, valid_ticks
from tickforge.session import ensure_parser_conf


def utf8_text(col):
    """Binary as UTF-8 text, invalid bytes as U+FFFD; null stays null."""
    return F.make_valid_utf8(F.col(col).cast("string"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once (same key and value bytes).

    ``copies > positions`` means redelivery of one record; ``positions > 1``
    means producer retries at new offsets.
    """
    g = (messages.where(F.col("msg_value").isNotNull())
         .groupBy("msg_key", "msg_value")
         .agg(F.count(F.lit(1)).alias("copies"),
              F.count_distinct("msg_partition", "msg_offset").alias("positions"),
              F.min("arrival_ts").alias("first_arrival"),
              F.max("arrival_ts").alias("last_arrival"))
         .where(F.col("copies") > 1))
    return g.select(utf8_text("msg_key").alias("key_text"), utf8_text("msg_value").alias("value_text"),
                    "copies", "positions", "first_arrival", "last_arrival")


def partition_offset_gaps(messages: DataFrame) -> DataFrame:
    """Offset range, record count, missing offsets and redeliveries per log partition."""
    g = messages.groupBy("topic", "msg_partition").agg(
        F.min("msg_offset").alias("min_offset"), F.max("msg_offset").alias("max_offset"),
        F.count_distinct("msg_offset").alias("records"), F.count(F.lit(1)).alias("rows"),
        F.max("arrival_ts").alias("last_arrival"))
    return g.select("topic", "msg_partition", "min_offset", "max_offset", "records",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                    (F.col("rows") - F.col("records")).alias("redelivered"), "last_arrival")


def partition_load_skew(messages: DataFrame) -> DataFrame:
    """Per log partition and arrival hour, the key carrying most rows and its share.

    Rows are first counted per (partition, hour, key); the ranking then runs
    over that small table, never over raw rows.
    """
    counts = messages.groupBy("msg_partition", hour_start(F.col("arrival_ts")).alias("hour_start"),
                              "msg_key").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("msg_partition", "hour_start")
    order = w.orderBy(F.desc("n"), F.col("msg_key").isNull(), F.asc("msg_key"))
    ranked = (counts.withColumn("rows", F.sum("n").over(w))
              .withColumn("rk", F.row_number().over(order)).where(F.col("rk") == 1))
    return ranked.select("msg_partition", "hour_start", "rows",
                         utf8_text("msg_key").alias("top_key"), F.col("n").alias("top_rows"),
                         (F.col("n") / F.col("rows").cast("double")).alias("top_share"))


def reject_rate_by_hour(messages: DataFrame) -> DataFrame:
    """Accepted, rejected and null payloads per arrival hour."""
    p = parse_ticks(messages)
    return p.groupBy(hour_start(F.col("arrival_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count(F.when(F.col("reason") == "null value", 1)).alias("null_values"))


def message_key_mismatch(messages: DataFrame) -> DataFrame:
    """Accepted ticks whose message key is missing or differs from the payload symbol."""
    p = parse_payloads(messages, ["msg_partition", "msg_offset", "msg_key"])
    key_text = utf8_text("msg_key")
    return (p.where(F.col("reason").isNull())
            .select("msg_partition", "msg_offset", key_text.alias("key_text"), "symbol")
            .where(F.col("key_text").isNull() | (F.col("key_text") != F.col("symbol"))))


def archive_duplicate_ticks(archive: DataFrame) -> DataFrame:
    """Ticks archived more than once under different ids (NaN equals NaN)."""
    g = archive.groupBy("symbol", "event_ts", "price", "volume").agg(
        F.count(F.lit(1)).alias("copies"), F.min("tick_id").alias("first_id"),
        F.max("tick_id").alias("last_id"),
        (F.unix_micros(F.max("received_ts")) - F.unix_micros(F.min("received_ts")))
        .alias("received_spread_us"))
    return g.where(F.col("copies") > 1)


def trend_history_conflicts(trends: DataFrame) -> DataFrame:
    """Symbol windows written more than once with different values."""
    g = trends.groupBy("symbol", "windowEndTimestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("averagePrice", "isVolatilityAnomaly").alias("versions"),
        F.min(F.nanvl("averagePrice", F.lit(None).cast("double"))).alias("min_avg"),
        F.max(F.nanvl("averagePrice", F.lit(None).cast("double"))).alias("max_avg"))
    return g.where(F.col("versions") > 1)


def dedupe_trend_history(trends: DataFrame) -> DataFrame:
    """One whole input row per (symbol, windowEndTimestamp).

    The kept row is the least by (averagePrice, isVolatilityAnomaly), a
    mergeable choice, so exact repeats and conflicting reruns collapse during
    partial aggregation.
    """
    g = trends.groupBy("symbol", "windowEndTimestamp").agg(
        F.min(F.struct("averagePrice", "isVolatilityAnomaly")).alias("v"))
    return g.select("symbol", "v.averagePrice", "v.isVolatilityAnomaly", "windowEndTimestamp")


def _normal_form(s: pd.Series) -> pd.Series:
    forms = {v: unicodedata.normalize("NFKC", v.strip()).upper() for v in s.dropna().unique()}
    return s.map(forms).astype(object).where(s.notna(), None)


def _nfkc_upper_trim():
    return F.pandas_udf(_normal_form, T.StringType())


def normalized_symbol(col):
    """Outer white space trimmed, NFKC-normalised, upper-cased symbol.

    Python works out each distinct symbol of a batch once.
    """
    return _nfkc_upper_trim()(col)


def symbol_case_variants(archive: DataFrame) -> DataFrame:
    """Normal forms that occur in two or more stored spellings."""
    spellings = archive.groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks"))
    norm = spellings.withColumn("normalized", normalized_symbol(F.col("symbol")))
    g = norm.groupBy("normalized").agg(
        F.count(F.lit(1)).cast("int").alias("variants"),
        F.array_sort(F.collect_list("symbol")).alias("spellings"),
        F.sum("ticks").alias("ticks"))
    return g.where(F.col("variants") >= 2)


def clean_archive(archive: DataFrame) -> DataFrame:
    """One row per tick: symbols in normal form, re-ingested copies reduced to the least ``tick_id``.

    Copies agree in normal symbol, price, volume and time; grouping takes NaN as equal to NaN
    and -0.0 as equal to 0.0.  ``copies`` counts the rows that a tick had.  Every aggregate
    keeps plain numbers, so copies collapse by hash before the shuffle, without sorting.
    """
    keyed = archive.withColumn("symbol", normalized_symbol(F.col("symbol")))
    g = keyed.groupBy("symbol", F.col("price").alias("_same_price"), "volume", "event_ts").agg(
        F.min("tick_id").alias("tick_id"), F.min_by("price", "tick_id").alias("price"),
        F.min_by("received_ts", "tick_id").alias("received_ts"), F.count("*").alias("copies"))
    return g.select("tick_id", "symbol", "price", "volume", "event_ts", "received_ts", "copies")


def unknown_symbol_ticks(messages: DataFrame, listings: DataFrame) -> DataFrame:
    """Accepted ticks whose symbol is not listed, counted per symbol.

    Ticks are aggregated per symbol before the join, so the join sides are
    the distinct traded symbols and the listings; adaptive execution
    broadcasts whichever side its runtime statistics show to be small.
    """
    per_symbol = valid_ticks(messages).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"), F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"))
    listed = listings.select("symbol").distinct()
    unknown = per_symbol.join(listed, "symbol", "left_anti")
    unknown = unknown.withColumn("normalized", normalized_symbol(F.col("symbol")))
    flag = listed.select(F.col("symbol").alias("normalized"), F.lit(True).alias("_hit"))
    out = unknown.join(flag, "normalized", "left")
    return out.select("symbol", "ticks", "first_arrival", "last_arrival", "normalized",
                      F.coalesce(F.col("_hit"), F.lit(False)).alias("listed_if_normalized"))


def silent_symbol_minutes(messages: DataFrame) -> DataFrame:
    """Minutes inside a symbol's active span with no tick (arrival clock).

    Works on distinct active minutes per symbol, whose number is bounded by
    the length of the span and not by the tick volume; gaps between
    consecutive active minutes are expanded with ``sequence``.
    """
    ticks = valid_ticks(messages)
    minute = (floor_micros(F.col("arrival_ts"), MICROS_PER_MINUTE) / MICROS_PER_MINUTE).cast("long")
    active = ticks.select("symbol", minute.alias("m")).distinct()
    nxt = F.lead("m").over(Window.partitionBy("symbol").orderBy("m"))
    gaps = active.withColumn("next_m", nxt).where(F.col("next_m") > F.col("m") + 1)
    missing = gaps.select("symbol", F.explode(F.sequence(F.col("m") + 1, F.col("next_m") - 1)).alias("gm"))
    return missing.select("symbol", ((F.col("gm") + 1) * 60_000).alias("windowEndTimestamp"))


#: DuckDB SQL for ``trend_history_conflicts`` (used as a test oracle).
TREND_HISTORY_CONFLICTS_SQL = """
SELECT symbol, windowEndTimestamp, count(*) AS rows,
       count(DISTINCT (CASE WHEN averagePrice <= 'infinity'::DOUBLE THEN CAST(averagePrice AS VARCHAR) ELSE 'NaN' END,
                       isVolatilityAnomaly)) AS versions,
       min(CASE WHEN averagePrice <= 'infinity'::DOUBLE THEN averagePrice END) AS min_avg,
       max(CASE WHEN averagePrice <= 'infinity'::DOUBLE THEN averagePrice END) AS max_avg
FROM trend_history GROUP BY 1, 2
HAVING count(DISTINCT (CASE WHEN averagePrice <= 'infinity'::DOUBLE THEN CAST(averagePrice AS VARCHAR) ELSE 'NaN' END,
                       isVolatilityAnomaly)) > 1
"""

#: DuckDB SQL for ``partition_offset_gaps`` (used as a test oracle).
PARTITION_OFFSET_GAPS_SQL = """
SELECT topic, msg_partition, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       count(DISTINCT msg_offset) AS records,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing,
       count(*) - count(DISTINCT msg_offset) AS redelivered, max(arrival_ts) AS last_arrival
FROM tick_messages GROUP BY 1, 2
"""


#: Fields of a tick payload with the JSON type that producers are asked to send.
EXPECTED_TYPES = {"symbol": "string", "price": "number", "volume": "number", "timestamp": "string"}


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Every top-level field and JSON type in the topic's payloads, with first and last sighting.

    All JSON objects count, also those that make no tick; other payloads do not.  A payload that
    repeats a key counts once for each type the key has in it, which is why the object is read as a
    map that keeps repeated keys.
    """
    ensure_parser_conf(messages.sparkSession)
    text = spread(messages.select("arrival_ts", "msg_value")).select("arrival_ts", payload_text(F.col("msg_value")).alias("text"))
    objects = text.where(F.col("text").rlike(r"^\s*\{") & F.try_parse_json("text").isNotNull())
    entries = F.map_entries(F.from_json("text", "map<string, variant>"))

    def field_type(entry):
        written = F.schema_of_variant(entry["value"])
        kind = (F.when(entry["value"].isNull() | (written == "VOID"), "null").when(written == "STRING", "string")
                .when(written == "BOOLEAN", "boolean").when(written.startswith("OBJECT"), "object")
                .when(written.startswith("ARRAY"), "array").otherwise("number"))
        return F.struct(entry["key"].alias("field"), kind.alias("json_type"))

    seen = objects.select("arrival_ts", F.inline(F.array_distinct(F.transform(entries, field_type))))
    expected = F.concat_ws(" ", "field", "json_type").isin(*(f"{k} {v}" for k, v in EXPECTED_TYPES.items()))
    return seen.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("payloads"), F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen")).withColumn("expected", expected)


def alert_causes(messages: DataFrame, late_after: str = "1 minute", threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """Why each volatility alert on the arrival clock was raised: damaged ticks, late ticks or the market.

    A tick is damaged if its price is no finite number above zero, was sent as true or false, or if its
    symbol was not sent as a string.  Any other tick sent more than ``late_after`` before it arrived is
    late.  An alert is blamed on damage if the window would be quiet without the damaged ticks, else on
    lateness if it would be quiet without both kinds, else on the market.
    """
    ticks = parse_payloads(messages, ["arrival_ts"], with_types=True).where(F.col("reason").isNull())
    price = F.col("price")
    damaged = (F.isnan(price) | (price <= 0) | (price == float("inf")) | (F.col("price_type") == "boolean")
               | (F.col("symbol_type") != "string"))
    late = F.col("timestamp") < F.col("arrival_ts") - F.expr(f"INTERVAL {late_after}")
    judged = ticks.select("symbol", "price", minute_end_millis(F.col("arrival_ts")).alias("windowEndTimestamp"),
                          F.when(damaged, "damaged").when(late, "late").otherwise("sound").alias("state"))

    def extremes(name, *states):
        kept = F.when(F.col("state").isin(*states), R.non_nan(price))
        return [F.min(kept).alias(f"low_{name}"), F.max(kept).alias(f"high_{name}")]

    windows = judged.groupBy("symbol", "windowEndTimestamp").agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if(F.col("state") == "damaged").alias("damaged_ticks"),
        F.count_if(F.col("state") == "late").alias("late_ticks"), *extremes("all", "damaged", "late", "sound"),
        *extremes("undamaged", "late", "sound"), *extremes("sound", "sound"))

    def flagged(name):
        return R.anomaly_flag(F.col(f"low_{name}"), F.col(f"high_{name}"), threshold)

    cause = F.when(~flagged("undamaged"), "damaged").when(~flagged("sound"), "late").otherwise("market")
    return windows.where(flagged("all")).select("symbol", "windowEndTimestamp", "ticks", "damaged_ticks", "late_ticks",
                                                cause.alias("cause"))
