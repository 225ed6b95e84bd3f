"""Encoding ticks and trends as messages, decoding them, and console lines.

* ``encode_ticks``  - typed ticks to keyed JSON tick payloads (the producer side);
  ticks with NaN or infinite prices cannot be encoded and are skipped.
* ``encode_trends`` - trend rows to JSON messages with a null key; non-finite
  averages are written as the strings ``"NaN"``, ``"Infinity"``, ``"-Infinity"``.
* ``decode_trend_messages`` - the consumer side of ``encode_trends``.
* ``format_trends`` / ``format_ticks`` - one-line record text for the console.

All of these are single narrow projections: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.text import PAYLOAD_TIMESTAMP_FORMAT, double_text, instant_text
from tickforge.schemas import TREND, TREND_COLUMNS

_JSON_OPTIONS = {"timestampFormat": PAYLOAD_TIMESTAMP_FORMAT, "timeZone": "UTC",
                 "ignoreNullFields": "false"}


def _finite(c):
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def tick_payload(symbol: str = "symbol", price: str = "price", volume: str = "volume",
                 timestamp: str = "timestamp"):
    """JSON text ``{"symbol","price","volume","timestamp"}`` in that key order."""
    st = F.struct(F.col(symbol).alias("symbol"), F.col(price).alias("price"),
                  F.col(volume).alias("volume"), F.col(timestamp).alias("timestamp"))
    return F.to_json(st, _JSON_OPTIONS)


def encode_ticks(ticks: DataFrame, id_col: str = "tick_id", time_col: str = "event_ts") -> DataFrame:
    """Keyed tick messages: key = symbol bytes, value = JSON payload bytes."""
    return (ticks.where(_finite(F.col("price")))
            .select(id_col, F.encode("symbol", "UTF-8").alias("key"),
                    F.encode(tick_payload(timestamp=time_col), "UTF-8").alias("value")))


def trend_payload():
    st = F.struct(*[F.col(c) for c in TREND_COLUMNS])
    return F.to_json(st)


def encode_trends(trends: DataFrame) -> DataFrame:
    """Trend messages with a null key, plus symbol and window end for routing."""
    return trends.select(F.lit(None).cast("binary").alias("key"),
                         F.encode(trend_payload(), "UTF-8").alias("value"),
                         "symbol", "windowEndTimestamp")


def trend_messages(trends: DataFrame, topic: str) -> DataFrame:
    """Messages for a broker beside the trends they carry; a trend that cannot be encoded is an error.

    Every message is read back.  A trend with a null, or one that comes back changed, raises.
    """
    value = F.encode(trend_payload(), "UTF-8")
    back = F.from_json(value.cast("string"), TREND)
    same = F.lit(True)
    for c in TREND_COLUMNS:
        same = same & F.col(c).isNotNull() & back[c].eqNullSafe(F.col(c))
    fault = F.raise_error(F.concat(F.lit("trend cannot be encoded: "), F.coalesce(trend_payload(), F.lit("null"))))
    return trends.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                         F.when(same, value).otherwise(fault.cast("binary")).alias("value"), *TREND_COLUMNS)


def decode_trend_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed trend rows from trend messages; malformed ones get a reason.

    A message is accepted when it is a JSON object whose four fields are all
    present with the right types.  Rejected rows keep null fields.
    """
    text = F.make_valid_utf8(F.col(value_col).cast("string"))
    parsed = F.from_json(text, TREND, {"mode": "PERMISSIVE"})
    staged = messages.select(F.inline(F.array(F.struct(text.alias("_t"), parsed.alias("_p")))))
    ok = F.col("_p").isNotNull()
    for c in TREND_COLUMNS:
        ok = ok & F.col(f"_p.{c}").isNotNull()
    reason = (F.when(F.col("_t").isNull(), F.lit("null value"))
              .when(F.col("_p").isNull(), F.lit("invalid JSON"))
              .when(~ok, F.lit("missing or mistyped trend field")))
    return staged.select(*[F.when(ok, F.col(f"_p.{c}")).alias(c) for c in TREND_COLUMNS],
                         reason.alias("reason"))


def format_trends(trends: DataFrame) -> DataFrame:
    """``AnalyzedTrend{symbol='S', averagePrice=A, isVolatilityAnomaly=F, windowEndTimestamp=W}``."""
    line = F.concat(F.lit("AnalyzedTrend{symbol='"), F.col("symbol"),
                    F.lit("', averagePrice="), double_text(F.col("averagePrice")),
                    F.lit(", isVolatilityAnomaly="),
                    F.when(F.col("isVolatilityAnomaly"), F.lit("true")).otherwise(F.lit("false")),
                    F.lit(", windowEndTimestamp="), F.col("windowEndTimestamp").cast("string"),
                    F.lit("}"))
    return trends.select(line.alias("line"))


def format_ticks(ticks: DataFrame, id_col: str = "tick_id", time_col: str = "event_ts") -> DataFrame:
    """``StockTick{symbol='S', price=P, volume=V, timestamp=T}`` per tick."""
    line = F.concat(F.lit("StockTick{symbol='"), F.col("symbol"),
                    F.lit("', price="), double_text(F.col("price")),
                    F.lit(", volume="), F.col("volume").cast("string"),
                    F.lit(", timestamp="), instant_text(F.col(time_col)), F.lit("}"))
    return ticks.select(id_col, line.alias("line"))
