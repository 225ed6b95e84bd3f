"""From raw tick messages to typed ticks and quarantined rejects.

``parse_ticks`` keeps one output row per input row: accepted rows carry the
typed tick and a null ``reason``; rejected rows carry only the reason.
``valid_ticks`` and ``rejected_ticks`` split that result, so together they
always account for every input row.

The payload is parsed exactly once per row.  The parsed fields pass through a
generator (``inline``) before any filter so the optimizer cannot push a filter
below it and copy the parse into the filter condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions import json_ticks as J
from tickforge.session import ensure_parser_conf

MESSAGE_POSITION = ["msg_partition", "msg_offset"]


def _barrier(df: DataFrame, keep: list[str], cols: list[Column]) -> DataFrame:
    """Project ``cols`` behind a generator so later filters stop there.

    A filter on a parsed field would otherwise be pushed below the projection
    with the parse expression copied into its condition.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*cols))))


def _reason(raw: Column, text: Column, doc: Column, extra: list[tuple[Column, str]]) -> Column:
    r = (F.when(raw.isNull(), F.lit("null value"))
         .when(F.trim(text) == "", F.lit("empty payload"))
         .when(doc.isNull(), F.lit("invalid JSON"))
         .when(~text.rlike(r"^\s*\{"), F.lit("not a JSON object")))
    for key in J.TICK_KEYS:
        r = r.when(F.col(f"_f_{key}").isNull(), F.lit(f"missing key: {key}"))
    for cond, why in extra:
        r = r.when(cond, F.lit(why))
    return r.when(F.col("_ts").isNull(), F.lit("bad timestamp"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a batch input that is narrower than the session's parallelism.

    Parsing is CPU-bound per row; a table stored in a few large files would
    otherwise be parsed by a few tasks.  Inputs already split into at least
    as many partitions as there are cores (any large table) are left alone.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def _documents(messages: DataFrame, keep: list[str], value_col: str) -> DataFrame:
    """Stage 1 and 2: payload text, its variant and the four raw fields with text and types.

    Whatever later stages read several times is a column of its own, as an expression that
    is repeated is also worked out again for every row.
    """
    ensure_parser_conf(messages.sparkSession)
    messages = spread(messages.select(*dict.fromkeys(keep + [value_col])))
    raw = F.col(value_col)
    staged = _barrier(messages, keep, [raw.alias("_raw"), J.payload_text(raw).alias("_text")])
    staged = _barrier(staged, keep, [F.col("_raw"), F.col("_text"),
                                     F.try_parse_json("_text").alias("_doc")])
    doc = F.col("_doc")
    fields = [J.field(doc, k).alias(f"_f_{k}") for k in J.TICK_KEYS]
    staged = staged.select(*keep, "_raw", "_text", "_doc", *fields)
    staged = staged.select("*", *(F.schema_of_variant(f"_f_{k}").alias(f"_s_{k}") for k in J.TICK_KEYS),
                           *(J.value_text(F.col(f"_f_{k}")).alias(f"_t_{k}") for k in J.TICK_KEYS))
    kinds = [J.json_type(F.col(f"_s_{k}")).alias(f"_k_{k}") for k in J.TICK_KEYS]
    staged = staged.select("*", *kinds)
    text = F.col("_text")
    return staged.select(
        "*",
        J.number_text(text, F.col("_f_symbol"), "symbol", F.col("_k_symbol"), ("integer", "float")).alias("_n_symbol"),
        J.number_text(text, F.col("_f_volume"), "volume", F.col("_k_volume"), ("float",)).alias("_n_volume"))


def parse_payloads(messages: DataFrame, keep: list[str], value_col: str = "msg_value",
                   strict: bool = False, with_text: bool = False, with_types: bool = False) -> DataFrame:
    """Parse ``value_col`` (binary or string JSON) into tick fields.

    Returns ``keep`` columns followed by symbol, price, volume, timestamp,
    reason (the payload text when ``with_text``, and the JSON types ``symbol_type``
    and ``price_type`` when ``with_types``).  The payload is parsed
    once; each stage is a separate projection so generated code stays small.
    """
    df = _documents(messages, keep, value_col)
    f = {k: F.col(f"_f_{k}") for k in J.TICK_KEYS}
    t = {k: F.col(f"_t_{k}") for k in J.TICK_KEYS}
    kd = {k: F.col(f"_k_{k}") for k in J.TICK_KEYS}
    if strict:
        vals = [J.strict_symbol(t["symbol"], kd["symbol"]).alias("_symbol"),
                J.strict_price(t["price"], kd["price"]).alias("_price"),
                J.strict_volume(t["volume"], kd["volume"]).alias("_volume")]
    else:
        vals = [J.coerce_symbol(t["symbol"], kd["symbol"], F.col("_n_symbol")).alias("_symbol"),
                J.coerce_price(t["price"], kd["price"]).alias("_price"),
                J.coerce_volume(t["volume"], kd["volume"], F.col("_n_volume")).alias("_volume")]
    vals.append(J.timestamp_of(t["timestamp"], kd["timestamp"]).alias("_ts"))
    types = [kd[k].alias(f"{k}_type") for k in ("symbol", "price")] if with_types else []
    df = df.select(*keep, "_raw", "_text", "_doc", *f.values(), *vals, *types)
    extra = []
    if strict:
        extra = [(F.col("_symbol").isNull(), "symbol is not a JSON string"),
                 (F.col("_price").isNull(), "price is not a finite JSON number"),
                 (F.col("_volume").isNull(), "volume is not a 32-bit JSON integer")]
    reason = _reason(F.col("_raw"), F.col("_text"), F.col("_doc"), extra)
    df = df.select(*keep, "_text", "_symbol", "_price", "_volume", "_ts", reason.alias("reason"),
                   *(["symbol_type", "price_type"] if with_types else []))
    ok = F.col("reason").isNull()
    cols = [F.when(ok, F.col("_symbol")).alias("symbol"),
            F.when(ok, F.col("_price")).alias("price"),
            F.when(ok, F.col("_volume")).alias("volume"),
            F.when(ok, F.col("_ts")).alias("timestamp"),
            F.col("reason")]
    if with_text:
        cols.append(F.col("_text").alias("payload"))
    if with_types:
        cols += [F.col("symbol_type"), F.col("price_type")]
    return _barrier(df, keep, cols)


def parse_ticks(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Typed tick or rejection for every message, with its log position.

    Columns: msg_partition, msg_offset, symbol, price, volume, timestamp,
    arrival_ts, reason.
    """
    out = parse_payloads(messages, MESSAGE_POSITION + ["arrival_ts"], strict=strict)
    return out.select(*MESSAGE_POSITION, "symbol", "price", "volume", "timestamp",
                      "arrival_ts", "reason")


def strict_parse_ticks(messages: DataFrame) -> DataFrame:
    """Like ``parse_ticks`` but mistyped or null fields reject the row."""
    return parse_ticks(messages, strict=True).drop("arrival_ts")


def valid_ticks(messages: DataFrame) -> DataFrame:
    """Accepted ticks only; no range checks on price, volume or symbol."""
    return (parse_ticks(messages).where(F.col("reason").isNull())
            .select(*MESSAGE_POSITION, "symbol", "price", "volume", "timestamp", "arrival_ts"))


def rejected_ticks(messages: DataFrame) -> DataFrame:
    """Quarantine rows: every payload that does not become a tick, with why."""
    out = parse_payloads(messages, MESSAGE_POSITION + ["arrival_ts"], with_text=True)
    return (out.where(F.col("reason").isNotNull())
            .select(*MESSAGE_POSITION, "payload", "reason", "arrival_ts"))


def split_ticks(messages: DataFrame, keep: list[str] | None = None,
                value_col: str = "msg_value") -> DataFrame:
    """One parse feeding both outputs: tick fields plus payload and reason.

    Callers persist or ``foreachBatch`` this once and write the accepted and
    rejected halves from it, so the payload is parsed a single time.
    """
    keep = keep if keep is not None else MESSAGE_POSITION + ["arrival_ts"]
    return parse_payloads(messages, keep, value_col=value_col, with_text=True)


def _object_fields(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Rows whose payload is a JSON object holding all four tick keys."""
    df = _documents(messages, keep, "msg_value")
    ok = F.col("_doc").isNotNull() & F.col("_text").rlike(r"^\s*\{")
    for k in J.TICK_KEYS:
        ok = ok & F.col(f"_f_{k}").isNotNull()
    cols = [F.col(f"_{p}_{k}") for p in ("f", "t", "k") for k in J.TICK_KEYS] + [F.col("_n_symbol"), F.col("_n_volume")]
    return _barrier(df.where(ok), keep, cols)


def coerce_tick_fields(messages: DataFrame) -> DataFrame:
    """Symbol, price and volume coerced from whatever JSON type they carry."""
    df = _object_fields(messages, MESSAGE_POSITION)
    out = [J.coerce_symbol(F.col("_t_symbol"), F.col("_k_symbol"), F.col("_n_symbol")).alias("symbol"),
           J.coerce_price(F.col("_t_price"), F.col("_k_price")).alias("price"),
           J.coerce_volume(F.col("_t_volume"), F.col("_k_volume"), F.col("_n_volume")).alias("volume")]
    return df.select(*MESSAGE_POSITION, *out)


def normalize_tick_timestamps(messages: DataFrame) -> DataFrame:
    """Raw timestamp JSON text and its UTC instant (null when refused)."""
    df = _object_fields(messages, MESSAGE_POSITION)
    v = F.col("_f_timestamp")
    return df.select(*MESSAGE_POSITION, F.to_json(v).alias("raw"),
                     J.timestamp_of(F.col("_t_timestamp"), F.col("_k_timestamp")).alias("timestamp"))
