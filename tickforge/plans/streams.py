"""Streaming jobs replayed over the stored tick topic.

Each function takes ``(spark, base)``, reads ``{base}/tick_messages.parquet``
as a stream, runs the job to the end of the stored input (see
``streaming.jobs.run_bounded``) and returns what the job wrote, read back.
Checkpoints and outputs go to a fresh folder below the session's checkpoint
root.

No tick may be late on the arrival clock.  A replay therefore either reads the
stored topic in one micro-batch, however many files it has, or reads a copy
staged in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions import trend_rules as R
from tickforge.functions.timestamps import utc_day
from tickforge.operators import ingest, messages
from tickforge.schemas import MESSAGE, TREND_COLUMNS
from tickforge.session import grouped_listing, new_work_dir
from tickforge.sources.messages import (is_end_of_input, make_dirs, message_text, newest_batch,
                                        read_message_table_stream, stage_in_order)
from tickforge.sources.tables import read_table, table_path
from tickforge.streaming import jobs as S

#: Watermark delay on the arrival clock, for topics read in order.
ARRIVAL_DELAY = "10 seconds"
#: Delay on the payload clock, where ticks may be late by any time.
REPLAY_DELAY = "36500 days"


def _raw_with_marker(spark: SparkSession, base: str, work: str) -> DataFrame:
    """The stored topic, read in one micro-batch, and the folder of the end-of-input record."""
    raw = read_message_table_stream(spark, table_path(base, "tick_messages"), topic=None)
    return raw.unionByName(S.marker_stream(spark, f"{work}/control", MESSAGE))


def replay_in_order(spark: SparkSession, base: str, work: str, start_fn: Callable, stretches: int = 4,
                    retries: int = 0, closes: bool = True) -> None:
    """Replay the stored topic in arrival order (see ``replay_messages``)."""
    replay_messages(spark, read_table(spark, base, "tick_messages"), work, start_fn, stretches, retries, closes)


def replay_messages(spark: SparkSession, stored: DataFrame, work: str, start_fn: Callable, stretches: int = 4,
                    retries: int = 0, closes: bool = True) -> None:
    """Replay messages in arrival order, stopping and restarting the job after each stretch.

    ``start_fn(raw, trigger)`` starts the job's queries on the message stream;
    ``closes`` tells whether they hold windows that the end of input closes.
    """
    staged = stage_in_order(spark, stored, f"{work}/staged", stretches)
    make_dirs(spark, f"{work}/topic")

    def start(trigger: dict):
        raw = read_message_table_stream(spark, f"{work}/topic", topic=None)
        return start_fn(raw.unionByName(S.marker_stream(spark, f"{work}/control", MESSAGE)), trigger)

    S.run_in_order(spark, staged, f"{work}/topic", start, f"{work}/control" if closes else None,
                   retries=retries)


def _trend_outputs():
    return {"messages": messages.encode_trends}


def _console_to(folder: str):
    def console(df: DataFrame, batch_id: int) -> None:
        lines = messages.format_trends(df)
        lines.write.mode("overwrite").text(f"{folder}/batch_id={batch_id}")
    return console


def _decoded_trends(spark: SparkSession, folder: str) -> DataFrame:
    msgs = spark.read.parquet(folder)
    return messages.decode_trend_messages(msgs).select(*TREND_COLUMNS)


def start_quarantine(raw: DataFrame, work: str, trigger: dict | None = None):
    """Write rejected payloads with a reason; accepted and rejected counts are observed metrics of the query."""
    parsed = ingest.split_ticks(S.not_marker(raw)).observe(
        "feed_health", F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"))
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        "msg_partition", "msg_offset", "payload", "reason", "arrival_ts")
    return S.start(rejects, S.BatchFolderSink(f"{work}/quarantine", {"rejects": lambda d: d}),
                   f"{work}/checkpoint/quarantine", trigger=trigger)


def start_trend_pipeline(spark: SparkSession, raw: DataFrame, work: str, clock: str | None = None,
                         delay: str = ARRIVAL_DELAY, duration: str = S.ONE_MINUTE, trigger: dict | None = None,
                         publish: Callable[[DataFrame], None] | None = None):
    """The original job as two queries on one message stream.

    Trends: windows of ``duration``, emitted once when closed, written as JSON messages with
    a null key and as console lines from the same persisted batch.  Quarantine: rejected
    payloads with a reason.

    A tick belongs to the window in which the job reads it.  No tick is ever late, however
    far the partitions of the topic lie apart, and a window also closes while the topic is
    quiet.  To replay a stored topic, name its ``clock`` column instead: windows then follow
    that column, and ticks more than ``delay`` behind the others are late.

    ``publish`` also sends the messages of each batch elsewhere, for example to
    a broker: ``lambda m: write_kafka(m, kafka_sink_options(servers))``.
    """
    if clock is None:
        timed = S.with_reading_clock(spark, raw)
        ticks, clock = S.accepted_ticks(timed, [S.READ_AT, "topic", "msg_offset", "arrival_ts"]), S.READ_AT
    else:
        ticks = S.accepted_ticks(raw.withWatermark(clock, delay))
    trends = S.trend_stream(ticks, clock=clock, duration=duration)
    sink = S.BatchFolderSink(f"{work}/out", _trend_outputs(), console=_console_to(f"{work}/console"),
                             publish=publish and (lambda df: publish(messages.encode_trends(df))))
    return [S.start(trends, sink, f"{work}/checkpoint/trends", trigger=trigger), start_quarantine(raw, work, trigger)]


def market_trend_stream(spark: SparkSession, base: str) -> DataFrame:
    """The original job over the stored topic: trend messages read back as rows."""
    work = new_work_dir(spark, "market-trend-stream")
    raw = _raw_with_marker(spark, base, work)
    S.run_bounded(spark, lambda tr: start_trend_pipeline(spark, raw, work, "arrival_ts", trigger=tr), f"{work}/control")
    return _decoded_trends(spark, f"{work}/out/messages")


def resume_trend_stream(spark: SparkSession, base: str) -> DataFrame:
    """The trend job stopped and restarted from its checkpoint several times.

    Each stop falls between two arrival times and so usually inside open
    windows.  Windows closed by then are already written and not written again.
    """
    work = new_work_dir(spark, "resume-trend-stream")
    replay_in_order(spark, base, work, lambda raw, tr: start_trend_pipeline(spark, raw, work, "arrival_ts", trigger=tr))
    return _decoded_trends(spark, f"{work}/out/messages")


def exactly_once_trend_files(spark: SparkSession, base: str,
                             publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Trend files that stay exact across failed micro-batches and restarts.

    A micro-batch that fails, for example in ``publish``, after its files are
    written is repeated from the checkpoint and overwrites its folder, so the
    output folder holds every trend once.  A batch that fails again ends the job
    with its error.
    """
    work = new_work_dir(spark, "exactly-once-trends")
    replay_in_order(spark, base, work, lambda raw, tr: start_trend_pipeline(
        spark, raw, work, "arrival_ts", trigger=tr, publish=publish), retries=1)
    return _decoded_trends(spark, f"{work}/out/messages")


def trends_by_reading_time(spark: SparkSession, stored: DataFrame) -> DataFrame:
    """Trends of the minutes in which a job read its ticks, with the number of ticks.

    ``arrival_ts`` of the stored messages is the time at which each was read.  Live, that is the
    wall clock, which ``start_trend_pipeline`` uses unless told otherwise.
    """
    work = new_work_dir(spark, "reading-time-trends")
    sink = S.BatchFolderSink(f"{work}/out", {"trends": lambda d: d.select(
        "symbol", "windowEndTimestamp", "ticks", R.average(F.col("price_sum"), F.col("ticks")).alias("averagePrice"),
        R.anomaly_flag(F.col("low"), F.col("high")).alias("isVolatilityAnomaly"))})

    def start(raw: DataFrame, trigger: dict):
        stats = S.window_stats_stream(S.accepted_ticks(raw.withWatermark("arrival_ts", "0 seconds")))
        return [S.start(stats, sink, f"{work}/checkpoint", trigger=trigger)]

    replay_messages(spark, stored, work, start)
    return spark.read.parquet(f"{work}/out/trends").drop("batch_id")


def trend_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Anomalous trend windows published as alert messages."""
    work = new_work_dir(spark, "trend-alerts")
    raw = _raw_with_marker(spark, base, work).withWatermark("arrival_ts", ARRIVAL_DELAY)
    alerts = S.trend_stream(S.accepted_ticks(raw)).where(F.col("isVolatilityAnomaly"))
    out = {"alerts": lambda d: d.select("symbol", "averagePrice", "windowEndTimestamp",
                                        F.encode(messages.trend_payload(), "UTF-8").alias("value"))}
    sink = S.BatchFolderSink(f"{work}/out", out)
    S.run_bounded(spark, lambda tr: [S.start(alerts, sink, f"{work}/checkpoint", trigger=tr)], f"{work}/control")
    return spark.read.parquet(f"{work}/out/alerts").select("symbol", "averagePrice", "windowEndTimestamp",
                                                           "value")


def idle_close_trend_stream(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Arrival-clock trends closed by a processing-time timeout while the source idles."""
    work = new_work_dir(spark, "idle-close-trends")
    raw = read_message_table_stream(spark, table_path(base, "tick_messages"), topic=None,
                                    max_files_per_trigger=files_per_batch)
    raw = raw.unionByName(S.marker_stream(spark, f"{work}/control", MESSAGE))
    sink = S.BatchFolderSink(f"{work}/out", {"trends": lambda d: d})

    def start(catching_up: bool):
        trends = S.idle_close_trends(S.accepted_ticks(raw), clock="arrival_ts", catching_up=catching_up)
        return S.start(trends, sink, f"{work}/checkpoint", trigger={"processingTime": "500 milliseconds"})

    S.run_idle_close(spark, start, f"{work}/control")
    return spark.read.parquet(f"{work}/out/trends").select(*TREND_COLUMNS)


def sliding_window_trends(spark: SparkSession, base: str, length: str = "5 minutes",
                          slide: str = "1 minute") -> DataFrame:
    """Five-minute trends refreshed every minute, on the arrival clock."""
    work = new_work_dir(spark, "sliding-trends")
    raw = _raw_with_marker(spark, base, work).withWatermark("arrival_ts", ARRIVAL_DELAY)
    trends = S.trend_stream(S.accepted_ticks(raw), duration=length, slide=slide)
    sink = S.BatchFolderSink(f"{work}/out", {"trends": lambda d: d})
    S.run_bounded(spark, lambda tr: [S.start(trends, sink, f"{work}/checkpoint", trigger=tr)], f"{work}/control")
    return spark.read.parquet(f"{work}/out/trends").select(*TREND_COLUMNS)


def read_tick_stream(spark: SparkSession, base: str, topic: str = "raw_stock_ticks") -> DataFrame:
    """The topic from its earliest offset: payload text with position and arrival time."""
    work = new_work_dir(spark, "read-tick-stream")
    raw = read_message_table_stream(spark, table_path(base, "tick_messages"), topic=topic)
    q = (message_text(raw).writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out")


LOG_POSITION = ["topic", "msg_partition", "msg_offset"]


def dedupe_redelivered_messages(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """One row per log position; copies of a seen position are never emitted again.

    A copy may come however late, so the checkpoint keeps every seen position:
    three short values each, spread over the state partitions.
    """
    work = new_work_dir(spark, "dedupe-redelivered")
    d = read_message_table_stream(spark, table_path(base, "tick_messages"), topic=None,
                                  max_files_per_trigger=files_per_batch).dropDuplicates(LOG_POSITION)
    sink = S.BatchFolderSink(f"{work}/out", {"records": lambda x: x})
    S.run_bounded(spark, lambda tr: [S.start(d, sink, f"{work}/checkpoint", trigger=tr)], None)
    return spark.read.parquet(f"{work}/out/records").select(
        "topic", "msg_partition", "msg_offset", "msg_key", "msg_value", "arrival_ts")


def land_ticks_to_archive(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Land the topic as a typed tick table partitioned by payload day.

    Redelivered copies of a log position are dropped before parsing; every
    micro-batch writes its accepted ticks into ``day=D/batch_id=N`` partitions
    and its rejects into the quarantine folder, both overwritten on a replay
    of the same batch, so each record lands once across restarts.
    """
    work = new_work_dir(spark, "land-ticks")
    d = read_message_table_stream(spark, table_path(base, "tick_messages"), topic=None,
                                  max_files_per_trigger=files_per_batch).dropDuplicates(LOG_POSITION)
    parsed = ingest.split_ticks(d)
    table = f"{work}/ticks"

    def land(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            ok = (df.where(F.col("reason").isNull())
                  .select("msg_partition", "msg_offset", "symbol", "price", "volume", "timestamp",
                          "arrival_ts", utc_day(F.col("timestamp")).alias("day"))
                  .withColumn("batch_id", F.lit(batch_id)))
            (ok.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "batch_id").parquet(table))
            (df.where(F.col("reason").isNotNull())
             .select("msg_partition", "msg_offset", "payload", "reason", "arrival_ts")
             .write.mode("overwrite").parquet(f"{work}/quarantine/batch_id={batch_id}"))
        finally:
            df.unpersist()

    S.run_bounded(spark, lambda tr: [S.start(parsed, land, f"{work}/checkpoint", trigger=tr)], None)
    return spark.read.parquet(table).select("msg_partition", "msg_offset", "symbol", "price", "volume",
                                            "timestamp", "arrival_ts", "day")


def start_latest_prices(spark: SparkSession, raw: DataFrame, work: str, trigger: dict | None = None):
    """Keep the serving table of each symbol's newest tick (by payload time) below ``work``.

    The streaming aggregate holds one row per symbol.  Each batch writes a new
    version of the table: the newest earlier version with the batch's symbols
    replaced.  Versions are found in storage, so a restarted job goes on from
    the last one.
    """
    order = F.struct("timestamp", "arrival_ts", "msg_partition", "msg_offset")
    latest = S.accepted_ticks(raw).groupBy("symbol").agg(
        F.max_by(F.struct("price", "volume", "timestamp"), order).alias("last"),
        F.count(F.lit(1)).alias("ticks"))
    serving = f"{work}/serving"

    def upsert(df: DataFrame, batch_id: int) -> None:
        rows = df.select("symbol", "last.price", "last.volume", "last.timestamp", "ticks").persist()
        previous = newest_batch(spark, serving, before=batch_id)
        table = rows
        if previous is not None:
            old = spark.read.parquet(previous)
            table = old.join(rows.select("symbol"), "symbol", "left_anti").unionByName(rows)
        table.write.mode("overwrite").parquet(f"{serving}/batch_id={batch_id}")
        rows.unpersist()

    return [S.start(latest, upsert, f"{work}/checkpoint", mode="update", trigger=trigger)]


def latest_price_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Serving table of each symbol's newest tick, after several restarts of its job."""
    work = new_work_dir(spark, "latest-price")
    replay_in_order(spark, base, work, lambda raw, tr: start_latest_prices(spark, raw, work, tr),
                    closes=False)
    return spark.read.parquet(newest_batch(spark, f"{work}/serving"))


def start_cumulative_stats(spark: SparkSession, raw: DataFrame, work: str, trigger: dict | None = None):
    """Write running per-symbol statistics of all closed arrival windows below ``work``.

    Windows close in time order.  Each batch adds its windows to the totals of
    the newest earlier batch, one row per symbol, which lie beside the
    checkpoint: a repeated batch or a restarted job starts from the same totals.
    """
    stats = S.window_stats_stream(S.accepted_ticks(raw.withWatermark("arrival_ts", ARRIVAL_DELAY)))
    totals = f"{work}/checkpoint/totals"

    def accumulate(df: DataFrame, batch_id: int) -> None:
        found = newest_batch(spark, totals, before=batch_id)
        schema = "symbol STRING, t_n BIGINT, t_s DOUBLE, t_lo DOUBLE, t_hi DOUBLE"
        before = spark.read.schema(schema).parquet(found) if found else spark.createDataFrame([], schema)
        w = Window.partitionBy("symbol").orderBy("windowEndTimestamp").rowsBetween(Window.unboundedPreceding, 0)
        n = F.coalesce("t_n", F.lit(0)) + F.sum("ticks").over(w)
        total = F.coalesce("t_s", F.lit(0.0)) + F.sum("price_sum").over(w)
        rows = df.join(before, "symbol", "left").select(
            "symbol", "windowEndTimestamp", n.alias("ticks_to_date"), total.alias("_sum"),
            F.least("t_lo", F.min("low").over(w)).alias("low_to_date"),
            F.greatest("t_hi", F.max("high").over(w)).alias("high_to_date")).persist()
        (rows.withColumn("average_to_date", F.col("_sum") / F.col("ticks_to_date").cast("double")).drop("_sum")
         .write.mode("overwrite").parquet(f"{work}/out/batch_id={batch_id}"))
        last = F.max_by(F.struct(F.col("ticks_to_date").alias("t_n"), F.col("_sum").alias("t_s"),
                                 F.col("low_to_date").alias("t_lo"), F.col("high_to_date").alias("t_hi")),
                        "windowEndTimestamp")
        newest = rows.groupBy("symbol").agg(last.alias("t")).select("symbol", "t.*")
        (before.join(newest.select("symbol"), "symbol", "left_anti").unionByName(newest)
         .write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}"))
        rows.unpersist()

    return [S.start(stats, accumulate, f"{work}/checkpoint/query", trigger=trigger)]


def cumulative_symbol_stats(spark: SparkSession, base: str) -> DataFrame:
    """Running per-symbol statistics over all arrival windows, across several restarts of the job."""
    work = new_work_dir(spark, "cumulative-stats")
    replay_in_order(spark, base, work, lambda raw, tr: start_cumulative_stats(spark, raw, work, tr))
    return spark.read.parquet(f"{work}/out").select("symbol", "windowEndTimestamp", "ticks_to_date",
                                                    "average_to_date", "low_to_date", "high_to_date")


def heavy_hitter_symbols_stream(spark: SparkSession, base: str, threshold: float = 0.05) -> DataFrame:
    """Symbols carrying at least ``threshold`` of a day's accepted ticks, per closed day.

    Counts per (day, symbol) are exact streaming aggregates (partial counts
    merge before the state store); when the watermark closes a day, the whole
    day arrives in one batch and shares are computed over it.
    """
    work = new_work_dir(spark, "heavy-hitters")
    raw = _raw_with_marker(spark, base, work).withWatermark("arrival_ts", ARRIVAL_DELAY)
    counts = (S.accepted_ticks(raw).groupBy(F.window("arrival_ts", "1 day").alias("d"), "symbol")
              .agg(F.count(F.lit(1)).alias("ticks")))

    def shares(df: DataFrame) -> DataFrame:
        c = df.select(utc_day(F.col("d.start")).alias("day"), "symbol", "ticks")
        c = c.withColumn("day_total", F.sum("ticks").over(Window.partitionBy("day")))
        share = F.col("ticks") / F.col("day_total").cast("double")
        return c.where(share >= threshold).select("day", "symbol", F.col("ticks").alias("est_ticks"),
                                                  share.alias("share"))

    sink = S.BatchFolderSink(f"{work}/out", {"hitters": shares})
    S.run_bounded(spark, lambda tr: [S.start(counts, sink, f"{work}/checkpoint", trigger=tr)], f"{work}/control")
    return spark.read.parquet(f"{work}/out/hitters").select("day", "symbol", "est_ticks", "share")


def _just_under(gap: str) -> str:
    """A session window also joins ticks exactly one gap apart; a microsecond less parts them."""
    return f"{gap} -1 microseconds"


def symbol_activity_sessions(spark: SparkSession, base: str, gap: str = "5 minutes") -> DataFrame:
    """Gap-separated bursts of each symbol's ticks on the payload clock (session windows)."""
    work = new_work_dir(spark, "activity-sessions")
    raw = _raw_with_marker(spark, base, work)
    ticks = S.accepted_ticks(raw, event_clock_delay=REPLAY_DELAY)
    sess = ticks.groupBy("symbol", F.session_window("timestamp", _just_under(gap)).alias("s")).agg(
        F.count(F.lit(1)).alias("ticks"), F.sum("price").alias("_sum"),
        F.min(R.non_nan(F.col("price"))).alias("low"), F.max(R.non_nan(F.col("price"))).alias("high"),
        F.min("timestamp").alias("session_start"))
    out = sess.select("symbol", "session_start", (F.col("s.end") + F.expr("interval 1 microsecond")).alias("session_end"), "ticks",
                      (F.col("_sum") / F.col("ticks").cast("double")).alias("averagePrice"), "low", "high")
    sink = S.BatchFolderSink(f"{work}/out", {"sessions": lambda d: d})
    S.run_bounded(spark, lambda tr: [S.start(out, sink, f"{work}/checkpoint", trigger=tr)], f"{work}/control")
    return spark.read.parquet(f"{work}/out/sessions").select(
        "symbol", "session_start", "session_end", "ticks", "averagePrice", "low", "high")


def file_tick_stream_trends(spark: SparkSession, base: str) -> DataFrame:
    """The trend job fed by JSON-lines files dropped in a folder, on the payload clock.

    The stored topic is first written out as one text file per arrival minute
    (valid UTF-8 payloads without line breaks); the job reads the folder as a
    file stream, parses each line once, quarantines rejects and stores accepted
    ticks.  A second stream reads those and windows them on their own timestamp.
    """
    work = new_work_dir(spark, "file-tick-stream")
    msgs = read_table(spark, base, "tick_messages")
    text = F.col("msg_value").cast("string")
    lines = (msgs.where(F.col("msg_value").isNotNull() & F.is_valid_utf8(text) & ~text.rlike("[\\r\\n]"))
             .select(text.alias("value"),
                     F.date_format("arrival_ts", "yyyyMMddHHmm").alias("minute")))
    drop = f"{work}/drop"
    lines.repartition("minute").write.partitionBy("minute").mode("overwrite").text(drop)
    accepted, rejected = F.col("reason").isNull(), F.col("reason").isNotNull()
    sink = S.BatchFolderSink(f"{work}/parsed", {
        "ticks": lambda d: d.where(accepted).select("symbol", "price", "volume", "timestamp"),
        "quarantine": lambda d: d.where(rejected).select("payload", "reason")})
    with grouped_listing(spark):
        stream = spark.readStream.schema("value STRING").option("recursiveFileLookup", "true").text(drop)
        parsed = ingest.split_ticks(stream, keep=[], value_col="value").withColumn(
            "payload", F.when(rejected, F.col("payload")))
        S.run_bounded(spark, lambda tr: [S.start(parsed, sink, f"{work}/checkpoint/parse", trigger=tr)], None)

        stored, control = f"{work}/parsed/ticks", f"{work}/control"
        make_dirs(spark, stored)  # without any line nothing was written
        make_dirs(spark, control)
        fields = ["symbol", "price", "timestamp"]
        end = ingest.split_ticks(spark.readStream.schema("value STRING").text(control), keep=[], value_col="value")
        ticks = (spark.readStream.schema("symbol STRING, price DOUBLE, timestamp TIMESTAMP")
                 .option("recursiveFileLookup", "true").parquet(stored).unionByName(end.select(*fields))
                 .withWatermark("timestamp", REPLAY_DELAY).where(~is_end_of_input("timestamp", "symbol")))
        trends = S.trend_stream(ticks, clock="timestamp")
        t_sink = S.BatchFolderSink(f"{work}/out", {"trends": lambda d: d})
        S.run_bounded(spark, lambda tr: [S.start(trends, t_sink, f"{work}/checkpoint/trends", trigger=tr)],
                      control, marker_as_text=True)
    return spark.read.parquet(f"{work}/out/trends").select(*TREND_COLUMNS)

