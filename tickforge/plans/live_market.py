"""Streaming jobs that compare a symbol's ticks and trends with earlier ones.

Each ``start_*`` function starts a job on a message stream, live or replayed, and writes
below ``work``.  What a job remembers, such as every symbol's last average, is a few rows a
symbol in a ``CarriedTable`` beside its checkpoint, so a job that is stopped or fails goes
on where it was.  Outputs have one folder for each micro-batch, which a repeated batch
overwrites.  The functions taking ``(spark, base)`` replay the stored topic in arrival
order, with several restarts, and return what the job has written.

Ticks are reduced to one row for each symbol and minute before anything is sorted or
compared, so a symbol with a large part of all ticks costs no more than another one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions import trend_rules as R
from tickforge.functions.timestamps import minute_end_millis
from tickforge.operators import ingest, messages
from tickforge.operators.windows import minute_ohlcv_bars, trends_from_stats
from tickforge.plans.streams import ARRIVAL_DELAY, replay_in_order, start_quarantine
from tickforge.schemas import TREND_COLUMNS
from tickforge.session import new_work_dir
from tickforge.sources.messages import (DEFAULT_SERVERS, DEFAULT_TOPIC, TREND_TOPIC, is_end_of_input, kafka_sink_options,
                                        write_kafka)
from tickforge.streaming import jobs as S
from tickforge.streaming.carried import CarriedTable

END = "windowEndTimestamp"


def _last(value: Column | str) -> Column:
    """The value in the symbol's window before."""
    return F.lag(value).over(Window.partitionBy("symbol").orderBy(END))


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != float("inf"))


def _publish(rows: DataFrame, publish: Callable[[DataFrame], None] | None) -> None:
    if publish is not None:
        publish(rows)


# --- price jumps ---------------------------------------------------------------

def price_jumps(ticks: DataFrame, averages: DataFrame, threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """Ticks whose price is over ``threshold`` away from ``average_before`` of their symbol and minute.

    A price or average that is not finite, or an average that is not positive, gives no row.
    There may be nearly as many averages as ticks, so neither side is broadcast.
    """
    change = (F.col("price") - F.col("average_before")) / F.col("average_before")
    both = ticks.join(averages.select("symbol", END, "average_before").hint("merge"), ["symbol", END])
    return (both.where(_finite(F.col("price")) & _finite(F.col("average_before")) & (F.col("average_before") > 0))
            .withColumn("change", change).where(F.abs("change") > threshold)
            .select("msg_partition", "msg_offset", "arrival_ts", "symbol", "price", "average_before", "change"))


def start_price_jump_alerts(spark: SparkSession, raw: DataFrame, work: str, threshold: float = R.DEFAULT_THRESHOLD,
                            trigger: dict | None = None, publish: Callable[[DataFrame], None] | None = None):
    """Alert on ticks far from their symbol's last minute average, in the micro-batch that reads them.

    The average is that of the latest minute before the tick's own in which the symbol had
    ticks.  The job carries the count and sum of each symbol's two newest minutes: the newest
    may go on in the next batch, and its ticks are compared with the one before.
    """
    ticks = S.accepted_ticks(raw).withColumn(END, minute_end_millis(F.col("arrival_ts")))
    carried = CarriedTable(spark, f"{work}/checkpoint/minutes", f"symbol STRING, {END} BIGINT, ticks BIGINT, price_sum DOUBLE")

    def alert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new = batch.groupBy("symbol", END).agg(F.count("*").alias("ticks"), F.sum("price").alias("price_sum"))
        minutes = carried.before(batch_id).unionByName(new).groupBy("symbol", END).agg(
            F.sum("ticks").alias("ticks"), F.sum("price_sum").alias("price_sum"))
        average = R.average(F.col("price_sum"), F.col("ticks"))
        minutes = minutes.withColumn("average_before", _last(average)).persist()
        alerts = price_jumps(batch, minutes, threshold)
        alerts.write.mode("overwrite").parquet(f"{work}/alerts/batch_id={batch_id}")
        newest = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc(END)))
        carried.save(minutes.withColumn("_newest", newest).where("_newest <= 2"), batch_id)
        _publish(alerts, publish)
        minutes.unpersist()
        batch.unpersist()

    return [S.start(ticks, alert, f"{work}/checkpoint/query", trigger=trigger)]


def price_jump_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on single ticks over 2% away from their symbol's last minute average."""
    work = new_work_dir(spark, "price-jumps")
    replay_in_order(spark, base, work, lambda raw, tr: start_price_jump_alerts(spark, raw, work, trigger=tr), closes=False)
    return spark.read.parquet(f"{work}/alerts").drop("batch_id")


# --- incidents -----------------------------------------------------------------

INCIDENT = "symbol STRING, first_window_end BIGINT, last_window_end BIGINT, alerts BIGINT, peak_volatility DOUBLE"


def join_incidents(rows: DataFrame, quiet_ms: int) -> DataFrame:
    """Incidents that follow each other within less than ``quiet_ms``, joined into one.

    A single alert is an incident of its own to begin with.  ``known`` tells whether any part
    of the result was marked so.
    """
    order = Window.partitionBy("symbol").orderBy("first_window_end")
    pause = F.col("first_window_end") - F.lag("last_window_end").over(order)
    parted = rows.withColumn("_new", (pause.isNull() | (pause >= quiet_ms)).cast("int"))
    return parted.withColumn("_number", F.sum("_new").over(order)).groupBy("symbol", "_number").agg(
        F.min("first_window_end").alias("first_window_end"), F.max("last_window_end").alias("last_window_end"),
        F.sum("alerts").alias("alerts"), F.max("peak_volatility").alias("peak_volatility"),
        F.max("known").alias("known")).drop("_number")


def start_alert_incidents(spark: SparkSession, raw: DataFrame, work: str, quiet_ms: int = 300_000,
                          trigger: dict | None = None, publish: Callable[[DataFrame], None] | None = None):
    """Join each symbol's anomalous minutes into incidents and notify once when one opens.

    An incident ends when ``quiet_ms`` have passed without another alert of its symbol; it is
    then written to ``incidents``.  Open ones are carried.  Those that open in a batch go to
    ``opened`` and to ``publish``, with what is known of them by then.
    """
    stats = S.window_stats_stream(S.accepted_ticks(raw.withWatermark("arrival_ts", ARRIVAL_DELAY)))
    open_ones = CarriedTable(spark, f"{work}/checkpoint/open", INCIDENT)
    low, high = F.col("low"), F.col("high")
    volatility = F.when(low == 0, float("inf")).otherwise(R.relative_range(low, high))

    def follow(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        alerts = batch.where(R.anomaly_flag(low, high)).select(
            "symbol", F.col(END).alias("first_window_end"), F.col(END).alias("last_window_end"),
            F.lit(1).cast("long").alias("alerts"), volatility.alias("peak_volatility"), F.lit(False).alias("known"))
        rows = join_incidents(open_ones.before(batch_id).withColumn("known", F.lit(True)).unionByName(alerts), quiet_ms).persist()
        opened = rows.where("not known").drop("known")
        opened.write.mode("overwrite").parquet(f"{work}/opened/batch_id={batch_id}")
        now = batch.agg(F.max(END)).first()[0] or 0  # every window up to here has closed
        over = F.lit(now) - F.col("last_window_end") >= quiet_ms
        rows.where(over).drop("known").write.mode("overwrite").parquet(f"{work}/incidents/batch_id={batch_id}")
        open_ones.save(rows.where(~over), batch_id)
        _publish(opened, publish)
        rows.unpersist()
        batch.unpersist()

    return [S.start(stats, follow, f"{work}/checkpoint/query", trigger=trigger)]


def read_incidents(spark: SparkSession, work: str) -> DataFrame:
    """All incidents of a job, those still open included."""
    over = spark.read.schema(INCIDENT).parquet(f"{work}/incidents").drop("batch_id")
    return over.unionByName(CarriedTable(spark, f"{work}/checkpoint/open", INCIDENT).before())


def alert_incident_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's runs of anomalous minutes, parted by five quiet minutes or more."""
    work = new_work_dir(spark, "alert-incidents")
    replay_in_order(spark, base, work, lambda raw, tr: start_alert_incidents(spark, raw, work, trigger=tr))
    return read_incidents(spark, work)


# --- market breadth ------------------------------------------------------------

def market_breadth(trends: DataFrame) -> DataFrame:
    """Per minute, the symbols with a trend and how many are rising, falling and flagged.

    A trend is compared with the symbol's one before, from which it must differ by more than
    a billionth.  Rows without a flag are earlier trends that are only compared with.
    """
    before, now = F.col("_before"), F.col("averagePrice")
    rows = trends.withColumn("_before", _last("averagePrice")).where(F.col("isVolatilityAnomaly").isNotNull())
    known, least = _finite(before) & _finite(now), F.abs(before) * 1e-9
    return rows.groupBy(END).agg(
        F.count("*").alias("symbols"), F.count_if(known & (now - before > least)).alias("rising"),
        F.count_if(known & (before - now > least)).alias("falling"), F.count_if("isVolatilityAnomaly").alias("flagged"))


def start_market_breadth(spark: SparkSession, raw: DataFrame, work: str, trigger: dict | None = None):
    """Write each closed minute's breadth; the job carries every symbol's last average."""
    stats = S.window_stats_stream(S.accepted_ticks(raw.withWatermark("arrival_ts", ARRIVAL_DELAY)))
    last = CarriedTable(spark, f"{work}/checkpoint/last", f"symbol STRING, averagePrice DOUBLE, {END} BIGINT")

    def count(batch: DataFrame, batch_id: int) -> None:
        earlier = last.before(batch_id).withColumn("isVolatilityAnomaly", F.lit(None).cast("boolean"))
        rows = trends_from_stats(batch).unionByName(earlier).persist()
        market_breadth(rows).write.mode("overwrite").parquet(f"{work}/breadth/batch_id={batch_id}")
        newest = rows.groupBy("symbol").agg(F.max_by("averagePrice", END).alias("averagePrice"), F.max(END).alias(END))
        last.save(newest, batch_id)
        rows.unpersist()

    return [S.start(stats, count, f"{work}/checkpoint/query", trigger=trigger)]


def market_breadth_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per minute, how many symbols are rising, falling and anomalous."""
    work = new_work_dir(spark, "market-breadth")
    replay_in_order(spark, base, work, lambda raw, tr: start_market_breadth(spark, raw, work, tr))
    return spark.read.parquet(f"{work}/breadth").drop("batch_id")


# --- price bars ------------------------------------------------------------------

def start_minute_bars(raw: DataFrame, work: str, delay: str = ARRIVAL_DELAY, trigger: dict | None = None):
    """Write each symbol's price bar once its arrival minute has closed.

    Ticks of one instant are ordered by their log position.  An open bar is a few numbers of state,
    which a restart finds in the checkpoint.
    """
    ticks = S.accepted_ticks(raw.withWatermark("arrival_ts", delay)).withColumn(
        "position", F.struct("topic", "msg_partition", "msg_offset"))
    sink = S.BatchFolderSink(f"{work}/out", {"bars": lambda d: d})
    return [S.start(minute_ohlcv_bars(ticks, "arrival_ts", "position"), sink, f"{work}/checkpoint", trigger=trigger)]


def minute_bars_stream(spark: SparkSession, base: str) -> DataFrame:
    """Open, high, low and close price and volume per symbol and arrival minute."""
    work = new_work_dir(spark, "minute-bars")
    replay_in_order(spark, base, work, lambda raw, tr: start_minute_bars(raw, work, trigger=tr))
    return spark.read.parquet(f"{work}/out/bars").drop("batch_id")


# --- trends on the payload clock -----------------------------------------------

MINUTE_MS = 60_000
STATS = f"symbol STRING, {END} BIGINT, ticks BIGINT, price_sum DOUBLE, low DOUBLE, high DOUBLE"


def watermarks(minutes: DataFrame, delay_ms: int) -> DataFrame:
    """``watermark`` in force while each arrival minute is read: the latest payload time before it, less the delay.

    ``minutes`` has the greatest payload time, ``latest`` in microseconds, of every arrival minute.
    """
    earlier = Window.partitionBy(F.lit(0)).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    return minutes.withColumn("before", F.max("latest").over(earlier)).withColumn(
        "watermark", F.col("before") - delay_ms * 1000)


def start_event_time_trends(spark: SparkSession, raw: DataFrame, work: str, delay_ms: int = 0,
                            threshold: float = R.DEFAULT_THRESHOLD, trigger: dict | None = None):
    """Trends on the ticks' own time, with a watermark that moves once for each arrival minute.

    A tick is late when its window had ended by the watermark in force when the reading of
    its arrival minute began.  Late ticks are left out and counted by arrival minute in
    ``late``.  The watermark thus depends on the messages alone and not on how they are cut
    into micro-batches: a batch may hold many minutes or a part of one.  It works out the
    watermark of each from one row a minute and carries the newest minute's, which may go on.
    A window is written once, when the watermark of a new minute has passed its end.

    Messages have to come in order of their arrival minutes.  One of an earlier minute is
    judged by the watermark of the newest minute known by then.
    """
    kept = ["topic", "msg_offset", "arrival_ts"]
    ticks = ingest.parse_payloads(raw, kept).where(F.col("reason").isNull() & (F.col("topic") == DEFAULT_TOPIC))
    clock = CarriedTable(spark, f"{work}/checkpoint/clock", "minute BIGINT, latest BIGINT")
    windows = CarriedTable(spark, f"{work}/checkpoint/windows", STATS)
    merged = [F.sum("ticks").alias("ticks"), F.sum("price_sum").alias("price_sum"), F.min("low").alias("low"),
              F.max("high").alias("high")]

    def close(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy("symbol", minute_end_millis(F.col("timestamp")).alias(END),
                              minute_end_millis(F.col("arrival_ts")).alias("minute"),
                              is_end_of_input("arrival_ts").alias("ended")).agg(
            *R.window_aggregates("price", None), F.max(F.unix_micros("timestamp")).alias("latest")).persist()
        ended = not parts.where("ended").isEmpty()
        parts = parts.where("not ended")
        known = clock.before(batch_id)
        floor = known.agg(F.max("minute")).first()[0] or 0
        parts = parts.withColumn("minute", F.greatest("minute", F.lit(floor)))
        minutes = parts.select("minute", "latest").unionByName(known).groupBy("minute").agg(F.max("latest").alias("latest"))
        minutes = watermarks(minutes, delay_ms).persist()
        judged = parts.join(minutes.select("minute", "watermark"), "minute").withColumn(
            "late", F.coalesce(F.col(END) * 1000 <= F.col("watermark"), F.lit(False)))
        (judged.where("late").groupBy("minute").agg(F.sum("ticks").alias("late_ticks"))
         .write.mode("overwrite").parquet(f"{work}/late/batch_id={batch_id}"))
        stats = windows.before(batch_id)
        stats = stats.unionByName(judged.where("not late").select(stats.columns)).groupBy("symbol", END).agg(*merged).persist()
        newest = minutes.orderBy(F.desc("minute")).first()
        passed = newest.watermark if newest is not None and newest.watermark is not None else -1
        done = F.lit(ended) | (F.col(END) * 1000 <= passed)
        trends_from_stats(stats.where(done), threshold).write.mode("overwrite").parquet(f"{work}/trends/batch_id={batch_id}")
        windows.save(stats.where(~done), batch_id)
        carry = [] if newest is None else [(newest.minute, newest.latest)]
        if newest is not None and newest.before is not None:
            carry.append((newest.minute - MINUTE_MS, newest.before))
        clock.save(spark.createDataFrame(carry, clock.schema), batch_id)
        for rows in (stats, minutes):
            rows.unpersist()

    return [S.start(ticks, close, f"{work}/checkpoint/query", trigger=trigger)]


def event_time_trend_stream(spark: SparkSession, base: str) -> DataFrame:
    """Trends on the payload clock without the ticks that came after their window had closed."""
    work = new_work_dir(spark, "event-time-trends")
    replay_in_order(spark, base, work, lambda raw, tr: start_event_time_trends(spark, raw, work, trigger=tr))
    return spark.read.parquet(f"{work}/trends").select(*TREND_COLUMNS)


# --- trends to a broker --------------------------------------------------------

def start_trend_topic(spark: SparkSession, raw: DataFrame, work: str, topic: str = TREND_TOPIC,
                      send: Callable[[DataFrame], None] | None = None, trigger: dict | None = None):
    """Write every trend as a message for ``topic``, and send the messages of each batch with ``send``.

    A trend that its message would not give back exactly stops the job with an error.  The
    messages are also kept below ``work``; rejected payloads go to its quarantine.  After a
    failure a broker can get a batch twice, and never misses one.
    """
    trends = S.trend_stream(S.accepted_ticks(raw.withWatermark("arrival_ts", ARRIVAL_DELAY)))
    sink = S.BatchFolderSink(f"{work}/out", {"messages": lambda rows: messages.trend_messages(rows, topic)},
                             publish=send and (lambda rows: send(messages.trend_messages(rows, topic))))
    return [S.start(trends, sink, f"{work}/checkpoint/trends", trigger=trigger),
            start_quarantine(raw, work, trigger)]


def trend_topic_publish(spark: SparkSession, base: str, servers: str = DEFAULT_SERVERS, topic: str = TREND_TOPIC,
                        linger_ms: int = 100, broker: bool = False) -> DataFrame:
    """The trend stream as messages on an output topic, one for each trend.

    With ``broker`` they are sent to ``servers``, where a message may wait ``linger_ms`` to be
    sent with others.  Without, the result shows what would be sent.
    """
    work = new_work_dir(spark, "trend-topic")
    options = kafka_sink_options(servers, topic, linger_ms)
    send = (lambda rows: write_kafka(rows, options)) if broker else None
    replay_in_order(spark, base, work, lambda raw, tr: start_trend_topic(spark, raw, work, topic, send, tr))
    return spark.read.parquet(f"{work}/out/messages").drop("batch_id")
