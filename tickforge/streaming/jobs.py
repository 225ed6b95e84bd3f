"""Structured Streaming jobs over the tick topic.

Building blocks:

* ``trend_stream``        - the original job's aggregation: accepted ticks per
  symbol and one-minute window of a clock, emitted once when the watermark
  passes the window end (append mode).  Partial aggregation happens before the
  state store, so state is four numbers per open window.
* ``idle_close_trends``   - the same trends closed by a processing-time
  timeout, so a window is emitted even when the source goes quiet.
* ``BatchFolderSink``     - ``foreachBatch`` writer that overwrites a folder
  named by the batch id: a retried or replayed batch rewrites its own output,
  so the folder holds every row exactly once.
* ``run_bounded``         - drive queries over a stored stretch of the topic to
  the end: process what is there, append the end-of-input record, and wait
  until every window has been emitted.
* ``run_in_order``        - the same for a topic staged in arrival order: the job
  is stopped after each stretch and restarted from its checkpoint.
* ``run_idle_close``      - catch up with the stored input, then let timeouts
  close the windows.

The registered replays in ``tickforge.plans.streams`` wire these to stored
tables; with a broker use ``sources.messages.read_kafka_stream`` instead.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.functions import trend_rules as R
from tickforge.operators import ingest
from tickforge.operators.windows import trends_from_stats
from tickforge.sources.messages import (DEFAULT_TOPIC, END_OF_INPUT_POSITION, end_of_input_record, is_end_of_input,
                                        make_dirs, move_into)

ONE_MINUTE = "1 minute"
#: Column of the reading clock.
READ_AT = "read_at"


def accepted_ticks(raw: DataFrame, keep: list[str] | None = None, topic: str = DEFAULT_TOPIC,
                   event_clock_delay: str | None = None) -> DataFrame:
    """Parsed, accepted ticks of one topic from a (watermarked) message stream.

    With ``event_clock_delay`` a watermark on the payload ``timestamp`` is
    set right after parsing, before the topic filter, so the end-of-input
    record still moves it.
    """
    keep = keep if keep is not None else ["topic", "msg_partition", "msg_offset", "arrival_ts"]
    parsed = ingest.parse_payloads(raw, keep)
    clock = "arrival_ts"
    if event_clock_delay is not None:
        parsed = parsed.withWatermark("timestamp", event_clock_delay)
        clock = "timestamp"
    return parsed.where(F.col("reason").isNull() & (F.col("topic") == topic)
                        & ~is_end_of_input(clock))


def with_reading_clock(spark: SparkSession, raw: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages with ``read_at``, the wall clock of the micro-batch that reads them, as a watermarked column.

    An empty message a second keeps the clock going while the topic is quiet, so that
    windows close on time.  Parsing rejects it.
    """
    beat = spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(
        F.lit(END_OF_INPUT_POSITION).cast("long").alias("msg_offset"), F.lit(END_OF_INPUT_POSITION).alias("msg_partition"),
        F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("msg_key"),
        F.lit(None).cast("binary").alias("msg_value"), F.col("timestamp").alias("arrival_ts"))
    return raw.unionByName(beat).withColumn(READ_AT, F.current_timestamp()).withWatermark(READ_AT, "0 seconds")


def trend_stream(ticks: DataFrame, clock: str = "arrival_ts", duration: str = ONE_MINUTE,
                 slide: str | None = None, threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """Trend rows of a watermarked tick stream (append mode emits closed windows)."""
    w = F.window(F.col(clock), duration, slide) if slide else F.window(F.col(clock), duration)
    stats = (ticks.groupBy("symbol", w.alias("window"))
             .agg(*R.window_aggregates("price", None))
             .select("symbol", F.col("window.end").alias("window_end"), "ticks", "price_sum", "low", "high"))
    return trends_from_stats(stats, threshold)


def window_stats_stream(ticks: DataFrame, clock: str = "arrival_ts", duration: str = ONE_MINUTE) -> DataFrame:
    """Per symbol and closed window: end in ms, ticks, price_sum, low, high."""
    stats = ticks.groupBy("symbol", F.window(F.col(clock), duration).alias("window")).agg(
        *R.window_aggregates("price", None))
    return stats.select("symbol", F.unix_millis("window.end").alias("windowEndTimestamp"),
                        "ticks", "price_sum", "low", "high")


_STATS = ["symbol", "windowEndTimestamp", "ticks", "price_sum", "low", "high"]
_STATS_SCHEMA = ("symbol STRING, windowEndTimestamp BIGINT, ticks BIGINT, price_sum DOUBLE, "
                 "low DOUBLE, high DOUBLE")
_STATE_SCHEMA = ("symbol ARRAY<STRING>, ticks ARRAY<BIGINT>, price_sum ARRAY<DOUBLE>, "
                 "low ARRAY<DOUBLE>, high ARRAY<DOUBLE>")


def _symbol_stats(symbol, ticks, price_sum, low, high) -> tuple:
    """Rows of one window added up by symbol.  NaN stays in a sum and never becomes a low or high."""
    import numpy as np
    import pandas as pd
    code, names = pd.factorize(np.asarray(symbol, dtype=object))
    lows, highs = np.full(len(names), np.nan), np.full(len(names), np.nan)
    np.fmin.at(lows, code, low)
    np.fmax.at(highs, code, high)
    count = np.zeros(len(names), dtype="int64")
    np.add.at(count, code, ticks)
    return names, count, np.bincount(code, weights=price_sum, minlength=len(names)), lows, highs


def idle_close_trends(ticks: DataFrame, clock: str = "arrival_ts", grace_ms: int = 1000,
                      idle_ms: int = 1000, threshold: float = R.DEFAULT_THRESHOLD,
                      catching_up: bool = False, groups: int = 4) -> DataFrame:
    """Trends closed by a processing-time timeout instead of the watermark.

    State is count, sum, low and high of each symbol and window.  The symbols of a
    window are dealt to ``groups`` groups, each with one state and one timeout: with one
    for every symbol, most of the time would go into calls for a tick or two.  The timeout
    fires ``grace_ms`` after the window end on the processing clock, or
    ``idle_ms`` after the group's last tick when the window end has already passed
    (a replay of old data), and the window is emitted once and forgotten,
    whether or not more ticks arrive.

    A job that reads a backlog over several micro-batches may see a window's
    next tick long after the timeout.  Run it with ``catching_up`` until the
    backlog is read: timeouts are then only set anew.  Restarted from the same
    checkpoint without it, the job closes the windows it has collected.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    end = F.unix_millis(F.window(F.col(clock), ONE_MINUTE).getField("end"))
    keyed = ticks.select("symbol", end.alias("windowEndTimestamp"), "price",
                         F.pmod(F.xxhash64("symbol"), F.lit(groups)).alias("_group"))

    def close_windows(key, pdfs, state):
        import numpy as np
        import pandas as pd
        end_ms = int(key[0])
        if state.hasTimedOut and not catching_up:
            stats = pd.DataFrame(dict(zip(("symbol", "ticks", "price_sum", "low", "high"), state.get)))
            state.remove()
            yield stats.assign(windowEndTimestamp=end_ms)[_STATS]
            return
        if state.hasTimedOut:
            state.setTimeoutDuration(idle_ms)
        else:
            rows = [tuple(state.get)] if state.exists else []
            for pdf in pdfs:
                price = pdf["price"].to_numpy(dtype="float64", na_value=np.nan)
                rows.append((pdf["symbol"].to_numpy(dtype=object), np.ones(len(pdf), dtype="int64"), price, price, price))
            stats = _symbol_stats(*(np.concatenate([np.asarray(c, dtype=kind) for c in column]) for column, kind in zip(
                zip(*rows), (object, "int64", "float64", "float64", "float64"))))
            state.update(tuple(column.tolist() for column in stats))
            state.setTimeoutDuration(max(end_ms + grace_ms - state.getCurrentProcessingTimeMs(), idle_ms))

    stats = keyed.groupBy("windowEndTimestamp", "_group").applyInPandasWithState(
        close_windows, _STATS_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout)
    # pandas hands a NaN over as null; a window's sum itself is never null
    stats = stats.withColumn("price_sum", F.coalesce("price_sum", F.lit(float("nan"))))
    return trends_from_stats(stats, threshold)


class BatchFolderSink:
    """``foreachBatch`` writer: each batch overwrites ``{root}/batch_id=N``.

    The micro-batch is persisted once and every output function reads the
    same rows, so, for example, the JSON messages and the console lines of a
    trend batch always agree.  ``publish`` is called last with the same rows,
    for a target that cannot be overwritten, such as a broker: a repeated batch
    reaches it again.
    """

    def __init__(self, root: str, outputs: dict[str, Callable[[DataFrame], DataFrame]],
                 fmt: str = "parquet", console: Callable[[DataFrame, int], None] | None = None,
                 publish: Callable[[DataFrame], None] | None = None):
        self.root = root.rstrip("/")
        self.outputs = outputs
        self.fmt = fmt
        self.console = console
        self.publish = publish

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for name, fn in self.outputs.items():
                out = fn(df)
                path = f"{self.root}/{name}/batch_id={batch_id}"
                out.write.mode("overwrite").format(self.fmt).save(path)
            if self.console is not None:
                self.console(df, batch_id)
            if self.publish is not None:
                self.publish(df)
        finally:
            df.unpersist()


def start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append",
          name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def _state_rows(q: StreamingQuery) -> int:
    prog = q.lastProgress
    if not prog:
        return 0
    return sum(op.get("numRowsTotal", 0) for op in prog.get("stateOperators", []))


def _waiting(timeout_s: float | None) -> Iterator[None]:
    """Endless turns of a waiting loop; past ``timeout_s`` an error, so that no partial result passes for a whole one."""
    began = time.time()
    while timeout_s is None or time.time() - began < timeout_s:
        yield
    raise TimeoutError(f"the stream has not reached the end of its input after {timeout_s} s")


def _run_available(start_fn: Callable[[dict], list[StreamingQuery]], timeout_s: float | None) -> list[StreamingQuery]:
    queries = start_fn({"availableNow": True})
    try:
        for q in queries:
            for _ in _waiting(timeout_s):
                if q.awaitTermination(1):  # raises what the query failed with
                    break
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return queries


def run_bounded(spark: SparkSession, start_fn: Callable[[dict], list[StreamingQuery]],
                marker_folder: str | None, timeout_s: float | None = None, marker_as_text: bool = False) -> None:
    """Run queries over stored input to the end.

    ``start_fn(trigger)`` starts the job's queries on their checkpoints.  A
    ``Trigger.AvailableNow`` round processes everything stored.  Then the
    end-of-input record is appended to ``marker_folder`` (one of the
    sources' folders), which moves the watermark past every open window; a
    processing-time round runs until that record is processed and the
    following no-data batch has emitted and evicted every open window.
    """
    _run_available(start_fn, timeout_s)
    if marker_folder is None:
        return
    end_of_input_record(spark, marker_folder, as_text=marker_as_text)
    queries = start_fn({"processingTime": "200 milliseconds"})
    try:
        for _ in _waiting(timeout_s):
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            done = True
            for q in queries:
                progs = q.recentProgress
                fed = [i for i, p in enumerate(progs) if p.get("numInputRows", 0) > 0]
                closing = bool(fed and progs[fed[-1]].get("stateOperators"))
                if not fed or closing and (len(progs) <= fed[-1] + 1 or _state_rows(q) != 0):
                    done = False
            if done:
                break
            time.sleep(0.2)
    finally:
        for q in queries:
            q.stop()


def run_in_order(spark: SparkSession, stretches: list[str], source: str,
                 start_fn: Callable[[dict], list[StreamingQuery]], marker_folder: str | None,
                 timeout_s: float | None = None, retries: int = 0) -> None:
    """Feed a job one stretch of its topic after the other, then the end of input.

    ``stretches`` are folders of consecutive arrival times (see
    ``sources.messages.stage_in_order``).  Each is moved into ``source``, the
    folder that the job watches, and the job runs until it has read it and
    stops.  The next run resumes from the checkpoint, open windows included.  A
    run that fails is started again up to ``retries`` times.  A job that never
    drops its state has no windows to close and takes no ``marker_folder``.
    """
    for folder in stretches:
        move_into(spark, folder, source)
        for left in range(retries, -1, -1):
            try:
                _run_available(start_fn, timeout_s)
                break
            except StreamingQueryException:
                if left == 0:
                    raise
    if marker_folder is not None:
        run_bounded(spark, start_fn, marker_folder, timeout_s)


def _is_idle(q: StreamingQuery) -> bool:
    """Whether the query has looked for input and found none."""
    if q.exception() is not None:
        raise q.exception()
    prog = q.lastProgress
    return prog is not None and prog["numInputRows"] == 0 and not q.status["isDataAvailable"]


def run_idle_close(spark: SparkSession, start_fn: Callable[[bool], StreamingQuery], marker_folder: str,
                   timeout_s: float | None = None) -> None:
    """Run a job whose windows close on timeouts over stored input.

    ``start_fn(catching_up)`` starts it on its checkpoint.  The first run reads
    everything stored and closes nothing.  The second is woken by the
    end-of-input record, as a live job is by its next message, and runs until
    the timeouts have closed every window.
    """
    for catching_up in (True, False):
        if not catching_up:
            end_of_input_record(spark, marker_folder)
        q = start_fn(catching_up)
        try:
            woken = catching_up
            for _ in _waiting(timeout_s):
                woken = woken or any(p["numInputRows"] > 0 for p in q.recentProgress)
                if _is_idle(q) and woken and (catching_up or _state_rows(q) == 0):
                    break
                time.sleep(0.2)
        finally:
            q.stop()


def marker_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream over the (initially empty) folder that receives the end-of-input record."""
    make_dirs(spark, folder)
    return spark.readStream.schema(schema).parquet(folder)


def not_marker(df: DataFrame, clock: str = "arrival_ts") -> DataFrame:
    """Drop the end-of-input record (see ``sources.messages.end_of_input_record``)."""
    return df.where(~is_end_of_input(clock))
