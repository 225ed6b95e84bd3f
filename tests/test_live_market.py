"""Jobs that compare ticks and trends with earlier ones, across restarts, against plain Python passes.

All messages are made up for the tests.
"""
import datetime as dt
import json
import math
import random

import pytest

from tickforge.operators import ingest
from tickforge.plans import live_market as L
from tickforge.plans import streams
from tickforge.schemas import MESSAGE, TREND_COLUMNS
from tickforge.sources import messages as M

START = dt.datetime(2026, 1, 5, 9, 0, 0)


def message(part, offset, at, symbol, price, sent=None):
    tick = {"symbol": symbol, "price": price, "volume": 1, "timestamp": (sent or at).isoformat() + "Z"}
    return offset, part, M.DEFAULT_TOPIC, None, json.dumps(tick).encode(), at


def write_topic(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE).repartition(3).write.parquet(f"{folder}/tick_messages.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    """An hour of ticks with quiet stretches, odd prices, late payload times, copies and damaged payloads."""
    rnd, rows = random.Random(8), []
    for i in range(500):
        at = START + dt.timedelta(seconds=rnd.choice([rnd.randint(0, 3600), rnd.randint(0, 300), rnd.randint(2000, 2300)]))
        price = rnd.choice([100, 100, 101, 101.5, 103.5] * 5 + ["NaN", 0, -2, "Infinity", 1e-3])
        sent = at - dt.timedelta(seconds=rnd.choice([0, 1, 30, 70, 400]))
        rows.append(message(i % 3, i, at, rnd.choice(["AAA", "AAA", "BBB", "bbb", "QQ"]), price, sent))
    rows += rows[:20] + [(900 + i, 1, M.DEFAULT_TOPIC, None, b"{broken", START) for i in range(3)]
    return write_topic(spark, tmp_path_factory.mktemp("market"), rows)


@pytest.fixture(scope="module")
def ticks(spark, topic):
    return ingest.valid_ticks(spark.read.parquet(f"{topic}/tick_messages.parquet")).collect()


def minute_end(at):
    return (int(at.replace(tzinfo=dt.timezone.utc).timestamp()) // 60 + 1) * 60_000


def trend(prices):
    """Average, flag and volatility of a window."""
    seen = [p for p in prices if p == p]
    if not seen or min(seen) < 0:
        return sum(prices) / len(prices), False, None
    if min(seen) == 0:
        return sum(prices) / len(prices), True, math.inf
    size = (max(seen) - min(seen)) / min(seen)
    return sum(prices) / len(prices), size > 0.02, size


def trends(ticks, clock="arrival_ts"):
    """Trend of every symbol's windows in time order."""
    windows = {}
    for t in ticks:
        windows.setdefault((t.symbol, minute_end(t[clock])), []).append(t.price)
    return {key: trend(windows[key]) for key in sorted(windows)}


def same(got, want):
    """Equal rows in any order, up to the rounding of sums."""
    def text(row):
        return tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in row)
    assert sorted(map(text, got)) == sorted(map(text, want))


def test_price_jumps_match_a_pass_over_the_ticks(spark, topic, ticks):
    known, want = trends(ticks), []
    for t in ticks:
        before = [a for (s, end), (a, _, _) in known.items() if s == t.symbol and end < minute_end(t.arrival_ts)]
        if before and math.isfinite(before[-1]) and before[-1] > 0 and math.isfinite(t.price):
            change = (t.price - before[-1]) / before[-1]
            if abs(change) > 0.02:
                want.append((t.msg_partition, t.msg_offset, t.arrival_ts, t.symbol, t.price, before[-1], change))
    assert len(want) > 50
    same(L.price_jump_alert_stream(spark, topic).collect(), want)


def test_averages_are_not_broadcast(spark):
    ticks = spark.createDataFrame([(0, 1, START, "A", 103.0, 60_000)],
                                  "msg_partition INT, msg_offset LONG, arrival_ts TIMESTAMP, symbol STRING, price DOUBLE, windowEndTimestamp LONG")
    averages = spark.createDataFrame([("A", 60_000, 100.0)], "symbol STRING, windowEndTimestamp LONG, average_before DOUBLE")
    jumps = L.price_jumps(ticks, averages)
    assert [r.change for r in jumps.collect()] == [0.03]
    assert "Broadcast" not in jumps._jdf.queryExecution().executedPlan().toString()


def incidents(ticks, quiet_ms=300_000):
    rows = []
    for (symbol, end), (_, flag, size) in trends(ticks).items():
        if flag and rows and rows[-1][0] == symbol and end - rows[-1][2] < quiet_ms:
            rows[-1][2:] = [end, rows[-1][3] + 1, max(rows[-1][4], size)]
        elif flag:
            rows.append([symbol, end, end, 1, size])
    return rows


def test_incidents_match_a_pass_over_the_alerts(spark, topic, ticks):
    want = incidents(ticks)
    assert max(r[3] for r in want) > 2 and len(want) > 6
    same(L.alert_incident_stream(spark, topic).collect(), want)


def test_each_incident_is_notified_once(spark, topic, ticks, tmp_path):
    sent, failed = [], []

    def notify(rows):
        found = [(r.symbol, r.first_window_end) for r in rows.collect()]
        if found and not failed:
            failed.append(True)
            raise OSError("notification service not reachable")
        sent.extend(found)

    streams.replay_in_order(spark, topic, str(tmp_path), lambda raw, tr: L.start_alert_incidents(
        spark, raw, str(tmp_path), trigger=tr, publish=notify), stretches=7, retries=1)
    assert failed and sorted(sent) == sorted((s, first) for s, first, *_ in incidents(ticks))


def test_breadth_matches_a_pass_over_the_trends(spark, topic, ticks):
    want, last = {}, {}
    for (symbol, end), (average, flag, _) in trends(ticks).items():
        row = want.setdefault(end, [end, 0, 0, 0, 0])
        before = last.get(symbol, math.nan)
        moved = average - before if math.isfinite(average) and math.isfinite(before) else 0
        row[1] += 1
        row[2] += moved > 1e-9 * abs(before)
        row[3] += -moved > 1e-9 * abs(before)
        row[4] += flag
        last[symbol] = average
    same(L.market_breadth_stream(spark, topic).collect(), want.values())


def event_time(ticks, delay_s=0):
    """Ticks in time and late ticks by arrival minute, one arrival minute after the other."""
    kept, late, mark = [], {}, None
    for minute in sorted({minute_end(t.arrival_ts) for t in ticks}):
        now = [t for t in ticks if minute_end(t.arrival_ts) == minute]
        for t in now:
            if mark is not None and minute_end(t.timestamp) <= mark.replace(tzinfo=dt.timezone.utc).timestamp() * 1000:
                late[minute] = late.get(minute, 0) + 1
            else:
                kept.append(t)
        mark = max([t.timestamp - dt.timedelta(seconds=delay_s) for t in now] + [mark] * (mark is not None))
    return kept, late


@pytest.mark.parametrize("delay_s, stretches", [(0, 1), (0, 5), (90, 4)])
def test_event_time_trends_leave_out_late_ticks(spark, topic, ticks, tmp_path, delay_s, stretches):
    work = str(tmp_path)
    streams.replay_in_order(spark, topic, work, lambda raw, tr: L.start_event_time_trends(
        spark, raw, work, delay_ms=1000 * delay_s, trigger=tr), stretches=stretches)
    kept, late = event_time(ticks, delay_s)
    assert sum(late.values()) > 20
    same(spark.read.parquet(f"{work}/trends").select(*TREND_COLUMNS).collect(),
         [(s, a, f, end) for (s, end), (a, f, _) in trends(kept, "timestamp").items()])
    counted = spark.read.parquet(f"{work}/late").groupBy("minute").sum("late_ticks").collect()
    assert {r[0]: r[1] for r in counted} == late


def test_late_ticks_of_a_worked_example(spark, tmp_path):
    def at(minute, second):
        return START + dt.timedelta(minutes=minute, seconds=second)
    # the watermark is 9:00:50 during the second minute and 9:02:05 during the third
    rows = [message(0, 0, at(0, 50), "A", 10, at(0, 50)), message(0, 1, at(1, 1), "A", 20, at(0, 10)),
            message(0, 2, at(1, 2), "A", 30, at(2, 5)), message(0, 3, at(1, 3), "A", 40, at(0, 20)),
            message(0, 4, at(2, 1), "A", 50, at(1, 59)), message(0, 5, at(2, 2), "A", 60, at(2, 0))]
    base = write_topic(spark, tmp_path, rows)
    got = L.event_time_trend_stream(spark, base).collect()
    nine = minute_end(START)
    same(got, [("A", (10 + 20 + 40) / 3, True, nine), ("A", 45.0, True, nine + 120_000)])


def test_trend_messages_give_back_their_trends(spark, topic, ticks):
    rows = L.trend_topic_publish(spark, topic, topic="out").collect()
    assert {(r.topic, r.key) for r in rows} == {("out", None)}
    for r in rows:
        sent = json.loads(r.value)
        assert list(sent) == TREND_COLUMNS
        assert all(str(sent[c]).lower() == str(r[c]).lower().replace("inf", "infinity") for c in TREND_COLUMNS)
    same([[r[c] for c in TREND_COLUMNS] for r in rows], [(s, a, f, end) for (s, end), (a, f, _) in trends(ticks).items()])


def test_a_trend_that_cannot_be_encoded_is_an_error(spark):
    from tickforge.operators.messages import trend_messages
    good, bad = ("A", 1.5, True, 60_000), ("A", None, True, 60_000)
    schema = "symbol STRING, averagePrice DOUBLE, isVolatilityAnomaly BOOLEAN, windowEndTimestamp BIGINT"
    assert trend_messages(spark.createDataFrame([good], schema), "t").count() == 1
    with pytest.raises(Exception, match="cannot be encoded"):
        trend_messages(spark.createDataFrame([good, bad], schema), "t").collect()


def test_a_live_topic_loses_no_tick_of_a_partition_that_lags(spark, tmp_path):
    import time
    folder, work = str(tmp_path / "topic"), str(tmp_path / "work")

    def put(part, at, n):
        rows = [message(part, i, at, "AAA", 100 + i) for i in range(n)]
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(folder)

    def trends_written(n):
        for _ in range(600):
            try:
                rows = streams._decoded_trends(spark, f"{work}/out/messages").collect()
            except Exception:  # nothing is written before the first batch
                rows = []
            if len(rows) >= n:
                return [r.averagePrice for r in rows]
            time.sleep(0.2)

    put(0, START, 10)
    raw = M.read_message_table_stream(spark, folder, topic=None)
    queries = streams.start_trend_pipeline(spark, raw, work, duration="2 seconds", trigger={"processingTime": "300 milliseconds"})
    try:
        assert trends_written(1) == [104.5]  # closes although no further message comes
        put(1, START - dt.timedelta(hours=1), 7)
        assert sorted(trends_written(2)) == [103.0, 104.5]
    finally:
        for q in queries:
            q.stop()


def test_minute_bars_are_the_same_after_restarts(spark, topic, ticks):
    bars = {}
    for t in sorted(ticks, key=lambda t: (t.arrival_ts, t.msg_partition, t.msg_offset)):
        if math.isfinite(t.price):
            bars.setdefault((t.symbol, minute_end(t.arrival_ts)), []).append(t)
    want = sorted((s, end, b[0].price, max(t.price for t in b), min(t.price for t in b), b[-1].price,
                   sum(t.volume for t in b), len(b)) for (s, end), b in bars.items())
    got = sorted((r.symbol, minute_end(r.window_start), r.open, r.high, r.low, r.close, r.volume, r.ticks)
                 for r in L.minute_bars_stream(spark, topic).collect())
    assert got == want
