"""Batch jobs and message texts on rows made up for the tests, with known results."""
import datetime as dt
import json
import math

import pytest

from tickforge.operators import ingest, lag, listings, messages, quality, windows
from tickforge.plans import jobs, streams, trend_table
from tickforge.schemas import MESSAGE
from tickforge.sources.messages import DEFAULT_TOPIC

DAY = dt.datetime(2026, 1, 5)
NINE = DAY + dt.timedelta(hours=9)
TREND = "symbol string, averagePrice double, isVolatilityAnomaly boolean, windowEndTimestamp long"
ARCHIVE = "tick_id long, symbol string, price double, volume int, event_ts timestamp, received_ts timestamp"
HOUR = 3_600_000


def ms(at):
    return int(at.replace(tzinfo=dt.timezone.utc).timestamp()) * 1000


def payloads(spark, *fields):
    rows = [(i, i % 2, DEFAULT_TOPIC, None, f if f is None or isinstance(f, bytes) else json.dumps(
        {"symbol": "A", "price": 1, "volume": 1, "timestamp": "2026-01-05T09:00:00Z"} | f).encode(),
        NINE + dt.timedelta(seconds=i)) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, MESSAGE)


@pytest.mark.parametrize("space", ["\n", "\t", " \r\n", "\x00"])
def test_white_space_around_numbers_is_trimmed(spark, space):
    table = payloads(spark, {"price": f"1.5{space}", "volume": f"12{space}"}, {"price": f"{space}-2e1", "volume": f"{space}7.9"})
    got = [(r.price, r.volume) for r in ingest.coerce_tick_fields(table).orderBy("msg_offset").collect()]
    assert got == [(1.5, 12), (-20.0, 7)]


def test_rejected_payloads_are_kept_with_their_text_and_reason(spark):
    table = payloads(spark, {"price": "x"}, None, b"", b"{oops", b"[1]", {"timestamp": "today"}, b'{"symbol":"A","volume":1,"timestamp":""}')
    got = [(r.msg_offset, r.payload, r.reason) for r in ingest.rejected_ticks(table).orderBy("msg_offset").collect()]
    assert [(i, why) for i, _, why in got] == [
        (1, "null value"), (2, "empty payload"), (3, "invalid JSON"), (4, "not a JSON object"), (5, "bad timestamp"),
        (6, "missing key: price")]
    assert got[2][1] == "{oops" and got[0][1] is None


def test_encoded_ticks_are_read_back_equal(spark):
    rows = [(1, "A b", 0.1, 5, NINE, NINE), (2, "é\"", 1e-7, -5, NINE + dt.timedelta(microseconds=7), NINE),
            (3, "C", math.nan, 1, NINE, NINE), (4, "C", math.inf, 1, NINE, NINE)]
    sent = messages.encode_ticks(spark.createDataFrame(rows, ARCHIVE)).collect()
    assert [(r.tick_id, bytes(r.key).decode()) for r in sent] == [(1, "A b"), (2, "é\"")]
    topic = spark.createDataFrame([(r.tick_id, 0, DEFAULT_TOPIC, r.key, r.value, NINE) for r in sent], MESSAGE)
    back = ingest.valid_ticks(topic).orderBy("msg_offset").collect()
    assert [(t.symbol, t.price, t.volume, t.timestamp) for t in back] == [r[1:5] for r in rows[:2]]


def test_console_lines(spark):
    rows = [("A", 1.0, True, 60_000), ("B", 1e-5, False, 0), ("C", 12345678.9, False, 1)]
    assert [r.line for r in messages.format_trends(spark.createDataFrame(rows, TREND).coalesce(1)).collect()] == [
        "AnalyzedTrend{symbol='A', averagePrice=1.0, isVolatilityAnomaly=true, windowEndTimestamp=60000}",
        "AnalyzedTrend{symbol='B', averagePrice=1.0E-5, isVolatilityAnomaly=false, windowEndTimestamp=0}",
        "AnalyzedTrend{symbol='C', averagePrice=1.23456789E7, isVolatilityAnomaly=false, windowEndTimestamp=1}"]


def test_volatility_of_a_window(spark):
    rows = [(i, s, p, 1, NINE, NINE) for i, (s, p) in enumerate(
        [("A", 100.0), ("A", 102.0), ("B", 100.0), ("B", 103.0), ("C", 0.0), ("D", -1.0), ("E", math.nan), ("E", 5.0)])]
    got = {r.symbol: (r.volatility, r.isVolatilityAnomaly) for r in windows.window_volatility(
        spark.createDataFrame(rows, ARCHIVE)).collect()}
    assert got == {"A": (0.02, False), "B": (0.03, True), "C": (None, True), "D": (0.0, False), "E": (0.0, False)}


def test_the_topic_is_read_as_text(spark, tmp_path):
    payloads(spark, {}, b"\xff", None).write.parquet(f"{tmp_path}/tick_messages.parquet")
    rows = streams.read_tick_stream(spark, str(tmp_path)).orderBy("msg_offset").collect()
    assert [(r.msg_partition, r.msg_offset, r.arrival_ts) for r in rows] == [
        (i % 2, i, NINE + dt.timedelta(seconds=i)) for i in range(3)]
    assert json.loads(rows[0].value)["symbol"] == "A" and [r.value for r in rows[1:]] == ["�", None]


def trends(spark, *rows):
    return spark.createDataFrame([(s, float(a), False, w) for s, a, w in rows], TREND)


def table_rows(spark, path):
    return sorted((r.symbol, r.averagePrice, r.windowEndTimestamp) for r in trend_table.read_trend_table(spark, path).collect())


def test_a_backfill_replaces_all_windows_of_its_span(spark, tmp_path):
    path = str(tmp_path / "trends")
    old = [("A", 1, HOUR), ("A", 1, 2 * HOUR), ("B", 1, 2 * HOUR + 5), ("A", 1, 3 * HOUR + 9), ("A", 1, 9 * HOUR)]
    trend_table.create_trend_table(trends(spark, *old), path)
    for _ in range(2):  # a second run leaves the same table
        trend_table.merge_trends(spark, trends(spark, ("A", 2, 2 * HOUR), ("A", 2, 5 * HOUR)), path, replace="windows")
        # the third and fourth hour had old trends and have no new ones
        assert table_rows(spark, path) == [("A", 1.0, HOUR), ("A", 1.0, 9 * HOUR), ("A", 2.0, 2 * HOUR), ("A", 2.0, 5 * HOUR)]


def test_a_merge_replaces_rows_by_symbol_and_window(spark, tmp_path):
    path = str(tmp_path / "trends")
    trend_table.create_trend_table(trends(spark, ("A", 1, HOUR), ("A", 3, HOUR), ("B", 1, HOUR), ("B", 1, 9 * HOUR)), path)
    trend_table.merge_trends(spark, trends(spark, ("A", 2, HOUR), ("C", 2, 4 * HOUR)), path)
    assert table_rows(spark, path) == [("A", 2.0, HOUR), ("B", 1.0, HOUR), ("B", 1.0, 9 * HOUR), ("C", 2.0, 4 * HOUR)]


def test_every_key_of_a_published_topic_keeps_its_order(spark, tmp_path):
    rows = [(i, "HOT" if i % 3 else f"S{i % 7}", 1.0 + i, 1, NINE + dt.timedelta(seconds=i * 37 % 101), NINE) for i in range(400)]
    spark.createDataFrame(rows, ARCHIVE).repartition(5).write.parquet(f"{tmp_path}/tick_archive.parquet")
    assert jobs.tick_feed_publish(spark, str(tmp_path), str(tmp_path / "topic")).count() == 400
    folders, times = {}, {r[0]: (r[4], r[0]) for r in rows}
    for file in sorted((tmp_path / "topic").rglob("part-*.parquet"), key=lambda f: f.name):
        for r in spark.read.parquet(str(file)).collect():
            folders.setdefault(bytes(r.key), []).append((file.parent.name, times[r.tick_id]))
    assert sum(len(v) for v in folders.values()) == 400
    for seen in folders.values():
        assert len({folder for folder, _ in seen}) == 1 and seen == sorted(seen)


def test_flagged_minutes_of_a_day_cover_all_ticks(spark):
    rows = [(1, "A", 100.0, 1, NINE, NINE), (2, "A", math.inf, 1, NINE, NINE), (3, "A", 101.0, 2, NINE + dt.timedelta(minutes=5), NINE),
            (4, "B", math.nan, 2, NINE, NINE)]
    listed = spark.createDataFrame([("A", " Firm ", "xn", "usd")], "symbol string, name string, exchange string, currency string")
    got = [tuple(r) for r in listings.daily_symbol_summary(spark.createDataFrame(rows, ARCHIVE), listed).collect()]
    assert got == [("A", DAY.date(), 2, 3, 100.0, 101.0, 100.0, 101.0, 1, "Firm", "XN", "USD")]


def test_bars(spark):
    at = [NINE + dt.timedelta(seconds=s) for s in (30, 10, 10, 59, 60)]
    rows = [(9 - i, "A", p, 10, t, t) for i, (p, t) in enumerate(zip([5.0, 7.0, 6.0, 1.0, 2.0], at))]
    rows.append((20, "A", math.nan, 10, NINE, NINE))
    got = sorted(tuple(r) for r in windows.minute_ohlcv_bars(spark.createDataFrame(rows, ARCHIVE)).collect())
    assert got == [("A", NINE, 6.0, 7.0, 1.0, 1.0, 40, 4), ("A", at[4], 2.0, 2.0, 2.0, 2.0, 10, 1)]


def test_offset_gaps_and_out_of_order_ticks(spark):
    def row(offset, part, sent, at):
        tick = {"symbol": "A", "price": 1, "volume": 1, "timestamp": (NINE + dt.timedelta(minutes=sent)).isoformat() + "Z"}
        return offset, part, "t", None, json.dumps(tick).encode(), NINE + dt.timedelta(minutes=at)
    table = spark.createDataFrame([row(3, 0, 0, 1), row(4, 0, 5, 6), row(4, 0, 5, 6), row(9, 0, 2, 7), row(1, 1, 6, 8)], MESSAGE)
    gaps = [(r.msg_partition, r.min_offset, r.max_offset, r.records, r.missing, r.redelivered)
            for r in quality.partition_offset_gaps(table).orderBy("msg_partition").collect()]
    assert gaps == [(0, 3, 9, 3, 4, 1), (1, 1, 1, 1, 0, 0)]
    behind = lag.out_of_order_ticks(table)
    assert [r.msg_offset for r in behind.collect()] == [9]
    assert "Broadcast" not in behind._jdf.queryExecution().executedPlan().toString()  # minutes and symbols grow with the ticks


def arrivals(spark, *rows):
    """Messages of symbols, with payload and arrival times in seconds after nine."""
    return spark.createDataFrame([
        (i, 0, DEFAULT_TOPIC, symbol.encode(), json.dumps({
            "symbol": symbol, "price": 1, "volume": 1,
            "timestamp": (NINE + dt.timedelta(seconds=sent)).isoformat() + "Z"}).encode(),
         NINE + dt.timedelta(seconds=arrived)) for i, (symbol, sent, arrived) in enumerate(rows)], MESSAGE)


def test_late_ticks_missed_their_window(spark):
    table = arrivals(spark, ("A", 10, 59), ("A", 59, 60), ("A", 60, 60), ("A", 0, 185))
    late = lambda delay: [(r.msg_offset, r.lag_ms, r.event_window_end - ms(NINE), r.arrival_window_end - ms(NINE))
                          for r in lag.late_tick_report(table, delay).orderBy("msg_offset").collect()]
    assert late(0) == [(1, 1000, 60_000, 120_000), (3, 185_000, 60_000, 240_000)]
    assert late(120_000) == [(3, 185_000, 60_000, 240_000)]
    assert late(120_001) == []


def test_lags_of_an_hour(spark):
    table = arrivals(spark, ("A", 10, 8), ("B", 0, 60), ("A", 30, 31), ("A", 3599, 3601))
    got = [(r.ticks, r.mean_lag_ms, r.min_lag_ms, r.max_lag_ms, r.early, r.late_minute)
           for r in lag.arrival_lag_stats(table).orderBy("hour_start").collect()]
    assert got == [(3, pytest.approx(59_000 / 3), -2000, 60_000, 1, 1), (1, 2000.0, 2000, 2000, 0, 0)]


def test_silent_minutes_lie_between_ticks(spark):
    table = arrivals(spark, ("A", 0, 5), ("A", 0, 50), ("A", 0, 185), ("A", 0, 245), ("B", 0, 0), ("a", 0, 600))
    got = {(r.symbol, r.windowEndTimestamp - ms(NINE)) for r in quality.silent_symbol_minutes(table).collect()}
    assert got == {("A", 120_000), ("A", 180_000)}


def test_repeated_payloads(spark):
    once = arrivals(spark, ("A", 0, 1), ("A", 0, 2), ("B", 0, 3), ("A", 5, 4))
    table = once.union(once.where("msg_offset in (1, 2)"))
    got = {(r.key_text, r.copies, r.positions, r.first_arrival, r.last_arrival)
           for r in quality.duplicate_messages(table).collect()}
    second = lambda n: NINE + dt.timedelta(seconds=n)
    assert got == {("A", 3, 2, second(1), second(2)), ("B", 2, 1, second(3), second(3))}
