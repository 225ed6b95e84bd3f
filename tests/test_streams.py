"""Streaming jobs over topics stored in several files, with stops, restarts and failures.

All messages are made up for the tests.
"""
import datetime as dt
import json
import random

import pytest

from tickforge.operators import ingest, windows
from tickforge.plans import streams
from tickforge.schemas import MESSAGE, TREND_COLUMNS
from tickforge.sources import messages as M

START = dt.datetime(2026, 1, 5, 9, 0, 0)


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    """A topic in three files, one per log partition, whose clocks lie hours apart; with late copies."""
    rnd = random.Random(5)
    base = str(tmp_path_factory.mktemp("topic"))
    rows = []
    for part in (2, 0, 1):  # the file read first holds the newest messages
        rows.append([])
        for i in range(60):
            at = START + dt.timedelta(hours=3 * part, seconds=7 * i)
            tick = {"symbol": rnd.choice(["AAA", "BBB"]), "price": rnd.choice([100, 101, 104.5]), "volume": 1,
                    "timestamp": (at - dt.timedelta(seconds=rnd.randint(0, 600))).isoformat() + "Z"}
            if i == 11:
                tick |= {"symbol": "ODD", "price": "NaN"}
            value = b"{broken" if i % 20 == 7 else json.dumps(tick).encode()
            rows[-1].append((i, part, M.DEFAULT_TOPIC, None, value, at))
    rows[2] += rows[0][:5]  # redelivered much later
    for part in rows:
        spark.createDataFrame(part, MESSAGE).coalesce(1).write.mode("append").parquet(f"{base}/tick_messages.parquet")
    return base


def _plain(row):
    """The row's values, with NaN as a text so that it equals itself."""
    return tuple("NaN" if v != v else v for v in row)


def _rows(df, columns=TREND_COLUMNS):
    return sorted(map(_plain, df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def expected(spark, topic):
    ticks = ingest.valid_ticks(spark.read.parquet(f"{topic}/tick_messages.parquet"))
    return _rows(windows.market_trends(ticks, clock="arrival_ts"))


@pytest.mark.parametrize("job", [streams.market_trend_stream, streams.resume_trend_stream,
                                 streams.exactly_once_trend_files,
                                 lambda s, b: streams.idle_close_trend_stream(s, b, files_per_batch=1)],
                         ids=["one batch", "restarts", "files", "idle close over several batches"])
def test_trend_jobs_equal_the_batch_result(spark, topic, expected, job):
    assert _rows(job(spark, topic)) == expected


def test_alerts_are_the_flagged_trends(spark, topic, expected):
    alerts = _rows(streams.trend_alert_stream(spark, topic), ["symbol", "averagePrice", "windowEndTimestamp"])
    assert alerts and alerts == [(s, a, w) for s, a, flag, w in expected if flag]


def test_sliding_windows_equal_the_batch_result(spark, topic):
    from pyspark.sql import functions as F
    ticks = ingest.valid_ticks(spark.read.parquet(f"{topic}/tick_messages.parquet"))
    five = ticks.groupBy("symbol", F.window("arrival_ts", "5 minutes", "1 minute").alias("w")).agg(
        F.avg("price").alias("a")).select("symbol", F.round("a", 9), F.unix_millis("w.end"))
    got = streams.sliding_window_trends(spark, topic).select("symbol", F.round("averagePrice", 9), "windowEndTimestamp")
    assert sorted(map(_plain, got.collect()), key=repr) == sorted(map(_plain, five.collect()), key=repr)


def test_a_batch_that_fails_after_writing_leaves_each_trend_once(spark, topic, expected):
    calls = []

    def broker(messages):
        assert messages.columns[:2] == ["key", "value"] and messages.where("key IS NOT NULL").isEmpty()
        calls.append(messages.count())
        if len(calls) == 2:
            assert calls[1] > 0  # the failed batch has written trends
            raise OSError("broker not reachable")

    assert _rows(streams.exactly_once_trend_files(spark, topic, publish=broker)) == expected
    assert sum(calls) == len(expected) + calls[1]  # only the failed batch was sent again


def test_windows_close_before_the_end_of_input(spark, topic):
    sent = []
    streams.exactly_once_trend_files(spark, topic, publish=lambda m: sent.append(m.count()))
    assert sum(n > 0 for n in sent) > 2


def test_redelivered_positions_come_once(spark, topic):
    position = ["topic", "msg_partition", "msg_offset"]
    got = _rows(streams.dedupe_redelivered_messages(spark, topic, files_per_batch=1), position)
    assert got == sorted(((M.DEFAULT_TOPIC, p, i) for p in range(3) for i in range(60)), key=repr)
    landed = _rows(streams.land_ticks_to_archive(spark, topic, files_per_batch=1), position[1:])
    assert landed == sorted(((p, i) for p in range(3) for i in range(60) if i % 20 != 7), key=repr)


def test_latest_prices_survive_restarts(spark, topic):
    ticks = ingest.valid_ticks(spark.read.parquet(f"{topic}/tick_messages.parquet")).collect()
    want = {}
    for t in sorted(ticks, key=lambda t: (t.timestamp, t.arrival_ts, t.msg_partition, t.msg_offset)):
        want[t.symbol] = (t.symbol, t.price, t.timestamp, want.get(t.symbol, (0,) * 4)[3] + 1)
    got = _rows(streams.latest_price_per_symbol(spark, topic), ["symbol", "price", "timestamp", "ticks"])
    assert got == sorted(map(_plain, want.values()), key=repr)


def test_running_statistics_survive_restarts(spark, topic):
    ticks = ingest.valid_ticks(spark.read.parquet(f"{topic}/tick_messages.parquet")).collect()
    got = streams.cumulative_symbol_stats(spark, topic).where("symbol != 'ODD'").collect()
    ends = set()
    for r in got:
        seen = [t.price for t in ticks
                if t.symbol == r.symbol and t.arrival_ts.timestamp() * 1000 < r.windowEndTimestamp]
        assert (r.ticks_to_date, r.low_to_date, r.high_to_date) == (len(seen), min(seen), max(seen))
        assert r.average_to_date == pytest.approx(sum(seen) / len(seen))
        ends.add((r.symbol, r.windowEndTimestamp))
    assert len(ends) == len(got) > 0


def test_symbols_of_a_minute_share_their_window_states(spark, tmp_path):
    from tickforge.streaming import jobs as S
    tick = {"price": 1, "volume": 1, "timestamp": START.isoformat() + "Z"}
    rows = [(i, 0, M.DEFAULT_TOPIC, None, json.dumps(tick | {"symbol": f"S{i}"}).encode(), START) for i in range(60)]
    spark.createDataFrame(rows, MESSAGE).write.parquet(str(tmp_path / "topic"))
    trends = S.idle_close_trends(S.accepted_ticks(M.read_message_table_stream(spark, str(tmp_path / "topic"))), catching_up=True)
    q = S.start(trends, lambda d, n: d.count(), str(tmp_path / "c"), trigger={"once": True})
    q.awaitTermination()
    assert 0 < S._state_rows(q) <= 4


def test_a_run_cut_short_raises(spark, topic, tmp_path):
    from tickforge.streaming import jobs as S
    raw = M.read_message_table_stream(spark, f"{topic}/tick_messages.parquet")
    with pytest.raises(TimeoutError):
        S.run_bounded(spark, lambda tr: [S.start(raw, lambda d, n: __import__("time").sleep(5),
                                                 str(tmp_path / "c"), trigger=tr)], None, timeout_s=1)


def test_broker_options():
    assert M.kafka_sink_options("b:1") == {"kafka.bootstrap.servers": "b:1", "topic": "analyzed_market_trends",
                                           "kafka.linger.ms": "100"}


def test_lines_of_files_are_parsed_once(spark, topic, monkeypatch):
    """Trends and quarantine come from one pass over the files."""
    started, start = [], streams.S.start

    def noted(*args, **kwargs):
        started.append(start(*args, **kwargs))
        return started[-1]

    monkeypatch.setattr(streams.S, "start", noted)
    messages = spark.read.parquet(f"{topic}/tick_messages.parquet")
    got = _rows(streams.file_tick_stream_trends(spark, topic))
    assert got == _rows(windows.market_trends(ingest.valid_ticks(messages), clock="timestamp"))
    read = [s["numInputRows"] for q in started for p in q.recentProgress for s in p["sources"] if "/drop" in s["description"]]
    assert sum(read) == messages.count()


def test_files_without_any_line_give_no_trends(spark, tmp_path):
    spark.createDataFrame([], MESSAGE).write.parquet(f"{tmp_path}/tick_messages.parquet")
    assert streams.file_tick_stream_trends(spark, str(tmp_path)).count() == 0
