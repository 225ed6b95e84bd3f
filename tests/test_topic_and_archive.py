"""New topic layouts, trend versions and the cleaned archive on rows made up for the tests."""
import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from tickforge.operators import quality, topic_layout, windows
from tickforge.plans import jobs
from tickforge.schemas import MESSAGE

START = dt.datetime(2026, 1, 5, 9, 0, 0)


def records(seed, n, keys):
    rnd = random.Random(seed)
    for i in range(n):
        key = rnd.choices(keys, [3 ** -(j % 9) for j in range(len(keys))])[0]
        yield i, i % 3, "t", key, f"v{i}".encode(), START + dt.timedelta(seconds=rnd.randint(0, 400))


@pytest.mark.parametrize("n, partitions, keys", [
    (900, None, [b"HOT", None, *(f"k{i}".encode() for i in range(60))]), (900, 7, [f"k{i}".encode() for i in range(300)]),
    (400, 5, [b"one"]), (300, 4, [None]), (5, 3, [b"a", b"b"]), (0, 3, [None])])
def test_records_are_dealt_evenly(spark, n, partitions, keys):
    rows = list(records(n, n, keys))
    table = spark.createDataFrame(rows + rows[:9], MESSAGE)
    got = topic_layout.split_hot_keys(table, partitions).collect()
    p = partitions or 3
    assert sorted((r.msg_partition, r.msg_offset) for r in got) == sorted((r[1], r[0]) for r in rows)
    loads, of_key, offsets = Counter(r.new_partition for r in got), defaultdict(set), defaultdict(list)
    assert set(loads) <= set(range(p)) and max(loads.values(), default=0) <= math.ceil(1.1 * n / p)
    sizes = Counter(r[3] for r in rows)
    for r in sorted(got, key=lambda r: (r.arrival_ts, r.topic, r.msg_partition, r.msg_offset)):
        assert r.hot == (r.msg_key is not None and sizes[r.msg_key] > 0.1 * n / p)
        assert r.msg_value == f"v{r.msg_offset}".encode()
        if r.msg_key is not None and not r.hot:
            of_key[bytes(r.msg_key)].add(r.new_partition)
        offsets[r.new_partition].append(r.new_offset)
    assert all(len(parts) == 1 for parts in of_key.values())
    assert all(numbers == list(range(len(numbers))) for numbers in offsets.values())


def test_quotas_fill_up_the_lowest():
    assert topic_layout.even_quotas([5, 0, 2], 5) == [0, 4, 1]
    assert topic_layout.even_quotas([0, 0, 0], 7) == [3, 2, 2]
    assert topic_layout.even_quotas([9, 1], 0) == [0, 0]


def test_the_new_layout_is_written(spark, data_dir, tmp_path):
    base, out = f"{data_dir}/sf0.001", str(tmp_path / "topic")
    rows = jobs.split_hot_symbols(spark, base, topic_dir=out)
    written = spark.read.parquet(out)
    before = spark.read.parquet(f"{base}/tick_messages.parquet").dropDuplicates(topic_layout.POSITION)
    assert rows.count() == before.count()
    columns = [*topic_layout.POSITION, "msg_key", "msg_value"]
    assert written.select(columns).exceptAll(before.select(columns)).count() == 0


def test_revisions_of_a_worked_example(spark):
    def at(minute, second=0):
        return START + dt.timedelta(minutes=minute, seconds=second)
    rows = [("A", 100.0, at(0, 5), at(0, 6)), ("A", 102.0, at(0, 59), at(0, 59)),  # known when the minute ends
            ("A", 103.0, at(0, 30), at(4, 2)), ("A", math.nan, at(0, 31), at(4, 59)),  # known together
            ("A", 90.0, at(0, 1), at(9)), ("A", 5.0, at(2, 0), at(1, 58)), ("a", 7.0, at(0), at(0))]
    ticks = spark.createDataFrame(rows, "symbol string, price double, timestamp timestamp, arrival_ts timestamp")
    end = int(START.replace(tzinfo=dt.timezone.utc).timestamp()) * 1000 + 60_000
    got = sorted(map(str, map(tuple, windows.trend_revisions(ticks).collect())))
    assert got == sorted(map(str, [
        ("A", end, 1, end, 2, 101.0, False), ("A", end, 2, end + 240_000, 4, math.nan, True),
        ("A", end, 3, end + 540_000, 5, math.nan, True), ("A", end + 120_000, 1, end + 120_000, 1, 5.0, False),
        ("a", end, 1, end, 1, 7.0, False)]))


def test_last_revisions_are_the_trends(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    ticks = jobs.valid_ticks(spark, base)
    rows = jobs.trend_revisions(spark, base).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r.revision):
        before = last.get((r.symbol, r.windowEndTimestamp))
        assert r.revision == (before.revision + 1 if before else 1)
        assert before is None or (r.ticks > before.ticks and r.known_from > before.known_from)
        last[r.symbol, r.windowEndTimestamp] = r
    want = {(t.symbol, t.windowEndTimestamp): t for t in windows.market_trends(ticks, "timestamp").collect()}
    assert last.keys() == want.keys() and sum(r.ticks for r in last.values()) == ticks.count()
    for key, t in want.items():
        assert last[key].isVolatilityAnomaly == t.isVolatilityAnomaly
        assert last[key].averagePrice == pytest.approx(t.averagePrice, nan_ok=True)


def test_copies_in_the_archive_are_reduced(spark):
    day, later = START, START + dt.timedelta(hours=5)
    nan, wide = math.nan, "ＡＢ"
    rows = [(5, "ab", 1.5, 10, day, later), (3, " AB\t", 1.5, 10, day, day), (4, wide, 1.5, 10, day, later),
            (6, "AB", 1.5, 11, day, day), (7, "AB", nan, 1, day, day), (8, "ab", nan, 1, day, later),
            (9, "AB", -0.0, 1, day, later), (10, "AB", 0.0, 1, day, day), (11, "ß", -1.0, 1, later, later)]
    schema = "tick_id long, symbol string, price double, volume int, event_ts timestamp, received_ts timestamp"
    for order in (rows, rows[::-1]):
        got = sorted(map(tuple, quality.clean_archive(spark.createDataFrame(order, schema)).collect()))
        assert str(got) == str([(3, "AB", 1.5, 10, day, day, 3), (6, "AB", 1.5, 11, day, day, 1), (7, "AB", nan, 1, day, day, 2),
                                (9, "AB", -0.0, 1, day, later, 2), (11, "SS", -1.0, 1, later, later, 1)])


def test_the_cleaned_archive_keeps_every_tick(spark, data_dir, tmp_path):
    base, table = f"{data_dir}/sf0.001", str(tmp_path / "clean")
    rows = jobs.clean_tick_archive(spark, base, table)
    assert rows.agg({"copies": "sum"}).first()[0] == spark.read.parquet(f"{base}/tick_archive.parquet").count()
    assert "day" in spark.read.parquet(table).columns
