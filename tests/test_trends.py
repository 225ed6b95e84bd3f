"""Window statistics, the anomaly flag, window bounds and number rendering."""
import datetime as dt
import math
import random

import pytest

from tickforge.functions.text import double_text
from tickforge.operators import windows

INF = float("inf")
NAN = float("nan")
WINDOW_CASES = [
    ("w01", [150], 150.0, False), ("w02", [300, 300, 300], 300.0, False),
    ("w03", [100, 102], 101.0, False), ("w04", [100, 102.01], 101.005, True),
    ("w05", [103, 100], 101.5, True), ("w06", [100, 103, 100], 101.0, True),
    ("w07", [1, 1.02], 1.01, True), ("w08", [0, 100], 50.0, True), ("w09", [0], 0.0, True),
    ("w10", [-5, -1], -3.0, False), ("w11", [-1, 100], 49.5, False),
    ("w12", [100, NAN, 101], NAN, False), ("w13", [100, NAN, 103], NAN, True),
    ("w14", [NAN], NAN, False), ("w15", [100, INF], INF, True), ("w16", [-INF, 100], -INF, False),
]


def _ticks(spark, rows):
    return spark.createDataFrame(rows, "symbol STRING, price DOUBLE, volume INT, event_ts TIMESTAMP, tick_id BIGINT")


def test_window_cases(spark):
    rows, tid = [], 0
    for i, (cid, prices, _, _) in enumerate(WINDOW_CASES):
        for j, p in enumerate(prices):
            tid += 1
            rows.append((cid, float(p), 100, dt.datetime(2024, 1, 1, i, 0, j), tid))
    out = {r.symbol: r for r in windows.market_trends(_ticks(spark, rows)).collect()}
    for cid, _, avg, flag in WINDOW_CASES:
        r = out[cid]
        if math.isnan(avg):
            assert math.isnan(r.averagePrice), cid
        else:
            assert r.averagePrice == pytest.approx(avg, rel=1e-12), cid
        assert r.isVolatilityAnomaly is flag, cid


@pytest.mark.parametrize("clock,end_ms", [
    (dt.datetime(2024, 1, 1, 0, 0, 0), 1704067260000),
    (dt.datetime(2024, 1, 1, 0, 0, 59, 999000), 1704067260000),
    (dt.datetime(2024, 1, 1, 0, 1, 0), 1704067320000),
])
def test_window_end(spark, clock, end_ms):
    r = windows.market_trends(_ticks(spark, [("A", 1.0, 1, clock, 1)])).collect()[0]
    assert r.windowEndTimestamp == end_ms


def test_order_and_partitioning_do_not_change_flags(spark):
    rnd = random.Random(5)
    rows = [("S%d" % (i % 3), 100 + rnd.random() * 5, 1, dt.datetime(2024, 1, 1, 0, i % 4, i % 60), i)
            for i in range(400)]
    a = windows.market_trends(_ticks(spark, rows)).select("symbol", "windowEndTimestamp", "isVolatilityAnomaly")
    rnd.shuffle(rows)
    b = windows.market_trends(_ticks(spark, rows).repartition(7)).select(
        "symbol", "windowEndTimestamp", "isVolatilityAnomaly")
    assert sorted(a.collect()) == sorted(b.collect())


def _java_text(x: float) -> str:
    """Shortest round-trip digits laid out as the JVM prints doubles (reference helper)."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    r = repr(abs(x))
    mant, _, e = r.partition("e")
    exp = int(e) if e else 0
    ip, _, fp = mant.partition(".")
    digits = (ip + fp).lstrip("0")
    exp += len(ip.lstrip("0")) - 1 if ip.strip("0") else -(len(fp) - len(fp.lstrip("0")) + 1)
    digits = digits.rstrip("0") or "0"
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            whole = digits[:exp + 1].ljust(exp + 1, "0")
            frac = digits[exp + 1:] or "0"
            return f"{sign}{whole}.{frac}"
        return f"{sign}0.{'0' * (-exp - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def test_double_text_matches_shortest_repr(spark):
    rnd = random.Random(11)
    vals = [150.0, 150.25, 1.5e7, 1e-4, 0.001, 0.1 + 0.2, 2.82879384806159e17, 1e23, 9999999.999,
            1e7, 123456789.0, -0.0, 0.0, NAN, INF, -INF, 412.3456783333333, 1 / 3, -2.5e-5]
    vals += [rnd.uniform(-1e9, 1e9) for _ in range(300)] + [rnd.uniform(0, 1000) / 7 for _ in range(300)]
    vals += [round(rnd.uniform(1, 5000), 6) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in vals], "x DOUBLE")
    got = [r[0] for r in df.select(double_text(df.x)).collect()]
    assert got == [_java_text(v) for v in vals]
