"""Per-symbol series against brute-force Python versions on small built rows."""
import datetime as dt
import math
import random

import pytest

from tickforge.operators import series


def test_compound_example(spark):
    ret = spark.createDataFrame([(1, "AAPL", 0.01), (2, "AAPL", -0.01), (3, "AAPL", 0.005),
                                 (4, "ZZZ", 0.5), (5, "AAPL", None), (6, "AAPL", -1.0), (7, "AAPL", 0.3)],
                                "seq BIGINT, symbol STRING, ret DOUBLE")
    lst = spark.createDataFrame([("AAPL", 150.0)], "symbol STRING, open_price DOUBLE")
    out = {r.seq: r.price for r in series.compound_prices(ret, lst, seq_block=2).collect()}
    assert out[1] == pytest.approx(151.5) and out[2] == pytest.approx(149.985)
    assert out[3] == pytest.approx(150.734925) and out[5] == pytest.approx(150.734925)
    assert out[6] == 0.0 and out[7] == 0.0 and out[4] is None


def _archive(spark, n=600, symbols=("AAA", "BBB", "HOT")):
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        sym = "HOT" if rnd.random() < 0.5 else rnd.choice(symbols)
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 900))
        rows.append((i, sym, round(rnd.uniform(90, 110), 4), 100, ts, ts))
    rows.append((n, "AAA", float("nan"), 1, rows[0][4], rows[0][4]))
    return spark.createDataFrame(rows, "tick_id BIGINT, symbol STRING, price DOUBLE, volume INT, "
                                       "event_ts TIMESTAMP, received_ts TIMESTAMP"), rows


def _ordered(rows):
    by = {}
    for r in rows:
        if math.isfinite(r[2]):
            by.setdefault(r[1], []).append(r)
    return {k: sorted(v, key=lambda r: (r[4], r[0])) for k, v in by.items()}


def test_returns_and_rolling_match_brute_force(spark):
    df, rows = _archive(spark)
    got = {r.tick_id: r for r in series.tick_returns_from_prices(df).collect()}
    roll = {r.tick_id: r for r in series.rolling_volatility(df, n=5).collect()}
    for sym, seq in _ordered(rows).items():
        rets = []
        for i, r in enumerate(seq):
            prev = seq[i - 1][2] if i else None
            ret = r[2] / prev - 1 if prev else None
            rets.append(ret)
            assert got[r[0]].prev_price == prev
            if ret is None:
                assert got[r[0]].ret is None and r[0] not in roll
                continue
            assert got[r[0]].ret == pytest.approx(ret, rel=1e-12)
            window = [x for x in rets[max(0, i - 4):i + 1] if x is not None]
            assert roll[r[0]].n_returns == len(window)
            if len(window) >= 2:
                m = sum(window) / len(window)
                sd = math.sqrt(sum((x - m) ** 2 for x in window) / (len(window) - 1))
                assert roll[r[0]].rolling_std == pytest.approx(sd, rel=1e-9)


@pytest.mark.parametrize("alpha", [0.1, 0.9, 1.0])  # 0.9 cuts the hot symbol into several pieces
def test_ewma_matches_brute_force(spark, alpha):
    df, rows = _archive(spark)
    got = {r.tick_id: r.ewma for r in series.ewma_price(df, alpha=alpha).collect()}
    for sym, seq in _ordered(rows).items():
        e = None
        for r in seq:
            e = r[2] if e is None else alpha * r[2] + (1 - alpha) * e
            assert got[r[0]] == pytest.approx(e, rel=1e-9)
