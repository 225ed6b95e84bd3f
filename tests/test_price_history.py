"""Studies of stored prices against plain Python passes.  All ticks and listings are made up for the tests."""
import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest

from tickforge.operators import price_history as P

START = dt.datetime(2026, 1, 5, 9, 0, 0)
ARCHIVE = "tick_id long, symbol string, price double, volume int, event_ts timestamp, received_ts timestamp"


def minute_of(at):
    return int(at.replace(tzinfo=dt.timezone.utc).timestamp()) // 60


def is_price(p):
    return p is not None and 0 < p < math.inf


@pytest.fixture(scope="module")
def rows():
    """Five hours of ticks: bursts, quiet hours, ties, and prices that are none."""
    rnd, out = random.Random(5), []
    price = {"QIDX": 100.0, "AAA": 20.0, "BBB": 5.0, "CCC": 1.0}
    for i in range(1500):
        symbol = rnd.choice(["QIDX"] * 4 + ["AAA", "AAA", "BBB"] + ["CCC"] * (i % 40 == 0))
        price[symbol] *= 1 + rnd.uniform(-0.02, 0.02)
        at = START + dt.timedelta(seconds=rnd.choice([rnd.randint(0, 18_000), rnd.randint(0, 1200), rnd.randint(9000, 9600)]))
        p = rnd.choice([price[symbol]] * 12 + [math.nan, math.inf, 0.0, -1.0])
        out.append((i, symbol, p, 1, at, at))
    # one absurd price, followed by ordinary ones
    out.append((9000, "AAA", 1e200, 1, START + dt.timedelta(minutes=30, seconds=59.5), START))
    out.append((9001, "AAA", 21.0, 1, START + dt.timedelta(minutes=31, seconds=1), START))
    return out


@pytest.fixture(scope="module")
def archive(spark, rows):
    return spark.createDataFrame(rows, ARCHIVE).repartition(3)


def latest(rows, symbol, before_minute, from_minute=None):
    """Price of the symbol's latest tick before the start of a minute, by time and id."""
    seen = [(r[4], r[0], r[2]) for r in rows if r[1] == symbol and is_price(r[2]) and minute_of(r[4]) < before_minute
            and (from_minute is None or minute_of(r[4]) >= from_minute)]
    return max(seen)[2] if seen else None


def test_index_weighs_quiet_members_and_recovers_from_absurd_prices(spark, rows, archive):
    opening = {"QIDX": 100.0, "AAA": 20.0, "CCC": 2.0, "QUIET": 7.0, "NONE": None, "ZERO": 0.0}
    listings = spark.createDataFrame(list(opening.items()), "symbol string, open_price double")
    members = {s: p for s, p in opening.items() if is_price(p)}
    traded = defaultdict(set)
    for r in rows:
        if r[1] in members and is_price(r[2]):
            traded[minute_of(r[4])].add(r[1])
    got = {r.windowEndTimestamp: r for r in P.market_index(archive, listings).collect()}
    assert set(got) == {(m + 1) * 60_000 for m in traded}
    for m, symbols in traded.items():
        now = {s: latest(rows, s, m + 1) for s in members}
        want = 100 * statistics.fmean(1.0 if p is None else p / members[s] for s, p in now.items())
        row = got[(m + 1) * 60_000]
        assert (row.members, row.traded) == (4, len(symbols))
        assert row.index_level == pytest.approx(want, rel=1e-12)
    assert P.market_index(archive.limit(0), listings).count() == 0


def test_moves_after_trends(rows, archive):
    windows = {(r[1], minute_of(r[4])) for r in rows}
    got = {(r.symbol, r.windowEndTimestamp // 60_000 - 1): r for r in P.price_moves_after_trends(archive).collect()}
    assert set(got) == windows
    for symbol, m in windows:
        row, at_end = got[symbol, m], latest(rows, symbol, m + 1)
        assert row.price_at_end == at_end
        for length, move in ((5, row.move_5m), (15, row.move_15m), (60, row.move_60m)):
            later = latest(rows, symbol, m + 1 + length, m + 1)
            assert move == (None if at_end is None or later is None else pytest.approx(later / at_end - 1, rel=1e-12, abs=1e-15))


def test_risk_figures(rows, archive):
    ordinary = [r for r in rows if r[2] != 1e200]
    closes = defaultdict(dict)
    for r in sorted((r for r in ordinary if is_price(r[2])), key=lambda r: (r[4], r[0])):
        closes[r[1]][minute_of(r[4]) // 60] = r[2]
    moves = {s: {h: math.log(c / by_hour[h - 1]) for h, c in by_hour.items() if h - 1 in by_hour} for s, by_hour in closes.items()}
    got = {r.symbol: r for r in P.symbol_risk_report(archive.where("price <> 1e200")).collect()}
    assert set(got) == {s for s, m in moves.items() if len(m) >= 2} and "AAA" in got
    for symbol, row in got.items():
        mine, path = moves[symbol], [closes[symbol][h] for h in sorted(closes[symbol])]
        fall = max(1 - later / p for i, p in enumerate(path) for later in path[i:])
        assert (row.moves, row.worst_move) == (len(mine), pytest.approx(min(mine.values())))
        assert row.volatility == pytest.approx(statistics.stdev(mine.values()))
        assert row.max_drawdown == pytest.approx(fall)
        both = [(mine[h], moves["QIDX"][h]) for h in mine if h in moves["QIDX"]]
        xs, ys = zip(*both)
        assert row.beta == pytest.approx(statistics.covariance(xs, ys) / statistics.variance(ys))
    assert got["QIDX"].beta == pytest.approx(1.0)


def test_beta_needs_a_fund_that_moves(spark):
    rows = [(i * 10 + j, s, p * 1.1 ** (i * (s != "FLAT")), 1, START + dt.timedelta(hours=i), START)
            for i in range(4) for j, (s, p) in enumerate([("QIDX", 3.0), ("A", 7.0), ("FLAT", 1.0)])]
    got = {r.symbol: r for r in P.symbol_risk_report(spark.createDataFrame(rows, ARCHIVE)).collect()}
    assert {s: r.beta for s, r in got.items()} == {"QIDX": None, "A": None, "FLAT": None}
    assert got["FLAT"].max_drawdown == 0.0 and got["FLAT"].volatility == 0.0


@pytest.mark.parametrize("n", [1, 3, 20])
def test_backtest_of_trend_following(rows, archive, n):
    sums = defaultdict(lambda: defaultdict(list))
    for r in rows:
        sums[r[1]][minute_of(r[4])].append(r[2])
    want = {}
    for symbol, minutes in sums.items():
        path = [p for m in sorted(minutes) if is_price(p := sum(minutes[m]) / len(minutes[m]))]
        if len(path) <= n:
            continue
        held = [path[i] > (1 + 1e-9) * sum(path[i + 1 - n:i + 1]) / n for i in range(n - 1, len(path) - 1)]
        gain = math.prod(path[i + n] / path[i + n - 1] for i, h in enumerate(held) if h)
        entries = sum(h and not before for h, before in zip(held, [False, *held]))
        want[symbol] = (len(held), sum(held), entries, pytest.approx(gain - 1, rel=1e-9), pytest.approx(path[-1] / path[n - 1] - 1, rel=1e-9))
    got = {r.symbol: tuple(r)[1:] for r in P.trend_following_backtest(archive, n).collect()}
    assert got == want and len(got) >= 3
