"""Queries against their DuckDB SQL on the sf0.01 tables."""
import math

import pytest

from tickforge.operators import listings as L
from tickforge.operators import quality as Q
from tickforge.operators import windows as W
from tickforge.plans import jobs

CASES = [
    ("market_trends", W.MARKET_TRENDS_SQL, ["symbol", "windowEndTimestamp"]),
    ("trend_history_conflicts", Q.TREND_HISTORY_CONFLICTS_SQL, ["symbol", "windowEndTimestamp"]),
    ("partition_offset_gaps", Q.PARTITION_OFFSET_GAPS_SQL, ["topic", "msg_partition"]),
    ("enrich_trends_with_listings", L.ENRICH_TRENDS_WITH_LISTINGS_SQL, None),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == pytest.approx(b, rel=1e-9, abs=1e-12)
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("name,sql,key", CASES)
def test_query_matches_sql(spark, data_dir, name, sql, key):
    duckdb = pytest.importorskip("duckdb")
    base = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("tick_archive", "tick_messages", "trend_history", "listings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    ours = getattr(jobs, name)(spark, base)
    cols = ours.columns
    theirs = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    mine = [tuple(r) for r in ours.collect()]
    assert len(mine) == len(theirs)
    mine.sort(key=_key)
    theirs.sort(key=_key)
    for a, b in zip(mine, theirs):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)
