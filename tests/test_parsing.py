"""Payload parsing: lenient coercion, timestamp forms and document rules."""
import datetime as dt
import json

import pytest

from tickforge.operators import ingest

BASE = {"symbol": "AAPL", "price": 150.25, "volume": 500, "timestamp": "2024-01-01T10:00:00Z"}


def _with(field, raw_json):
    parts = []
    for k, v in BASE.items():
        if k == field:
            if raw_json is None:
                continue
            parts.append(f'"{k}":{raw_json}')
        else:
            parts.append(f'"{k}":{json.dumps(v)}')
    return "{" + ",".join(parts) + "}"


UTC = dt.timezone.utc
FIELD_CASES = [
    ("f01", "symbol", None, None), ("f02", "price", None, None), ("f03", "volume", None, None),
    ("f04", "timestamp", None, None),
    ("f05", "symbol", "null", "null"), ("f06", "symbol", "7", "7"), ("f07", "symbol", '"aapl"', "aapl"),
    ("f08", "price", "null", 0.0), ("f09", "price", '"151.5"', 151.5), ("f10", "price", '"abc"', 0.0),
    ("f11", "price", "true", 1.0), ("f12", "price", "[1]", 0.0), ("f13", "price", "-3", -3.0),
    ("f15", "price", "NaN", None),
    ("f16", "volume", "12.9", 12), ("f17", "volume", '"12"', 12), ("f18", "volume", "null", 0),
    ("f19", "volume", "4294967297", 1),
    ("integer of 45 digits", "volume", "1" + "0" * 43 + "7", (10 ** 44 + 7) % 2 ** 32),
    ("negative integer of 45 digits", "volume", "-1" + "0" * 43 + "7", -7),
    ("integer beyond 64 bits", "volume", str(2 ** 64 + 5), 5), ("whole number with a fraction", "volume", "500.0", 500),
    ("trailing zero kept", "symbol", "1.50", "1.50"), ("exponent kept", "symbol", "1e3", "1e3"),
    ("f20", "timestamp", '"2024-01-01T10:00:00.123456789Z"', dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
    ("f21", "timestamp", '"2024-01-01T10:00:00-05:00"', dt.datetime(2024, 1, 1, 15, 0)),
    ("f22", "timestamp", '"2024-01-01T10:00+01:00"', dt.datetime(2024, 1, 1, 9, 0)),
    ("f23", "timestamp", '"2024-01-01T10:00:00+01:00[Europe/Paris]"', dt.datetime(2024, 1, 1, 9, 0)),
    ("f24", "timestamp", '"2024-01-01T10:00Z"', None), ("f25", "timestamp", '"2024-01-01T10:00:00"', None),
    ("f26", "timestamp", '"2024-01-01 10:00:00Z"', None), ("f27", "timestamp", '"2024-02-30T10:00:00Z"', None),
    ("f28", "timestamp", "1704103200000", None), ("f29", "timestamp", "null", None),
]


def _parse(spark, payloads):
    rows = [(i, 0, "raw_stock_ticks", None, None if p is None else bytearray(p.encode("utf-8")),
             dt.datetime(2024, 1, 1, 10, 0, 1))
            for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_offset BIGINT, msg_partition INT, topic STRING, msg_key BINARY, "
                                     "msg_value BINARY, arrival_ts TIMESTAMP")
    return {r.msg_offset: r for r in ingest.parse_ticks(df).collect()}


def test_field_cases(spark):
    payloads = [_with(f, raw) for _, f, raw, _ in FIELD_CASES]
    out = _parse(spark, payloads)
    for i, (cid, f, raw, expected) in enumerate(FIELD_CASES):
        r = out[i]
        if expected is None:
            assert r.reason is not None, cid
            assert r.symbol is None and r.price is None and r.timestamp is None, cid
        else:
            assert r.reason is None, (cid, r.reason)
            got = getattr(r, f)
            if f == "timestamp":
                got = got.replace(tzinfo=None)
            assert got == expected, (cid, got, expected)


def test_strict_volume_is_written_as_an_integer(spark):
    rows = [(i, 0, None, bytearray(_with("volume", v).encode()), None) for i, v in enumerate(("500", "500.0", "5e2"))]
    df = spark.createDataFrame(rows, "msg_offset BIGINT, msg_partition INT, msg_key BINARY, msg_value BINARY, "
                                     "arrival_ts TIMESTAMP")
    out = {r.msg_offset: r for r in ingest.strict_parse_ticks(df).collect()}
    assert out[0].volume == 500 and out[0].reason is None
    assert out[1].reason == out[2].reason == "volume is not a 32-bit JSON integer"


def test_string_nan_price(spark):
    r = _parse(spark, [_with("price", '"NaN"')])[0]
    assert r.reason is None and r.price != r.price


def test_whole_payload_cases(spark):
    good = _with("price", "150.25")
    cases = [
        ("m01", good[:-1] + ',"venue":"X"}', 150.25),
        ("m02", good + " trailing", 150.25),
        ("m03", good[:-1] + ',"price":2}', 2.0),
        ("m04", "", None), ("m05", good[:-1], None), ("m06", "[" + good + "]", None),
        ("m07", good.replace('"', "'"), None), ("m08", good.replace('"symbol"', '"Symbol"'), None),
        ("null", None, None),
    ]
    out = _parse(spark, [c[1] for c in cases])
    for i, (cid, _, price) in enumerate(cases):
        r = out[i]
        if price is None:
            assert r.reason is not None, cid
        else:
            assert r.reason is None and r.price == price, (cid, r)


def test_strict_mode_rejects_coercions(spark):
    payloads = [_with("price", '"151.5"'), _with("volume", "12.9"), _with("symbol", "7"),
                _with("price", "1e309"), _with("price", "151.5")]
    rows = [(i, 0, "t", None, bytearray(p.encode()), dt.datetime(2024, 1, 1)) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_offset BIGINT, msg_partition INT, topic STRING, msg_key BINARY, "
                                     "msg_value BINARY, arrival_ts TIMESTAMP")
    out = {r.msg_offset: r for r in ingest.strict_parse_ticks(df).collect()}
    assert [out[i].reason is None for i in range(5)] == [False, False, False, False, True]
    assert out[4].price == 151.5


def test_invalid_utf8_is_replaced(spark):
    # made-up payload with a broken byte inside the symbol, for this test only
    raw = b'{"symbol":"A\xffB","price":1,"volume":1,"timestamp":"2024-01-01T10:00:00Z"}'
    df = spark.createDataFrame([(0, 0, "t", None, bytearray(raw), dt.datetime(2024, 1, 1))],
                               "msg_offset BIGINT, msg_partition INT, topic STRING, msg_key BINARY, "
                               "msg_value BINARY, arrival_ts TIMESTAMP")
    r = ingest.parse_ticks(df).collect()[0]
    assert r.symbol == "A�B"


def test_payload_parsed_once(spark):
    rows = [(0, 0, "t", None, bytearray(_with("price", "1").encode()), dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "msg_offset BIGINT, msg_partition INT, topic STRING, msg_key BINARY, "
                                     "msg_value BINARY, arrival_ts TIMESTAMP")
    plan = ingest.valid_ticks(df).where("price > 0")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_accepted_plus_rejected_is_input(spark, data_dir, sf):
    from tickforge.sources.tables import read_table
    msgs = read_table(spark, f"{data_dir}/{sf}", "tick_messages")
    n = msgs.count()
    assert ingest.valid_ticks(msgs).count() + ingest.rejected_ticks(msgs).count() == n


def test_each_field_is_looked_at_once(spark):
    from tickforge.schemas import MESSAGE
    plan = ingest.parse_ticks(spark.createDataFrame([(0, 0, "t", None, b"{}", None)], MESSAGE))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("schemaOfVariant(") == 4
