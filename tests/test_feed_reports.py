"""Field types and alert causes of the tick topic.  All payloads are made up for the tests."""
import datetime as dt
import json

from tickforge.operators import ingest, quality, windows
from tickforge.schemas import MESSAGE
from tickforge.sources.messages import DEFAULT_TOPIC

NINE = dt.datetime(2026, 1, 5, 9)


def topic(spark, payloads):
    """One message a second, or at the second given beside the payload."""
    timed = [p if isinstance(p, tuple) else (i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame([(i, 0, DEFAULT_TOPIC, None, v, NINE + dt.timedelta(seconds=at))
                                  for i, (at, v) in enumerate(timed)], MESSAGE)


def test_every_field_and_type_is_listed(spark):
    table = topic(spark, [
        b'{"symbol":"A","price":1.5,"volume":3,"timestamp":"x"}', b'{"price":"1","price":2,"price":3,"Price":null}',
        b' {"vol\\u0075me":12345678901234567890123456789012345678901234567890,"nested":{"price":true},"list":[{"a":1}]}',
        b'{"":false, "price ":1e400}', b'{}', b'[{"price":1}]', b'"price"', b'{oops', b'', None])
    got = {(r.field, r.json_type): (r.payloads, r.first_seen.second, r.last_seen.second, r.expected)
           for r in quality.payload_schema_drift(table).collect()}
    assert got == {
        ("symbol", "string"): (1, 0, 0, True), ("price", "number"): (2, 0, 1, True), ("volume", "number"): (2, 0, 2, True),
        ("timestamp", "string"): (1, 0, 0, True), ("price", "string"): (1, 1, 1, False), ("Price", "null"): (1, 1, 1, False),
        ("nested", "object"): (1, 2, 2, False), ("list", "array"): (1, 2, 2, False), ("", "boolean"): (1, 3, 3, False),
        ("price ", "number"): (1, 3, 3, False)}


def tick(symbol, price, minute, late=0):
    sent = NINE + dt.timedelta(minutes=minute, seconds=-late)
    return minute * 60, json.dumps({"symbol": symbol, "price": price, "volume": 1, "timestamp": sent.isoformat() + "Z"}).encode()


def test_causes_of_alerts(spark):
    table = topic(spark, [
        tick("MOVED", 100, 0), tick("MOVED", 105, 0), tick("MOVED", 0, 0),
        tick("ZERO", 100, 1), tick("ZERO", 101, 1), tick("ZERO", 0, 1),
        tick("TRUE", 100, 2), tick("TRUE", True, 2), tick("TRUE", 100, 2, late=61),
        tick("LATE", 100, 3), tick("LATE", 90, 3, late=61), tick("LATE", 101, 3, late=60),
        tick("BOTH", 100, 4), tick("BOTH", 90, 4, late=90), tick("BOTH", True, 4),
        tick(77, 100, 5), tick(77, 110, 5), tick("CALM", 100, 6), tick("CALM", 101, 6, late=500), tick("CALM", "NaN", 6)])
    got = {r.symbol: (r.windowEndTimestamp // 60_000 % 60, r.ticks, r.damaged_ticks, r.late_ticks, r.cause)
           for r in quality.alert_causes(table).collect()}
    assert got == {"MOVED": (1, 3, 1, 0, "market"), "ZERO": (2, 3, 1, 0, "damaged"), "TRUE": (3, 3, 1, 1, "damaged"),
                   "LATE": (4, 3, 0, 1, "late"), "BOTH": (5, 3, 1, 1, "late"), "77": (6, 2, 2, 0, "damaged")}


def test_each_alert_has_one_cause(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/tick_messages.parquet")
    alerts = windows.market_trends(ingest.valid_ticks(table), "arrival_ts").where("isVolatilityAnomaly")
    keys = ["symbol", "windowEndTimestamp"]
    causes = quality.alert_causes(table)
    assert sorted(map(tuple, causes.select(keys).collect())) == sorted(map(tuple, alerts.select(keys).collect()))
    assert causes.where("damaged_ticks + late_ticks = 0 and cause <> 'market'").count() == 0
