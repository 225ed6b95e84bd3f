"""Record layouts used across the library (Spark DDL strings)."""

#: A raw record of the tick topic as the message log stores it.
MESSAGE = ("msg_offset BIGINT, msg_partition INT, topic STRING, msg_key BINARY, "
           "msg_value BINARY, arrival_ts TIMESTAMP")

#: A typed tick.
TICK = "symbol STRING, price DOUBLE, volume INT, timestamp TIMESTAMP"

#: A trend row, the output record of the trend job.
TREND = ("symbol STRING, averagePrice DOUBLE, isVolatilityAnomaly BOOLEAN, "
         "windowEndTimestamp BIGINT")

#: A quarantined payload.
REJECT = ("msg_partition INT, msg_offset BIGINT, payload STRING, reason STRING, "
          "arrival_ts TIMESTAMP")

#: The archive of typed ticks.
ARCHIVE = ("tick_id BIGINT, symbol STRING, price DOUBLE, volume INT, "
           "event_ts TIMESTAMP, received_ts TIMESTAMP")

TREND_COLUMNS = ["symbol", "averagePrice", "isVolatilityAnomaly", "windowEndTimestamp"]
