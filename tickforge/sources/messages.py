"""The tick topic as a DataFrame, from a broker or from stored tables.

Every reader returns the same message layout, so the rest of the library does
not care where records come from:

``msg_offset BIGINT, msg_partition INT, topic STRING, msg_key BINARY,
msg_value BINARY, arrival_ts TIMESTAMP``

``arrival_ts`` is the log append time, the arrival clock of the trend job.

The Kafka adapters need the ``spark-sql-kafka`` package on the cluster's
classpath; without it ``format("kafka")`` fails at ``load()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.schemas import MESSAGE

DEFAULT_TOPIC = "raw_stock_ticks"
TREND_TOPIC = "analyzed_market_trends"
DEFAULT_SERVERS = "localhost:9092"
#: Log position (partition and offset) of the end-of-input control record.
END_OF_INPUT_POSITION = -1
#: Symbol carried by the end-of-input control record.
END_OF_INPUT_SYMBOL = "__end_of_input__"
#: Arrival and payload time of the end-of-input control record.
END_OF_INPUT_TIME = "2200-01-01 00:00:00"


def kafka_messages(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the message layout."""
    return df.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                     "topic", F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                     F.col("timestamp").alias("arrival_ts"))


def read_kafka_stream(spark: SparkSession, servers: str = DEFAULT_SERVERS, topic: str = DEFAULT_TOPIC,
                      starting_offsets: str = "earliest", group_prefix: str = "tick-trends",
                      options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one topic from ``starting_offsets`` (default: earliest)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("groupIdPrefix", group_prefix))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return kafka_messages(reader.load())


def kafka_sink_options(servers: str = DEFAULT_SERVERS, topic: str = TREND_TOPIC,
                       linger_ms: int = 100) -> dict[str, str]:
    """Producer options for the trend topic (messages flushed every ``linger_ms``)."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.linger.ms": str(linger_ms)}


def write_kafka(df: DataFrame, options: dict[str, str]) -> None:
    """Batch write of ``key``/``value`` columns to Kafka."""
    df.select("key", "value").write.format("kafka").options(**options).save()


def read_message_table_stream(spark: SparkSession, path: str, topic: str | None = DEFAULT_TOPIC,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored message table (parquet folder or single file) read as a stream.

    A file stream watches a folder; a table stored as one file is read by
    watching its folder with a file-name filter.
    """
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = _folder_and_filter(spark, path)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    else:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.parquet(folder)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def _folder_and_filter(spark: SparkSession, path: str) -> tuple[str, str | None]:
    fs, p = _file_system(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return str(p.getParent().toString()), p.getName()
    return path, None


def message_text(df: DataFrame) -> DataFrame:
    """Payload as UTF-8 text (invalid bytes as U+FFFD) with its log position."""
    return df.select("msg_partition", "msg_offset",
                     F.make_valid_utf8(F.col("msg_value").cast("string")).alias("value"), "arrival_ts")


def stage_in_order(spark: SparkSession, messages: DataFrame, folder: str, stretches: int = 4) -> list[str]:
    """Copy a message table into folders of consecutive arrival times; return them in order.

    The stretches hold about equally many messages.  Messages of one arrival time
    stay together, so a copy of a message never comes after later ones.  Messages
    without an arrival time come first.
    """
    at = F.unix_micros("arrival_ts")
    cuts = messages.select(F.percentile_approx(at, [i / stretches for i in range(1, stretches)])).head()[0] or []
    number = F.lit(0)
    for cut in sorted(set(cuts)):
        number = number + F.when(at > cut, 1).otherwise(0)
    messages.withColumn("stretch", number).write.partitionBy("stretch").parquet(folder)
    numbers = sorted(int(n.removeprefix("stretch=")) for n in _names(spark, folder) if n.startswith("stretch="))
    return [f"{folder}/stretch={n}" for n in numbers]


#: Payload of the end-of-input control record: a parseable tick far in the future.
END_OF_INPUT_PAYLOAD = ('{"symbol":"__end_of_input__","price":0,"volume":0,'
                        '"timestamp":"2200-01-01T00:00:00Z"}')


def end_of_input_record(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC,
                        as_text: bool = False) -> None:
    """Append one control record that moves both clocks past every window.

    Its arrival time and payload time lie far in the future, so a watermark
    on either clock passes every open window.  It sits at log position -1 of
    the data's topic; jobs drop it after the watermark with
    ``is_end_of_input``, a predicate on the clock column that the optimizer
    therefore cannot push below the watermark.
    """
    at = END_OF_INPUT_TIME
    if as_text:
        spark.createDataFrame([(END_OF_INPUT_PAYLOAD,)], "value STRING").write.mode("append").text(folder)
        return
    pos = END_OF_INPUT_POSITION
    row = spark.createDataFrame([(pos, pos, topic, None, END_OF_INPUT_PAYLOAD)],
                                "msg_offset BIGINT, msg_partition INT, topic STRING, "
                                "msg_key BINARY, payload STRING")
    (row.withColumn("msg_value", F.encode("payload", "UTF-8")).drop("payload")
     .withColumn("arrival_ts", F.to_timestamp(F.lit(at))).write.mode("append").parquet(folder))


def is_end_of_input(clock: str, marker_col: str = "msg_offset"):
    """True for the end-of-input record: its marker column and its clock value."""
    mark = (F.col(marker_col) == F.lit(END_OF_INPUT_POSITION)) if marker_col != "symbol" else \
        (F.col("symbol") == F.lit(END_OF_INPUT_SYMBOL))
    return F.coalesce(mark & (F.col(clock) >= F.to_timestamp(F.lit(END_OF_INPUT_TIME))), F.lit(False))


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` on whatever file system it names (local, HDFS, object store)."""
    fs, p = _file_system(spark, path)
    fs.mkdirs(p)


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or folder into ``folder`` on the same file system."""
    fs, p = _file_system(spark, path)
    _, target = _file_system(spark, folder)
    fs.mkdirs(target)
    if not fs.rename(p, target):
        raise OSError(f"cannot move {path} into {folder}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _file_system(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def newest_batch(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The completely written folder ``batch_id=N`` below ``root`` with the greatest N, or N < ``before``.

    A batch that is repeated after a failure or a restart thereby starts from
    the same earlier result as the first time.
    """
    numbers = [int(n.removeprefix("batch_id=")) for n in _names(spark, root) if n.startswith("batch_id=")]
    for n in sorted(numbers, reverse=True):
        if (before is None or n < before) and "_SUCCESS" in _names(spark, f"{root}/batch_id={n}"):
            return f"{root}/batch_id={n}"
    return None


def publish_ticks_to_folder(encoded: DataFrame, folder: str, partitions: int = 3,
                            time_col: str = "event_ts", id_col: str = "tick_id") -> None:
    """Write keyed messages as a topic folder: one log partition per key hash.

    Within each log partition messages are in (key, time, id) order, from file to file by
    name and within each file, so every key keeps its own order.  Any number of tasks write a
    log partition, each a range of it, so that neither the size of the table nor a hot key
    makes one task large.
    """
    order = ["msg_partition", "key", time_col, id_col]
    logp = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    (encoded.withColumn("msg_partition", logp).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("msg_partition").parquet(folder))
