"""Session helpers.

The library needs two session settings to be right: the SQL session time zone
pinned to UTC (day and hour buckets are UTC) and variant JSON parsing that keeps
the last of repeated keys.  Everything else is a tuning default a cluster
deployment is expected to override in its own configuration.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings the tick parser relies on: the last occurrence of a repeated JSON
#: key wins, as in a JSON tree reader.
PARSER_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def build_session(master: str | None = None, app_name: str = "tickforge",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the library expects.

    On a cluster leave ``master`` as ``None`` so spark-submit decides; the
    shuffle partition count then stays whatever the cluster configured and
    adaptive query execution coalesces it at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        **PARSER_CONF,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in conf.items():
        if not k.startswith("spark.ui") and not k.startswith("spark.driver"):
            try:
                spark.conf.set(k, v)
            except Exception:
                pass
    return spark


def ensure_parser_conf(spark: SparkSession) -> None:
    """Apply the parser settings to an existing session."""
    for k, v in PARSER_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def ensure_utc(spark: SparkSession) -> None:
    """Pin the SQL session time zone to UTC (day, hour and text rendering are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, staged replays and lineage cuts all go below it, so
    they survive the loss of an executor.  When a local session lacks the
    setting, a folder below the system temp dir is chosen and recorded in the
    session so later calls agree; on a cluster that is an error, because its
    machines do not share such a folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile
        root = os.path.join(tempfile.gettempdir(), "tickforge-checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df`` from a compressed copy below the checkpoint root: later jobs neither repeat its work nor depend on executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """Thousands of small files are listed by a few tasks a core, not by a task for each file."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)
