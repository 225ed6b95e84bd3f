"""The trend table: parquet partitioned by the hour of the window end.

Writers replace whole hour partitions with Spark's dynamic partition
overwrite, so a job rewrites only the hours it touches and running it twice
leaves the same files.  A merge first stages the rows of the touched hours
(kept old rows plus new rows) below the checkpoint root, then overwrites
those partitions from the staged copy; it never reads and overwrites the same
path in one job.  An hour that a merge leaves without trends keeps a row without a
window, which readers leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.schemas import TREND_COLUMNS
from tickforge.session import new_work_dir

PARTITION = "window_hour"
_HOUR_MS = 3_600_000


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.floor((F.col("windowEndTimestamp") - 1) / _HOUR_MS).cast("long"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_trend_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("windowEndTimestamp").isNotNull()).select(*TREND_COLUMNS)


def write_partitions(df: DataFrame, path: str) -> None:
    (df.select(*TREND_COLUMNS, PARTITION).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path))


def create_trend_table(trends: DataFrame, path: str) -> None:
    """Write ``trends`` as a new trend table (all rows kept, repeats included)."""
    write_partitions(_with_partition(trends), path)


def merge_trends(spark: SparkSession, new_trends: DataFrame, path: str,
                 replace: str = "keys") -> None:
    """Merge ``new_trends`` into the table at ``path``.

    ``replace='keys'``: every existing row whose (symbol, windowEndTimestamp)
    has a new trend is replaced by that one new row; other rows stay as they
    are, repeats included.  ``replace='windows'``: every existing row whose
    window end lies in the span the new trends cover is replaced (a backfill
    of a stretch of the topic).  The new trends are worked out once and stored.
    """
    staged = new_work_dir(spark, "trend-merge")
    new = _with_partition(new_trends.select(*TREND_COLUMNS)).dropDuplicates(["symbol", "windowEndTimestamp"])
    new.write.parquet(f"{staged}/new")
    new = spark.read.parquet(f"{staged}/new")
    if not _exists(spark, path):
        write_partitions(new, path)
        return
    old = _with_partition(read_trend_table(spark, path))
    if replace == "keys":
        touched = old.join(new.select(PARTITION).distinct(), PARTITION, "left_semi")
        kept = touched.join(new.select("symbol", "windowEndTimestamp"),
                            ["symbol", "windowEndTimestamp"], "left_anti")
    else:
        lo, hi = new.agg(F.min("windowEndTimestamp"), F.max("windowEndTimestamp")).first()
        if lo is None:
            return
        touched = old.where(F.col(PARTITION).between((lo - 1) // _HOUR_MS, (hi - 1) // _HOUR_MS))
        kept = touched.where(~F.col("windowEndTimestamp").between(lo, hi))
        kept = kept.unionByName(touched.select(PARTITION).distinct(), allowMissingColumns=True)
    kept.unionByName(new).write.parquet(f"{staged}/merged")
    write_partitions(spark.read.parquet(f"{staged}/merged"), path)
