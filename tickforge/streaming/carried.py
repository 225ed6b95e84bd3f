"""Rows that a ``foreachBatch`` job carries from one micro-batch to the next.

Spark's own state serves one aggregate.  A job that compares what several aggregates
give, such as a symbol's new average with its last one, keeps the few rows it needs for
that in a small table beside its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.sources.messages import newest_batch, remove_folder


class CarriedTable:
    """A table with one version for each micro-batch, found in storage again after a restart.

    A batch reads the newest version of an earlier batch and stores its own.  Repeated after
    a failure, it thereby starts from the same rows and overwrites its own version.  Versions
    written by this object are removed when no batch can need them any more.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._written: list[str] = []

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The rows carried into a batch, or the newest ones."""
        found = newest_batch(self.spark, self.root, before=batch_id)
        if found is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(found)

    def save(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows to carry on from a batch."""
        path = f"{self.root}/batch_id={batch_id}"
        rows.select(self.before(batch_id).columns).write.mode("overwrite").parquet(path)
        if path not in self._written:
            self._written.append(path)
        while len(self._written) > 2:  # a batch that is repeated needs the version before its own
            remove_folder(self.spark, self._written.pop(0))
