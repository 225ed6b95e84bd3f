"""Parquet tables: one folder (or file) per table below a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below ``base`` (``{base}/{name}.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one parquet table.  Column pruning and filters reach the scan.

    The session time zone is pinned to UTC first: every day and hour bucket
    and every rendered instant in the library is UTC.
    """
    from tickforge.session import ensure_utc
    ensure_utc(spark)
    return spark.read.parquet(table_path(base, name))
