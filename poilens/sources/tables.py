"""Named Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    The read is lazy: Catalyst prunes the columns a job does not use and
    pushes its filters into the Parquet scan.
    """
    return spark.read.parquet(table_path(data_dir, name))
