"""Mergeable estimates of how many different names there are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names that a sketch holds before it begins to estimate, as a power of two. The
#: standard error is then below one percent.
LOG_NAMES = 14
_CLASSES = ("chain", "independent")


def name_sketches(records: DataFrame, by: list[str]) -> DataFrame:
    """Sketches of the names of chains and of independents per group; ``records`` has ``name`` and ``is_franchise``."""
    names = (F.when(F.col("is_franchise"), F.col("name")), F.when(~F.col("is_franchise"), F.col("name")))
    return records.groupBy(*by).agg(*[F.theta_sketch_agg(n, LOG_NAMES).alias(c) for c, n in zip(_CLASSES, names, strict=True)])


def add_sketches(records: DataFrame, by: list[str], path: str) -> None:
    """Add new records to the sketches stored in a folder. Earlier records aren't read,
    and records that are added again change no estimate."""
    name_sketches(records, by).write.mode("append").parquet(path)


def estimated_names(spark: SparkSession, path: str, by: list[str]) -> DataFrame:
    """Different names per group, and over all groups of each of ``by`` (null where summed up)."""
    stored = spark.read.parquet(path).cube(*by).agg(*[F.theta_union_agg(c, LOG_NAMES).alias(c) for c in _CLASSES])

    def estimate(sketch: Column | str) -> Column:
        return F.theta_sketch_estimate(sketch).cast("bigint")

    return stored.select(*by, *[estimate(c).alias(f"{c}_names") for c in _CLASSES],
                         estimate(F.theta_intersection(*_CLASSES)).alias("shared_names"))
