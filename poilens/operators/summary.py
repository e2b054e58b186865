"""Branch counts and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poilens.operators.ordering import ordered_index


def branch_counts(points: DataFrame, label: str = "is_franchise") -> DataFrame:
    """Locations per (label, name); unnamed rows are dropped.

    The aggregation is partial on the map side, so a name holding a large
    share of all rows sends one row per task through the shuffle.
    """
    return (points.filter(F.col("name").isNotNull())
                  .groupBy(label, "name")
                  .agg(F.count(F.lit(1)).alias("counts")))


def class_summary(counts: DataFrame, label: str = "is_franchise") -> DataFrame:
    """Per class: distinct names, named locations, mean and largest branch count."""
    return (counts.groupBy(label)
                  .agg(F.count(F.lit(1)).alias("distinct_names"),
                       F.sum("counts").cast("bigint").alias("named_locations"),
                       F.max("counts").cast("bigint").alias("max_branches"))
                  .select(label, "distinct_names", "named_locations",
                          (F.col("named_locations") / F.col("distinct_names")).alias("mean_branches"),
                          "max_branches"))


def branch_count_series(counts: DataFrame, label: str = "is_franchise") -> DataFrame:
    """Number each class's names from 0 in code-point order of the name."""
    indexed = ordered_index(counts, [label], ["name"], "idx")
    return indexed.select(label, "idx", "name", "counts")


def top_names(counts: DataFrame, k: int = 10, label: str = "is_franchise") -> DataFrame:
    """Per class, the ``k`` names with most locations; ties by name.

    ``row_number() <= k`` lets Spark keep the top ``k`` per class in every
    task before the shuffle, so a class never gathers more than
    ``k`` rows per task.
    """
    w = Window.partitionBy(label).orderBy(F.col("counts").desc(), F.col("name").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= k)
                  .select(label, F.col("rank").cast("int").alias("rank"), "name", "counts"))


def approx_distinct_names(points: DataFrame, rsd: float = 0.01,
                          label: str = "is_franchise") -> DataFrame:
    """HyperLogLog++ estimate of distinct names per class.

    With ``rsd=0.01`` the relative standard deviation is 1%, so the estimate
    is within 5% of the exact count far more often than 95% of the time.
    """
    return (points.filter(F.col("name").isNotNull())
                  .groupBy(label)
                  .agg(F.approx_count_distinct("name", rsd).cast("bigint").alias("approx_names")))


def approx_count_quantiles(counts: DataFrame, qs=(0.25, 0.5, 0.75, 0.99),
                           accuracy: int = 10000, label: str = "is_franchise") -> DataFrame:
    """Approximate quantiles of the branch counts per class.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is
    at most ``1/accuracy`` of the class size.
    """
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    per_class = counts.groupBy(label).agg(
        F.percentile_approx("counts", qarr, accuracy).alias("values"))
    return (per_class.select(label, F.arrays_zip(qarr.alias("q"), F.col("values").alias("value")).alias("z"))
                     .select(label, F.explode("z").alias("z"))
                     .select(label, F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value")))
