"""Distributed dense numbering in a sort order.

A window partitioned only by a class column would send a whole class to one
task. Instead the rows are range-partitioned on (group, order) so that each
task holds a contiguous key range, numbered locally after a local sort; a small
table of per-task counts then gives each task its offset within the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poilens.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-task position in 33 bits


def ordered_index(df: DataFrame, group_cols: list[str], order_cols: list, out: str = "idx",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group.

    Meant for few groups (a class column): the per-task table that is
    broadcast has one row per group and task.

    ``order_cols`` are names (ascending) or Column sort orders; they must make
    the order total within a group for the numbering to be repeatable.
    """
    orders = [F.col(c).asc() if isinstance(c, str) else c for c in order_cols]
    keys = [F.col(c).asc() for c in group_cols] + orders
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    tagged = (ranged.withColumn("_task", F.shiftright(mid, _LOCAL_BITS))
                    .withColumn("_local", mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    # Range bounds come from a sample of the input, so two evaluations could
    # cut the ranges differently; both reads below must see one numbering.
    tagged = materialize(tagged)
    # One row per (group, task): where the group starts in the task and how
    # many rows it has there. Its size is bounded by groups x tasks.
    spans = (tagged.groupBy(*group_cols, "_task")
                   .agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")))
    w = (Window.partitionBy(*group_cols).orderBy("_task")
               .rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    spans = spans.drop("_n").select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
                                    F.col("_task").alias("_span_task"), "_first", "_offset")
    cond = F.col("_task") == F.col("_span_task")
    for i, c in enumerate(group_cols):
        cond = cond & tagged[c].eqNullSafe(F.col(f"_g{i}"))
    joined = tagged.join(F.broadcast(spans), cond)
    return (joined.withColumn(out, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("bigint"))
                  .drop("_task", "_local", "_first", "_offset", "_span_task",
                        *[f"_g{i}" for i in range(len(group_cols))]))
