"""Replaying a table as a series of batches in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def split_in_file_order(df: DataFrame, n: int) -> list[DataFrame]:
    """Cut the rows of a Parquet table into ``n`` consecutive batches.

    ``df`` must come from files, as a table made in memory has no file order.
    A row's place is its file and its position in that file, which do not depend
    on how Spark splits the files, so each row is in exactly one batch even if
    the cluster grows or shrinks between two of them.
    """
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # One row per file.
    files = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
                          F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    with_batch = (placed.join(F.broadcast(starts), "_file")
                        .withColumn("_batch", F.floor((F.col("_start") + F.col("_row")) * n / F.col("_total"))))
    return [with_batch.filter(F.col("_batch") == b).select(*df.columns) for b in range(n)]
