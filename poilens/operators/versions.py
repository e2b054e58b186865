"""A table of current node states, merged batch by batch.

Each merge keeps, per node, the row with the higher version; equal versions
are copies, so the stored row stays. Merging is idempotent and order-free:
re-running a batch, or running batches in another order, gives the same table.
Every merge writes a complete new snapshot, so a failed merge leaves the last
good snapshot untouched and a re-run simply writes its snapshot again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def merge_latest(stored: DataFrame | None, batch: DataFrame,
                 key: str = "node_id", version: str = "version") -> DataFrame:
    """Stored rows updated by ``batch``: higher versions win, ties keep the stored row."""
    incoming = batch.withColumn("_stored", F.lit(0))
    if stored is None:
        union = incoming
    else:
        union = stored.select(*batch.columns).withColumn("_stored", F.lit(1)).unionByName(incoming)
    w = Window.partitionBy(key).orderBy(F.col(version).desc(), F.col("_stored").desc())
    return (union.withColumn("_r", F.row_number().over(w))
                 .filter("_r = 1").drop("_r", "_stored"))


def snapshot_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/snapshot={batch_id:06d}"


def merge_batches(spark: SparkSession, batches: list[DataFrame], table_path: str,
                  start: int = 0) -> str:
    """Merge ``batches`` in order into the table at ``table_path``.

    Snapshot ``i`` holds the table after batch ``i``; batch ``start`` merges
    into snapshot ``start - 1``. Returns the path of the last snapshot.
    """
    schema = batches[0].schema
    last = snapshot_path(table_path, start - 1) if start > 0 else None
    for i, batch in enumerate(batches[start:], start=start):
        stored = spark.read.schema(schema).parquet(last) if last else None
        merged = merge_latest(stored, batch)
        out = snapshot_path(table_path, i)
        merged.write.mode("overwrite").parquet(out)
        last = out
    return last
