"""Edits per hour while amenity records stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.operators.prepare import RESTAURANT_KINDS
from poilens.streaming.current import amenity_stream

_HOURS = "hour timestamp, edits bigint, restaurant_edits bigint, batch bigint"


def start_edit_activity(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True):
    """Start the stream that keeps the edits per hour in ``table``.

    An edit is a node version; the state store remembers all that came, since
    copies and late records may arrive years later. Each micro-batch writes the
    hours that it changed, also old ones, under its own number, so one that is
    repeated after a failure writes the same files again.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    edits = (amenity_stream(spark, source_dir, files_per_batch)
             .select("node_id", "version", hour.alias("hour"), F.col("amenity").isin(*RESTAURANT_KINDS).alias("is_restaurant"))
             .dropDuplicates(["node_id", "version"]))
    hours = edits.groupBy("hour").agg(F.count(F.lit(1)).alias("edits"), F.count_if("is_restaurant").alias("restaurant_edits"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = hours.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_edit_activity(spark: SparkSession, table: str) -> DataFrame:
    """The edits per hour so far: of each hour, what the last micro-batch that changed it wrote."""
    counts = F.max_by(F.struct("edits", "restaurant_edits"), "batch").alias("c")
    return spark.read.schema(_HOURS).parquet(table).groupBy("hour").agg(counts).select("hour", "c.*")
