"""Streaming ingest: labelled current restaurants and branch counts, kept up to date.

Amenity records arrive as files in a folder. Per node, the state store keeps
the highest version seen so far, so late or repeated older versions change
nothing. Both jobs checkpoint their progress and state; after a stop they
resume from the last committed micro-batch without losing or repeating
records.

Sinks are idempotent per micro-batch id: a batch that is replayed after a
failure overwrites exactly the files it wrote the first time.

* Current restaurants: every micro-batch merges the nodes it touched into the
  last snapshot and writes the next, which has one row per node.
* Branch counts: every micro-batch does the same with the nodes in the folder
  ``nodes`` of the table, and counts them anew.

The last snapshot is the table. Earlier ones are no longer read and can be removed
while the stream is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.functions.labels import brand_label
from poilens.operators.prepare import RESTAURANT_KINDS
from poilens.operators.versions import merge_latest
from poilens.schemas import AMENITY

CURRENT_SCHEMA = ("node_id bigint, version int, name string, lat double, lon double, "
                  "is_franchise boolean, is_restaurant boolean")


def amenity_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Amenity records from Parquet files arriving in ``source_dir``."""
    return (spark.readStream.schema(AMENITY)
                 .option("maxFilesPerTrigger", files_per_batch)
                 .parquet(source_dir))


def _node_states(records: DataFrame, kinds=RESTAURANT_KINDS) -> DataFrame:
    """Highest-version state per node so far, emitted for every node a batch touches."""
    state = F.struct(
        F.col("version"), F.lower(F.col("name")).alias("name"), F.col("lat"), F.col("lon"),
        brand_label().alias("is_franchise"),
        F.col("amenity").isin(*kinds).alias("is_restaurant"))
    return (records.select("node_id", "version", state.alias("s"))
                   .groupBy("node_id")
                   .agg(F.max_by("s", "version").alias("s"))
                   .select("node_id", "s.*"))


def start_current_restaurants(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                              files_per_batch: int = 1, available_now: bool = True):
    """Start the stream that keeps ``table`` equal to the labelled current restaurants."""
    states = _node_states(amenity_stream(spark, source_dir, files_per_batch))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merged = merge_latest(_last_snapshot(spark, table, CURRENT_SCHEMA, before=batch_id), batch)
        merged.write.mode("overwrite").parquet(f"{table}/batch={batch_id:09d}")

    writer = (states.writeStream.outputMode("update")
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_nodes(spark: SparkSession, table: str) -> DataFrame:
    """The stored table: one row per node, whatever its category."""
    last = _last_snapshot(spark, table, CURRENT_SCHEMA)
    return spark.createDataFrame([], CURRENT_SCHEMA) if last is None else last


def read_current_restaurants(spark: SparkSession, table: str) -> DataFrame:
    """The current restaurants."""
    return (read_current_nodes(spark, table).filter("is_restaurant")
            .select("node_id", "version", "name", "lat", "lon", "is_franchise"))


# ----------------------------------------------------------------- branch counts

_COUNTS = "is_franchise boolean, name string, counts bigint"
_NODES = "node_id bigint, version int, name string, is_franchise boolean, is_restaurant boolean"


def start_branch_counts(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True,
                        kinds=RESTAURANT_KINDS):
    """Start the stream that keeps branch counts per (label, name) in ``table``."""
    states = _node_states(amenity_stream(spark, source_dir, files_per_batch), kinds).drop("lat", "lon")
    nodes = f"{table}/nodes"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(_last_snapshot(spark, nodes, _NODES, before=batch_id), batch).write.mode("overwrite").parquet(f"{nodes}/batch={batch_id:09d}")
        counted = _last_snapshot(spark, nodes, _NODES, before=batch_id + 1).filter("is_restaurant and name is not null")
        (counted.groupBy("is_franchise", "name").agg(F.count(F.lit(1)).alias("counts"))
                .write.mode("overwrite").parquet(f"{table}/batch={batch_id:09d}"))

    writer = (states.writeStream.outputMode("update")
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Committed micro-batch ids of a table folder, via the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[len("batch="):]))
    return sorted(ids)


def _last_snapshot(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame | None:
    ids = [i for i in _batch_ids(spark, table) if before is None or i < before]
    return spark.read.schema(schema).parquet(f"{table}/batch={ids[-1]:09d}") if ids else None


def read_branch_counts(spark: SparkSession, table: str) -> DataFrame:
    """The branch counts after the last committed micro-batch."""
    latest = _last_snapshot(spark, table, _COUNTS)
    return spark.createDataFrame([], _COUNTS) if latest is None else latest.filter(F.col("counts") > 0)


def read_counted_nodes(spark: SparkSession, table: str) -> DataFrame:
    """The nodes behind the branch counts: one row per node, whatever its category."""
    last = _last_snapshot(spark, f"{table}/nodes", _NODES)
    return spark.createDataFrame([], _NODES) if last is None else last
