"""Shards of near equal size through fixed virtual slots.

Records are hashed into a fixed number of virtual slots, far more than there
are shards. Only the bytes per slot are summed, and a small map says which
shard each slot belongs to. The map has a version: `rebalance` edits it for
another number of shards and moves no more slots than it must, while the slot
of a record never changes.

Nulls: a null text has no bytes, a null id is hashed like any value. Equal rows
of a table are told apart by an ordinal, so a row that repeats very often is
spread too. A table without rows gives no rows and an all-empty slot map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from poilens.llm.tables import free_name, let, numbered_rows, stored
from poilens.sources.tables import load_table

SLOTS = 4096
SHARDS = 8


def text_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a text and one for its end; a null has only that one."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def virtual_slot(*keys: str | Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a record, from its key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slot: str, size: str, slots: int = SLOTS) -> DataFrame:
    """Rows and bytes of each virtual slot, empty ones included."""
    sums = records.groupBy(F.col(slot).alias("virtual_slot")).agg(F.count(F.lit(1)).alias("slot_rows"), F.sum(size).alias("slot_bytes"))
    every = records.sparkSession.range(0, slots, 1, 1).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(sums, "virtual_slot", "left").fillna(0)


def _fill(slots: Column, loads: Column) -> Column:
    """Give each slot of an array, in order, to the shard that holds least so far."""
    def give(state: Column, slot: Column) -> Column:
        return let(F.array_position(state["loads"], F.array_min(state["loads"])).cast("int"), lambda at: F.struct(
            F.transform(state["loads"], lambda x, i: F.when(i == at - 1, x + slot["slot_bytes"]).otherwise(x)).alias("loads"),
            F.concat(state["given"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), (at - 1).alias("shard")))).alias("given")))

    empty = F.array().cast("array<struct<virtual_slot:int,shard:int>>")
    return F.aggregate(slots, F.struct(loads.alias("loads"), empty.alias("given")), give)["given"]


def _largest_first() -> Column:
    slot = F.struct((-F.col("slot_bytes")).alias("order"), F.col("virtual_slot"), F.col("slot_bytes"))
    return F.array_sort(F.collect_list(slot))  # no more entries than there are slots


def new_slot_map(sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The first version of a slot map: the largest slots go first, each to the
    shard with the fewest bytes."""
    loads = F.array_repeat(F.lit(0).cast("long"), shards)
    return (sizes.agg(_largest_first().alias("slots")).select(F.inline(_fill(F.col("slots"), loads)))
            .withColumn("version", F.lit(1)))


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of a slot map, for `shards` shards.

    Each shard gives up only the slots by which it exceeds an equal share, large
    ones so that few move, and a shard that no longer exists gives up all; these
    go to the emptiest shards."""
    held = slot_map.join(sizes, "virtual_slot")
    share = F.sum("slot_bytes").over(Window.partitionBy()) / shards
    upto = F.sum("slot_bytes").over(Window.partitionBy("shard").orderBy("slot_bytes", "virtual_slot"))
    marked = held.select("*", ((F.col("shard") < shards) & (upto <= share)).alias("stays"))
    staying = marked.where("stays")
    by_shard = (staying.groupBy("shard").agg(F.sum("slot_bytes").alias("held")).agg(
        F.map_from_entries(F.collect_list(F.struct("shard", "held"))).alias("held")))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.coalesce(F.element_at("held", i), F.lit(0)).cast("long"))
    moved = (marked.where("not stays").agg(_largest_first().alias("slots")).join(by_shard)
             .select(F.inline(_fill(F.col("slots"), loads))))
    version = slot_map.agg((F.max("version") + 1).alias("version"))
    return staying.select("virtual_slot", "shard").unionByName(moved).join(F.broadcast(version))


def save_slot_map(slot_map: DataFrame, path: str) -> None:
    """Add a version to the maps stored in a folder; earlier ones stay readable."""
    slot_map.write.partitionBy("version").mode("append").parquet(path)


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A stored version of the slot map, the latest by default."""
    maps = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    wanted = maps.agg(F.max("version").alias("version")) if version is None else spark.range(1).select(F.lit(version).alias("version"))
    return maps.join(F.broadcast(wanted), "version").select("virtual_slot", "shard", "version")


def number_in_shards(records: DataFrame, slot_map: DataFrame, sizes: DataFrame, slot: str, order: list[str], place: str) -> DataFrame:
    """Add each record's shard and its place in the shard, from 0 without gaps.

    Rows are numbered within their virtual slot; slots follow each other by the
    row counts of the map, so no task sees a whole shard."""
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(sizes, "virtual_slot").select(
        F.col("virtual_slot").alias(slot), "shard", F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("start_"))
    row = F.row_number().over(Window.partitionBy(slot).orderBy(*order)) - 1
    return records.withColumn("row_", row).join(F.broadcast(starts), slot).withColumn(place, F.col("start_") + F.col("row_")).drop("start_", "row_")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every row of the `documents` table; the bytes per shard are nearly equal."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", text_bytes("text").alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    keys = ["doc_id", "text_crc32", "ordinal"]
    records = stored(numbered_rows(docs, "ordinal").withColumn("virtual_slot", virtual_slot(*keys)), "shard-records")
    sizes = stored(slot_sizes(records, "virtual_slot", "size"), "slot-sizes")
    slot_map = stored(new_slot_map(sizes), "slot-map")
    placed = number_in_shards(records, slot_map, sizes, "virtual_slot", keys, "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def assign_shards(docs: DataFrame, text: str = "text", key: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """`docs` with its columns and two more: `shard` and `virtual_slot`. A copy of
    a row goes where the row goes."""
    slot, shard, size = free_name(docs, "virtual_slot"), free_name(docs, "shard"), free_name(docs, "size")
    marked = docs.withColumn(slot, virtual_slot(F.col(f"`{key}`"), F.crc32(F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary"))))
    sizes = stored(slot_sizes(marked.select(slot, text_bytes(F.col(f"`{text}`")).alias(size)), slot, size), "slot-sizes")
    slot_map = stored(new_slot_map(sizes, shards), "slot-map")
    return marked.join(F.broadcast(slot_map.select(F.col("virtual_slot").alias(slot), F.col("shard").alias(shard))), slot).select(*[F.col(f"`{c}`") for c in docs.columns], shard, slot)
