"""From raw documents to the shards of a training mix.

Each stage takes what the one before it kept, written as Parquet and read again,
so a stage that fails can start from the last written table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poilens.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from poilens.llm.tables import stored
from poilens.sources.tables import load_table


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, 80 percent)."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without items of the `benchmark` table."""
    return decontamination.drop_leaks(docs, load_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.draw_mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and virtual slot."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality_rules", reject_poor),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
