"""Inputs shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poilens.operators.prepare import labelled_restaurants
from poilens.sources.tables import load_table


def amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "amenities")


def restaurants(spark: SparkSession, data_dir: str, *cols) -> DataFrame:
    """Current restaurants with lower-cased ``name`` and brand-key ``is_franchise``."""
    return labelled_restaurants(amenities(spark, data_dir), *cols)
