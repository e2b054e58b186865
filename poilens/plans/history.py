"""How the restaurants on the map changed over the years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.operators import history
from poilens.plans.common import amenities
from poilens.session import scratch_path
from poilens.sources.tables import load_table


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.node_changes(amenities(spark, data_dir), load_table(spark, data_dir, "amenity_deletions"))


def restaurant_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The periods in which each restaurant's name, label and place held.

    The table is written to ``output`` (Parquet, a new folder), by default in the
    shared scratch folder, and returned as read back. The rows with ``valid_from``
    up to a moment and ``valid_to`` null or later are the map at that moment.
    """
    periods = history.restaurant_periods(_changes(spark, data_dir))
    output = output or scratch_path(spark, "restaurant-history")
    periods.write.parquet(output)
    return spark.read.schema(periods.schema).parquet(output)


def restaurant_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains and independents on the map at the end of every year.

    Years run from the first to the last edit; years without edits are listed too.
    """
    years = amenities(spark, data_dir).agg(F.min("timestamp").alias("a"), F.max("timestamp").alias("b"))
    years = years.select(history.utc_year("a").alias("first"), history.utc_year("b").alias("last"))
    return history.yearly_totals(history.restaurant_periods(_changes(spark, data_dir)), years)


def branch_changes_between_snapshots(spark: SparkSession, data_dir: str,
                                     before: dt.datetime = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc),
                                     after: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Per chain name, the branches opened, closed and moved between two moments."""
    return history.branch_changes(_changes(spark, data_dir), before, after)
