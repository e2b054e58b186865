"""From raw versioned amenity records to current restaurants.

A map node has one or more versions; the row with the highest version is the
node's current state. Category filters must look at that current row, so they
run after the de-duplication; everything that depends on a single row (lower-
cased name, chain label) is computed before it, which keeps wide columns such
as the tag map out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poilens.functions.labels import brand_label

# Categories that count as restaurants; cafes are left out on purpose.
RESTAURANT_KINDS = ("restaurant", "fast_food")


def latest_versions(df: DataFrame, key: str = "node_id", version: str = "version") -> DataFrame:
    """Keep, per ``key``, the row with the highest ``version``.

    Rows equal in (key, version) are copies, so which copy survives does not
    matter. The plan is one shuffle on ``key``; the ``row_number() = 1`` filter
    lets Spark insert a partial group limit before that shuffle, so repeated
    versions of a node seen by one task are dropped map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def _as_columns(cols: Iterable) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def current_rows(amenities: DataFrame, *cols) -> DataFrame:
    """Current row of every node, with ``node_id``, ``version``, ``amenity`` and ``cols``.

    ``cols`` are names or named Column expressions evaluated on each input row
    before the de-duplication.
    """
    base = ("node_id", "version", "amenity")
    extra = _as_columns(c for c in cols if not (isinstance(c, str) and c in base))
    return latest_versions(amenities.select(*base, *extra))


def filter_amenities(df: DataFrame, kinds: Iterable[str] = RESTAURANT_KINDS) -> DataFrame:
    """Keep exact, case-sensitive categories."""
    return df.filter(F.col("amenity").isin(*kinds))


def lower_names(df: DataFrame, col: str = "name") -> DataFrame:
    """Lower-case names; null stays null and nothing is trimmed."""
    return df.withColumn(col, F.lower(col))


def lower_name() -> Column:
    return F.lower(F.col("name")).alias("name")


def label_column() -> Column:
    return brand_label().alias("is_franchise")


def current_restaurants(amenities: DataFrame, *cols,
                        kinds: Iterable[str] = RESTAURANT_KINDS) -> DataFrame:
    """Current rows whose category is a restaurant kind."""
    return filter_amenities(current_rows(amenities, *cols), kinds)


def labelled_restaurants(amenities: DataFrame, *cols,
                         kinds: Iterable[str] = RESTAURANT_KINDS) -> DataFrame:
    """Current restaurants with a lower-cased ``name`` and the brand-key label."""
    return current_restaurants(amenities, lower_name(), label_column(), *cols, kinds=kinds)


def select_points(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Project the point fields ``name, lat, lon, is_franchise`` plus ``keep``."""
    return df.select(*keep, "name", "lat", "lon", "is_franchise")


def filter_by_label(df: DataFrame, is_franchise: bool) -> DataFrame:
    """Chains or independents; a null label is in neither."""
    return df.filter(F.col("is_franchise") == F.lit(is_franchise))


def chain_locations(df: DataFrame, name: str) -> DataFrame:
    """Branches of one chain: labelled chain and an exact name match."""
    return df.filter(F.col("is_franchise") & (F.col("name") == F.lit(name)))
