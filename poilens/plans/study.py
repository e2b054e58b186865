"""The study's branch comparison: do chains have fewer names and more branches?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poilens.operators import summary
from poilens.operators.prepare import chain_locations as _chain_locations
from poilens.functions.geo import STUDY_AREA, BBox, in_bbox
from poilens.plans.common import restaurants


def branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations per restaurant name within each class, chain or independent."""
    return summary.branch_counts(restaurants(spark, data_dir))


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names, named locations, mean and largest branch count per class."""
    return summary.class_summary(branch_counts(spark, data_dir))


def branch_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class's names numbered from 0 in name order: the chart's x-axis."""
    return summary.branch_count_series(branch_counts(spark, data_dir))


def top_chains(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` names with the most locations in each class."""
    return summary.top_names(branch_counts(spark, data_dir), k)


def approx_distinct_names(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct restaurant names per class."""
    return summary.approx_distinct_names(restaurants(spark, data_dir), rsd)


def approx_branch_quantiles(spark: SparkSession, data_dir: str,
                            qs=(0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Approximate quantiles of branches per name in each class."""
    return summary.approx_count_quantiles(branch_counts(spark, data_dir), qs)


def chain_locations(spark: SparkSession, data_dir: str, name: str = "maple griddle") -> DataFrame:
    """All branches of one chain, wherever they are."""
    pts = restaurants(spark, data_dir, "lat", "lon", "timestamp")
    return _chain_locations(pts, name).select("node_id", "lat", "lon", "timestamp")


def chain_location_map(spark: SparkSession, data_dir: str, name: str = "maple griddle",
                       bbox: BBox = STUDY_AREA) -> DataFrame:
    """Branches of one chain inside the map extent, for plotting its spread."""
    pts = restaurants(spark, data_dir, "lat", "lon")
    return (_chain_locations(pts, name).filter(in_bbox(bbox))
            .select("node_id", "name", "lat", "lon"))
