"""Where chains and independents cluster: heat grids and density surfaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.functions.geo import STUDY_AREA, BBox, in_bbox, valid_coordinates
from poilens.operators import density as dens
from poilens.plans.common import restaurants


def _valid_points(spark, data_dir) -> DataFrame:
    rest = restaurants(spark, data_dir, "lat", "lon")
    return rest.filter(valid_coordinates()).select("is_franchise", "lat", "lon")


def _box_points(spark, data_dir, bbox: BBox) -> DataFrame:
    return _valid_points(spark, data_dir).filter(in_bbox(bbox))


def heat_grid(spark: SparkSession, data_dir: str, zoom: int = 11, cell_px: int = 16) -> DataFrame:
    """Chain and independent restaurants per web-map cell: both heat layers."""
    return dens.heat_cells(_valid_points(spark, data_dir), zoom, cell_px)


def heat_map_levels(spark: SparkSession, data_dir: str, zooms: range = range(19), cell_px: int = 16) -> DataFrame:
    """Chain and independent restaurants per map cell at every zoom level."""
    return dens.heat_levels(_valid_points(spark, data_dir), zooms, cell_px)


def chain_share_by_cell(spark: SparkSession, data_dir: str, zoom: int = 11,
                        cell_px: int = 16) -> DataFrame:
    """Share of chains among the restaurants of every map cell."""
    return dens.share_by_cell(heat_grid(spark, data_dir, zoom, cell_px))


def kernel_density(spark: SparkSession, data_dir: str, n: int = 300,
                   bbox: BBox = STUDY_AREA) -> DataFrame:
    """Gaussian kernel density of each class on an n x n grid over the study area."""
    return dens.kernel_density(_box_points(spark, data_dir, bbox), bbox, n)


def density_bands(spark: SparkSession, data_dir: str, levels: int = 5) -> DataFrame:
    """Equal-width contour band of every density node."""
    return dens.density_bands(kernel_density(spark, data_dir), levels)


def density_peaks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The densest grid nodes of each class."""
    return dens.density_peaks(kernel_density(spark, data_dir), k)


def approx_kernel_density(spark: SparkSession, data_dir: str, n: int = 300,
                          bbox: BBox = STUDY_AREA, rel_error: float = 1e-3) -> DataFrame:
    """Binned kernel density within ``rel_error`` of each class's peak."""
    return dens.approx_kernel_density(_box_points(spark, data_dir, bbox), bbox, n, rel_error)


def density_contour_levels(spark: SparkSession, data_dir: str, levels: int = 10) -> DataFrame:
    """Contour bands with rounded break values."""
    return dens.density_contour_levels(kernel_density(spark, data_dir), levels)


def chain_density_difference(spark: SparkSession, data_dir: str, n: int = 300, bbox: BBox = STUDY_AREA) -> DataFrame:
    """Chain density minus independent density at every grid node: where chains cluster more.

    Each class's density integrates to 1. Without a density for both there are no rows.
    """
    signed = F.when(F.col("is_franchise"), F.col("density")).otherwise(-F.col("density"))
    nodes = kernel_density(spark, data_dir, n, bbox).groupBy("ix", "iy").agg(
        F.first("lat").alias("lat"), F.first("lon").alias("lon"), F.sum(signed).alias("difference"), F.count(F.lit(1)).alias("classes"))
    return nodes.filter("classes = 2").drop("classes")
