"""Ingest jobs: raw amenity records to current, labelled restaurants on disk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.functions.labels import brand_label
from poilens.operators import quality, summary
from poilens.operators.batches import split_in_file_order
from poilens.operators.prepare import (RESTAURANT_KINDS, current_restaurants,
                                       filter_amenities, label_column, labelled_restaurants, latest_versions,
                                       lower_name, lower_names)
from poilens.operators.versions import merge_batches
from poilens.schemas import AMENITY, POINT_TEXT
from poilens.session import scratch_path
from poilens.sources import files
from poilens.sources.tables import load_table, table_path



def _amenities_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amenity records read with the declared schema, never an inferred one."""
    return spark.read.schema(AMENITY).parquet(table_path(data_dir, "amenities"))


def extract_restaurants(spark: SparkSession, data_dir: str, output: str | None = None,
                        kinds=RESTAURANT_KINDS, preview: bool = True) -> DataFrame:
    """Current restaurant and fast-food records with lower-cased names.

    Writes gzip JSON lines to ``output`` (a new folder under the checkpoint
    root by default) and returns the rows read back from there.
    """
    raw = _amenities_typed(spark, data_dir)
    current = lower_names(filter_amenities(latest_versions(raw), kinds))
    if preview:
        current.show(20)
    output = output or scratch_path(spark, "restaurants")
    files.write_pois(current, output)
    return files.read_pois(spark, output)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _amenities_typed(spark, data_dir)
    rest = current_restaurants(raw, "lat", "lon", "timestamp", lower_name(), label_column())
    return rest.select("node_id", "lat", "lon", "timestamp", "amenity", "name", "is_franchise")


def label_restaurants(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every current restaurant labelled chain or independent by its brand tag.

    Writes the labelled rows as gzip JSON lines under ``output/restaurants`` and
    the ``name, lat, lon, is_franchise`` points as headerless text under
    ``output/points``; returns the labelled rows read back.
    """
    from poilens.schemas import LABELLED_RESTAURANT
    labelled = labelled_rows(spark, data_dir)
    output = output or scratch_path(spark, "labelled")
    files.write_pois(labelled, f"{output}/restaurants")
    files.write_points(labelled.select("name", "lat", "lon", "is_franchise"), f"{output}/points")
    return files.read_pois(spark, f"{output}/restaurants", LABELLED_RESTAURANT)


def export_labelled_points(spark: SparkSession, data_dir: str, output: str | None = None,
                           single_file: bool = False) -> DataFrame:
    """Write labelled points as lossless headerless text and read them back."""
    points = labelled_rows(spark, data_dir).select("node_id", "name", "lat", "lon", "is_franchise")
    output = output or scratch_path(spark, "points")
    files.write_points(points, output, single_file=single_file)
    return files.read_points(spark, output)


def _point_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older exports: four positional text fields, read with that schema."""
    return spark.read.schema(POINT_TEXT).parquet(table_path(data_dir, "point_exports"))


def read_point_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported text points with typed coordinates and labels; bad text is null."""
    return quality.parse_points(_point_exports(spark, data_dir))


def point_export_branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations per exact name within each exported label class."""
    pts = read_point_exports(spark, data_dir).filter(F.col("is_franchise").isNotNull())
    return summary.branch_counts(pts).select("is_franchise", "name", "counts")


def export_drift(spark: SparkSession, data_dir: str, exports: str) -> DataFrame:
    """An earlier text export against today's restaurants: locations per name, side and class.

    ``exports`` is a folder of headerless text files as :func:`files.write_points`
    writes them: name, latitude, longitude and label, by position. Points with an
    unreadable label are left out.
    """
    old = files.read_points(spark, exports, POINT_TEXT).select("name", quality.parse_flag("is_franchise").alias("is_franchise"), F.lit("exported").alias("side"))
    new = labelled_restaurants(_amenities_typed(spark, data_dir)).select("name", "is_franchise", F.lit("current").alias("side"))
    points = old.unionByName(new).filter(F.col("name").isNotNull() & F.col("is_franchise").isNotNull())
    return points.groupBy("name").agg(*[
        F.count_if((F.col("side") == side) & (F.col("is_franchise") == chain)).alias(f"{side}_{kind}")
        for side in ("exported", "current") for kind, chain in (("chains", True), ("independents", False))])


def validate_amenities(spark: SparkSession, data_dir: str, quarantine: str | None = None,
                       passed_output: str | None = None) -> DataFrame:
    """Records breaking a basic rule, with the first rule broken.

    Rejected rows go to ``quarantine`` (Parquet), the number of them per rule to
    a table beside it with ``-counts`` added to its name, and the rows that pass
    unchanged to ``passed_output``; all are in the shared scratch folder unless
    named. Returns the rejected rows read back.
    """
    raw = load_table(spark, data_dir, "amenities")
    rejected, passed = quality.split_valid(raw)
    quarantine = quarantine or scratch_path(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(quarantine)
    passed.write.mode("overwrite").parquet(passed_output or scratch_path(spark, "passed"))
    stored = spark.read.schema(rejected.schema).parquet(quarantine)
    stored.groupBy("rule").count().write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}-counts")
    return stored.select("node_id", "version", "lat", "lon", "rule")


def current_amenities(spark: SparkSession, data_dir: str, batches: int = 4,
                      table: str | None = None) -> DataFrame:
    """One row per node at its highest version, merged batch by batch."""
    raw = _amenities_typed(spark, data_dir)
    parts = split_in_file_order(raw, batches)
    table = table or scratch_path(spark, "current-amenities")
    last = merge_batches(spark, parts, table)
    return spark.read.schema(AMENITY).parquet(last)


DEFAULT_AS_OF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def restaurants_as_of(spark: SparkSession, data_dir: str,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Labelled restaurants as the map stood at ``as_of``.

    The time filter is pushed into the Parquet scan, before the de-dup.
    """
    raw = load_table(spark, data_dir, "amenities").filter(F.col("timestamp") <= F.lit(as_of))
    rest = current_restaurants(raw, lower_name(), "lat", "lon", brand_label().alias("is_franchise"))
    return rest.select("node_id", "version", "name", "lat", "lon", "is_franchise")


def import_study_files(spark: SparkSession, points: str, names: str, grouped: str) -> DataFrame:
    """Typed rows of the files that the study saved, one per record.

    ``points`` holds headerless text with four fields by position, where an empty
    field is null; ``names`` and ``grouped`` hold JSON arrays of chain names and of
    amenities with their group."""
    place = {c: F.when(~F.isnan(c) & (F.abs(F.col(c)) != float("inf")), F.col(c)) for c in ("lat", "lon")}
    parts = [quality.parse_points(files.read_point_text(spark, points)).select(F.lit("point").alias("kind"), "name", "lat", "lon", "is_franchise"),
             files.read_json_array(spark, names, "name string").select(F.lit("chain_name").alias("kind"), "name"),
             files.read_json_array(spark, grouped, "lat double, lon double, amenity string, name string").select(F.lit("amenity").alias("kind"), "name", "lat", "lon", "amenity")]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return rows.withColumns(place).select("kind", "name", "lat", "lon", "amenity", "is_franchise")
