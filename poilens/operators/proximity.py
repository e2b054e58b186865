"""Listings, anchors, distances, rings and map markers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poilens.functions.geo import haversine_km, mercator_cell, valid_coordinates
from poilens.operators.joins import small_side
from poilens.operators.ordering import ordered_index

# Marker colours of the amenity groups; any other group is pink.
GROUP_COLORS = {"sustenance": "green", "transportation": "purple", "parking": "orange"}
DEFAULT_COLOR = "pink"


def clean_listings(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """One row per listing with usable coordinates and the canonical neighbourhood.

    The free-text neighbourhood is trimmed and matched ignoring case; no match
    gives null.
    """
    canon = small_side(neighbourhoods.select(
        F.lower(F.col("neighbourhood")).alias("_nkey"), F.col("neighbourhood").alias("_canon")))
    key = F.lower(F.regexp_replace(F.col("neighbourhood"), r"^\s+|\s+$", ""))
    out = (listings.dropDuplicates(["listing_id"])
                   .filter(valid_coordinates("latitude", "longitude"))
                   .withColumn("_key", key)
                   .join(canon, F.col("_key") == F.col("_nkey"), "left"))
    return out.select("listing_id", "name", F.col("_canon").alias("neighbourhood"), "latitude",
                      "longitude", "score", "review_count", "price")


def rankable_listings(listings: DataFrame) -> DataFrame:
    """Listings with valid coordinates and a score, one row per listing."""
    return (listings.filter(valid_coordinates("latitude", "longitude") & F.col("score").isNotNull())
                    .dropDuplicates(["listing_id"]))


def top_listings(listings: DataFrame, n: int) -> DataFrame:
    """The ``n`` best listings: score descending, then smaller id.

    A top-n sort keeps n rows per task before merging.
    """
    return (rankable_listings(listings)
            .orderBy(F.col("score").desc(), F.col("listing_id").asc())
            .limit(n))


def top_anchor(listings: DataFrame) -> tuple[int, float, float] | None:
    """(listing_id, latitude, longitude) of the best listing, or None."""
    rows = top_listings(listings, 1).select("listing_id", "latitude", "longitude").collect()
    if not rows:
        return None
    r = rows[0]
    return r["listing_id"], r["latitude"], r["longitude"]


def distance_from(df: DataFrame, lat: float, lon: float, out: str = "distance_km") -> DataFrame:
    """Great-circle distance from a fixed anchor, given as literals."""
    return df.withColumn(out, haversine_km(F.lit(lat), F.lit(lon), "lat", "lon"))


def distance_ring(distance_km: Column, radii_m=(200, 500, 1000)) -> Column:
    """Smallest ring radius in metres holding the distance, else null."""
    metres = distance_km * 1000.0
    out = F.lit(None).cast("int")
    for r in sorted(radii_m, reverse=True):
        out = F.when(metres <= F.lit(float(r)), F.lit(int(r))).otherwise(out)
    return out


def with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``amenity_group`` by exact match of ``amenity``; no match gives null."""
    g = small_side(groups.select(F.col("amenity").alias("_g_amenity"), "amenity_group"))
    return (df.join(g, F.col("amenity") == F.col("_g_amenity"), "left").drop("_g_amenity"))


def annotate(df: DataFrame) -> DataFrame:
    """Marker caption ``#<group>\\nName: <name>`` and colour by group."""
    caption = F.concat(F.lit("#"), F.coalesce(F.col("amenity_group"), F.lit("")), F.lit("\n"),
                       F.lit("Name: "), F.coalesce(F.col("name"), F.lit("")))
    color = F.lit(DEFAULT_COLOR)
    for group, c in reversed(list(GROUP_COLORS.items())):
        color = F.when(F.col("amenity_group") == F.lit(group), F.lit(c)).otherwise(color)
    return df.withColumn("caption", caption).withColumn("color", color)


def rank_listings(listings: DataFrame) -> DataFrame:
    """Rank from 1 by score, caption ``#<rank>\\nName: <name>``, red first, then blue."""
    ranked = ordered_index(rankable_listings(listings), [],
                           [F.col("score").desc(), F.col("listing_id").asc()], "_idx")
    rank = (F.col("_idx") + 1).cast("bigint")
    caption = F.concat(F.lit("#"), rank.cast("string"), F.lit("\n"), F.lit("Name: "),
                       F.coalesce(F.col("name"), F.lit("")))
    return ranked.select("listing_id", rank.alias("rank"), "latitude", "longitude",
                         caption.alias("caption"),
                         F.when(rank == 1, F.lit("red")).otherwise(F.lit("blue")).alias("color"))


def cluster_markers(markers: DataFrame, zooms=(15,), cell_px: int = 80) -> DataFrame:
    """Markers per zoom and map cell, with count and mean position."""
    parts = []
    for z in zooms:
        cx, cy = mercator_cell("lat", "lon", z, cell_px)
        parts.append(markers.select(F.lit(int(z)).alias("zoom"), cx.alias("cx"), cy.alias("cy"),
                                    "lat", "lon"))
    allz = parts[0]
    for p in parts[1:]:
        allz = allz.unionByName(p)
    return (allz.groupBy("zoom", "cx", "cy")
                .agg(F.count(F.lit(1)).alias("size"), F.avg("lat").alias("lat"),
                     F.avg("lon").alias("lon")))
