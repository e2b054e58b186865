"""How many points lie around a place, without listing them.

The globe is cut into tiles. Each place goes to its own tile and each point to the
tiles within its radius, so both are shuffled once, and all points around a place
meet it in one task. There a grid with running sums adds up most of a circle at once.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from poilens.functions.geo import EARTH_RADIUS_KM
from poilens.functions.trees import circle_sums, circle_sums_until, linked_groups
from poilens.operators.joins import small_side
from poilens.operators.tiles import search_tasks, tile_width
from poilens.session import ship_package

_COLUMNS = 1 << 24  # more than any row of tiles has


def _by_tile(points: DataFrame, places: DataFrame, radius_km: float) -> tuple[DataFrame, DataFrame]:
    """``places`` with the ``_tile`` of each, and ``points`` with every such tile that has a place within the radius."""
    reach = math.degrees(radius_km / EARTH_RADIUS_KM) * (1 + 1e-9) + 1e-9
    lat, lon = F.col("lat"), F.col("lon")
    width = tile_width(points.select("lat", "lon").unionByName(places.select("lat", "lon")), [lat + 90.0, (lon + 180.0) * F.cos(F.radians(lat))], 360.0, 2 * reach)
    row = F.floor((lat + 90.0) / width)
    # Rows of tiles have fewer columns towards the poles, so that all tiles are about as wide as high.
    columns = F.greatest(F.floor(F.lit(360.0 / width) * F.cos(F.radians((F.col("_row") + 0.5) * width - 90.0))), F.lit(1))
    column = (lon + 180.0) / 360.0 * columns
    homes = places.select(*[F.col(c).alias(c) for c in places.columns]).withColumn("_row", row).withColumn("_tile", F.col("_row") * _COLUMNS + F.floor(column) % columns).drop("_row")
    sine = F.lit(math.sin(math.radians(min(reach, 90.0)))) / F.cos(F.radians(lat))
    across = F.when((F.abs(lat) + reach >= 90.0) | (sine >= 1.0), 180.0).otherwise(F.degrees(F.asin(F.least(sine, F.lit(1.0)))) + 1e-9) / 360.0 * columns
    touched = F.sequence(F.floor(column - across), F.least(F.floor(column + across), F.floor(column - across) + columns - 1))
    around = (points.withColumn("_row", F.explode(F.sequence(*[F.floor((lat + d + 90.0) / width) for d in (-reach, reach)])))
              .withColumn("_column", F.explode(touched)).withColumn("_tile", F.col("_row") * _COLUMNS + F.pmod("_column", columns)).drop("_row", "_column"))
    around = around.join(small_side(homes.select("_tile").distinct()), "_tile", "left_semi")
    return search_tasks(homes, ["_tile"]), search_tasks(around, ["_tile"])


def sums_within_radius(points: DataFrame, places: DataFrame, radius_km: float, sums: list[str], until: str | None = None,
                       empty: bool = False) -> DataFrame:
    """``places`` with the columns ``sums`` (whole numbers) of ``points``, added up over the circle around each.

    Both tables have valid ``lat`` and ``lon``, and are read more than once. With ``until``,
    a whole number in both tables, a place meets only points for which it is not larger than
    for the place. Places without such a point at great-circle distance <= ``radius_km`` are
    left out, or with ``empty`` get sums of 0.
    """
    ship_package(points.sparkSession)
    key = ["lat", "lon", *([until] if until else [])]
    homes, around = _by_tile(points.select(*key, *sums), places, radius_km)
    schema = StructType([*places.schema, *[StructField(c, LongType()) for c in sums]])

    def add_up(here: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        at, of, values = here[["lat", "lon"]].to_numpy(), near[["lat", "lon"]].to_numpy(), near[sums].to_numpy()
        if until:
            found = circle_sums_until(of, near[until].to_numpy(), values, at, here[until].to_numpy(), radius_km)
        else:
            found = circle_sums(of, values, at, radius_km)
        here = here.drop(columns="_tile").assign(**{c: found[:, i] for i, c in enumerate(sums)})
        return here if empty else here[found[:, -1] > 0]

    return homes.groupBy("_tile").cogroup(around.groupBy("_tile")).applyInPandas(add_up, schema)


def links_within_radius(points: DataFrame, radius_km: float) -> DataFrame:
    """Pairs ``a, b`` of groups that link all groups with points within the radius of each other, also through others.

    ``points`` has ``lat, lon`` and the whole number ``head`` of its group, whose points all lie close together."""
    ship_package(points.sparkSession)
    _, around = _by_tile(points.select("lat", "lon", "head"), points, radius_km)

    def link(near: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(linked_groups(near[["lat", "lon"]].to_numpy(), near["head"].to_numpy(), radius_km), columns=["a", "b"])

    return around.groupBy("_tile").applyInPandas(link, "a bigint, b bigint").distinct()
