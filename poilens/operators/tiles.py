"""Map tiles that one task can search, with the points around them.

Points are dense in towns and sparse elsewhere, so the width of the tiles follows
from the most crowded one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poilens.operators.pyramid import halve

FINEST = 15  # tiles are at least 2^-15 of an axis wide: some 400 m on the globe's axes, 1.2 km in latitude
CROWDED = 50_000  # points in a tile beyond which finer tiles are used


def tile_width(points: DataFrame, axes: list[Column], span: float, least: float) -> float:
    """Width of the widest tiles with few points in each, but at least ``least``.

    ``axes`` are the coordinates, from 0 to ``span``. Collects one row per level."""
    cells = points.groupBy(*[F.floor(a / (span / (1 << FINEST))).alias(f"_{i}") for i, a in enumerate(axes)]).agg(F.count(F.lit(1)).alias("_n"))
    up = F.lit(FINEST) - F.col("_level")
    levels = cells.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(FINEST))))
    tiles = levels.groupBy("_level", *[halve(f"_{i}", up).alias(f"_{i}") for i in range(len(axes))]).agg(F.sum("_n").alias("_n"))
    most = dict(tiles.groupBy("_level").agg(F.max("_n")).collect())
    level = 0
    while level < FINEST and most.get(level, 0) > CROWDED and span / (2 << level) >= least:
        level += 1
    return span / (1 << level)


def fine_cell(lat: str, lon: str) -> list[Column]:
    """Row and column of the finest map tiles."""
    width = 360.0 / (1 << FINEST)
    return [F.least(F.floor((F.col(c) + off) / width), F.lit((1 << FINEST) - 1)) for c, off in ((lat, 90.0), (lon, 180.0))]


def uneven_tiles(points: DataFrame, by: list[str], lat: str, lon: str) -> pd.DataFrame:
    """Tiles of different widths that part the ``points`` of each group, with few points in each where possible.

    One row per tile: ``by``, ``_level`` (360 / 2^level degrees wide), ``_cy``, ``_cx``, ``_n`` points.
    Tiles are few, as a tile is cut in four only if it is crowded."""
    y, x = fine_cell(lat, lon)
    cells = points.groupBy(*by, y.alias("_cy"), x.alias("_cx")).agg(F.count(F.lit(1)).alias("_n"))
    up = F.lit(FINEST) - F.col("_level")
    tiles = (cells.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(FINEST))))
             .groupBy(*by, "_level", halve("_cy", up).alias("_cy"), halve("_cx", up).alias("_cx")).agg(F.sum("_n").alias("_n")))
    siblings = Window.partitionBy(*by, "_level", F.floor(F.col("_cy") / 2), F.floor(F.col("_cx") / 2))
    whole = (F.col("_n") <= CROWDED) | (F.col("_level") == FINEST)
    return (tiles.withColumn("_above", F.sum("_n").over(siblings)).filter(whole & ((F.col("_level") == 0) | (F.col("_above") > CROWDED)))
            .drop("_above").toPandas())


def search_tasks(df: DataFrame, by: list[str]) -> DataFrame:
    """``df`` dealt out by tile to a fixed number of tasks: few bytes here are much work later."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)
