"""Sums per map cell at many levels from one pass over the points.

Each cell has four cells of the next finer level. Points are summed per cell of the
finest level, and only these sums are carried to the coarser levels, whose cells
follow from the finest ones by dropping bits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def halve(cell: str | Column, times: Column) -> Column:
    """The cell number `times` levels higher up."""
    return F.call_function("shiftright", F.col(cell) if isinstance(cell, str) else cell, times.cast("int"))


def cell_pyramid(points: DataFrame, finest: int, levels: Iterable[int], sums: dict[str, Column], *,
                 by: Iterable[str] = (), row: str = "row", column: str = "column") -> DataFrame:
    """One row per group, level and cell that holds a point: the columns of ``by``,
    ``level``, ``row``, ``column`` and the aggregates ``sums``, which must be sums or counts.

    ``row`` and ``column`` are the cells of the points at the level ``finest``.
    """
    cells = points.groupBy(*by, row, column).agg(*[value.alias(name) for name, value in sums.items()])
    up = F.lit(finest) - F.col("level")
    placed = cells.withColumn("level", F.explode(F.array(*[F.lit(level) for level in levels])))
    return (placed.groupBy(*by, "level", halve(row, up).alias("row"), halve(column, up).alias("column"))
            .agg(*[F.sum(name).alias(name) for name in sums]))
