"""Record checks and parsing of loosely typed text exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules in the order they are checked; a record reports the first it breaks.
RULES = ("missing_coordinates", "coordinates_out_of_range", "null_island", "missing_tags")


def first_broken_rule(lat="lat", lon="lon", tags="tags") -> Column:
    """Name of the first rule a record breaks, or null when it passes."""
    lat, lon, tags = F.col(lat), F.col(lon), F.col(tags)
    return (F.when(lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon), F.lit(RULES[0]))
             .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit(RULES[1]))
             .when((lat == 0.0) & (lon == 0.0), F.lit(RULES[2]))
             .when(tags.isNull(), F.lit(RULES[3])))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rejected rows with a ``rule`` column, rows that pass unchanged)."""
    checked = df.withColumn("rule", first_broken_rule())
    rejected = checked.filter(F.col("rule").isNotNull())
    passed = checked.filter(F.col("rule").isNull()).drop("rule")
    return rejected, passed


# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^\s+|\s+$"


def parse_decimal(col) -> Column:
    """Trimmed decimal text as a double; anything else becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.regexp_replace(c, _EDGE_SPACE, "")
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def parse_flag(col) -> Column:
    """'true'/'false' after trimming, in any case; anything else is null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_points(text_points: DataFrame) -> DataFrame:
    """Typed ``name, lat, lon, is_franchise`` from four text fields."""
    return text_points.select(
        "name",
        parse_decimal("lat").alias("lat"),
        parse_decimal("lon").alias("lon"),
        parse_flag("is_franchise").alias("is_franchise"))
