"""The map over time: which version of a node held when, removals included.

A node's changes are its amenity rows and its removals. Higher versions win, and
a removal beats an amenity row of equal version. Rows equal in node and version
are copies, and arrival order never matters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poilens.functions.geo import valid_coordinates
from poilens.functions.labels import brand_label
from poilens.operators.prepare import RESTAURANT_KINDS

_SECONDS_A_DAY = 86_400


def node_changes(amenities: DataFrame, deletions: DataFrame) -> DataFrame:
    """Every change of every node: ``node_id, change, start, version`` and ``place``.

    ``change`` orders a node's changes. ``place`` holds name, label and
    coordinates where the node is a restaurant from then on, and is null where it
    is removed or something else, so wide columns stay out of the shuffle.
    """
    place = F.struct(F.lower("name").alias("name"), brand_label().alias("is_franchise"), "lat", "lon")
    kept = amenities.select(
        "node_id", (F.col("version").cast("bigint") * 2).alias("change"), F.col("timestamp").alias("start"), "version",
        F.when(F.col("amenity").isin(*RESTAURANT_KINDS), place).alias("place"))
    removed = deletions.select(
        "node_id", (F.col("version").cast("bigint") * 2 + 1).alias("change"), F.col("deleted_at").alias("start"), "version",
        F.lit(None).cast(kept.schema["place"].dataType).alias("place"))
    return kept.unionByName(removed)


def restaurant_periods(changes: DataFrame) -> DataFrame:
    """When each restaurant version held, from :func:`node_changes`.

    A version ends when a higher one first starts, and never held if that was
    before its own start or at the same time. One shuffle on the node serves both
    the ends and the removal of copies.
    """
    newest_first = Window.partitionBy("node_id").orderBy(F.col("change").desc())
    higher = newest_first.rangeBetween(Window.unboundedPreceding, -1)
    timed = changes.select("*", F.min("start").over(higher).alias("end"), F.row_number().over(newest_first).alias("place_in_order"),
                           F.lag("change").over(newest_first).alias("before"))
    held = timed.filter((F.col("before").isNull() | (F.col("before") != F.col("change")))
                        & F.col("place").isNotNull() & (F.col("end").isNull() | (F.col("start") < F.col("end"))))
    return held.select("node_id", "version", "place.name", "place.is_franchise", "place.lat", "place.lon",
                       F.col("start").alias("valid_from"), F.col("end").alias("valid_to"))


def utc_year(time: str) -> Column:
    """Calendar year in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(F.col(time)) / _SECONDS_A_DAY).cast("int")
    return F.year(F.date_from_unix_date(days))


def yearly_totals(periods: DataFrame, years: DataFrame) -> DataFrame:
    """Chains and independents at the end of each year of ``years`` (``first``, ``last``).

    A period counts from the year in which it starts up to the year before the
    one in which it ends. So only starts and ends are counted by year, and their
    running sum, over one row a year, gives the totals.
    """
    steps = F.array(F.struct(utc_year("valid_from").alias("year"), F.lit(1).alias("step")),
                    F.struct(utc_year("valid_to").alias("year"), F.lit(-1).alias("step")))
    changes = (periods.select("is_franchise", F.explode(steps).alias("s")).filter("s.year is not null")
               .groupBy(F.col("s.year").alias("year"))
               .agg(F.sum(F.when(F.col("is_franchise"), F.col("s.step")).otherwise(0)).alias("chains"),
                    F.sum(F.when(~F.col("is_franchise"), F.col("s.step")).otherwise(0)).alias("independents")))
    listed = years.filter("first is not null").select(F.explode(F.sequence("first", "last")).alias("year"))
    so_far = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)  # one row a year
    sums = listed.join(changes, "year", "left").select("year", *[
        F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far).cast("bigint").alias(c) for c in ("chains", "independents")])
    return with_chain_share(sums)


def with_chain_share(counts: DataFrame) -> DataFrame:
    """Add ``chain_share`` of ``chains`` and ``independents``; null where both are 0."""
    total = F.col("chains") + F.col("independents")
    return counts.withColumn("chain_share", F.when(total > 0, F.col("chains") / total))


def branch_changes(changes: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Branches per chain name at two moments, and those opened, closed and moved.

    Both states of a node come from one aggregation. A branch that changed its
    name closes under the old one and opens under the new one.
    """
    state = F.struct("place")

    def at(moment: dt.datetime) -> Column:
        latest = F.max_by(state, F.when(F.col("start") <= F.lit(moment), F.col("change")))
        return latest["place"]

    nodes = (changes.filter(F.col("start") <= F.lit(max(before, after))).groupBy("node_id")
             .agg(at(before).alias("old"), at(after).alias("new")))
    old, new = (F.when(F.col(f"{side}.is_franchise"), F.col(f"{side}.name")) for side in ("old", "new"))
    moved = (((F.col("old.lat") != F.col("new.lat")) | (F.col("old.lon") != F.col("new.lon")))
             & valid_coordinates("old.lat", "old.lon") & valid_coordinates("new.lat", "new.lon"))
    named = (nodes.select(old.alias("old_name"), new.alias("new_name"), moved.alias("moved"))
             .select("*", F.explode(F.array_distinct(F.array_compact(F.array("old_name", "new_name")))).alias("name")))
    was, is_ = F.col("name").eqNullSafe(F.col("old_name")), F.col("name").eqNullSafe(F.col("new_name"))
    return named.groupBy("name").agg(
        F.count_if(was).alias("branches_before"), F.count_if(is_).alias("branches_after"),
        F.count_if(is_ & ~was).alias("opened"), F.count_if(was & ~is_).alias("closed"),
        F.count_if(was & is_ & F.col("moved")).alias("moved"))
