"""Groups of places: what hangs together through links, dense areas, copies and map markers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poilens.functions.geo import EARTH_RADIUS_KM
from poilens.operators.counting import links_within_radius, sums_within_radius
from poilens.operators.neighbors import nearest_neighbours, within_radius
from poilens.session import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable from each node by links ``a, b``.

    Every round hangs each node and its neighbours on the smallest among them, in
    turn for the larger and the smaller neighbours, so long chains shorten by half
    and no task holds all links of a node.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node != root").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = both.join(lowest, "node").filter(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = larger.distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").filter(F.col("root") != F.col("low")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = materialize(smaller.unionByName(lowest.withColumnRenamed("low", "root")).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.unionByName(edges.select(F.col("root").alias("node"), "root")).distinct()


def dense_clusters(points: DataFrame, radius_km: float, min_points: int) -> DataFrame:
    """``node_id, cluster_id`` of the points in dense areas; ``points`` has ``node_id, lat, lon``.

    A point is core if at least ``min_points`` points, itself included, lie within
    the radius. Core points within the radius of each other share a cluster, named
    after its smallest core id; another point joins that of the nearest core within
    the radius. Cells with a diagonal of the radius hold core points of one cluster
    only, so cells are linked, not points, and only as far as they do not hang together yet.
    """
    points = materialize(points.select("node_id", "lat", "lon"))
    near = sums_within_radius(points.select("lat", "lon", F.lit(1).alias("n")), points, radius_km, ["n"])
    marked = materialize(near.withColumn("is_core", F.col("n") >= min_points))
    cell = F.struct(*_one_group_cell(radius_km))
    core = marked.filter("is_core").select("node_id", "lat", "lon", cell.alias("cell"))
    cells = core.groupBy("cell").agg(F.min("node_id").alias("head"))
    core = materialize(core.join(cells, "cell").drop("cell"))
    groups = connected_groups(links_within_radius(core, radius_km))
    cores = core.join(groups, F.col("head") == F.col("node"), "left").select("node_id", "lat", "lon", F.coalesce("root", "head").alias("cluster_id"))
    cores = materialize(cores)
    others = marked.filter((F.col("n") > 1) & ~F.col("is_core")).select("node_id", "lat", "lon")
    joined = nearest_neighbours(others, cores.withColumnRenamed("node_id", "core_id"), 1, query_id="node_id", ref_id="core_id", ref_cols=("cluster_id",))
    return cores.select("node_id", "cluster_id").unionByName(joined.filter(F.col("distance") <= F.lit(radius_km)).select("node_id", "cluster_id"))


def same_places(points: DataFrame, radius_km: float) -> DataFrame:
    """``node_id, kept_node_id``: points of equal ``name`` within the radius of each
    other, also through others, are one place, kept under its smallest id.

    Names and cells are joined together, and points at one spot count once, so a
    name with very many branches is spread over the cells of the map. Cells with a
    diagonal of the radius hold one place of a name only, so links are kept per pair
    of cells, not of points.
    """
    spots = points.groupBy("name", "lat", "lon").agg(F.min("node_id").alias("spot"))
    cells = Window.partitionBy("name", *_one_group_cell(radius_km))
    spots = materialize(spots.withColumn("a", F.min("spot").over(cells)))
    pairs = within_radius(spots.withColumnRenamed("spot", "other").withColumnRenamed("a", "b"), spots, radius_km, point_id="other", anchor_id="spot", by=("name",),
                          point_cols=("b",), anchor_cols=("a",), with_distance=False, cells_per_radius=1, when=F.col("a") < F.col("b"))
    groups = connected_groups(pairs.select("a", "b").distinct())
    return (points.join(spots, ["name", "lat", "lon"]).join(groups, F.col("a") == F.col("node"), "left")
            .select("node_id", F.coalesce("root", "a").alias("kept_node_id")))


def _one_group_cell(radius_km: float) -> list[Column]:
    """Row and column of cells whose points all lie within the radius of each other."""
    width = math.degrees(radius_km / EARTH_RADIUS_KM) / math.sqrt(2) * (1 - 1e-9)
    return [F.floor(F.col(c) / width) for c in ("lat", "lon")]


def greedy_groups(markers: DataFrame, radius: float) -> DataFrame:
    """Groups that markers form one after another: ``markers`` has ``place`` (its turn), ``x, y``.

    Each marker joins the nearest group begun before it whose first marker is at most
    ``radius`` away, ties to the earlier, or else begins one. Returns ``place, first``.

    All markers whose turn cannot matter to each other are settled together: in each
    round a marker begins a group if it comes before every open marker of its own and
    the surrounding cells, and the open markers within its reach are then settled too.
    The first open marker always is, and mostly a share of all, so rounds are few.
    """
    cell = [F.floor(F.col(c) / F.lit(radius)).cast("bigint") for c in ("x", "y")]
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])

    def around(df: DataFrame) -> DataFrame:
        return (df.withColumn("i", F.explode(steps)).withColumn("j", F.explode(steps))
                .withColumn("cx", F.col("cx") + F.col("i")).withColumn("cy", F.col("cy") + F.col("j")).drop("i", "j"))

    markers = materialize(markers.select("place", "x", "y", cell[0].alias("cx"), cell[1].alias("cy")))
    still_open, firsts = markers, None
    while not still_open.isEmpty():
        earliest = still_open.groupBy("cx", "cy").agg(F.min_by(F.struct("place", "x", "y"), "place").alias("m"))
        lowest = around(earliest.select("cx", "cy", F.col("m.place").alias("place"))).groupBy("cx", "cy").agg(F.min("place").alias("lowest"))
        new = materialize(earliest.join(lowest, ["cx", "cy"]).filter(F.col("m.place") == F.col("lowest")).select("m.*", "cx", "cy"))
        firsts = new if firsts is None else materialize(firsts.unionByName(new))
        reached = _reached(still_open, around(new), radius).select("place").distinct()
        still_open = materialize(still_open.join(reached, "place", "left_anti"))
    if firsts is None:
        return markers.select("place", F.col("place").alias("first"))
    near = _reached(markers, around(firsts), radius).filter(F.col("first") <= F.col("place"))
    return near.groupBy("place").agg(F.min(F.struct("d2", "first"))["first"].alias("first"))


def _reached(markers: DataFrame, firsts: DataFrame, radius: float) -> DataFrame:
    """Markers with each first marker within the radius; ``firsts`` is in all cells around each."""
    other = firsts.select("cx", "cy", F.col("place").alias("first"), F.col("x").alias("fx"), F.col("y").alias("fy"))
    dx, dy = F.col("x") - F.col("fx"), F.col("y") - F.col("fy")
    return markers.join(other, ["cx", "cy"]).withColumn("d2", dx * dx + dy * dy).filter(F.col("d2") <= F.lit(radius * radius))
