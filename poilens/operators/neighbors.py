"""Exact spatial joins without all-pairs comparisons.

Radius search: every reference point gets one grid cell; every anchor is
expanded to the few cells its circle can touch; an equi-join on the cell
followed by the exact distance test returns each qualifying pair once.

k-nearest search: the map is cut into tiles. Each query goes to its own tile and
each reference point to the tiles near it, so one task finds the nearest points
of a query without listing candidates. A query with k of them closer than the
edge of what its task has seen is solved exactly. The others are few: they stand in
sparse areas. For these the points are parted once more, into tiles with about equally
many points. Their counts and distances tell which tiles can hold the k nearest, and the
nearest of each such tile are merged. The number of joins is the same for any data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from poilens.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from poilens.functions.trees import great_circle_km, nearest_points
from poilens.operators.joins import small_side
from poilens.operators.pyramid import halve
from poilens.operators.tiles import FINEST, fine_cell, search_tasks, tile_width, uneven_tiles
from poilens.session import materialize, ship_package

EUCLIDEAN = "euclidean"      # planar distance on raw degrees
GREAT_CIRCLE = "great_circle"  # km on the sphere

_ROUNDING = 1e-9  # relative, on bounds


def _cover_radius(metric: str, width: float, lat: Column) -> Column:
    """Distance below which every point is inside the query's 3 x 3 block."""
    if metric == EUCLIDEAN:
        return F.lit(width)
    w = math.radians(min(width, 90.0))
    to_meridian = F.asin(F.cos(F.radians(lat)) * F.lit(math.sin(w)))
    to_pole = F.radians(F.lit(90.0) - F.abs(lat))
    return F.lit(EARTH_RADIUS_KM) * F.least(F.lit(math.radians(width)), to_meridian, to_pole)


def _cells(width: float, lat: Column, lon: Column, metric: str) -> tuple[Column, Column]:
    cy = F.floor((lat + 90.0) / width)
    cx = F.floor((lon + 180.0) / width)
    if metric == GREAT_CIRCLE:
        cx = F.pmod(cx, F.lit(int(round(360.0 / width))))
    return cy.cast("bigint"), cx.cast("bigint")


def _nearest_rows(queries: pa.Table, refs: pa.Table, need: int, on_globe: bool) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """``refs`` in the order of their ids, and the positions and distances of the ``need`` nearest of each query in it."""
    refs = refs.sort_by("_rid")
    places = pd.DataFrame({c: refs[c].to_numpy() for c in ("_rlat", "_rlon")})
    # Of points at one place, only the first can be among the nearest.
    first = np.flatnonzero(places.groupby(["_rlat", "_rlon"]).cumcount().to_numpy() < need)
    at = np.column_stack([queries[c].to_numpy() for c in ("lat", "lon")])
    query, point, distance = nearest_points(places.to_numpy(float)[first], at, need, on_globe)
    return refs, query, first[point], distance


def _in_tiles(queries: DataFrame, refs: DataFrame, k: int, need: int, metric: str, by: list[str], kept: list[str], apart: float) -> DataFrame:
    """The ``k`` nearest points of each query that its tile can tell, by ``rank``: ``_qid`` and the columns ``kept``.

    Each other query has one row without a rank, with ``by``, ``lat``, ``lon`` and a distance ``_bound`` within
    which its nearest points lie, if its tile has so many."""
    on_globe = metric == GREAT_CIRCLE
    width = tile_width(refs, [F.col("_rlat") + 90.0, F.col("_rlon") + 180.0], 360.0, 4 * apart)
    halo, columns = width / 4, round(360.0 / width)
    y, x = _cells(width, F.col("lat"), F.col("lon"), metric)
    here = queries.select(*[F.col(c).alias(c) for c in queries.columns], y.alias("_cy"), x.alias("_cx"), _cover_radius(metric, halo, F.col("lat")).alias("_cover"))
    rows, across = (F.sequence(*[F.floor((F.col(c) + d + off) / width) for d in (-halo, halo)]) for c, off in (("_rlat", 90.0), ("_rlon", 180.0)))
    if on_globe:
        across = F.array_distinct(F.transform(across, lambda c: F.pmod(c, F.lit(columns))))
    near = refs.withColumn("_cy", F.explode(rows)).withColumn("_cx", F.explode(across))
    tile = [*by, "_cy", "_cx"]
    exclude_self = need > k
    types = {f.name: f.dataType for f in refs.schema} | {"_d": DoubleType(), "rank": IntegerType(), "_bound": DoubleType()} | {f.name: f.dataType for f in queries.schema}
    names = ["_qid", *kept, "rank", *by, "lat", "lon", "_bound"]
    schema = StructType([StructField(c, types[c]) for c in names])

    def search(places: pa.Table, points: pa.Table) -> pa.Table:
        points, place, point, distance = _nearest_rows(places, points, need, on_globe)
        n = np.bincount(place, minlength=places.num_rows)
        bound = np.full(places.num_rows, np.inf)
        bound[n >= need] = distance[np.cumsum(n)[n >= need] - 1]
        solved = bound < places["_cover"].to_numpy()
        done = solved[place]
        if exclude_self:
            done &= points["_rid"].to_numpy()[point] != places["_qid"].to_numpy()[place]
        place, point, distance = place[done], point[done], distance[done]
        rank = np.arange(len(place)) - np.searchsorted(place, place) + 1
        place, point, distance, rank = (a[rank <= k] for a in (place, point, distance, rank))
        found = points.take(point).append_column("_d", pa.array(distance)).select(kept)
        found = found.append_column("_qid", places["_qid"].take(pa.array(place))).append_column("rank", pa.array(rank.astype(np.int32)))
        left = np.flatnonzero(~solved)
        rest = places.take(left).select(["_qid", *by, "lat", "lon"]).append_column("_bound", pa.array(bound[left]))
        return pa.concat_tables([found, rest], promote_options="default").select(names)

    return search_tasks(here, tile).groupBy(*tile).cogroup(search_tasks(near, tile).groupBy(*tile)).applyInArrow(search, schema)


def _across_tiles(queries: DataFrame, refs: DataFrame, k: int, need: int, metric: str, by: list[str], kept: list[str]) -> DataFrame:
    """Like :func:`_in_tiles`, for queries whose nearest points may lie in any tiles."""
    on_globe = metric == GREAT_CIRCLE
    spark = refs.sparkSession
    tiles = uneven_tiles(refs, by, "_rlat", "_rlon").reset_index(names="_tile")
    width = 360.0 / 2.0 ** tiles["_level"].to_numpy(float)
    tiles["_y"], tiles["_x"] = (tiles["_cy"] + 0.5) * width - 90.0, (tiles["_cx"] + 0.5) * width - 180.0
    # The points of a tile lie within half its diagonal of its middle.
    tiles["_half"] = width / math.sqrt(2) * (math.radians(EARTH_RADIUS_KM) if on_globe else 1.0)
    groups = {tuple(key): part for key, part in tiles.groupby(by)} if by else {(): tiles} if len(tiles) else {}

    def choose(batches):
        for batch in batches:
            keys = list(zip(*[batch[c].to_pylist() for c in by], strict=True)) if by else [()] * batch.num_rows
            lat, lon, bound = (batch[c].to_numpy() for c in ("lat", "lon", "_bound"))
            for key in set(keys) & set(groups):
                mine, some = np.array([i for i, other in enumerate(keys) if other == key]), groups[key]
                sizes, half = some["_n"].to_numpy(), some["_half"].to_numpy()
                for start in range(0, len(mine), 500):
                    q = mine[start:start + 500]
                    corners = lat[q, None], lon[q, None], some["_y"].to_numpy()[None], some["_x"].to_numpy()[None]
                    middle = great_circle_km(*corners) if on_globe else np.hypot(corners[2] - corners[0], corners[3] - corners[1])
                    far = (middle + half) * (1 + _ROUNDING)
                    order = np.argsort(far, axis=1)
                    enough = np.cumsum(sizes[order], axis=1) >= need
                    upto = np.where(enough.any(axis=1), np.take_along_axis(far, order, axis=1)[np.arange(len(q)), enough.argmax(axis=1)], np.inf)
                    query, tile = np.nonzero((middle - half) * (1 - _ROUNDING) <= np.minimum(upto, bound[q] * (1 + _ROUNDING))[:, None] + _ROUNDING)
                    out = pa.Table.from_batches([batch]).take(pa.array(q[query])).select(["_qid", "lat", "lon"])
                    yield from out.append_column("_tile", pa.array(some["_tile"].to_numpy()[tile])).combine_chunks().to_batches()

    sent = materialize(queries.mapInArrow(choose, StructType([*[queries.schema[c] for c in ("_qid", "lat", "lon")], StructField("_tile", LongType())])))
    used = tiles[tiles["_tile"].isin([r[0] for r in sent.select("_tile").distinct().collect()])]
    types = {f.name: f.dataType for f in refs.schema} | {"_d": DoubleType()}
    schema = StructType([queries.schema["_qid"], *[StructField(c, types[c]) for c in dict.fromkeys(["_rid", "_d", *kept])]])
    y, x = fine_cell("_rlat", "_rlon")
    up = F.lit(FINEST) - F.col("_level")
    levels = F.array(*[F.lit(int(level)) for level in sorted(set(used["_level"])) or [0]])
    placed = refs.withColumn("_level", F.explode(levels)).withColumn("_cy", halve(y, up)).withColumn("_cx", halve(x, up))
    cell = [*by, "_level", "_cy", "_cx"]
    known = spark.createDataFrame(used[[*cell, "_tile"]].values.tolist(), StructType([*[refs.schema[c] for c in by], *[StructField(c, LongType()) for c in ("_level", "_cy", "_cx", "_tile")]]))
    placed = placed.join(F.broadcast(known), cell).drop(*cell)

    def search(places: pa.Table, points: pa.Table) -> pa.Table:
        points, place, point, distance = _nearest_rows(places, points, need, on_globe)
        found = points.take(point).append_column("_d", pa.array(distance))
        return found.append_column("_qid", places["_qid"].take(pa.array(place))).select(schema.names)

    pairs = search_tasks(sent, ["_tile"]).groupBy("_tile").cogroup(search_tasks(placed, ["_tile"]).groupBy("_tile")).applyInArrow(search, schema)
    if need > k:
        pairs = pairs.filter(F.col("_rid") != F.col("_qid"))
    return pairs.withColumn("rank", F.row_number().over(Window.partitionBy("_qid").orderBy("_d", "_rid"))).filter(F.col("rank") <= k).select("_qid", *kept, "rank")


def nearest_neighbours(queries: DataFrame, refs: DataFrame, k: int, *,
                       query_id: str, ref_id: str, ref_cols: tuple[str, ...] = (),
                       metric: str = GREAT_CIRCLE, group_cols: tuple[str, ...] = (),
                       exclude_self: bool = False, only_cols: bool = False, apart: float = 0.0) -> DataFrame:
    """The ``k`` reference points nearest to every query, ties to smaller ``ref_id``.

    ``queries`` has ``query_id, lat, lon`` and ``group_cols``; ``refs`` has
    ``ref_id, lat, lon``, ``group_cols`` and ``ref_cols``. Neighbours must
    share the group values. With ``exclude_self`` a reference whose id equals
    the query's id is skipped (both ids then name the same entity).
    Returns ``query_id, ref_id, ref_cols, distance, rank`` (rank from 1), or with
    ``only_cols`` no ``ref_id`` and ``distance``, which makes many neighbours cheap;
    a query gets fewer than ``k`` rows only when its group has fewer points.
    ``apart`` tells how many degrees away the nearest points mostly lie, if they are known to be far.
    """
    need = k + 1 if exclude_self else k
    g = list(group_cols)
    ship_package(queries.sparkSession)
    r = materialize(refs.select(*g, F.col(ref_id).alias("_rid"), *ref_cols, F.col("lat").alias("_rlat"), F.col("lon").alias("_rlon")))
    q = queries.select(*g, F.col(query_id).alias("_qid"), "lat", "lon")
    kept = list(ref_cols) if only_cols else ["_rid", *ref_cols, "_d"]
    seen = materialize(_in_tiles(q, r, k, need, metric, g, kept, apart))
    found = seen.filter("rank is not null").select("_qid", *kept, "rank")
    rest = seen.filter("_bound is not null").select("_qid", *g, "lat", "lon", "_bound")
    if not rest.isEmpty():
        found = found.unionByName(_across_tiles(rest, r, k, need, metric, g, kept))
    names = {"_qid": query_id, "_rid": ref_id, "_d": "distance"}
    return found.select(*[F.col(c).alias(names.get(c, c)) for c in ["_qid", *kept, "rank"]])


def within_radius(points: DataFrame, anchors: DataFrame, radius_km: float, *,
                  point_id: str, anchor_id: str, point_cols: tuple[str, ...] = (),
                  anchor_cols: tuple[str, ...] = (), with_distance: bool = True,
                  cells_per_radius: int = 2, by: tuple[str, ...] = (), when: Column | None = None) -> DataFrame:
    """Every (anchor, point) pair with great-circle distance <= ``radius_km``.

    ``points`` has ``point_id, lat, lon``; ``anchors`` has
    ``anchor_id, lat, lon``. Points get one cell about the radius wide (a width
    dividing 360); each anchor is expanded to the cells its circle touches, all
    longitudes when the circle holds a pole. The anchors' side is broadcast
    when it is proven small, so the points are never shuffled; otherwise both
    sides shuffle on the cell and adaptive execution splits crowded cells.

    ``cells_per_radius`` > 1 uses finer cells: more cells per anchor, but
    the candidates approach the circle's bounding square, which pays off when
    points are dense.

    Candidate pairs are first tested on the chord between unit vectors
    computed once per row; only pairs within 1e-9 of the radius by that test
    are decided by the great-circle formula itself, so inclusion follows the
    formula exactly while most pairs need no trigonometry.
    Pairs are equal in the columns ``by`` of both tables and meet the condition
    ``when`` on ``anchor_cols`` and ``point_cols``, which is tested before distances.
    Returns ``anchor_id, point_id, anchor_cols, point_cols`` and, with
    ``with_distance``, ``distance_km``.
    """
    ang = radius_km / EARTH_RADIUS_KM
    deg = math.degrees(ang)
    ncols = max(1, int(360.0 // max(deg / cells_per_radius, 1e-9)))
    ncols = min(ncols, 1 << 22)
    width = 360.0 / ncols
    margin = 1e-9
    chord2 = (2.0 * math.sin(min(ang, math.pi) / 2.0)) ** 2
    inner, outer = chord2 * (1 - 1e-9), chord2 * (1 + 1e-9)

    px, py, pz = unit_vector(F.col("lat"), F.col("lon"))
    p = points.select(F.col(point_id).alias("_pid"), *by, *point_cols,
                      F.col("lat").alias("_plat"), F.col("lon").alias("_plon"),
                      px.alias("_px"), py.alias("_py"), pz.alias("_pz"))
    p = (p.withColumn("_cy", F.floor((F.col("_plat") + 90.0) / width).cast("bigint"))
          .withColumn("_cx", F.pmod(F.floor((F.col("_plon") + 180.0) / width).cast("bigint"),
                                    F.lit(ncols))))

    ax, ay, az = unit_vector(F.col("lat"), F.col("lon"))
    a = anchors.select(F.col(anchor_id).alias("_aid"), *by, *anchor_cols,
                       F.col("lat").alias("_alat"), F.col("lon").alias("_alon"),
                       ax.alias("_ax"), ay.alias("_ay"), az.alias("_az"))
    lat = F.col("_alat")
    lat_lo = F.floor((lat - deg - margin + 90.0) / width)
    lat_hi = F.floor((lat + deg + margin + 90.0) / width)
    s = F.lit(math.sin(ang)) / F.cos(F.radians(lat))
    polar = (lat + deg >= 90.0) | (lat - deg <= -90.0) | (s >= 1.0)
    dlon = F.degrees(F.asin(F.least(s, F.lit(1.0))))
    lon_lo = F.when(polar, F.lit(0)).otherwise(F.floor((F.col("_alon") - dlon - margin + 180.0) / width))
    lon_hi = F.when(polar, F.lit(ncols - 1)).otherwise(F.floor((F.col("_alon") + dlon + margin + 180.0) / width))
    a = (a.withColumn("_cy", F.explode(F.sequence(lat_lo.cast("bigint"), lat_hi.cast("bigint"))))
          .withColumn("_cxr", F.explode(F.sequence(lon_lo.cast("bigint"), lon_hi.cast("bigint"))))
          .withColumn("_cx", F.pmod(F.col("_cxr"), F.lit(ncols)))
          .drop("_cxr")
          .dropDuplicates([*by, "_aid", "_cy", "_cx"]))
    dx, dy, dz = (F.col("_px") - F.col("_ax"), F.col("_py") - F.col("_ay"), F.col("_pz") - F.col("_az"))
    c2 = dx * dx + dy * dy + dz * dz
    exact = haversine_km("_alat", "_alon", "_plat", "_plon")
    met = p.join(small_side(a), [*by, "_cy", "_cx"])
    pairs = ((met if when is None else met.filter(when))
              .withColumn("_c2", c2)
              .filter(F.col("_c2") <= F.lit(outer))
              .filter((F.col("_c2") <= F.lit(inner)) | (exact <= F.lit(radius_km))))
    out = [F.col("_aid").alias(anchor_id), F.col("_pid").alias(point_id), *anchor_cols, *point_cols]
    if with_distance:
        out.append(exact.alias("distance_km"))
    return pairs.select(*out)
