"""Heat grids and Gaussian kernel density surfaces.

Exact density: the 2-D Gaussian kernel is separable, so over a batch of B
points the contribution to the n x n grid is the matrix product Kx^T Ky of two
B x n kernel matrices. Each task accumulates its own n x n partial grid per
class inside ``mapInPandas`` and emits it once; a grouped sum (partial on the
map side) adds the tasks' grids. The shuffle therefore grows with the number
of tasks, not with the number of points.

Approximate density: points are first spread onto a fine lattice by linear
binning (a grouped sum, so the point count no longer matters), then the
lattice weights are convolved with the kernel in two separable passes, each
a grouped pandas step over one lattice row or grid column. The lattice step is
chosen from an error bound and refined until the bound holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poilens.functions.geo import BBox, mercator_cell
from poilens.operators.pyramid import cell_pyramid
from poilens.session import materialize, ship_package

DENSITY_SCHEMA = "is_franchise boolean, ix int, iy int, lat double, lon double, density double"
# Lattice columns or grid rows handled per Python call in the approximate density.
BLOCK = 16


def heat_cells(points: DataFrame, zoom: int = 11, cell_px: int = 16,
               by: str = "is_franchise") -> DataFrame:
    """Points per (class, cx, cy) web-map cell; one result serves every layer."""
    cx, cy = mercator_cell("lat", "lon", zoom, cell_px)
    return (points.select(by, cx.alias("cx"), cy.alias("cy"))
                  .groupBy(by, "cx", "cy")
                  .agg(F.count(F.lit(1)).alias("points")))


def heat_levels(points: DataFrame, zooms: range, cell_px: int = 16) -> DataFrame:
    """Chains and independents per web-map cell at every zoom level.

    The points are read once, for the finest level; coarser cells are sums of finer ones."""
    finest = max(zooms)
    cx, cy = mercator_cell("lat", "lon", finest, cell_px)
    sums = {"chains": F.count_if("is_franchise"), "independents": F.count_if(~F.col("is_franchise"))}
    cells = cell_pyramid(points.select("is_franchise", cx.alias("cx"), cy.alias("cy")), finest, zooms, sums, row="cy", column="cx")
    return cells.select(F.col("level").alias("zoom"), F.col("column").alias("cx"), F.col("row").alias("cy"), "chains", "independents")


def share_by_cell(cells: DataFrame, by: str = "is_franchise") -> DataFrame:
    """Chains, independents and the chain share of every cell."""
    return (cells.groupBy("cx", "cy")
                 .agg(F.sum(F.when(F.col(by), F.col("points")).otherwise(0)).cast("bigint").alias("chains"),
                      F.sum(F.when(~F.col(by), F.col("points")).otherwise(0)).cast("bigint").alias("independents"))
                 .withColumn("chain_share",
                             F.col("chains") / (F.col("chains") + F.col("independents"))))


@dataclass(frozen=True)
class Bandwidth:
    label: bool
    n: int
    h_lon: float
    h_lat: float


def bandwidths(points: DataFrame, by: str = "is_franchise") -> list[Bandwidth]:
    """Normal-reference bandwidths per class: 1.06 * population std * N^(-1/6).

    Classes with fewer than two points or no spread on an axis get none.
    Collects one row per class.
    """
    stats = (points.groupBy(by)
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.stddev_pop("lon").alias("s_lon"),
                        F.stddev_pop("lat").alias("s_lat"))
                   .collect())
    out = []
    for r in stats:
        if r["n"] is None or r["n"] < 2 or not r["s_lon"] or not r["s_lat"]:
            continue
        f = 1.06 * r["n"] ** (-1.0 / 6.0)
        out.append(Bandwidth(bool(r[by]), int(r["n"]), f * r["s_lon"], f * r["s_lat"]))
    return out


def grid_axes(bbox: BBox, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Node longitudes and latitudes: lo + i * span / (n - 1), ends included."""
    i = np.arange(n, dtype=np.float64)
    return bbox.lon_min + i * bbox.lon_span / (n - 1), bbox.lat_min + i * bbox.lat_span / (n - 1)


def _grid_frame(spark, bws: list[Bandwidth], bbox: BBox, n: int) -> DataFrame:
    """All n x n nodes of every class with a bandwidth, generated on the executors."""
    labels = [bw.label for bw in bws]
    nodes = spark.range(n * n).select(
        (F.col("id") / n).cast("int").alias("ix"), (F.col("id") % n).cast("int").alias("iy"))
    nodes = (nodes.withColumn("lon", F.lit(bbox.lon_min) + F.col("ix") * F.lit(bbox.lon_span) / F.lit(n - 1))
                  .withColumn("lat", F.lit(bbox.lat_min) + F.col("iy") * F.lit(bbox.lat_span) / F.lit(n - 1)))
    frames = [nodes.withColumn("is_franchise", F.lit(lab)) for lab in labels]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _partial_grids(batches: Iterator[pd.DataFrame], params: dict, gx: np.ndarray,
                   gy: np.ndarray) -> Iterator[pd.DataFrame]:
    n = len(gx)
    acc = {lab: np.zeros((n, n)) for lab in params}
    for pdf in batches:
        for lab, part in pdf.groupby("is_franchise"):
            lab = bool(lab)
            if lab not in params:
                continue
            h_lon, h_lat = params[lab]
            x = part["lon"].to_numpy(dtype=np.float64)
            y = part["lat"].to_numpy(dtype=np.float64)
            kx = np.exp(-0.5 * ((gx[None, :] - x[:, None]) / h_lon) ** 2)
            ky = np.exp(-0.5 * ((gy[None, :] - y[:, None]) / h_lat) ** 2)
            acc[lab] += kx.T @ ky
    ix, iy = np.meshgrid(np.arange(n, dtype=np.int32), np.arange(n, dtype=np.int32), indexing="ij")
    for lab, grid in acc.items():
        yield pd.DataFrame({"is_franchise": lab, "ix": ix.ravel(), "iy": iy.ravel(),
                            "partial": grid.ravel()})


def kernel_density(points: DataFrame, bbox: BBox, n: int = 300,
                   by: str = "is_franchise") -> DataFrame:
    """Exact Gaussian kernel density per class on an n x n grid over ``bbox``.

    ``points`` holds ``by, lat, lon``. Densities are per square degree.
    """
    spark = points.sparkSession
    bws = bandwidths(points, by)
    if not bws:
        return spark.createDataFrame([], DENSITY_SCHEMA)
    params = {bw.label: (bw.h_lon, bw.h_lat) for bw in bws}
    norm = {bw.label: 2 * math.pi * bw.n * bw.h_lon * bw.h_lat for bw in bws}
    gx, gy = grid_axes(bbox, n)
    ship_package(spark)

    def run(batches):
        return _partial_grids(batches, params, gx, gy)

    pts = points.select(F.col(by).alias("is_franchise"), "lat", "lon")
    partial = pts.mapInPandas(run, "is_franchise boolean, ix int, iy int, partial double")
    sums = partial.groupBy("is_franchise", "ix", "iy").agg(F.sum("partial").alias("s"))
    norms = spark.createDataFrame([(k, v) for k, v in norm.items()], "is_franchise boolean, norm double")
    nodes = _grid_frame(spark, bws, bbox, n)
    return (nodes.join(sums, ["is_franchise", "ix", "iy"], "left")
                 .join(F.broadcast(norms), "is_franchise")
                 .select("is_franchise", "ix", "iy", "lat", "lon",
                         (F.coalesce(F.col("s"), F.lit(0.0)) / F.col("norm")).alias("density")))


# ---------------------------------------------------------------- approximate

def _binning_error(eps_lon: float, eps_lat: float, bw: Bandwidth) -> float:
    """Largest density error of linear binning with steps eps * h.

    Bilinear interpolation of the kernel errs by at most
    (dx^2 max|K_xx| + dy^2 max|K_yy|) / 8 per point; summed over the N points
    and normalised this is (eps_lon^2 + eps_lat^2) / (8 * 2 pi h_lon h_lat).
    """
    return (eps_lon ** 2 + eps_lat ** 2) / 8.0 / (2 * math.pi * bw.h_lon * bw.h_lat)


def _bin_points(points: DataFrame, steps: dict, bbox: BBox) -> DataFrame:
    """Linear binning: each point spreads weight 1 over its 4 lattice corners."""
    conds_x = F.lit(None).cast("double")
    conds_y = F.lit(None).cast("double")
    for lab, (dx, dy) in steps.items():
        conds_x = F.when(F.col("is_franchise") == F.lit(lab), F.lit(dx)).otherwise(conds_x)
        conds_y = F.when(F.col("is_franchise") == F.lit(lab), F.lit(dy)).otherwise(conds_y)
    u = (F.col("lon") - F.lit(bbox.lon_min)) / F.col("dx")
    v = (F.col("lat") - F.lit(bbox.lat_min)) / F.col("dy")
    pts = (points.withColumn("dx", conds_x).withColumn("dy", conds_y)
                 .filter(F.col("dx").isNotNull())
                 .withColumn("bx", F.floor(u)).withColumn("by", F.floor(v))
                 .withColumn("fx", u - F.col("bx")).withColumn("fy", v - F.col("by")))
    corners = F.array(
        F.struct(F.col("bx").alias("bx"), F.col("by").alias("by"), ((1 - F.col("fx")) * (1 - F.col("fy"))).alias("w")),
        F.struct((F.col("bx") + 1).alias("bx"), F.col("by").alias("by"), (F.col("fx") * (1 - F.col("fy"))).alias("w")),
        F.struct(F.col("bx").alias("bx"), (F.col("by") + 1).alias("by"), ((1 - F.col("fx")) * F.col("fy")).alias("w")),
        F.struct((F.col("bx") + 1).alias("bx"), (F.col("by") + 1).alias("by"), (F.col("fx") * F.col("fy")).alias("w")))
    return (pts.select("is_franchise", F.explode(corners).alias("c"))
               .select("is_franchise", F.col("c.bx").cast("int").alias("bx"),
                       F.col("c.by").cast("int").alias("by"), F.col("c.w").alias("w"))
               .groupBy("is_franchise", "bx", "by").agg(F.sum("w").alias("w")))


def approx_kernel_density(points: DataFrame, bbox: BBox, n: int = 300, rel_error: float = 1e-3,
                          by: str = "is_franchise", eps: float = 0.05) -> DataFrame:
    """Kernel density within ``rel_error`` of each class's largest density.

    The bandwidths are exact. The lattice step starts at ``eps`` bandwidths
    and is refined until the binning error bound is at most ``rel_error``
    times the class's largest exact density (bounded below by the computed
    maximum minus the error bound).
    """
    spark = points.sparkSession
    pts = points.select(F.col(by).alias("is_franchise"), "lat", "lon")
    bws = bandwidths(pts)
    if not bws:
        return spark.createDataFrame([], DENSITY_SCHEMA)
    gx, gy = grid_axes(bbox, n)
    ship_package(spark)
    eps_by = {bw.label: eps for bw in bws}
    while True:
        steps = {bw.label: (eps_by[bw.label] * bw.h_lon, eps_by[bw.label] * bw.h_lat) for bw in bws}
        result = _convolve(_bin_points(pts, steps, bbox), bws, steps, bbox, gx, gy, n)
        result = materialize(result)
        peaks = {bool(r["is_franchise"]): r["m"] for r in
                 result.groupBy("is_franchise").agg(F.max("density").alias("m")).collect()}
        refine = False
        for bw in bws:
            err = _binning_error(eps_by[bw.label], eps_by[bw.label], bw)
            peak = peaks.get(bw.label, 0.0)
            if err * (1 + rel_error) > rel_error * peak:
                # The error bound falls with the square of the step.
                shrink = math.sqrt(max(rel_error * max(peak, 1e-300) / (err * (1 + rel_error)), 1e-6))
                eps_by[bw.label] *= min(0.5, 0.9 * shrink)
                refine = True
        if not refine:
            return result


def _convolve(weights: DataFrame, bws: list[Bandwidth], steps: dict, bbox: BBox,
              gx: np.ndarray, gy: np.ndarray, n: int) -> DataFrame:
    """Density on the grid from lattice weights, in two separable passes."""
    spark = weights.sparkSession
    params = {bw.label: (bw.h_lon, bw.h_lat, bw.n) for bw in bws}

    def pass_lat(pdf: pd.DataFrame) -> pd.DataFrame:
        # A block of lattice columns: T[bx, iy] = sum_by W[bx, by] * Ky(gy[iy] - c_by).
        lab = bool(pdf["is_franchise"].iloc[0])
        _, h_lat, _ = params[lab]
        _, dy = steps[lab]
        cy = bbox.lat_min + pdf["by"].to_numpy(dtype=np.float64) * dy
        ky = np.exp(-0.5 * ((gy[None, :] - cy[:, None]) / h_lat) ** 2)
        cols, inverse = np.unique(pdf["bx"].to_numpy(), return_inverse=True)
        t = np.zeros((len(cols), n))
        np.add.at(t, inverse, pdf["w"].to_numpy(dtype=np.float64)[:, None] * ky)
        return pd.DataFrame({"is_franchise": lab,
                             "bx": np.repeat(cols.astype(np.int32), n),
                             "iy": np.tile(np.arange(n, dtype=np.int32), len(cols)),
                             "t": t.ravel()})

    def pass_lon(pdf: pd.DataFrame) -> pd.DataFrame:
        # A block of grid rows: D[ix, iy] = sum_bx Kx(gx[ix] - c_bx) * T[bx, iy].
        lab = bool(pdf["is_franchise"].iloc[0])
        h_lon, h_lat, count = params[lab]
        dx, _ = steps[lab]
        cols, ci = np.unique(pdf["bx"].to_numpy(), return_inverse=True)
        rows, ri = np.unique(pdf["iy"].to_numpy(), return_inverse=True)
        t = np.zeros((len(cols), len(rows)))
        t[ci, ri] = pdf["t"].to_numpy(dtype=np.float64)
        cx = bbox.lon_min + cols.astype(np.float64) * dx
        kx = np.exp(-0.5 * ((gx[None, :] - cx[:, None]) / h_lon) ** 2)
        d = (kx.T @ t) / (2 * math.pi * count * h_lon * h_lat)
        return pd.DataFrame({"is_franchise": lab,
                             "ix": np.repeat(np.arange(n, dtype=np.int32), len(rows)),
                             "iy": np.tile(rows.astype(np.int32), n),
                             "density": d.ravel()})

    # Blocks of BLOCK lattice columns or grid rows per call keep the groups
    # bounded by the grid size while cutting the number of Python calls.
    t = (weights.withColumn("_blk", F.floor(F.col("bx") / BLOCK))
                .groupBy("is_franchise", "_blk")
                .applyInPandas(lambda pdf: pass_lat(pdf.drop(columns="_blk")),
                               "is_franchise boolean, bx int, iy int, t double"))
    d = (t.withColumn("_blk", F.floor(F.col("iy") / BLOCK))
          .groupBy("is_franchise", "_blk")
          .applyInPandas(lambda pdf: pass_lon(pdf.drop(columns="_blk")),
                         "is_franchise boolean, ix int, iy int, density double"))
    nodes = _grid_frame(spark, bws, bbox, n)
    return (nodes.join(d, ["is_franchise", "ix", "iy"])
                 .select("is_franchise", "ix", "iy", "lat", "lon", "density"))


# ------------------------------------------------------------- bands and peaks

def _class_max(grid: DataFrame) -> DataFrame:
    # One row per class: a bounded table, safe to broadcast.
    return F.broadcast(grid.groupBy("is_franchise").agg(F.max("density").alias("_max")))


def density_bands(grid: DataFrame, levels: int = 5) -> DataFrame:
    """Equal-width contour band of each node: min(floor(levels * d / max), levels - 1)."""
    band = F.least(F.floor(F.lit(levels) * F.col("density") / F.col("_max")), F.lit(levels - 1))
    return (grid.join(_class_max(grid), "is_franchise")
                .select("is_franchise", "ix", "iy", band.cast("int").alias("band")))


def nice_step(raw: F.Column) -> F.Column:
    """Round a positive step to 1, 2, 5 or 10 times a power of ten."""
    mag = F.pow(F.lit(10.0), F.floor(F.log10(raw)))
    r = raw / mag
    return (F.when(r <= 1.0, F.lit(1.0)).when(r <= 2.0, F.lit(2.0))
             .when(r <= 5.0, F.lit(5.0)).otherwise(F.lit(10.0))) * mag


def density_contour_levels(grid: DataFrame, levels: int = 10) -> DataFrame:
    """Contour bands with rounded break values.

    Breaks are multiples of a "nice" step (1, 2 or 5 times a power of ten)
    near ``max / levels``, as plotting libraries choose them; each node gets
    the band [level_low, level_high) holding its density.
    """
    step = nice_step(F.col("_max") / levels)
    band = F.floor(F.col("density") / F.col("_step"))
    return (grid.join(_class_max(grid), "is_franchise")
                .withColumn("_step", step)
                .withColumn("band", band.cast("int"))
                .select("is_franchise", "ix", "iy", "band",
                        (F.col("band") * F.col("_step")).alias("level_low"),
                        ((F.col("band") + 1) * F.col("_step")).alias("level_high")))


def density_peaks(grid: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` densest nodes per class; ties to smaller ix, then iy."""
    w = Window.partitionBy("is_franchise").orderBy(F.col("density").desc(), "ix", "iy")
    return (grid.withColumn("rank", F.row_number().over(w))
                .filter(F.col("rank") <= k)
                .select("is_franchise", F.col("rank").cast("int").alias("rank"),
                        "ix", "iy", "lat", "lon", "density"))
