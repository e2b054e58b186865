"""Kernel density against a direct NumPy sum, and the binned approximation's bound."""

import math

import numpy as np
import pytest

from poilens.functions.geo import BBox
from poilens.operators import density as dens

BOX = BBox(0.0, 1.0, 0.0, 1.0)


def sample(spark, seed=5, n=400):
    rnd = np.random.default_rng(seed)
    lat = np.clip(rnd.normal(0.5, 0.15, n), 0, 1)
    lon = np.clip(rnd.normal(0.4, 0.2, n), 0, 1)
    lab = rnd.random(n) < 0.3
    rows = [(bool(a), float(b), float(c)) for a, b, c in zip(lab, lat, lon)]
    return rows, spark.createDataFrame(rows, "is_franchise boolean, lat double, lon double").repartition(3)


def direct(rows, label, n):
    pts = np.array([(r[1], r[2]) for r in rows if r[0] == label])
    lat, lon = pts[:, 0], pts[:, 1]
    k = len(pts)
    hx = 1.06 * lon.std() * k ** (-1 / 6)
    hy = 1.06 * lat.std() * k ** (-1 / 6)
    gx = np.array([BOX.lon_min + i * BOX.lon_span / (n - 1) for i in range(n)])
    gy = np.array([BOX.lat_min + i * BOX.lat_span / (n - 1) for i in range(n)])
    out = np.zeros((n, n))
    for x, y in zip(lon, lat):
        out += np.exp(-0.5 * ((gx[:, None] - x) / hx) ** 2 - 0.5 * ((gy[None, :] - y) / hy) ** 2)
    return out / (2 * math.pi * k * hx * hy)


def test_exact_density(spark):
    rows, df = sample(spark)
    grid = dens.kernel_density(df, BOX, n=25).collect()
    assert len(grid) == 2 * 25 * 25
    for label in (True, False):
        want = direct(rows, label, 25)
        for r in grid:
            if r["is_franchise"] == label:
                assert r["density"] == pytest.approx(want[r["ix"], r["iy"]], rel=1e-9, abs=1e-12)


def test_density_integrates_to_about_one(spark):
    rows = [(True, 0.5 + 0.1 * math.sin(i), 0.5 + 0.1 * math.cos(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "is_franchise boolean, lat double, lon double")
    grid = dens.kernel_density(df, BOX, n=101).collect()
    cell = (1.0 / 100) ** 2
    assert sum(r["density"] for r in grid) * cell == pytest.approx(1.0, abs=0.02)


def test_approximate_within_bound(spark):
    rows, df = sample(spark, 9, 600)
    exact = {(r["is_franchise"], r["ix"], r["iy"]): r["density"] for r in dens.kernel_density(df, BOX, 30).collect()}
    approx = {(r["is_franchise"], r["ix"], r["iy"]): r["density"]
              for r in dens.approx_kernel_density(df, BOX, 30, rel_error=1e-3).collect()}
    assert approx.keys() == exact.keys()
    for label in (True, False):
        peak = max(v for k, v in exact.items() if k[0] == label)
        worst = max(abs(approx[k] - v) for k, v in exact.items() if k[0] == label)
        assert worst <= 1e-3 * peak


def test_no_rows_for_a_class_without_spread(spark):
    rows = [(True, 0.5, 0.5), (True, 0.5, 0.5), (False, 0.1, 0.2), (False, 0.3, 0.4), (False, 0.2, 0.9)]
    df = spark.createDataFrame(rows, "is_franchise boolean, lat double, lon double")
    labels = {r["is_franchise"] for r in dens.kernel_density(df, BOX, 5).collect()}
    assert labels == {False}


def test_bands_peaks_and_levels(spark):
    rows, df = sample(spark)
    grid = dens.kernel_density(df, BOX, n=20)
    bands = dens.density_bands(grid, 5).collect()
    assert {r["band"] for r in bands} <= set(range(5))
    assert max(r["band"] for r in bands) == 4
    peaks = dens.density_peaks(grid, 3).orderBy("is_franchise", "rank").collect()
    assert [r["rank"] for r in peaks] == [1, 2, 3, 1, 2, 3]
    levels = dens.density_contour_levels(grid, 10).collect()
    for r in levels:
        step = r["level_high"] - r["level_low"]
        mantissa = step / 10 ** math.floor(math.log10(step))
        assert round(mantissa, 6) in (1.0, 2.0, 5.0, 10.0)


def test_heat_cells_sum_to_points(spark):
    rows, df = sample(spark)
    cells = dens.heat_cells(df, 11, 16).collect()
    assert sum(r["points"] for r in cells) == len(rows)
