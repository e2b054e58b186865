"""Searches within a map tile equal a comparison with every point."""

import numpy as np
import pytest

from poilens.functions import trees


def _places(seed, n, centre=(49.0, -123.0)):
    rng = np.random.default_rng(seed)
    return np.column_stack([rng.normal(centre[0], 0.02, n), rng.normal(centre[1], 0.02, n)])


def _all_distances(places, points):
    return trees.great_circle_km(places[:, None, 0], places[:, None, 1], points[None, :, 0], points[None, :, 1])


@pytest.mark.parametrize("radius", [0.03, 0.5, 100.0])
def test_circle_sums_up_to_a_time(radius):
    points, places = _places(1, 1500), _places(2, 200)
    points[5], places[3] = points[6], points[5]
    rng = np.random.default_rng(3)
    values, times, until = rng.integers(-1, 3, (1500, 2)), rng.integers(0, 50, 1500), rng.integers(-2, 55, 200)
    near = _all_distances(places, points) <= radius
    assert (trees.circle_sums(points, values, places, radius) == np.column_stack([near @ values, near.sum(axis=1)])).all()
    near &= times[None, :] <= until[:, None]
    assert (trees.circle_sums_until(points, times, values, places, until, radius) == np.column_stack([near @ values, near.sum(axis=1)])).all()


def test_circles_over_a_pole():
    rng = np.random.default_rng(4)
    points = np.column_stack([rng.uniform(89, 90, 300), rng.uniform(-180, 180, 300)])
    near = _all_distances(points, points) <= 60.0
    assert (trees.circle_sums(points, np.ones((300, 1), int), points, 60.0)[:, 0] == near.sum(axis=1)).all()


@pytest.mark.parametrize("n", [0, 3, 17, 2000])
@pytest.mark.parametrize("k", [1, 4, 32])
def test_nearest_points_with_ties_to_the_earlier(n, k):
    points, places = _places(5, n), _places(6, 50)
    if n > 10:
        points[7] = places[2] = points[9]
    place, point, _ = trees.nearest_points(points, places, k, on_globe=True)
    want = [(i, j) for i, row in enumerate(_all_distances(places, points)) for j in np.argsort(row, kind="stable")[:k]]
    assert list(zip(place, point, strict=True)) == want


def test_linked_groups_hang_together_like_their_points():
    points = np.round(_places(7, 600), 3)
    heads = np.unique(points, axis=0, return_inverse=True)[1].ravel() // 2 + 100
    links = trees.linked_groups(points, heads, 0.3)
    near = np.argwhere(_all_distances(points, points) <= 0.3)

    def groups(pairs):
        root = {h: h for h in heads.tolist()}
        for _ in root:
            before = dict(root)
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                return root

    assert groups(links.tolist()) == groups(heads[near].tolist())
    assert len(links) == len(set(heads)) - len(set(groups(links.tolist()).values()))
