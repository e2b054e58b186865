"""Searches among the points of one map tile: sums over circles and nearest points.

Points on the globe are unit vectors, between which chords order like distances.
"""

from __future__ import annotations

import numpy as np

from poilens.functions.geo import EARTH_RADIUS_KM

LEAF = 16  # points that are tested one by one
_BATCH = 2_000  # places that are searched together
_PER_CELL = 2  # points in a cell of the grid, on average
_TESTED = 100_000  # points that are looked at together
_RELATIVE, _ABSOLUTE = 1e-9, 1e-15  # rounding of chords


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    phi, lam = np.radians(lat), np.radians(lon)
    return np.column_stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])


def great_circle_km(lat1, lon1, lat2, lon2) -> np.ndarray:
    a = np.sin(np.radians(lat2 - lat1) / 2) ** 2 + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


class PointTree:
    """Points (one row each) in an order in which every node of the tree is a slice.

    They are halved along their widest axis until few are left. All places go down the
    levels together and leave the parts of the tree that cannot matter to them."""

    def __init__(self, points: np.ndarray):
        n = len(points)
        self.depth = max(0, int(np.ceil(np.log2(max(n, 1) / LEAF))))
        self.starts = [np.arange(2 ** level + 1) * n // 2 ** level for level in range(self.depth + 1)]
        self.order = np.arange(n)
        self.boxes = []
        for starts in self.starts:
            ordered = points[self.order]
            low, high = (f.reduceat(ordered, starts[:-1]) for f in (np.minimum, np.maximum))
            self.boxes.append((low, high))
            if len(self.boxes) <= self.depth:
                node = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                along = ordered[np.arange(n), np.argmax(high - low, axis=1)[node]]
                self.order = self.order[np.lexsort((along, node))]
        self.points = points[self.order]

    def _bounds(self, level: int, node: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squares of the least and the largest distance that a point of each node can have."""
        below, above = self.boxes[level][0][node] - at, at - self.boxes[level][1][node]
        near = np.maximum(np.maximum(below, above), 0.0)
        far = np.maximum(-below, -above)
        return np.einsum("ij,ij->i", near, near), np.einsum("ij,ij->i", far, far)

    def _leaf_points(self, place: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each place with each point of its leaves, as positions in ``points``."""
        first, size = self.starts[-1][node], np.diff(self.starts[-1])[node]
        return np.repeat(place, size), _ranges(first, size)

    def _apart(self, at: np.ndarray, point: np.ndarray) -> np.ndarray:
        d = at - self.points[point]
        return np.einsum("ij,ij->i", d, d)


def _halves(place: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(place, 2), (node[:, None] * 2 + np.array([0, 1])).ravel()


def _on_plane(points: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit vectors seen from above the centre, and how much of a chord this view can hide, relative to the rest."""
    up = centre / max(np.linalg.norm(centre), _ABSOLUTE)
    east = np.cross(np.eye(3)[np.argmin(np.abs(up))], up)
    east /= max(np.linalg.norm(east), _ABSOLUTE)
    height = (points @ up).min()
    return points @ np.column_stack([east, np.cross(up, east)]), (1 / height ** 2 - 1 if height > 0 else np.inf)


def circle_sums(points: np.ndarray, values: np.ndarray, places: np.ndarray, radius_km: float) -> np.ndarray:
    """Sums of the columns of ``values`` over the points within the radius of each place, and
    their number in a last column. Points and places are rows of latitude and longitude.

    Points are sorted by the cells of a square grid, and places that lie close together are
    searched together. In each row of cells, those wholly inside the circles of all of them add
    the difference of two running sums; only points of the cells that a circle may cut are tested.
    """
    out = np.zeros((len(places), values.shape[1] + 1), dtype=np.int64)
    if len(points) == 0 or len(places) == 0:
        return out
    chord = 2 * np.sin(min(radius_km / EARTH_RADIUS_KM, np.pi) / 2)
    inner, outer = (max(chord + sign * (chord * _RELATIVE + _ABSOLUTE), 0.0) ** 2 for sign in (-1, 1))
    vectors, centres = unit_vectors(*points.T), unit_vectors(*places.T)
    plane, hidden = _on_plane(np.vstack([vectors, centres]), centres.mean(axis=0))
    flat, at = plane[:len(points)], plane[len(points):]
    origin, size = flat.min(axis=0), np.ptp(flat, axis=0) + 1e-12
    width = max(np.sqrt(size.prod() / len(points) * _PER_CELL), size.max() / 4096)
    columns, rows = (int(x) + 1 for x in size / width)
    cell = ((flat - origin) / width).astype(np.int64) @ np.array([1, columns])
    order = np.argsort(cell, kind="stable")
    points, vectors = points[order], vectors[order]
    values = np.column_stack([values, np.ones(len(values), np.int64)])[order]
    starts = np.concatenate([[0], np.cumsum(np.bincount(cell, minlength=rows * columns))])
    so_far = np.vstack([np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, axis=0)])
    amounts = values.astype(float)
    tree = PointTree(at)
    for begin, end in zip(tree.starts[-1][:-1], tree.starts[-1][1:], strict=True):
        who = tree.order[begin:end]
        low, high = at[who].min(axis=0), at[who].max(axis=0)
        (x, y), apart = ((low + high) / 2 - origin) / width, np.hypot(*(high - low)) / 2 / width + 1e-6
        reach, sure = np.sqrt(outer) / width + apart, np.sqrt(inner / (1 + hidden)) / width - apart
        row = np.arange(max(int(np.floor(y - reach)), 0), min(int(np.floor(y + reach)) + 1, rows))
        near, far = np.maximum(np.maximum(row - y, y - row - 1), 0), np.maximum(y - row, row + 1 - y)
        reach = np.sqrt(np.maximum(reach ** 2 - near ** 2, 0)) + 1e-6
        sure = np.sqrt(np.maximum(max(sure, 0) ** 2 - far ** 2, 0)) - 1e-6
        first, last = (starts[row * columns + np.clip(np.floor(c), 0, columns).astype(np.int64)] for c in (x - reach, x + reach + 1))
        left = np.clip(np.ceil(x - sure), 0, columns).astype(np.int64)
        right = np.clip(np.floor(x + sure), 0, columns).astype(np.int64)
        whole = (sure > 0) & (right > left)
        left, right = np.where(whole, starts[row * columns + left], first), np.where(whole, starts[row * columns + right], first)
        out[who] += (so_far[right] - so_far[left]).sum(axis=0)
        cut = _ranges(np.concatenate([first, right]), np.concatenate([left - first, last - right]))
        for start in range(0, len(cut), _TESTED):
            _add_within(out, who, cut[start:start + _TESTED], points, vectors, amounts, places, centres, (inner, outer), radius_km)
    return out


def _add_within(out, who, cut, points, vectors, amounts, places, centres, bounds, radius_km) -> None:
    """Add to each place ``who`` the amounts of those points ``cut`` that lie within the radius."""
    middle = centres[who[0]]
    near, mine = vectors[cut] - middle, centres[who] - middle
    # |p - q|^2 = |p|^2 + |q|^2 - 2 p q, seen from close by, so that rounding stays small.
    squares = (mine @ (-2 * near.T)) + np.einsum("ij,ij->i", near, near)
    own = np.einsum("ij,ij->i", mine, mine)[:, None]
    within = squares <= bounds[0] - own
    place, point = np.nonzero(within != (squares <= bounds[1] - own))
    within[place, point] = great_circle_km(*places[who[place]].T, *points[cut[point]].T) <= radius_km
    out[who] += np.rint(within.astype(float) @ amounts[cut]).astype(np.int64)


def circle_sums_until(points: np.ndarray, times: np.ndarray, values: np.ndarray, places: np.ndarray, until: np.ndarray, radius_km: float) -> np.ndarray:
    """Like :func:`circle_sums`, over the points of each place whose time is not after that of the place.

    The points are halved in the order of their times; a place adds the parts that end
    before its time as a whole, so it needs few of them."""
    out = np.zeros((len(places), values.shape[1] + 1), dtype=np.int64)
    order = np.argsort(times, kind="stable")
    points, times, values = points[order], times[order], values[order]
    parts = [(0, len(points), np.arange(len(places)))]
    while parts:
        first, last, who = parts.pop()
        if first == last or len(who) == 0:
            continue
        whole = until[who] >= times[last - 1]
        out[who[whole]] += circle_sums(points[first:last], values[first:last], places[who[whole]], radius_km)
        who = who[~whole & (until[who] >= times[first])]
        middle = (first + last) // 2
        parts += [(first, middle, who), (middle, last, who)]
    return out


def linked_groups(points: np.ndarray, heads: np.ndarray, radius_km: float) -> np.ndarray:
    """Pairs of ``heads`` that link each group to the first of those that it hangs together with: groups
    with points within the radius of each other, also through others.

    Groups are compared from the closest pair on, and only if no links join them yet."""
    order = np.argsort(heads, kind="stable")
    points, (names, starts) = points[order], np.unique(heads[order], return_index=True)
    vectors, ends = unit_vectors(*points.T), np.append(starts[1:], len(points))
    middle = np.add.reduceat(vectors, starts) / (ends - starts)[:, None]
    wide = np.maximum.reduceat(np.linalg.norm(vectors - np.repeat(middle, ends - starts, axis=0), axis=1), starts)
    chord = 2 * np.sin(min(radius_km / EARTH_RADIUS_KM, np.pi) / 2) * (1 + _RELATIVE) + _ABSOLUTE
    pairs = [(np.zeros(0), np.zeros((0, 2), np.int64))]
    # Groups are sorted along one axis, so each is compared with few others.
    along = np.argsort(middle[:, 0])
    place = middle[along, 0]
    upto = np.searchsorted(place, place + wide[along] + chord + wide.max(), side="right")
    for start in range(0, len(names), 500):
        rows = np.arange(start, min(start + 500, len(names)))
        i = np.repeat(rows, upto[rows] - rows - 1)
        i, j = along[i], along[_ranges(rows + 1, upto[rows] - rows - 1)]
        apart = np.linalg.norm(middle[i] - middle[j], axis=1)
        close = apart <= chord + wide[i] + wide[j]
        pairs.append((apart[close], np.column_stack([i, j])[close]))
    apart, pairs = (np.concatenate(x) for x in zip(*pairs, strict=True))
    root = list(range(len(names)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in pairs[np.argsort(apart, kind="stable")].tolist():
        if top(i) != top(j) and _touch(points, vectors, slice(starts[i], ends[i]), slice(starts[j], ends[j]), middle[i], middle[j], chord, radius_km):
            low, high = sorted((top(i), top(j)))
            root[high] = low
    lowest = np.array([top(i) for i in range(len(names))])
    return np.column_stack([names[lowest], names])[lowest != np.arange(len(names))]


def _touch(points, vectors, one: slice, other: slice, at: np.ndarray, other_at: np.ndarray, chord: float, radius_km: float) -> bool:
    """Whether a point of one group lies within the radius of a point of the other; the likeliest points are tested first."""
    sides = []
    for part, across, far in ((one, other_at, vectors[other] - other_at), (other, at, vectors[one] - at)):
        apart = np.linalg.norm(vectors[part] - across, axis=1)
        order = np.argsort(apart, kind="stable")
        sides.append(part.start + order[apart[order] <= chord + np.linalg.norm(far, axis=1).max() + _ABSOLUTE])
    mine, others = sides
    step = 30
    for start in range(0, len(mine), step):
        for begin in range(0, len(others), 3000):
            p, q = mine[start:start + step], others[begin:begin + 3000]
            i, j = np.nonzero(((vectors[p][:, None] - vectors[q][None]) ** 2).sum(axis=2) <= chord ** 2)
            if len(i) and (great_circle_km(*points[p[i]].T, *points[q[j]].T) <= radius_km).any():
                return True
    return False


def _ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after another."""
    return np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)


def nearest_points(points: np.ndarray, places: np.ndarray, k: int, on_globe: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` points nearest to each place, ties to the earlier point: positions of
    place and point, and the distance (km on the globe, else in the unit of the rows)."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    spread = unit_vectors if on_globe else lambda *axes: np.column_stack(axes)
    tree = PointTree(spread(*points.T)) if len(points) else None
    for start in range(0, len(places) if tree else 0, _BATCH):
        batch = places[start:start + _BATCH]
        at = spread(*batch.T)
        # The nearer half, as long as it holds k points, bounds how far the k-th can be.
        node, bound = np.zeros(len(batch), np.int64), np.full(len(batch), np.inf)
        for level, starts in enumerate(tree.starts):
            if np.diff(starts).min() < k:
                break
            if level:
                left, right = tree._bounds(level, node * 2, at)[0], tree._bounds(level, node * 2 + 1, at)[0]
                node = node * 2 + (right < left)
            bound = np.minimum(bound, tree._bounds(level, node, at)[1])
        place, node = np.arange(len(batch)), np.zeros(len(batch), np.int64)
        for level in range(tree.depth + 1):
            near, far = tree._bounds(level, node, at[place])
            full = np.diff(tree.starts[level])[node] >= k
            np.minimum.at(bound, place[full], far[full])
            kept = near <= (np.sqrt(bound[place]) * (1 + _RELATIVE) + _ABSOLUTE) ** 2
            place, node = place[kept], node[kept]
            if level < tree.depth:
                place, node = _halves(place, node)
        place, point = tree._leaf_points(place, node)
        kept = tree._apart(at[place], point) <= (np.sqrt(bound[place]) * (1 + _RELATIVE) + _ABSOLUTE) ** 2
        place, point = place[kept], tree.order[point[kept]]
        if on_globe:
            distance = great_circle_km(*batch[place].T, *points[point].T)
        else:
            distance = np.sqrt(((points[point] - batch[place]) ** 2).sum(axis=1))
        order = np.lexsort((point, distance, place))
        place, point, distance = place[order], point[order], distance[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        found.append((place[rank < k] + start, point[rank < k], distance[rank < k]))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))
