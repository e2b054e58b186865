"""Groups of places against plain Python versions. All names and places are made up for the test."""

import math
import random
from collections import defaultdict

import pytest

from poilens.operators import groups, labeling
from test_neighbors import hav


def _points(seed: int, n: int) -> list[tuple]:
    """Crowded and sparse places, some repeated, one near the date line."""
    draw = random.Random(seed)
    rows = [(i, round(49 + draw.gauss(0, 0.002), 5), round(-123 + draw.gauss(0, 0.003), 5)) for i in range(n)]
    rows += [(n + i, round(10 + draw.random() / 50, 4), round(draw.choice((179.999, -179.9995)), 4)) for i in range(n // 5)]
    return rows + [(2 * n + i, *rows[i][1:]) for i in range(0, n, 9)]


def _union(pairs, nodes) -> dict:
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_connected_groups(spark):
    draw = random.Random(1)
    chain = list(range(150))
    draw.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(draw.randint(200, 400), draw.randint(200, 400)) for _ in range(120)] + [(500, i) for i in range(501, 600)]
    got = {r.node: r.root for r in groups.connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _union(links, {n for link in links for n in link if link[0] != link[1]})
    assert got == want


def test_dense_clusters_equal_a_sequential_version(spark):
    rows, radius, least = _points(2, 250), 0.06, 5
    near = {p[0]: [q for q in rows if hav(p[1:], q[1:]) <= radius] for p in rows}
    core = {i for i, q in near.items() if len(q) >= least}
    want = _union([(i, q[0]) for i in core for q in near[i] if q[0] in core], core)
    places = {r[0]: r[1:] for r in rows}
    for i, found in near.items():
        if i not in core and (ends := [(hav(places[i], q[1:]), q[0]) for q in found if q[0] in core]):
            want[i] = want[min(ends)[1]]
    got = groups.dense_clusters(spark.createDataFrame(rows, "node_id long, lat double, lon double"), radius, least)
    assert {r.node_id: r.cluster_id for r in got.collect()} == want
    assert len(set(want.values())) > 1 and len(want) > len(core)


def test_same_places_equal_all_pairs(spark):
    draw = random.Random(3)
    rows = [(*r, draw.choice(("pho one", "pho one", "tea"))) for r in _points(3, 200)]
    want = _union([(a[0], b[0]) for a in rows for b in rows if a[3] == b[3] and hav(a[1:3], b[1:3]) <= 0.03], {r[0] for r in rows})
    got = groups.same_places(spark.createDataFrame(rows, "node_id long, lat double, lon double, name string"), 0.03)
    assert {r.node_id: r.kept_node_id for r in got.collect()} == want


@pytest.mark.parametrize("spread", [300, 3000])
def test_greedy_groups_equal_marker_by_marker(spark, spread):
    draw = random.Random(4)
    rows = [(i, float(draw.randint(0, spread)), float(draw.randint(-spread, 0))) for i in range(400)]
    firsts, want = [], {}
    for place, x, y in rows:
        reach = [((x - a) ** 2 + (y - b) ** 2, p) for p, a, b in firsts if math.dist((x, y), (a, b)) <= 80]
        want[place] = min(reach)[1] if reach else place
        if not reach:
            firsts.append((place, x, y))
    got = groups.greedy_groups(spark.createDataFrame(rows, "place long, x double, y double"), 80.0)
    assert {r.place: r.first for r in got.collect()} == want


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelled_chains_equal_all_pairs(spark):
    draw = random.Random(5)
    chains = ["tea", "x", "noodle barn", "noodle bar", "griddle & co", "griddle house (canada)", "", "see also", "noodle barn", None]
    names = [None, " ", "noodle barn", "Nöodle  Barm", "long " * 300]
    for _ in range(300):
        name = list(draw.choice(("tea", "noodle barn", "griddle & co", "griddle house", "x")))
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(name) + 1)
            name[at : at + draw.randint(0, 1)] = draw.choice(("", "e", "中", "l"))
        names.append("".join(name))
    listed = {"tea", "x", "noodle barn", "noodle bar", "griddle & co", "griddle house"}
    counts = defaultdict(int)
    for name in names:
        plain = " ".join((name or "").lower().replace("ö", "o").split(" ")).strip()
        counts[" ".join(plain.split())] += 1
    want = {(n, c, _edits(n, c), k) for n, k in counts.items() if n and n not in listed and len(n) < 50
            for c in listed if _edits(n, c) <= (1 if len(c) < 8 else 2)}
    got = labeling.misspelled_chains(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(c,) for c in chains], "name string"))
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
