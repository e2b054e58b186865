"""Radius and k-nearest joins against brute force, including poles and the antimeridian."""

import math
import random

import pytest

from poilens.operators import neighbors as nb

R = 6371.0


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    s1 = math.sin(math.radians(b[0] - a[0]) / 2)
    s2 = math.sin(math.radians(b[1] - a[1]) / 2)
    h = min(1.0, s1 * s1 + math.cos(p1) * math.cos(p2) * s2 * s2)
    return 2 * R * math.asin(math.sqrt(h))


def points(seed, n, centers):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        lat, lon, spread = centers[i % len(centers)]
        la = max(-90.0, min(90.0, lat + rnd.uniform(-spread, spread)))
        lo = lon + rnd.uniform(-spread, spread)
        lo = (lo + 180.0) % 360.0 - 180.0
        out.append((i, round(la, 6), round(lo, 6)))
    # Repeated coordinates.
    out += [(n + j, out[j][1], out[j][2]) for j in range(0, min(n, 30), 3)]
    return out


CENTERS = [(49.2, -123.1, 0.05), (0.0, 179.99, 0.05), (89.95, 10.0, 0.05), (-89.99, 0.0, 0.02), (10.0, 10.0, 2.0)]


@pytest.mark.parametrize("radius", [0.5, 3.0, 40.0])
def test_within_radius_equals_brute_force(spark, radius):
    pts = points(1, 300, CENTERS)
    anchors = points(2, 40, CENTERS)
    pdf = spark.createDataFrame(pts, "pid long, lat double, lon double")
    adf = spark.createDataFrame(anchors, "aid long, lat double, lon double")
    got = {(r["aid"], r["pid"]): r["distance_km"] for r in
           nb.within_radius(pdf, adf, radius, point_id="pid", anchor_id="aid").collect()}
    want = {(a[0], p[0]) for a in anchors for p in pts if hav(a[1:], p[1:]) <= radius}
    assert set(got) == want
    apos = {a[0]: a[1:] for a in anchors}
    ppos = {p[0]: p[1:] for p in pts}
    for (a, p), d in got.items():
        assert d == pytest.approx(hav(apos[a], ppos[p]), rel=1e-12, abs=1e-12)


def test_within_radius_keeps_the_circle(spark):
    a = (0, 49.2, -123.1)
    p = (0, 49.21, -123.1)
    r = hav(a[1:], p[1:])
    pdf = spark.createDataFrame([p], "pid long, lat double, lon double")
    adf = spark.createDataFrame([a], "aid long, lat double, lon double")
    assert nb.within_radius(pdf, adf, r, point_id="pid", anchor_id="aid").count() == 1


def brute_knn(queries, refs, k, dist, exclude_self=False):
    out = {}
    for q in queries:
        cand = sorted((dist(q[1:], r[1:]), r[0]) for r in refs if not (exclude_self and r[0] == q[0]))
        out[q[0]] = [rid for _, rid in cand[:k]]
    return out


def euclid(a, b):
    return math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2)


@pytest.mark.parametrize("metric,dist", [(nb.EUCLIDEAN, euclid), (nb.GREAT_CIRCLE, hav)])
def test_knn_equals_brute_force(spark, metric, dist):
    refs = points(3, 400, CENTERS)
    queries = points(4, 60, CENTERS) + [(1000, 30.0, -40.0)]  # one far from every point
    rdf = spark.createDataFrame(refs, "rid long, lat double, lon double")
    qdf = spark.createDataFrame(queries, "qid long, lat double, lon double")
    got = nb.nearest_neighbours(qdf, rdf, 4, query_id="qid", ref_id="rid", metric=metric).collect()
    by = {}
    for r in got:
        by.setdefault(r["qid"], []).append((r["rank"], r["rid"]))
    want = brute_knn(queries, refs, 4, dist)
    assert {q: [rid for _, rid in sorted(v)] for q, v in by.items()} == want


def test_knn_fewer_refs_than_k_and_self_exclusion(spark):
    refs = [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 1.0, 1.0)]
    df = spark.createDataFrame(refs, "rid long, lat double, lon double")
    q = spark.createDataFrame([(9, 5.0, 5.0)], "qid long, lat double, lon double")
    got = nb.nearest_neighbours(q, df, 4, query_id="qid", ref_id="rid", metric=nb.EUCLIDEAN).collect()
    assert sorted(r["rid"] for r in got) == [1, 2, 3]
    selfq = df.withColumnRenamed("rid", "qid")
    near = nb.nearest_neighbours(selfq, df, 1, query_id="qid", ref_id="rid", exclude_self=True).collect()
    assert {r["qid"]: (r["rid"], r["distance"]) for r in near}[1] == (2, 0.0)
    assert {r["qid"]: r["rid"] for r in near}[3] == 1


def test_knn_groups_stay_apart(spark):
    refs = [(1, True, 0.0, 0.0), (2, False, 0.0, 0.001), (3, True, 1.0, 1.0)]
    df = spark.createDataFrame(refs, "rid long, g boolean, lat double, lon double")
    q = spark.createDataFrame([(7, False, 0.0, 0.0)], "qid long, g boolean, lat double, lon double")
    got = nb.nearest_neighbours(q, df, 1, query_id="qid", ref_id="rid", group_cols=("g",)).collect()
    assert [r["rid"] for r in got] == [2]


def test_knn_without_refs_in_a_group(spark):
    q = spark.createDataFrame([(7, False, 0.0, 0.0)], "qid long, g boolean, lat double, lon double")
    refs = q.withColumnRenamed("qid", "rid")
    for some in (refs.filter("g"), refs.withColumn("g", ~refs.g)):
        assert nb.nearest_neighbours(q, some, 1, query_id="qid", ref_id="rid", group_cols=("g",)).count() == 0


def test_knn_gives_only_the_columns_asked_for(spark):
    refs = [(i, 49.0 + i / 1000, -123.0, float(i % 2)) for i in range(40)]
    q = spark.createDataFrame([(7, 49.0101, -123.0), (8, -20.0, 10.0)], "qid long, lat double, lon double")
    rdf = spark.createDataFrame(refs, "rid long, lat double, lon double, label double")
    got = nb.nearest_neighbours(q, rdf, 3, query_id="qid", ref_id="rid", ref_cols=("label",), metric=nb.EUCLIDEAN, only_cols=True, apart=0.5)
    assert got.columns == ["qid", "label", "rank"]
    assert sorted(map(tuple, got.collect())) == [(7, 0.0, 1), (7, 1.0, 2), (7, 1.0, 3), (8, 0.0, 1), (8, 0.0, 3), (8, 1.0, 2)]


@pytest.mark.parametrize("metric", [nb.EUCLIDEAN, nb.GREAT_CIRCLE])
def test_no_points_give_no_neighbours(spark, metric):
    places = spark.createDataFrame([(1, 49.2, -123.1)], "q long, lat double, lon double")
    points = spark.createDataFrame([], "r long, lat double, lon double")
    assert nb.nearest_neighbours(places, points, 2, query_id="q", ref_id="r", metric=metric).collect() == []
