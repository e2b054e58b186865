"""Estimates that merge, and the tuning of the nearest-neighbour model."""

import math
import random

import pytest

from poilens.operators import classify, sketches


def test_name_estimates_merge(spark, tmp_path):
    """Added in any order and repeatedly, the names are counted once."""
    draw = random.Random(1)
    rows = [(f"name {draw.randint(0, 40_000)}", draw.random() < 0.4, f"area {draw.randint(0, 2)}", draw.randint(1, 3)) for _ in range(60_000)]
    for i in (2, 0, 1, 0):
        part = spark.createDataFrame(rows[i * 20_000 : (i + 1) * 20_000], "name string, is_franchise boolean, area string, month int")
        sketches.add_sketches(part, ["area", "month"], str(tmp_path / "sketches"))
    got = sketches.estimated_names(spark, str(tmp_path / "sketches"), ["area", "month"]).collect()
    assert len(got) == 4 * 4
    for r in got:
        mine = [x for x in rows if r.area in (None, x[2]) and r.month in (None, x[3])]
        chains, others = ({x[0] for x in mine if x[1] == c} for c in (True, False))
        off = 0.05 * len(chains | others)
        assert abs(r.chain_names - len(chains)) <= off and abs(r.independent_names - len(others)) <= off
        assert abs(r.shared_names - len(chains & others)) <= off


def test_votes_by_fold_equal_brute_force(spark):
    draw = random.Random(2)
    rows = [(i, draw.gauss(0, 1), draw.gauss(0, 1), float(draw.random() < 0.5), draw.randint(0, 2)) for i in range(120)]
    got = {r.k: r for r in classify.neighbour_votes_by_fold(spark.createDataFrame(rows, "node_id long, lat double, lon double, label double, fold long"), (1, 4, 100)).collect()}
    for k in (1, 4, 100):
        right = {0.0: [], 1.0: []}
        for i, lat, lon, label, fold in rows:
            near = sorted((math.dist((lat, lon), r[1:3]), r[0], r[3]) for r in rows if r[4] != fold)[:k]
            right[label].append((2 * sum(r[2] for r in near) > len(near)) == (label == 1))
        both = right[0.0] + right[1.0]
        assert got[k]["rows"] == len(rows)
        want = [sum(x) / len(x) for x in (both, right[1.0], right[0.0])]
        assert [got[k].accuracy, got[k].chain_recall, got[k].independent_recall] == pytest.approx(want)


def test_accuracy_of_known_predictions(spark):
    rows = [("forest", True, 1.0), ("forest", False, 1.0), ("forest", False, 0.0), ("knn", True, 0.0)]
    got = classify.accuracy(spark.createDataFrame(rows, "model string, prediction boolean, label double"))
    assert {r.model: r.accuracy for r in got.collect()} == {"forest": pytest.approx(2 / 3), "knn": 0.0}
