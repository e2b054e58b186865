"""Classifier building blocks: split, weights, naive Bayes, k-nearest vote, forest."""

import math
import random
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from poilens.functions.geo import BBox
from poilens.operators import classify as cl


def test_split_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "node_id")
    a = {r["node_id"] for r in cl.train_valid_split(df.repartition(7)).filter("is_valid").collect()}
    b = {r["node_id"] for r in cl.train_valid_split(df.coalesce(1)).filter("is_valid").collect()}
    assert a == b
    assert 0.2 < len(a) / 2000 < 0.3


def test_split_hash_rule(spark):
    import hashlib
    ids = [4100088700, 1, 77]
    df = spark.createDataFrame([(i,) for i in ids], "node_id long")
    got = {r["node_id"]: r["is_valid"] for r in cl.train_valid_split(df).collect()}
    for i in ids:
        head = int(hashlib.md5(f"11:{i}".encode()).hexdigest()[:8], 16)
        assert got[i] == (head < 0.25 * 2 ** 32)


def test_balanced_weights(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 0.0), (3, 0.0), (4, 1.0)], "node_id long, label double")
    w = {r["node_id"]: r["weight"] for r in cl.balanced_weights(df).collect()}
    assert w[1] == pytest.approx(2 / 3) and w[4] == pytest.approx(2.0)


def test_gaussian_nb_parameters(spark):
    rnd = np.random.default_rng(3)
    rows = [(float(rnd.normal(49, 0.1)), float(rnd.normal(-123, 0.2)), float(i % 3 == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "lat double, lon double, label double")
    params = {(r["label"], r["feature"]): r for r in cl.gaussian_nb(df).collect()}
    arr = np.array(rows)
    eps = 1e-9 * max(arr[:, 0].var(), arr[:, 1].var())
    for lab in (0.0, 1.0):
        sub = arr[arr[:, 2] == lab]
        assert params[(lab, "lat")]["prior"] == pytest.approx(len(sub) / len(arr))
        assert params[(lab, "lon")]["mean"] == pytest.approx(sub[:, 1].mean())
        assert params[(lab, "lat")]["var"] == pytest.approx(sub[:, 0].var() + eps, rel=1e-9)


def test_knn_vote_two_two_is_false(spark):
    train = spark.createDataFrame([(1, 0.0, 0.001, 1.0), (2, 0.0, -0.001, 1.0), (3, 0.001, 0.0, 0.0),
                                   (4, -0.001, 0.0, 0.0), (5, 5.0, 5.0, 1.0)],
                                  "node_id long, lat double, lon double, label double")
    q = spark.createDataFrame([(10, 0.0, 0.0)], "node_id long, lat double, lon double")
    r = cl.knn_vote(q, train, 4).collect()[0]
    assert r["chains"] == 2 and r["prediction"] is False


def test_make_grid_corners(spark):
    box = BBox(-123.3, -122.0, 49.0, 49.38)
    g = cl.make_grid(spark, box, 130)
    assert g.count() == 16900
    corners = {(r["ix"], r["iy"]): (r["lat"], r["lon"]) for r in
               g.filter("(ix = 0 or ix = 129) and (iy = 0 or iy = 129)").collect()}
    assert corners[(0, 0)] == (49.0, -123.3)
    assert corners[(129, 129)][0] == pytest.approx(49.38) and corners[(129, 129)][1] == pytest.approx(-122.0)


def test_forest_recovers_planted_regions_and_reloads(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(1500):
        chain = i % 3 == 0
        lat = rnd.uniform(49.25, 49.3) if chain else rnd.uniform(49.0, 49.2)
        rows.append((i, lat, rnd.uniform(-123.2, -122.2), float(chain)))
    df = spark.createDataFrame(rows, "node_id long, lat double, lon double, label double")
    split = cl.train_valid_split(df)
    stats = cl.feature_stats(split.filter(~F.col("is_valid")))
    scaled = cl.standardize(split, stats)
    train = cl.balanced_weights(scaled.filter(~F.col("is_valid")))
    model = cl.random_forest(train, trees=20)
    held = scaled.filter(F.col("is_valid"))
    rec = {r["label"]: r["recall"] for r in
           cl.recall(cl.forest_predict(model, held).withColumn("model", F.lit("rf"))).collect()}
    assert rec[0.0] >= 0.5 and rec[1.0] >= 0.5
    path = tempfile.mkdtemp(prefix="forest-")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = sorted((r["node_id"], r["prediction"]) for r in cl.forest_predict(model, held).collect())
    b = sorted((r["node_id"], r["prediction"]) for r in cl.forest_predict(again, held).collect())
    assert a == b


def test_nb_scores_prefers_the_nearer_class(spark):
    params = [
        {"label": 1.0, "feature": "lat", "prior": 0.5, "mean": 1.0, "var": 0.1},
        {"label": 1.0, "feature": "lon", "prior": 0.5, "mean": 1.0, "var": 0.1},
        {"label": 0.0, "feature": "lat", "prior": 0.5, "mean": 0.0, "var": 0.1},
        {"label": 0.0, "feature": "lon", "prior": 0.5, "mean": 0.0, "var": 0.1},
    ]
    df = spark.createDataFrame([(0.9, 0.9), (0.1, 0.1), (0.5, 0.5)], "lat double, lon double")
    got = [r["prediction"] for r in cl.nb_scores(df, params).collect()]
    assert got == [True, False, False]
    assert math.isfinite(0.0)
