import math

import pytest
from pyspark.sql import functions as F

from poilens.functions.geo import (BBox, STUDY_AREA, haversine_km, in_bbox, mercator_cell,
                                   valid_coordinates)
from poilens.functions.labels import brand_label
from poilens.functions.text import fold_name, fold_text


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("a,b,km", [
    ((0.0, 0.0), (1.0, 0.0), 111.194927),
    ((0.0, 179.5), (0.0, -179.5), 111.194927),
    ((0.0, 0.0), (0.0, 180.0), 20015.086796),
    ((49.0, -123.3), (49.38, -122.0), 103.490201),
    ((10.0, 10.0), (10.0, 10.0), 0.0),
])
def test_haversine_known_distances(spark, a, b, km):
    got = one(spark, haversine_km("a", "b", "c", "d"), "a double, b double, c double, d double",
              [(a[0], a[1], b[0], b[1])])[0]
    assert got == pytest.approx(km, abs=1e-6)


def test_haversine_symmetric_and_null(spark):
    rows = [(12.5, 40.1, -33.0, 151.2, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    r = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y"),
                  haversine_km("a", "b", "e", "d").alias("z")).collect()[0]
    assert r["x"] == pytest.approx(r["y"], rel=1e-15)
    assert r["z"] is None


def test_centimetre_precision(spark):
    # One centimetre north at the equator.
    d = one(spark, haversine_km("a", "b", "c", "d"), "a double, b double, c double, d double",
            [(0.0, 0.0, math.degrees(0.00001 / 6371.0), 0.0)])[0]
    assert d == pytest.approx(0.00001, rel=1e-6)


def test_valid_coordinates(spark):
    rows = [(1.0, 2.0), (None, 2.0), (float("nan"), 1.0), (91.0, 0.0), (0.0, -180.0), (-123.0, 49.0)]
    got = one(spark, valid_coordinates(), "lat double, lon double", rows)
    assert got == [True, False, False, False, True, False]


def test_in_bbox_edges(spark):
    rows = [(49.0, -123.3), (49.38, -122.0), (48.99, -123.0), (float("nan"), -123.0)]
    assert one(spark, in_bbox(STUDY_AREA), "lat double, lon double", rows) == [True, True, False, False]


def test_bbox_span_is_decimal():
    assert STUDY_AREA.lon_span == 1.3 and STUDY_AREA.lat_span == 0.38
    assert BBox(0, 1, 0, 2).lat_span == 2


def test_mercator_cells(spark):
    cx, cy = mercator_cell("lat", "lon", 0, 256)
    df = spark.createDataFrame([(0.0, 0.0), (89.9, 179.9)], "lat double, lon double")
    rows = df.select(cx.alias("cx"), cy.alias("cy")).collect()
    assert (rows[0]["cx"], rows[0]["cy"]) == (0, 0)
    # Latitude is clamped, so the pole stays on the map.
    assert rows[1]["cy"] == 0


@pytest.mark.parametrize("tags,expected", [
    ({"brand": "x"}, True), ({"brand": ""}, True), ({"brand": None}, True),
    ({"brand:wikidata": "x"}, False), ({}, False), (None, False),
])
def test_brand_label(spark, tags, expected):
    got = one(spark, brand_label(), "tags map<string,string>", [(tags,)])[0]
    assert got is expected


@pytest.mark.parametrize("name,folded", [
    ("Bâton’s", "baton's"),
    ("Crème’s", "creme's"),
    ("Straße Grill", "strasse grill"),
    ("Smörgås & Kaffe", "smorgas & kaffe"),
    ("Œuvre Ærø Łódź", "oeuvre aero lodz"),
    ("“Quote” – dash", '"quote" - dash'),
    ("İstanbul", "istanbul"),
    ("  padded\tname ", "  padded\tname "),
    ("ΣΟΥΒΛΑΚΙ", "σουβλακι"),
    ("Ｔｏｋｙｏ", "ｔｏｋｙｏ"),
    ("é", "e"),
    (None, None),
])
def test_fold_name(spark, name, folded):
    got = one(spark, fold_name("name"), "name string", [(name,)])[0]
    assert got == folded
    if name is not None:
        again = one(spark, fold_name("name"), "name string", [(got,)])[0]
        assert again == got
        assert fold_text(name) == folded
