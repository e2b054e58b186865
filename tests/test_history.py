"""Periods, counts around places, name matches and comparisons, on rows worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from poilens.operators import counting, history, labeling
from poilens.plans import density, ingest, study
from poilens.schemas import AMENITY
from poilens.sources import files
from poilens.sources.tables import load_table


def _day(year, month=1, day=1):
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def changes(spark):
    def row(node, version, when, name="Grill", kind="restaurant", tags=None, lat=49.1):
        return (node, version, when, lat, -123.0, kind, name, tags)

    brand = {"brand": "Grill"}
    rows = [row(1, 1, _day(2018), tags=brand), row(1, 1, _day(2018), tags=brand), row(1, 3, _day(2022), tags=brand, lat=49.2),
            row(2, 1, _day(2019)), row(2, 2, _day(2018)),  # the first version came later, so it never held
            row(3, 1, _day(2019), name=None), row(3, 2, _day(2021), kind="bank")]
    gone = [(1, 1, _day(2020)), (1, 1, _day(2020)), (9, 4, _day(2020))]
    return history.node_changes(spark.createDataFrame(rows, AMENITY),
                                spark.createDataFrame(gone, "node_id bigint, version int, deleted_at timestamp"))


def test_periods_end_with_higher_versions_and_removals(changes):
    periods = history.restaurant_periods(changes).select("node_id", "version", history.utc_year("valid_from"), history.utc_year("valid_to"))
    assert sorted(map(tuple, periods.collect())) == [(1, 1, 2018, 2020), (1, 3, 2022, None), (2, 2, 2018, None), (3, 1, 2019, 2021)]


def test_yearly_totals_list_years_without_edits(spark, changes):
    years = spark.createDataFrame([(2018, 2023)], "first int, last int")
    totals = history.yearly_totals(history.restaurant_periods(changes), years).orderBy("year").collect()
    assert [(r.year, r.chains, r.independents) for r in totals] == [
        (2018, 1, 1), (2019, 1, 2), (2020, 0, 2), (2021, 0, 1), (2022, 1, 1), (2023, 1, 1)]


def test_branches_move_open_and_close(changes):
    def between(a, b):
        return [tuple(r) for r in history.branch_changes(changes, a, b).collect()]

    assert between(_day(2019), _day(2023)) == [("grill", 1, 1, 0, 0, 1)]
    assert between(_day(2019), _day(2021)) == [("grill", 1, 0, 0, 1, 0)]
    assert between(_day(2021), _day(2023)) == [("grill", 0, 1, 1, 0, 0)]


def test_no_changes_give_no_rows(changes):
    nothing = changes.limit(0)
    assert history.restaurant_periods(nothing).isEmpty()
    assert history.branch_changes(nothing, _day(2019), _day(2023)).isEmpty()


def _km(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in v] for v in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("radius", [0.0, 0.3, 5.0])
def test_sums_within_radius_equal_all_pairs(spark, radius):
    crowd = [(49.2 + i * 1.1e-4, -123.1 + j * 1.3e-4) for i in range(60) for j in range(60)]
    points = crowd + [crowd[0]] * 3 + [(10.0, 180.0), (10.0, -180.0), (10.001, -179.999), (90.0, 0.0), (89.999, 170.0)]
    places = [crowd[0], crowd[1830], (49.21, -123.2), (10.0, 179.9995), (0.0, 0.0)] + ([(90.0, 50.0)] if radius == 5.0 else [])
    schema = "lat double, lon double"
    got = counting.sums_within_radius(spark.createDataFrame(points, schema).withColumn("n", F.lit(1)), spark.createDataFrame(places, schema), radius, ["n"])
    want = {place: n for place in places if (n := sum(_km(place, p) <= radius for p in points))}
    assert {(r.lat, r.lon): r.n for r in got.collect()} == want


def test_places_keep_their_columns_and_may_be_empty(spark):
    places = spark.createDataFrame([(1, 49.2, -123.1), (2, 49.2, -123.1), (3, 10.0, 180.0), (4, 0.0, 0.0)], "id long, lat double, lon double")
    points = spark.createDataFrame([(49.2, -123.1, 2), (49.2001, -123.1, 5), (10.0, -180.0, 1)], "lat double, lon double, n long")
    got = counting.sums_within_radius(points, places, 0.5, ["n"], empty=True)
    assert got.columns == ["id", "lat", "lon", "n"]
    assert {r.id: r.n for r in got.collect()} == {1: 7, 2: 7, 3: 1, 4: 0}


def test_names_that_begin_with_a_listed_chain(spark):
    names = spark.createDataFrame([("burger barn (canada)",), ("burger",), ("see also",), (None,), ("(x)",), ("café  roma",)], "name string")
    venues = spark.createDataFrame([(1, "burger barn elm dr"), (2, "burgers"), (3, "cafe\troma"), (4, "see also here"), (5, ""), (6, " burger ")], "node_id bigint, name string")
    found = labeling.branches_of_listed_chains(venues, names)
    assert {r.node_id: r.chain_name for r in found.collect()} == {1: "burger barn", 3: "cafe roma", 6: "burger"}
    assert labeling.branches_of_listed_chains(venues, names.limit(0)).isEmpty()


def test_export_drift_sums_to_the_counts_of_each_side(spark, sf001, tmp_path):
    files.write_points(load_table(spark, sf001, "point_exports").select("name", "lat", "lon", "is_franchise"), str(tmp_path / "export"))
    drift = ingest.export_drift(spark, sf001, str(tmp_path / "export"))
    for side, counts in (("exported", ingest.point_export_branch_counts(spark, sf001)), ("current", study.branch_counts(spark, sf001))):
        kind = F.when(F.col("is_franchise"), "chains").otherwise("independents")
        want = {(r.name, r.kind): r.counts for r in counts.select("name", kind.alias("kind"), "counts").collect()}
        got = {(r.name, k): r[f"{side}_{k}"] for r in drift.collect() for k in ("chains", "independents") if r[f"{side}_{k}"]}
        assert got == want


def test_density_difference_is_chains_minus_independents(spark, sf001):
    each = {(r.is_franchise, r.ix, r.iy): r.density for r in density.kernel_density(spark, sf001, 20).collect()}
    nodes = density.chain_density_difference(spark, sf001, 20).collect()
    assert len(nodes) == 400
    assert all(r.difference == pytest.approx(each[True, r.ix, r.iy] - each[False, r.ix, r.iy], abs=1e-9) for r in nodes)
