import datetime as dt

from pyspark.sql import functions as F

from poilens.operators import labeling, prepare, quality, summary
from poilens.operators.ordering import ordered_index
from poilens.schemas import AMENITY

T0 = dt.datetime(2020, 1, 1)


def amen(spark, rows):
    return spark.createDataFrame(
        [(n, v, T0, lat, lon, a, name, tags) for n, v, lat, lon, a, name, tags in rows], AMENITY)


def test_latest_versions_keep_highest_and_drop_copies(spark):
    df = amen(spark, [
        (1, 1, 1.0, 1.0, "restaurant", "A", {}),
        (1, 3, 1.0, 1.0, "cafe", "A", {}),
        (1, 2, 1.0, 1.0, "restaurant", "A", {}),
        (2, 1, 1.0, 1.0, "restaurant", "B", {}),
        (2, 1, 1.0, 1.0, "restaurant", "B", {}),
    ])
    out = {r["node_id"]: r["version"] for r in prepare.latest_versions(df).collect()}
    assert out == {1: 3, 2: 1}
    # Node 1 is a cafe now, so it is no longer a restaurant.
    rest = prepare.labelled_restaurants(df).collect()
    assert [r["node_id"] for r in rest] == [2]


def test_category_filter_is_exact(spark):
    df = amen(spark, [(i, 1, 0.0, 0.0, a, "x", {}) for i, a in
                      enumerate(["restaurant", "fast_food", "cafe", "Restaurant", " restaurant"])])
    kept = sorted(r["amenity"] for r in prepare.filter_amenities(df).collect())
    assert kept == ["fast_food", "restaurant"]


def test_branch_counts_drop_null_names_and_keep_both_classes(spark):
    pts = spark.createDataFrame([("a", True), ("a", False), ("a", True), (None, True), ("", False)],
                                "name string, is_franchise boolean")
    rows = {(r["is_franchise"], r["name"]): r["counts"] for r in summary.branch_counts(pts).collect()}
    assert rows == {(True, "a"): 2, (False, "a"): 1, (False, ""): 1}
    s = {r["is_franchise"]: r for r in summary.class_summary(summary.branch_counts(pts)).collect()}
    assert s[True]["distinct_names"] == 1 and s[True]["mean_branches"] == 2.0
    assert s[False]["named_locations"] == 2


def test_ordered_index_matches_sorted_positions(spark):
    rows = [(i % 3 == 0, f"n{(i * 7919) % 1000:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "g boolean, name string").distinct().repartition(5)
    out = ordered_index(df, ["g"], ["name"], "idx", num_partitions=4).collect()
    for g in (True, False):
        got = sorted((r["idx"], r["name"]) for r in out if r["g"] == g)
        names = sorted(r["name"] for r in out if r["g"] == g)
        assert [n for _, n in got] == names
        assert [i for i, _ in got] == list(range(len(names)))


def test_top_names_ties_by_name(spark):
    counts = spark.createDataFrame([(True, "b", 5), (True, "a", 5), (True, "c", 1), (False, "z", 2)],
                                   "is_franchise boolean, name string, counts long")
    rows = summary.top_names(counts, 2).orderBy("is_franchise", "rank").collect()
    assert [(r["is_franchise"], r["rank"], r["name"]) for r in rows] == [
        (False, 1, "z"), (True, 1, "a"), (True, 2, "b")]


def test_label_by_list_counts_duplicates_once(spark):
    rest = spark.createDataFrame([(1, "subway"), (2, "thaï express"), (3, None)], "node_id long, name string")
    names = spark.createDataFrame([("subway",), ("subway",), ("thai express",), (None,)], "name string")
    plain = {r["node_id"]: r["is_franchise"] for r in labeling.label_by_list(rest, names).collect()}
    assert plain == {1: True, 2: False, 3: False}
    folded = {r["node_id"]: r["is_franchise"] for r in labeling.label_by_list(rest, names, normalize=True).collect()}
    assert folded == {1: True, 2: True, 3: False}


def test_label_combined_override_wins(spark):
    rest = spark.createDataFrame([(1, "x", True), (2, "y", False), (3, "z", False), (4, None, True)],
                                 "node_id long, name string, is_tagged boolean")
    names = spark.createDataFrame([("z",)], "name string")
    ov = spark.createDataFrame([("x", True, T0), ("x", False, T0 + dt.timedelta(days=1))],
                               "name string, is_franchise boolean, changed_at timestamp")
    out = {r["node_id"]: (r["is_franchise"], r["source"])
           for r in labeling.label_combined(rest, names, ov).collect()}
    assert out == {1: (False, "override"), 2: (False, "none"), 3: (True, "list"), 4: (True, "tag")}


def test_first_broken_rule_order(spark):
    rows = [(None, 1.0, {}), (float("nan"), 1.0, {}), (95.0, 1.0, None), (0.0, 0.0, None),
            (1.0, 1.0, None), (1.0, 1.0, {})]
    df = spark.createDataFrame(rows, "lat double, lon double, tags map<string,string>")
    got = [r[0] for r in df.select(quality.first_broken_rule()).collect()]
    assert got == ["missing_coordinates", "missing_coordinates", "coordinates_out_of_range",
                   "null_island", "missing_tags", None]


def test_parse_points(spark):
    # Text values as an older export might hold them, made up for the test.
    rows = [(" 49.25 ", "-123.1", " True "), ("n/a", "49,2", "1"), ("", None, "FALSE"), ("1e2", ".5", None)]
    df = spark.createDataFrame([("n",) + r for r in rows], "name string, lat string, lon string, is_franchise string")
    got = [(r["lat"], r["lon"], r["is_franchise"]) for r in quality.parse_points(df).collect()]
    assert got == [(49.25, -123.1, True), (None, None, None), (None, None, False), (100.0, 0.5, None)]


def test_merge_is_idempotent_and_order_free(spark, tmp_path):
    from poilens.operators.batches import split_in_file_order
    from poilens.operators.versions import merge_latest
    rows = [(n, v, 0.0, 0.0, "restaurant", f"n{n}v{v}", {}) for n in range(20) for v in (1, 3, 2)]
    rows += rows[:7]
    amen(spark, rows).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    parts = split_in_file_order(df, 3)
    assert sum(p.count() for p in parts) == len(rows)

    def run(order):
        table = None
        for i in order:
            table = merge_latest(table, parts[i])
        return table

    forward = sorted(map(tuple, run([0, 1, 2]).collect()))
    again = merge_latest(run([0, 1, 2]), parts[1])
    assert sorted(map(tuple, again.collect())) == forward
    assert sorted(map(tuple, run([2, 0, 1]).collect())) == forward
    assert {r[1] for r in forward} == {3}
