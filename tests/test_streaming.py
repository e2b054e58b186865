"""The streaming jobs survive a restart and end where the batch jobs end."""

import datetime as dt
import tempfile

from poilens.operators import prepare, summary
from poilens.schemas import AMENITY
from poilens.streaming import activity, current

T0 = dt.datetime(2021, 5, 1)


def batches():
    b1 = [(1, 1, T0, 1.0, 1.0, "restaurant", "Alpha", {"brand": "a"}),
          (2, 2, T0, 2.0, 2.0, "cafe", "Beta", {}),
          (3, 1, T0, 3.0, 3.0, "fast_food", None, None)]
    # Node 1 renamed, node 2 becomes a restaurant, a late older version of node 2, a repeat.
    b2 = [(1, 2, T0, 1.0, 1.0, "restaurant", "ALPHA", {}),
          (2, 3, T0, 2.0, 2.0, "restaurant", "Beta", {}),
          (2, 1, T0, 2.0, 2.0, "restaurant", "Old", {}),
          (3, 1, T0, 3.0, 3.0, "fast_food", None, None)]
    # Node 1 leaves the restaurant set.
    b3 = [(1, 3, T0, 1.0, 1.0, "bar", "alpha", {}), (4, 1, T0, 4.0, 4.0, "restaurant", "Beta", None)]
    return [b1, b2, b3]


def run(spark, start, read):
    root = tempfile.mkdtemp(prefix="stream-")
    inbox, table, ckpt = f"{root}/inbox", f"{root}/table", f"{root}/ckpt"
    all_rows = []
    for i, rows in enumerate(batches()):
        all_rows += rows
        spark.createDataFrame(rows, AMENITY).coalesce(1).write.mode("append").parquet(inbox)
        # Stop after every arrival and restart from the same checkpoint.
        q = start(spark, inbox, table, ckpt)
        q.awaitTermination()
        q.stop()
    return read(spark, table), spark.createDataFrame(all_rows, AMENITY)


def test_current_restaurants_stream(spark):
    got, raw = run(spark, current.start_current_restaurants, current.read_current_restaurants)
    want = prepare.labelled_restaurants(raw, "lat", "lon").select(
        "node_id", "version", "name", "lat", "lon", "is_franchise")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_branch_count_stream(spark):
    got, raw = run(spark, current.start_branch_counts, current.read_branch_counts)
    want = summary.branch_counts(prepare.labelled_restaurants(raw))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_branch_counts_come_from_one_row_per_node(spark):
    nodes, _ = run(spark, current.start_branch_counts, lambda spark, table: current.read_counted_nodes(spark, table))
    assert sorted((r.node_id, r.version) for r in nodes.collect()) == [(1, 3), (2, 3), (3, 1), (4, 1)]


def test_stored_table_has_one_row_per_node(spark):
    """After restarts, also a node that is no restaurant any more."""
    tables = []

    def read(spark, table):
        tables.append(table)
        return current.read_current_nodes(spark, table)

    got, raw = run(spark, current.start_current_restaurants, read)
    rows = spark.read.parquet(f"{tables[0]}/batch=000000002").collect()
    assert sorted(r.node_id for r in rows) == sorted(r.node_id for r in got.collect()) == [1, 2, 3, 4]


def test_edit_activity_stream(spark):
    got, raw = run(spark, activity.start_edit_activity, activity.read_edit_activity)
    edits = {(r.node_id, r.version): r for r in raw.collect()}.values()
    assert [tuple(r) for r in got.collect()] == [(T0, len(edits), sum(r.amenity in ("restaurant", "fast_food") for r in edits))]
