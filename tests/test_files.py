"""Text formats read back exactly what was written."""

import math
import tempfile

from poilens.schemas import POINT
from poilens.sources import files

# Names chosen to stress the CSV format; made up for the test.
NAMES = [None, "", "  padded  ", "comma, inside", 'quote " inside', "line\nbreak", "tab\tname",
         "\\", "plain"]


def test_points_round_trip(spark):
    rows = [(i, n, 49.0 + i / 7.0, -123.0 - i / 3.0, i % 2 == 0) for i, n in enumerate(NAMES)]
    rows.append((99, "nan point", float("nan"), 1.0, None))
    df = spark.createDataFrame(rows, POINT).repartition(3)
    out = tempfile.mkdtemp(prefix="points-")
    files.write_points(df, out)
    back = {r["node_id"]: tuple(r) for r in files.read_points(spark, out).collect()}
    assert len(back) == len(rows)
    for r in rows:
        got = back[r[0]]
        assert got[1] == r[1]
        assert got[4] == r[4]
        for a, b in zip(got[2:4], r[2:4]):
            assert (math.isnan(a) and math.isnan(b)) or a == b


def test_points_single_part(spark):
    df = spark.createDataFrame([(1, "a", 1.0, 2.0, True)], POINT).repartition(4)
    out = tempfile.mkdtemp(prefix="points1-")
    files.write_points(df, out, single_file=True)
    parts = [f for f in __import__("os").listdir(out) if f.startswith("part-")]
    assert len(parts) == 1


def test_name_list_round_trip(spark):
    df = spark.createDataFrame([(1, "toc", 0, "a&w (canada)"), (1, "table", 0, "")],
                               "page_id long, source string, pos long, name string")
    out = tempfile.mkdtemp(prefix="names-")
    files.write_name_list(df, out, "gzip")
    back = sorted(tuple(r) for r in files.read_name_list(spark, out).collect())
    assert back == sorted(tuple(r) for r in df.collect())
