"""Batches in file order, and text exports of awkward names."""

from poilens.operators.batches import split_in_file_order
from poilens.sources.files import read_points, write_points


def test_every_row_once_when_the_parallelism_changes(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(0, 50_000, 1, 3).write.option("parquet.block.size", 20_000).parquet(path)
    names = ("spark.sql.leafNodeDefaultParallelism", "spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for i, batch in enumerate(split_in_file_order(spark.read.parquet(path), 4)):
            for name, value in zip(names, (str(4 ** (i % 3 + 1)), "1", str(200_000 // (i + 1))), strict=True):
                spark.conf.set(name, value)
            found += [r.id for r in batch.collect()]
    finally:
        for name in names:
            spark.conf.unset(name)
    assert sorted(found) == list(range(50_000))


def test_names_with_line_breaks_and_null_tokens_read_back(spark, tmp_path):
    # Deliberately awkward names, made up for the test.
    names = ["a\rb", "c\r\nd", "e\nf", "\\N", "\\\\N", "\\", "", None, ' "g", h ']
    rows = [(n, 49.0 + i, -123.0, True) for i, n in enumerate(names)]
    schema = "name string, lat double, lon double, is_franchise boolean"
    df = spark.createDataFrame(rows, schema).coalesce(1)
    write_points(df, str(tmp_path / "points"))
    got = read_points(spark, str(tmp_path / "points"), df.schema).orderBy("lat").collect()
    assert [tuple(r) for r in got] == rows


def test_validation_splits_all_rows_and_counts_by_rule(spark, sf001, tmp_path):
    from poilens.plans.ingest import validate_amenities

    rejected = validate_amenities(spark, sf001, str(tmp_path / "bad"), str(tmp_path / "good"))
    counts = {r["rule"]: r["count"] for r in spark.read.parquet(str(tmp_path / "bad-counts")).collect()}
    assert counts == {r["rule"]: r["count"] for r in rejected.groupBy("rule").count().collect()}
    passed = spark.read.parquet(str(tmp_path / "good")).count()
    assert passed + sum(counts.values()) == spark.read.parquet(f"{sf001}/amenities.parquet").count()
