"""Files that hold one JSON array each. The names are made up."""

from poilens.sources import files


def test_a_json_array_of_records(spark, tmp_path):
    (tmp_path / "a.json").write_text('[\n {"lat": 1.5, "name": "Tea\\n\\"House\\""},\n {"lat": null, "name": null, "more": 1}, {}]', encoding="utf-8")
    (tmp_path / "b.json").write_text('[{"name": "Café"}]', encoding="utf-8")
    got = files.read_json_array(spark, str(tmp_path), "lat double, name string").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1.5, 'Tea\n"House"'), (None, None), (None, None), (None, "Café")], key=str)
