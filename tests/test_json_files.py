"""Fields found in JSON files; the people are made up for the test."""

from loomstat.plans.json_files import load_people_files

LINES = ['{"name": "Ann", "age": 31, "x": {"a.b": 1, "c": {"d": true}}}', '{"name": "Bo", "age": 2.5, "x": {"a.b": 3}}',
         '{"age": "7", "age": 7, "Name": "Cy", "y": {"z": 1}}', '{"name": null, "y": [1], "n": null, "big": 9223372036854775808}',
         "[1]", '{"name": "Di"} x', "", '{"name": "E\\r", "age": 12}\r', '{"name": "F", "age": NaN}']


def test_fields_and_people(spark, tmp_path):
    (tmp_path / "people.json").write_bytes("\n".join(LINES).encode())
    fields, people = load_people_files(spark, str(tmp_path))
    assert {tuple(r) for r in fields.collect()} == {
        ("name", "string", 3), ("Name", "string", 1), ("age", "double", 4), ("x", "object", 2), ("x.a\\.b", "bigint", 2),
        ("x.c", "object", 1), ("x.c.d", "boolean", 1), ("y", "string", 2), ("n", None, 0), ("big", "double", 1)}
    rows = people.collect()
    assert [r.rejected for r in rows if r.rejected is not None] == ["[1]", '{"name": "Di"} x', "", '{"name": "F", "age": NaN}']
    assert {(r.name, r.age) for r in rows if r.rejected is None} >= {("Ann", 31), ("E\r", 12)}


def test_files_without_an_object(spark, tmp_path):
    (tmp_path / "people.json").write_text("no\n[]\n")
    fields, people = load_people_files(spark, str(tmp_path))
    assert fields.count() == 0 and [tuple(r) for r in people.collect()] == [(None, None, "no"), (None, None, "[]")]
