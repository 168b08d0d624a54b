"""JSON member extraction and the SQL-callable functions."""

import pytest
from pyspark.sql import functions as F

from loomstat.functions.json_lines import object_members
from loomstat.functions.text import utf8_text
from loomstat.functions.udfs import int_sum, register_upper_text


def members(line):
    out = object_members(line)
    return None if out is None else {m["key"]: (m["kind"], m["value"]) for m in out}


def test_object_members_exact_text():
    # Made-up person records for the test.
    got = members('{"name": "Ann", "age": 30.0, "n": 1e2, "addr": {"c": [1, 2.50]}, "x": null, "ok": true}')
    assert got == {"name": ("string", "Ann"), "age": ("number", "30.0"), "n": ("number", "1e2"),
                   "addr": ("object", '{"c":[1,2.50]}'), "x": ("null", None), "ok": ("boolean", "true")}


@pytest.mark.parametrize("line", ['{"a":1} xyz', '[1,2]', '{"a":', "not json", "", '"s"', "12", "NaN",
                                  '{"a": NaN}', '{"a":1}{"b":2}'])
def test_object_members_rejects(line):
    assert object_members(line) is None


def test_object_members_last_name_wins_and_whitespace():
    assert members('  {"age": 1, "age": "7"}\t') == {"age": ("string", "7")}


def test_registered_functions(spark):
    df = spark.createDataFrame([("straße",), (None,), ("élan 小明",)], "name string")
    register_upper_text(spark)
    assert [r[0] for r in df.selectExpr("upper_text(name)").collect()] == ["STRASSE", None, "ÉLAN 小明"]
    nums = spark.createDataFrame([(1, 5), (1, None), (2, None)], "g int, v bigint")
    assert dict(nums.groupBy("g").agg(int_sum("v")).collect()) == {1: 5, 2: 0}


def test_list_databases(spark, tmp_path):
    from loomstat.sources.catalog import list_databases
    spark.sql(f"CREATE DATABASE IF NOT EXISTS loomstat_listing LOCATION '{tmp_path}/db'")
    names = [r[0] for r in list_databases(spark, "loomstat_*").collect()]
    assert names == ["loomstat_listing"]
    spark.sql("DROP DATABASE loomstat_listing")


def test_int_sum_is_exact_beside_nulls(spark):
    df = spark.createDataFrame([(2**53 + 1,), (None,)], "v bigint")
    assert df.agg(int_sum("v")).first()[0] == 2**53 + 1


def test_nested_json_keeps_its_source_text():
    line = r' { "a" : { "x y" : "\u00e9 \/" , "z" : [ 1.50, 2 ] } , "b":"\ud800", "c": ' + "[" * 600 + "]" * 600 + "}"
    a, b, c = object_members(line)
    assert a["value"] == r'{"x y":"\u00e9 \/","z":[1.50,2]}' and b["value"] == "?" and len(c["value"]) == 1200
    assert object_members('{"a": [' + "9" * 5000 + "]}")[0]["kind"] == "array"
    assert object_members("{ }") == []


def test_every_stray_byte_becomes_a_replacement_mark(spark):
    # Deliberately broken UTF-8, made up for the test.
    values = [b"\xe4\xb8", b"ok \xc3\xa9\xff\xc3", b"\xed\xa0\x80x\xf0\x9f\x98\x80", None, b""]
    df = spark.createDataFrame([(v,) for v in values], "b binary")
    assert [r[0] for r in df.select(utf8_text(F.col("b"))).collect()] == [
        "\ufffd" * 2, "ok é\ufffd\ufffd", "\ufffd" * 3 + "x\U0001f600", None, ""]
