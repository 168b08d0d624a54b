"""Students merged from two stores, and the scan of one of them; all people here are made up for the test."""

import datetime

from loomstat.plans.student_master import merge_students, row_ids
from loomstat.sources.hadoop import save_cells, scan_cell_files
from tests.tables import UTC

CELLS = "rowkey binary, cells array<struct<family:binary,qualifier:binary,value:binary,version:bigint>>"


def at(millis, micros=0):
    return datetime.datetime(1970, 1, 1, tzinfo=UTC) + datetime.timedelta(milliseconds=millis, microseconds=micros)


def cell(qualifier, value, version):
    return (b"info", qualifier, value, version)


def test_latest_value_of_each_field_wins(spark):
    students = spark.createDataFrame([
        (1, "Ona", 20, at(100)), (2, "Pim", 30, at(100)), (3, None, 40, at(100, 1)), (4, "Quy", None, None),
        (5, "old", 1, at(-5, 3))], "id bigint, name string, age int, updated_at timestamp")
    rows = spark.createDataFrame([
        (b"1", [cell(b"name", b"Una", 101), cell(b"age", b"21", 99)]),
        (b"2", [cell(b"name", b"Zim", 100), cell(b"age", b"+31", 200), cell(b"age", b"99999999999", 300)]),
        (b"3", [cell(b"name", b"a", 7), cell(b"name", "é".encode(), 7), cell(b"age", b"41", 100)]),
        (b"4", [cell(b"name", b"Ruy", None), cell(b"age", b"-4", None)]),
        (b"5", [cell(b"age", b"2", -5), cell(b"age", b"3", -4)]),
        (b"6", []), (b"07", [cell(b"name", b"x", 1)]), (b"8 ", []), (b"+9", []), (b"9\xff", [])], CELLS)
    keyed = row_ids(rows)
    assert {bytes(r.rowkey) for r in keyed.where("id IS NULL").collect()} == {b"07", b"8 ", b"+9", b"9\xff"}
    merged = merge_students(students, keyed)
    assert merged.columns == ["id", "name", "age"]
    assert {tuple(r) for r in merged.collect()} == {
        (1, "Una", 20), (2, "Pim", 30), (3, "é", 40), (4, "Quy", -4), (5, "old", 3), (6, None, None)}


def test_cells_through_an_input_format(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/student_cells.parquet")
    save_cells(rows, f"{scratch}/cells")

    def text(value):
        return None if value is None else bytes(value).decode("utf-8", "replace")

    want = [(text(r.rowkey), *(map(text, (c.family, c.qualifier, c.value)) if c else [None] * 3), c.version if c else None)
            for r in rows.collect() for c in r.cells]
    got = [tuple(r) for r in scan_cell_files(spark, f"{scratch}/cells").collect()]
    assert sorted(map(str, got)) == sorted(map(str, want)) and len(got) > 50
