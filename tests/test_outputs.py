"""Side outputs: text files, per-partition files, skip counts, parallel JDBC reads, resumed streams."""

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F
from loomstat.plans.words import save_word_counts
from loomstat.sources.files import write_partition_lines
from loomstat.streaming import kafka as stream_kafka


def test_word_count_files_and_existing_folder(spark, scratch):
    counts = spark.createDataFrame([("a,b", 2), ("x", 1)], "word string, count bigint")
    out = os.path.join(scratch, "wc")
    save_word_counts(counts, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["(a,b,2)", "(x,1)"]
    with pytest.raises(Exception):
        save_word_counts(counts, out)


def test_partition_writer_writes_every_row(spark, scratch):
    df = spark.createDataFrame([(f"n{i}", str(i)) for i in range(50)], "_c0 string, _c1 string").repartition(5)
    out = os.path.join(scratch, "parts")
    write_partition_lines(df.select(F.concat_ws("---", "_c0", "_c1").alias("text")), out)
    files = glob.glob(os.path.join(out, "part-*.txt"))
    rows = [line.rstrip("\n") for f in files for line in open(f, encoding="utf-8")]
    assert len(files) >= 1 and sorted(rows) == sorted(f"n{i}---{i}" for i in range(50))


def test_kafka_resume_writes_each_message_once(spark, sf0001):
    resumed = stream_kafka.stream_kafka_checkpoint_resume(spark, sf0001)
    decoded = stream_kafka.stream_kafka_decode(spark, sf0001)
    assert resumed.count() == resumed.select("partition", "offset").distinct().count()
    key = ["partition", "offset", "key", "value"]
    assert sorted(map(tuple, resumed.select(*key).collect()), key=repr) == \
        sorted(map(tuple, decoded.select(*key).collect()), key=repr)
    raw = spark.read.parquet(f"{sf0001}/kafka_records.parquet").where("topic = 'test'")
    assert resumed.count() == raw.count()


def test_csv_people_match_python_csv(spark):
    import csv

    from loomstat.plans.people import csv_people
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    raw = spark.read.parquet(f"{folder}/person_csv.parquet")
    want = {}
    for r in raw.collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            continue
        fields = next(csv.reader([text]))
        c0 = fields[0] if fields and fields[0] != "" else None
        c1 = fields[1] if len(fields) > 1 and fields[1] != "" else None
        want[r.record_id] = (c0, c1)
    got = {r.record_id: (r._c0, r._c1) for r in csv_people(raw).collect()}
    assert got == want


def test_kafka_source_offsets_from_row_group_statistics(spark, tmp_path):
    """Row groups holding one partition each answer latest offsets from their statistics."""
    import datetime

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tmp_path / "kafka"
    folder.mkdir()
    rows = []
    t0 = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    for topic in ("audit", "test"):
        for part in range(3):
            for off in range(0, 40, 3):  # offsets with gaps; values made up for the test
                rows.append((topic, part, off, None, f"m {part} {off}".encode(), t0 + datetime.timedelta(seconds=off)))
    rows.sort(key=lambda r: (r[0], r[1], r[2]))
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("key", pa.binary()), ("value", pa.binary()), ("timestamp", pa.timestamp("us", tz="UTC"))])
    table = pa.table({n: [r[i] for r in rows] for i, n in enumerate(schema.names)}, schema=schema)
    pq.write_table(table, str(folder / "kafka_records.parquet"), row_group_size=14)
    resumed = stream_kafka.stream_kafka_checkpoint_resume(spark, str(folder))
    got = sorted((r.partition, r.offset) for r in resumed.collect())
    assert got == sorted((r[1], r[2]) for r in rows if r[0] == "test")


def test_skipped_rows_are_counted_once(spark, tmp_path):
    from loomstat.sources.hadoop import load_key_values, save_key_values

    df = spark.range(100).selectExpr("if(id % 5 = 0, null, 'n' || id) as name", "if(id % 4 = 0, null, int(id)) as age")
    assert save_key_values(df.repartition(3), "name", "age", str(tmp_path / "pairs")) == 40
    assert load_key_values(spark, str(tmp_path / "pairs")).count() == 60
