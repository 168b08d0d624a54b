"""Streams over several triggers, with a restart between them; all lines are made up for the test."""

import datetime

import pyarrow as pa

from loomstat.streaming import ads, words
from loomstat.streaming.replay import replay
from loomstat.streaming.sinks import written_batches
from tests.tables import TEXT_LINES, UTC, write_table

T0 = datetime.datetime(2024, 1, 1, tzinfo=UTC)


def test_rows_arrive_in_order_over_a_restart(spark, tmp_path):
    path, seen = str(tmp_path / "rows"), []
    spark.range(40).selectExpr("if(id = 0, null, 39 - id) AS id").repartition(3).write.parquet(path)
    replay(spark, path, "id", str(tmp_path), lambda stream: stream.writeStream.foreachBatch(
        lambda batch, number: seen.append((number, sorted((r.id for r in batch.collect()), key=str)))), restart=True)
    assert [number for number, _ in seen] == list(range(len(seen))) and len(seen) >= 3
    assert None in seen[0][1] and {i for i in seen[0][1] if i is not None} == set(range(len(seen[0][1]) - 1))
    assert sorted(i for _, ids in seen for i in ids if i is not None) == list(range(39))
    assert max(i for i in seen[-2][1]) < min(seen[-1][1])


def test_each_trigger_prints_its_rows(spark, tmp_path, capsys):
    write_table(str(tmp_path), "text_lines", {
        "line_id": list(range(30)), "arrived_at": [T0 + datetime.timedelta(seconds=i) for i in range(30)],
        "source": ["socket"] * 30, "value": ["one two"] * 30}, TEXT_LINES)
    counts = words.stream_socket_word_count(spark, str(tmp_path))
    assert capsys.readouterr().out.count("|batch_start") >= 3
    assert {(r.word, r["count"]) for r in counts.collect()} == {("one", 5), ("two", 5)} and counts.count() == 12


def test_repeated_clicks_count_once_across_triggers(spark, tmp_path):
    minute = 60_000
    lines = [f"{50 * minute} 7 1 1 1", f"{59 * minute} 07 1 1 1", "no click", f"{50 * minute} 7 1 1 2",
             f"{50 * minute} 7 1 1 1", f"{70 * minute} 7 1 1 1", f"{50 * minute} 7 1 1 1\r", f"{2**63 - 1} 7 1 1 1"]
    write_table(str(tmp_path), "ad_log", {"record_id": list(range(8)), "line": lines},
                pa.schema([("record_id", pa.int64()), ("line", pa.string())]))
    rows = ads.ad_clicks_per_province_window(spark, str(tmp_path)).selectExpr(
        "unix_seconds(window_end) DIV 60 AS ends", "province", "click_count").collect()
    assert {tuple(r) for r in rows} == {(60, "7", 2), (80, "7", 3), (100, "7", 3), (120, "7", 1),
                                        (60, "07", 1), (80, "07", 1), (100, "07", 1)}


def test_no_rows(spark, tmp_path):
    write_table(str(tmp_path), "text_lines", {"line_id": [], "arrived_at": [], "source": [], "value": []}, TEXT_LINES)
    for query in (words.stream_socket_word_count, words.stream_receiver_word_count, words.stream_running_word_count):
        assert query(spark, str(tmp_path)).count() == 0
    assert written_batches(spark, str(tmp_path / "none")) == []
