"""Four one-line arrivals, at 1, 4, 7 and 10 seconds, through the arrival-time streams.

The lines, blank ones included, are made up for the test."""

import datetime

import pytest

from loomstat.streaming import words as stream_words
from tests.tables import TEXT_LINES, UTC, write_table

T0 = datetime.datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture()
def folder(tmp_path):
    path = str(tmp_path / "tables")
    lines = ["a b a", "b c", "a", "c", "", "  "]
    at = [1, 4, 7, 10, 11, 12]
    write_table(path, "text_lines", {
        "line_id": list(range(1, len(lines) + 1)),
        "arrived_at": [T0 + datetime.timedelta(seconds=s) for s in at],
        "source": ["socket"] * len(lines), "value": lines}, TEXT_LINES)
    return path


def _windows(df):
    return {(int((r.window_end.replace(tzinfo=UTC) - T0).total_seconds()), r.word): r["count"] for r in df.collect()}


def test_sliding_counts(spark, folder):
    got = _windows(stream_words.stream_sliding_word_count(spark, folder))
    want = {(3, "a"): 2, (3, "b"): 1, (6, "a"): 2, (6, "b"): 2, (6, "c"): 1, (9, "a"): 3, (9, "b"): 2,
            (9, "c"): 1, (12, "a"): 1, (12, "b"): 1, (12, "c"): 2, (15, "a"): 1, (15, "c"): 1, (18, "c"): 1}
    assert got == want


def test_hopping_and_positive_counts(spark, folder):
    want = {(6, "a"): 2, (6, "b"): 2, (6, "c"): 1, (12, "a"): 1, (12, "b"): 1, (12, "c"): 2, (18, "c"): 1}
    assert _windows(stream_words.stream_hopping_word_count(spark, folder)) == want
    assert _windows(stream_words.stream_window_positive_counts(spark, folder)) == want


def test_running_and_per_batch_counts(spark, folder):
    assert dict(stream_words.stream_running_word_count(spark, folder).collect()) == {"a": 3, "b": 2, "c": 2}
    batches = {(int((r.batch_start.replace(tzinfo=UTC) - T0).total_seconds()), r.word): r["count"]
               for r in stream_words.stream_socket_word_count(spark, folder).collect()}
    assert batches == {(0, "a"): 2, (0, "b"): 2, (0, "c"): 1, (5, "a"): 1, (10, "c"): 1}
