"""Hand-made visit log: repeated ids in a list, a category without clicks, a full tie, a line
that is a click, an order and a payment at once, plus malformed and repeated lines.

All log lines here, the malformed ones included, are made up for the test."""

import datetime

import pytest
from pyspark.sql import functions as F

from loomstat.plans import actions
from loomstat.streaming import actions as stream_actions
from tests.tables import PAGE_FLOWS, UTC, action_log, write_table

GOOD = [
    "2024-01-01_1_s1_1_2024-01-01 00:00:01_null_7_70_null_null_null_null_3",
    "2024-01-01_1_s1_2_2024-01-01 00:00:02_null_7_71_null_null_null_null_3",
    "2024-01-01_1_s1_3_2024-01-01 00:00:03_null_-1_-1_7,9,9_70,90,91_null_null_3",
    "2024-01-01_1_s1_1_2024-01-01 00:00:04_null_-1_-1_null_null_9_90_3",
    "2024-01-01_2_s2_1_2024-01-01 00:00:01_lamp_-1_-1_null_null_null_null_4",
    "2024-01-01_2_s2_2_2024-01-01 00:00:02_null_7_70_null_null_null_null_4",
    "2024-01-01_2_s2_5_2024-01-01 00:00:03_null_10_11_null_null_null_null_4",
    "2024-01-01_3_s3_2_2024-01-01 00:00:01_null_2_21_null_null_null_null_5",
    "2024-01-01_3_s3_2_2024-01-01 00:00:02_null_4_41_4_41_4_41_5",
]
ODD = [
    "2024-01-01_1_s1_1_2024-01-01 00:00:09_null_7_70_null_null_null_null",       # 12 fields
    "2024-01-01_1_s1_1_2024-01-01 00:00:09_desk_lamp_7_70_null_null_null_null_3",  # 14 fields
    "2024-01-01_1_s1_1_2024-01-01 25:61:00_null_7_70_null_null_null_null_3",      # impossible time
    "2024-01-01_1_s1_1_2024-01-01 00:00:09_null_7_70_null_null_null_null_3\r\r",  # two CRs
    "",
    GOOD[0] + "\r",                                                                 # repeat delivery
    GOOD[1],                                                                        # repeat delivery
]


@pytest.fixture()
def folder(tmp_path):
    path = str(tmp_path / "tables")
    action_log(path, GOOD + ODD)
    write_table(path, "page_flows", {"flow_id": [1, 2, 3], "flow_name": ["browse", "single", "spaced"],
                                     "path": ["1,2,3", "4", " 2 , 2"]}, PAGE_FLOWS)
    return path


def test_category_ranking(spark, folder):
    got = [tuple(r) for r in actions.category_top10(spark, folder).collect()]
    assert got == [("7", 3, 1, 0), ("4", 1, 1, 1), ("10", 1, 0, 0), ("2", 1, 0, 0), ("9", 0, 2, 1)]


def test_top_sessions_flat_and_nested(spark, folder):
    flat = sorted(tuple(r) for r in actions.category_top_sessions(spark, folder).collect())
    assert flat == sorted([("7", "s1", 2), ("7", "s2", 1), ("4", "s3", 1), ("10", "s2", 1), ("2", "s3", 1)])
    nested = {r.category_id: [(s.session_id, s.click_count) for s in r.sessions]
              for r in actions.category_top_sessions_nested(spark, folder).collect()}
    assert nested["7"] == [("s1", 2), ("s2", 1)]
    assert nested["9"] == []
    assert sorted((c, s, n) for c, ss in nested.items() for s, n in ss) == flat


def test_page_conversion(spark, folder):
    rows = {(r.flow_id, r.step_no): r for r in actions.page_conversion(spark, folder).collect()}
    assert (rows[(1, 1)].from_visits, rows[(1, 1)].step_count) == (3, 2)
    assert (rows[(1, 2)].from_visits, rows[(1, 2)].step_count) == (4, 1)
    assert rows[(1, 2)].rate == pytest.approx(0.25)
    assert (rows[(3, 1)].from_page, rows[(3, 1)].to_page, rows[(3, 1)].step_count) == ("2", "2", 1)
    assert not any(k[0] == 2 for k in rows)


def test_quality_counts_add_up(spark, folder):
    counts = dict(actions.action_log_quality_counts(spark, folder).collect())
    assert counts == {"total_lines": 16, "rejected_field_count": 3, "rejected_bad_value": 2,
                      "duplicate_lines": 2, "kept_lines": 9}
    assert counts["total_lines"] == sum(v for k, v in counts.items() if k != "total_lines")


def test_ingest_keeps_smallest_record_and_typed_fields(spark, folder):
    typed = actions.ingest_action_log(spark, folder)
    assert typed.count() == 9
    first = typed.where(F.col("record_id") == 1).collect()[0]
    assert first.action_time == datetime.datetime(2024, 1, 1, 0, 0, 1)
    assert first.click_category_id == "7" and first.order_category_ids is None
    third = typed.where(F.col("record_id") == 3).collect()[0]
    assert third.order_category_ids == ["7", "9", "9"] and third.click_category_id is None
    quarantine = actions.action_log_quarantine(spark, folder)
    assert sorted(r.reason for r in quarantine.collect()) == ["bad_value", "bad_value", "field_count",
                                                              "field_count", "field_count"]


def test_line_numbers_are_dense(spark, folder):
    got = sorted(tuple(r) for r in actions.action_log_line_numbers(spark, folder).collect())
    assert got == [(i + 1, i) for i in range(len(GOOD + ODD))]


def test_stream_ingest_repeat_window(spark, tmp_path):
    """A repeat within three days is dropped; one more than three days later is kept."""
    path = str(tmp_path / "stream")
    lines = [GOOD[0], GOOD[1], GOOD[0], GOOD[0], "garbage"]
    start = datetime.datetime(2024, 1, 1, tzinfo=UTC)
    action_log(path, lines, start, datetime.timedelta(days=2))
    got = sorted(r.record_id for r in stream_actions.stream_action_log_ingest(spark, path).collect())
    # record 3 arrives 4 days after record 1 (kept), record 4 two days after record 3 (dropped)
    assert got == [1, 2, 3]


def test_stream_top10_equals_batch(spark, folder):
    got = [tuple(r) for r in stream_actions.stream_category_top10(spark, folder).collect()]
    assert sorted(got) == sorted(tuple(r) for r in actions.category_top10(spark, folder).collect())


def test_empty_log(spark, tmp_path):
    path = str(tmp_path / "empty")
    action_log(path, [])
    write_table(path, "page_flows", {"flow_id": [1], "flow_name": ["f"], "path": ["1,2"]}, PAGE_FLOWS)
    counts = dict(actions.action_log_quality_counts(spark, path).collect())
    assert counts == {"total_lines": 0, "rejected_field_count": 0, "rejected_bad_value": 0,
                      "duplicate_lines": 0, "kept_lines": 0}
    for query in (actions.ingest_action_log, actions.category_top10, actions.category_top_sessions,
                  actions.category_top_sessions_nested, actions.category_city_click_matrix,
                  actions.page_step_counts, actions.session_page_paths, actions.action_log_line_numbers):
        assert query(spark, path).count() == 0
    conv = actions.page_conversion(spark, path).collect()
    assert [(r.from_visits, r.step_count, r.rate) for r in conv] == [(0, 0, None)]
