"""The visit log as a stream, against plain loops over the sample log."""

import datetime
import random
from pathlib import Path

import pyarrow.parquet as pq

from loomstat.plans.actions import category_top10, ingest_action_log, load_actions
from loomstat.session import local_path
from loomstat.streaming.actions import (REPEAT_WINDOW_US, first_arrivals, stream_action_log_ingest, stream_category_top10,
                                        stream_unpaid_orders)
from tests.tables import UTC

# A made-up visit; lines differ by page only.
LINE = "2026-07-01_4_5d9c6f0e-0000-4000-8000-000000000001_{}_2026-07-01 08:00:00_null_3_9_null_null_null_null_2"


def test_streamed_ingest_equals_the_batch_ingest(spark, sf0001):
    stream, batch = stream_action_log_ingest(spark, sf0001), ingest_action_log(spark, sf0001)
    assert stream.columns == batch.columns
    assert sorted(map(str, stream.collect())) == sorted(map(str, batch.collect()))


def test_repeats_over_batches_and_a_batch_that_runs_again(spark, tmp_path):
    rng, hour = random.Random(3), 3_600_000_000
    rows = sorted((rng.randrange(0, 600) * hour, i, LINE.format(rng.randrange(12))) for i in range(200))
    kept, last = set(), {}
    for at, i, line in rows:
        if line not in last or at - last[line] > REPEAT_WINDOW_US:
            kept.add(i)
            last[line] = at
    store, found = str(tmp_path / "lines"), []
    for number, part in enumerate([rows[:90], rows[90:91], rows[91:], rows[91:]]):
        df = spark.createDataFrame([(i, line, datetime.datetime.fromtimestamp(at // 1_000_000, UTC)) for at, i, line in part],
                                   "record_id long, line string, ingested_at timestamp")
        found.append({r.record_id for r in first_arrivals(df, min(number, 2), store).collect()})
    assert found[2] == found[3] and found[0] | found[1] | found[2] == kept


def test_each_line_of_a_batch_is_stored_once(spark, tmp_path):
    """Repeats within three days of an earlier batch, others after them, and rejected lines that come twice."""
    day, store = datetime.timedelta(days=1), str(tmp_path / "lines")
    a, b, start = LINE.format(1), LINE.format(2), datetime.datetime(2026, 7, 1, tzinfo=UTC)
    batches = [[(1, a, 0), (2, b, 1), (3, "no visit", 1), (3, "no visit", 1)], [],
               [(4, a, 2), (5, a + "\r", 4), (6, a, 4), (7, a, 7), (8, a, 9), (9, b, 4), (10, None, 4)], [(11, "no visit", 10)]]
    found = [sorted(r.record_id for r in first_arrivals(
        spark.createDataFrame([(i, line, start + at * day) for i, line, at in rows], "record_id long, line string, ingested_at timestamp"),
        number, store).collect()) for number, rows in enumerate(batches)]
    assert found == [[1, 2, 3, 3], [], [5, 8, 10], [11]]
    assert [path.name for path in tmp_path.iterdir()] == ["lines"]


def test_lines_of_old_batches_are_skipped_by_their_files_bounds(spark, tmp_path):
    store = str(tmp_path / "lines")
    first_arrivals(spark.createDataFrame([(1, LINE.format(1), datetime.datetime(2026, 7, 1, tzinfo=UTC))],
                                         "record_id long, line string, ingested_at timestamp"), 0, store)
    files = [f for f in map(pq.read_metadata, (tmp_path / "lines").rglob("*.parquet")) if f.num_rows]
    assert [f.row_group(0).column(f.schema.names.index("arrived_us")).statistics.max for f in files] == [1_782_864_000_000_000]


def test_live_ranking_stores_lines_and_totals_only(spark, sf0001):
    top = stream_category_top10(spark, sf0001)
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, category_top10(spark, sf0001).collect()))
    run = Path(local_path(top.inputFiles()[0])).parents[2]
    assert sorted(path.name for path in run.iterdir()) == ["checkpoint", "lines", "top10", "totals"]


def test_unpaid_orders(spark, sf0001):
    ordered, paid = {}, {}
    for r in load_actions(spark, sf0001).collect():
        for ids, latest in ((r.order_product_ids, ordered), (r.pay_product_ids, paid)):
            for product in ids or []:
                key = r.user_id, product
                latest[key] = max(latest.get(key, r.action_time), r.action_time)
    want = {(*key, at) for key, at in ordered.items() if key not in paid or at > paid[key]}
    rows = [tuple(r) for r in stream_unpaid_orders(spark, sf0001).collect()]
    assert set(rows) == want and len(rows) == len(want) > 0
