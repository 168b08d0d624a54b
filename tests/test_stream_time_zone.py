"""The streamed visit log doesn't depend on the session's time zone."""

import datetime

from loomstat.streaming.actions import stream_action_log_ingest
from tests.tables import UTC, action_log

LINE = ("2026-07-01_4_5d9c6f0e-0000-4000-8000-000000000001_{page}_2026-07-01 08:00:00_null_3_9_null_null_null_null_2")


def test_repeats_over_days_in_another_time_zone(spark, tmp_path):
    # Made-up visits: page 1 comes again after about two days (a repeat), page 2 after more than three (none).
    action_log(str(tmp_path), [LINE.format(page=p) for p in (1, 2, 1, 3, 2)], datetime.datetime(2026, 7, 1, 9, tzinfo=UTC),
               datetime.timedelta(days=1, hours=1))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        kept = sorted(r.record_id for r in stream_action_log_ingest(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert kept == [1, 2, 4, 5]
