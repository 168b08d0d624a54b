"""The ad-click log as a stream: clicks per province over sliding one-hour windows of click time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.plans.ads import tag_ad_lines, typed_click
from loomstat.session import run_dir
from loomstat.sources.tables import table_path
from loomstat.streaming.replay import replay
from loomstat.streaming.sinks import batch_folder, read_latest_per_key, written_batches

COUNT_SCHEMA = "window_start timestamp, window_end timestamp, province string, click_count bigint"
WINDOW = ["window_start", "window_end", "province"]
HOUR_US = 3_600_000_000


def new_clicks(lines: DataFrame) -> DataFrame:
    """Each accepted text once, when it first arrives.

    Repeats count as one click however late they come, so the state holds every text seen.
    """
    return tag_ad_lines(lines).where("accepted").select("text").dropDuplicates(["text"])


def window_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per province in each of the three windows that hold them."""
    typed = clicks.select(*typed_click(F.col("text")))
    latest = (1 << 63) - 1 - HOUR_US
    window = F.window("click_time", "1 hour", "20 minutes")
    return (typed.where(F.unix_micros("click_time").between(-latest, latest)).groupBy(window.alias("w"), "province")
            .agg(F.count(F.lit(1)).alias("click_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "province", "click_count"))


def ad_clicks_per_province_window(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per province and hour, every 20 minutes; each trigger writes the new totals of the windows it changed."""
    base = run_dir(spark, "ad_clicks_per_province")
    out = f"{base}/out"

    def update(clicks: DataFrame, batch_id: int) -> None:
        counts = window_counts(clicks)
        if any(earlier < batch_id for earlier in written_batches(spark, out)):
            before = read_latest_per_key(spark, out, COUNT_SCHEMA, WINDOW, before=batch_id)
            counts = counts.withColumnRenamed("click_count", "new").join(before, WINDOW, "left").select(
                *WINDOW, (F.col("new") + F.coalesce("click_count", F.lit(0))).alias("click_count"))
        # Written beside the totals that it reads, into this trigger's own folder.
        counts.write.mode("overwrite").parquet(batch_folder(out, batch_id))

    replay(spark, table_path(folder, "ad_log"), "record_id", base,
           lambda lines: new_clicks(lines).writeStream.foreachBatch(update), ["record_id", "line"], restart=True)
    return read_latest_per_key(spark, out, COUNT_SCHEMA, WINDOW)
