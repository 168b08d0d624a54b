"""Word counts over streamed text lines: per arrival batch, running, sliding and hopping.

Lines are stamped with their arrival time; a "5-second batch" is the tumbling window of arrival time aligned to
the epoch, so the answer does not depend on how triggers cut the stream.  Counts that belong to one batch are made
from each trigger's rows alone and added up, without state.  Sliding and hopping windows are kept up to date in
state behind a watermark, which drops windows that can no longer change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamWriter

from loomstat.functions.text import space_tokens
from loomstat.plans.words import count_tokens
from loomstat.session import run_dir
from loomstat.sources.tables import table_path
from loomstat.streaming.replay import replay
from loomstat.streaming.sinks import read_all_batches, read_latest_batch, read_latest_per_key, write_batches

WATERMARK_DELAY = "1 minute"
BATCH_COUNT_SCHEMA = "batch_start timestamp, word string, count bigint"
WINDOW_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, word string, count bigint"


def replay_lines(spark: SparkSession, folder: str, base: str, start: Callable[[DataFrame], DataStreamWriter],
                 source: str = "socket", order: str = "arrived_at", multiple: int = 1) -> None:
    """Pass the lines of one source through the query that ``start`` makes of them."""
    replay(spark, table_path(folder, "text_lines"), order, base, lambda lines: start(lines.where(F.col("source") == source)),
           multiple=multiple, restart=source == "receiver")


def words_per_batch(length: str, time: str = "arrived_at", text: str = "value") -> Callable[[DataFrame, int], DataFrame]:
    """A transformation that counts one trigger's tokens per batch of ``length``, as it would those of any table."""
    def count(rows: DataFrame, _: int) -> DataFrame:
        stamped = rows.select(F.window(time, length).start.alias("batch_start"), text)
        return count_tokens(stamped, space_tokens(F.col(text)), ("batch_start",))
    return count


def added_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts per batch and word; those of a batch that two triggers share add up."""
    parts = read_all_batches(spark, out, BATCH_COUNT_SCHEMA)
    return parts.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))


def stream_socket_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each 5-second arrival batch, no carry-over; prints 10 rows in each trigger."""
    base = run_dir(spark, "socket_word_count")
    write = write_batches(f"{base}/out", words_per_batch("5 seconds"), preview=10)
    replay_lines(spark, folder, base, lambda lines: lines.writeStream.foreachBatch(write))
    return added_counts(spark, f"{base}/out")


def stream_receiver_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines tracked by their id, counted per 5-second batch; prints up to 100 rows in each trigger.

    The query stops on the way and resumes after the last committed line.
    """
    base = run_dir(spark, "receiver_word_count")
    write = write_batches(f"{base}/out", words_per_batch("5 seconds"), preview=100)
    replay_lines(spark, folder, base, lambda lines: lines.writeStream.foreachBatch(write), "receiver", "line_id")
    return added_counts(spark, f"{base}/out")


def stream_transform_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each trigger's rows transformed as an ordinary table by the batch word count, per 3 seconds."""
    base = run_dir(spark, "transform_word_count")
    write = write_batches(f"{base}/out", words_per_batch("3 seconds"))
    replay_lines(spark, folder, base, lambda lines: lines.writeStream.foreachBatch(write))
    return added_counts(spark, f"{base}/out")


def stream_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative count per token over all lines so far; every word is emitted in each trigger.

    A trigger takes whole 3-second batches.
    """
    base = run_dir(spark, "running_word_count")

    def totals(lines: DataFrame):
        tokens = lines.select(F.explode(space_tokens(F.col("value"))).alias("word"))
        counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        return counts.writeStream.outputMode("complete").foreachBatch(write_batches(f"{base}/out"))

    replay_lines(spark, folder, base, totals, multiple=3_000_000)
    return read_latest_batch(spark, f"{base}/out", "word string, count bigint")


def windowed_word_counts(lines: DataFrame, slide: str, start: str = "0 seconds") -> DataFrame:
    """Counts per 9-second window and space-separated token, behind a watermark."""
    window = F.window("arrived_at", "9 seconds", slide, start)
    tokens = lines.withWatermark("arrived_at", WATERMARK_DELAY).select(
        window.alias("w"), F.explode(space_tokens(F.col("value"))).alias("word"))
    return tokens.groupBy("w", "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def hopping_counts(lines: DataFrame) -> DataFrame:
    """9-second windows ending on multiples of 6 seconds: windows start 3 s past a slide."""
    return windowed_word_counts(lines, "6 seconds", "3 seconds")


def updated_windows(spark: SparkSession, folder: str, name: str, counts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each window's last count, from triggers that write the windows they changed."""
    base = run_dir(spark, name)
    replay_lines(spark, folder, base, lambda lines: counts(lines).writeStream.outputMode("update")
           .foreachBatch(write_batches(f"{base}/out")))
    return read_latest_per_key(spark, f"{base}/out", WINDOW_COUNT_SCHEMA, ["window_end", "word"])


def stream_sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """9-second windows ending on every multiple of 3 seconds."""
    return updated_windows(spark, folder, "sliding_word_count", lambda lines: windowed_word_counts(lines, "3 seconds"))


def stream_hopping_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return updated_windows(spark, folder, "hopping_word_count", hopping_counts)


def stream_window_positive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally maintained hopping-window totals; words with a total <= 0 are dropped."""
    return updated_windows(spark, folder, "window_positive_counts", lambda lines: hopping_counts(lines).where("count > 0"))


def stream_preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first n lines (smallest line_id) of each 5-second arrival batch."""
    first = Window.partitionBy("batch_start").orderBy("line_id")

    def first_rows(lines: DataFrame, _: int = 0) -> DataFrame:
        return lines.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n).drop("_r")

    def stamped(lines: DataFrame) -> DataFrame:
        return lines.select(F.window("arrived_at", "5 seconds").start.alias("batch_start"), "line_id", "value")

    base = run_dir(spark, "preview_rows")
    replay_lines(spark, folder, base, lambda lines: stamped(lines).writeStream
           .foreachBatch(write_batches(f"{base}/out", first_rows)))
    # A 5-second batch cut across triggers keeps its n smallest over all parts.
    return first_rows(read_all_batches(spark, f"{base}/out", "batch_start timestamp, line_id bigint, value string"))
