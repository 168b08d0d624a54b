"""Stored Kafka messages: decoded, copied across a restart, and counted per batch.

Keys and values are decoded as UTF-8 with U+FFFD for ill-formed bytes; a NULL key stays NULL.  The rows have the
columns of Spark's Kafka source, so ``kafka_stream`` in ``loomstat.streaming.sources`` feeds the same code from a
live cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.text import utf8_text
from loomstat.session import run_dir
from loomstat.sources.tables import table_path
from loomstat.streaming.replay import replay
from loomstat.streaming.sinks import read_all_batches, write_batches
from loomstat.streaming.words import added_counts, words_per_batch

TOPIC = "test"
MESSAGE_SCHEMA = ("topic string, partition int, offset bigint, key string, value string, "
                  "timestamp timestamp")


def decode_messages(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """The messages of one topic, as text."""
    return messages.where(F.col("topic") == topic).select(
        "topic", "partition", "offset", utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"), "timestamp")


def stream_kafka_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages of the topic; the first 10 of each trigger are printed."""
    base = run_dir(spark, "kafka_decode")
    write = write_batches(f"{base}/out", preview=10)
    replay(spark, table_path(folder, "kafka_records"), "timestamp", base,
           lambda messages: decode_messages(messages).writeStream.foreachBatch(write))
    return read_all_batches(spark, f"{base}/out", MESSAGE_SCHEMA)


def stream_kafka_checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages copied to a folder by a file sink; the job stops on the way and restarts
    from its checkpoint, and every message is written exactly once across both runs."""
    base = run_dir(spark, "kafka_resume")
    replay(spark, table_path(folder, "kafka_records"), "timestamp", base, lambda messages: decode_messages(messages).writeStream
           .format("parquet").option("path", f"{base}/out"), restart=True)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{base}/out")


def stream_kafka_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Space-separated token counts per 5-second batch of message time."""
    base = run_dir(spark, "kafka_word_count")
    write = write_batches(f"{base}/out", words_per_batch("5 seconds", "timestamp"))
    replay(spark, table_path(folder, "kafka_records"), "timestamp", base,
           lambda messages: decode_messages(messages).writeStream.foreachBatch(write))
    return added_counts(spark, f"{base}/out")
