"""The user visit log as a stream: typed ingest without repeats, live category ranking, open orders.

Lines arrive in order of ``ingested_at``.  Validation and typing are those of the batch ingest.  A repeat of an
accepted line is dropped when it arrives at most three days after the copy that was kept, and kept as a new row
otherwise.  What was kept is a stored table, one folder for each micro-batch; a batch is joined with those of the last
three days.  A batch begins by overwriting its own folder, so one that runs again after a failure replaces its earlier
attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from loomstat.plans.actions import (ACTION_COLUMNS, category_counts, rank_categories, tag_action_lines, typed_columns)
from loomstat.session import run_dir
from loomstat.sources.tables import table_path
from loomstat.streaming.replay import replay
from loomstat.streaming.sinks import batch_folder, read_latest_per_key, write_batches, written_batches

REPEAT_WINDOW_US = 3 * 24 * 3600 * 1_000_000
_LINE_SCHEMA = "record_id bigint, line string, text string, reason string, ingested_at timestamp"
_LINE_COLUMNS = ["record_id", "line", "text", "reason", "ingested_at"]


def arrived() -> Column:
    """Time of arrival in microseconds, free of the session's time zone."""
    return F.unix_micros("ingested_at")


def later_than(waiting: DataFrame, kept: DataFrame) -> DataFrame:
    """Lines without an equal one in ``kept`` in the three days before them."""
    last = kept.select("text", arrived().alias("kept_at")).groupBy("text").agg(F.max("kept_at").alias("kept_at"))
    return waiting.join(last, "text", "left").where(
        F.col("kept_at").isNull() | (arrived() - F.col("kept_at") > REPEAT_WINDOW_US)).select(*_LINE_COLUMNS)


def earliest(waiting: DataFrame, kept: DataFrame, seen: Observation) -> DataFrame:
    """Of equal lines the first, if none in ``kept`` came in the three days before it.

    ``seen`` counts as ``unsettled`` the texts with lines more than three days after all that are kept by then.
    """
    first = F.struct("ingested_at", "record_id", "line").alias("first")
    arrivals = waiting.select("text", first, arrived().alias("last_at")).unionByName(
        kept.select("text", arrived().alias("kept_at")), allowMissingColumns=True)
    texts = arrivals.groupBy("text").agg(*[f(c).alias(c) for f, c in ((F.min, "first"), (F.max, "last_at"), (F.max, "kept_at"))])
    first_at = F.unix_micros("first.ingested_at")
    texts = texts.where("first is not null").withColumn(
        "new", F.col("kept_at").isNull() | (first_at - F.col("kept_at") > REPEAT_WINDOW_US))
    since_kept = F.col("last_at") - F.when(F.col("new"), first_at).otherwise(F.col("kept_at"))
    return texts.observe(seen, F.count_if(since_kept > REPEAT_WINDOW_US).alias("unsettled")).where("new").select(
        "first.record_id", "first.line", "text", F.lit(None).cast("string").alias("reason"), "first.ingested_at")


def first_arrivals(lines: DataFrame, batch_id: int, store: str) -> DataFrame:
    """A batch's rejected lines, and its accepted ones without repeats; stored in the batch's folder under ``store``.

    Of equal lines the earliest is kept, which rules out all within three days of it; what is left takes another
    round.  So rounds are as many as the batch has stretches of three days, at most, and usually one.
    """
    spark, folder = lines.sparkSession, batch_folder(store, batch_id)
    none = spark.createDataFrame([], _LINE_SCHEMA)

    def add(found: DataFrame, mode: str) -> None:
        # Files have bounds for whole numbers, not for times: later batches skip files that are too old.
        found.withColumn("arrived_us", arrived()).write.mode(mode).parquet(folder)

    tagged = tag_action_lines(lines, keep=("ingested_at",)).select(*_LINE_COLUMNS).persist()
    accepted, kept, seen = tagged.where("reason is null"), none, Observation()
    oldest = tagged.agg(F.min(arrived())).first()[0]
    if oldest is not None and any(earlier < batch_id for earlier in written_batches(spark, store)):
        before = spark.read.schema(_LINE_SCHEMA + ", arrived_us bigint, batch_id int").parquet(store)
        kept = before.where((F.col("batch_id") < batch_id) & (F.col("arrived_us") >= oldest - REPEAT_WINDOW_US)
                            & F.col("reason").isNull()).select(*_LINE_COLUMNS)
    add(tagged.where("reason is not null").unionByName(earliest(accepted, kept, seen)), "overwrite")
    while seen.get.get("unsettled"):
        seen, stored = Observation(), spark.read.schema(_LINE_SCHEMA).parquet(folder).where("reason is null")
        add(earliest(later_than(accepted, kept.unionByName(stored)), none, seen), "append")
    tagged.unpersist()
    return spark.read.schema(_LINE_SCHEMA).parquet(folder)


def _typed_or_rejected(batch: DataFrame) -> DataFrame:
    kept = F.col("reason").isNull()
    return batch.select("record_id", *typed_columns(F.col("text")), F.when(~kept, F.col("line")).alias("line"),
                        "reason", F.when(kept, F.lit("kept")).otherwise(F.lit("rejected")).alias("status"))


def _replay_log(spark: SparkSession, folder: str, base: str, write: Callable[[DataFrame, int], None]) -> None:
    """Pass the log through the repeat rule in order of arrival, with a restart on the way."""
    def new_lines(batch: DataFrame, batch_id: int) -> None:
        write(first_arrivals(batch, batch_id, f"{base}/lines"), batch_id)

    replay(spark, table_path(folder, "action_log"), "ingested_at", base,
           lambda lines: lines.writeStream.foreachBatch(new_lines), ["record_id", "ingested_at", "line"], restart=True)


def stream_action_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows appended batch by batch, rejects quarantined; stopped halfway and restarted."""
    base = run_dir(spark, "stream_action_ingest")
    out = f"{base}/out"

    def write(batch: DataFrame, batch_id: int) -> None:
        (_typed_or_rejected(batch).write.partitionBy("status").mode("overwrite")
         .parquet(batch_folder(out, batch_id)))

    _replay_log(spark, folder, base, write)
    empty = _typed_or_rejected(spark.createDataFrame([], _LINE_SCHEMA))
    if not written_batches(spark, out):
        return empty.select(*ACTION_COLUMNS)
    schema = empty.schema.add("batch_id", IntegerType())
    return spark.read.schema(schema).parquet(out).where(F.col("status") == "kept").select(*ACTION_COLUMNS)


def stream_category_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The top-ten ranking over everything received so far, emitted after every batch."""
    base = run_dir(spark, "stream_category_top10")
    totals_dir, top_dir = f"{base}/totals", f"{base}/top10"
    schema = "category_id string, click_count bigint, order_count bigint, pay_count bigint"

    def update(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("reason").isNull()).select(*typed_columns(F.col("text")))
        current = category_counts(kept)
        earlier = [b for b in written_batches(spark, totals_dir) if b < batch_id]
        if earlier:
            current = current.unionByName(spark.read.schema(schema).parquet(batch_folder(totals_dir, earlier[-1])))
        totals = current.groupBy("category_id").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ["click_count", "order_count", "pay_count"]])
        totals.write.mode("overwrite").parquet(batch_folder(totals_dir, batch_id))
        ranked = rank_categories(spark.read.schema(schema).parquet(batch_folder(totals_dir, batch_id)))
        ranked.write.mode("overwrite").parquet(batch_folder(top_dir, batch_id))

    _replay_log(spark, folder, base, update)
    ids = written_batches(spark, top_dir)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(top_dir, ids[-1]))


ORDER_SCHEMA = "user_id string, product_id string, ordered_at timestamp, paid_at timestamp"


def latest_orders(lines: DataFrame) -> DataFrame:
    """Per user and product, when it was last ordered and last paid for.  Repeated lines change nothing."""
    def events(ids: Column, kind: str) -> Column:
        return F.transform(F.coalesce(ids, F.array().cast("array<string>")),
                           lambda p: F.struct(p.alias("product_id"), F.lit(kind).alias("kind")))

    accepted = tag_action_lines(lines).where("reason is null").select(*typed_columns(F.col("text")))
    happened = accepted.select("user_id", "action_time", F.explode(F.concat(
        events(F.col("order_product_ids"), "order"), events(F.col("pay_product_ids"), "pay"))).alias("e"))
    times = [F.max(F.when(F.col("e.kind") == kind, F.col("action_time"))).alias(name)
             for kind, name in (("order", "ordered_at"), ("pay", "paid_at"))]
    return happened.groupBy("user_id", "e.product_id").agg(*times)


def stream_unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Products that users ordered and have not paid for since; each trigger writes and prints the pairs it changed.

    The latest times are the stream's state and never expire, so a line counts however late it comes.
    """
    base = run_dir(spark, "unpaid_orders")
    replay(spark, table_path(folder, "action_log"), "ingested_at", base,
           lambda lines: latest_orders(lines).writeStream.outputMode("update").foreachBatch(write_batches(f"{base}/out", preview=10)),
           ["record_id", "ingested_at", "line"], restart=True)
    latest = read_latest_per_key(spark, f"{base}/out", ORDER_SCHEMA, ["user_id", "product_id"])
    return latest.where("ordered_at is not null and (paid_at is null or ordered_at > paid_at)").select(
        "user_id", "product_id", "ordered_at")
