"""The whole visit-log analysis in one report, from plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators.ranking import top_n_per_group
from loomstat.plans.actions import category_counts, rank_categories, typed_actions
from loomstat.session import run_dir

TOP_SCHEMA = "category_rank int, category_id string, click_count bigint, order_count bigint, pay_count bigint"


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Actions of a log kept as text files; only a line feed ends a line, and equal lines count once."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return typed_actions(lines.select(F.lit(0).cast("bigint").alias("record_id"), F.col("value").alias("line")))


def visit_report(spark: SparkSession, path: str) -> DataFrame:
    """The ten best categories, each with the ten sessions that clicked it most.

    The log is parsed once; both rankings read the columns that the parse stored.  A category that nobody clicked
    has one row without a session.
    """
    stored = run_dir(spark, "visit_report")
    read_log_files(spark, path).select("session_id", "click_category_id", "order_category_ids",
                                       "pay_category_ids").write.parquet(stored)
    actions = spark.read.parquet(stored)
    top = [(rank, *row) for rank, row in enumerate(rank_categories(category_counts(actions)).collect(), 1)]  # ten rows
    clicks = actions.where(F.col("click_category_id").isin([row[1] for row in top]))
    counts = clicks.groupBy(F.col("click_category_id").alias("category_id"), "session_id").agg(
        F.count(F.lit(1)).alias("session_clicks"))
    sessions = top_n_per_group(counts, ["category_id"], [F.desc("session_clicks"), F.asc("session_id")], 10, "session_rank")
    return spark.createDataFrame(top, TOP_SCHEMA).join(sessions, "category_id", "left").select(
        "category_rank", "category_id", "click_count", "order_count", "pay_count", "session_rank", "session_id",
        "session_clicks")
