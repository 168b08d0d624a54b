"""Integer batches from a queue: totals, parity groups, squares and bucketed aggregates.

``bucket`` (``seq`` div 10) stands in for the partition that the RDD API's per-partition
aggregates depend on, so the results are reproducible on any layout.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstat.operators.aggregates import (combine_by_key, sorted_values, sum_of_bucket_extrema,
                                           sum_of_bucket_max)
from loomstat.sources.tables import read_table

BUCKET_WIDTH = 10
COMBINE_SEED = 10


def _numbers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "queue_numbers")


def _bucketed(df: DataFrame) -> DataFrame:
    return df.where(F.col("value").isNotNull()).withColumn("bucket", F.floor(F.col("seq") / BUCKET_WIDTH))


def queue_value_total(spark: SparkSession, folder: str) -> DataFrame:
    return _numbers(spark, folder).agg(
        F.coalesce(F.sum(F.col("value").cast("bigint")), F.lit(0)).cast("bigint").alias("total"))


def queue_values_by_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Values grouped by ``value % 2`` (sign of the value kept: -1, 0 or 1), sorted.

    A remainder with more than about a million values has several rows, each with the next piece of its list.
    """
    df = _numbers(spark, folder).select((F.col("value") % 2).cast("int").alias("remainder"), "value")
    return sorted_values(df, "remainder", "value").select("remainder", "value_count", "vals")


_SQUARE_SCHEMA = T.StructType([T.StructField("batch_no", T.LongType()), T.StructField("seq", T.IntegerType()),
                               T.StructField("square", T.LongType())])


def _square_batches(batches):
    for b in batches:
        v = pc.cast(b.column("value"), pa.int64())
        yield pa.RecordBatch.from_arrays([b.column("batch_no"), b.column("seq"), pc.multiply(v, v)],
                                         names=["batch_no", "seq", "square"])


def queue_value_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Each value squared in 64 bits by a per-partition Arrow transformation."""
    return _numbers(spark, folder).select("batch_no", "seq", "value").mapInArrow(_square_batches, _SQUARE_SCHEMA)


def queue_combine_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return combine_by_key(_bucketed(_numbers(spark, folder)), "batch_no", "bucket", "value", COMBINE_SEED)


def queue_sum_of_bucket_max(spark: SparkSession, folder: str) -> DataFrame:
    return sum_of_bucket_max(_bucketed(_numbers(spark, folder)), "batch_no", "bucket", "value")


def queue_sum_of_bucket_extrema(spark: SparkSession, folder: str) -> DataFrame:
    return sum_of_bucket_extrema(_bucketed(_numbers(spark, folder)), "batch_no", "bucket", "value")
