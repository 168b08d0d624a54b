"""Partition counts for explicit range layouts, sized from the data rather than fixed.

An explicit ``repartitionByRange(n, ...)`` is not resized by adaptive execution, so ``n``
comes from the optimizer's size estimate: about ``TARGET_PARTITION_BYTES`` per partition and
at least one per core.  Without an estimate the session's shuffle partitions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

TARGET_PARTITION_BYTES = 128 << 20


def estimated_bytes(df: DataFrame) -> int | None:
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None
    return None if size >= 1 << 62 else size  # "unknown" is reported as a huge number


def range_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    size = estimated_bytes(df)
    if size is None:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cores = spark.sparkContext.defaultParallelism
    return max(cores, math.ceil(size / TARGET_PARTITION_BYTES))
