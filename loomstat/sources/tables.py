"""Input tables stored one Parquet file (or folder) per table inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Below this size a table is not worth spreading: the shuffle would cost more than it saves.
SPREAD_MIN_BYTES = 4 << 20


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than there are cores.

    A file with one large row group scans as one task, so row-wise parsing would run on one
    core.  Large inputs scan as many partitions and are returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size >= SPREAD_MIN_BYTES and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filters reach the Parquet scan."""
    return spread_small_scan(spark.read.parquet(table_path(folder, name)))
