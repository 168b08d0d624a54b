"""Positions in a total order without a single-task window.

``row_index`` numbers rows 0..n-1 (optionally restarting per group).  The rows are
range-partitioned on the ordering, so a hot group is spread over many tasks; the range layout
is checkpointed once so that the per-partition counts and the numbering see the same
boundaries; per-partition counts become offsets through a window over at most one row per
(partition, group), to which each row adds its place in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.operators.sizing import range_partitions
from loomstat.session import work_root


def row_index(df: DataFrame, order: Sequence[Column], index_col: str = "index",
              group: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based, gap-free position in ``order`` (within each ``group`` if given).

    ``order`` together with ``group`` must be a total order for the result to be unique.
    """
    spark = df.sparkSession
    work_root(spark)
    n = num_partitions or range_partitions(df)
    group = list(group)
    keys = [F.col(g) for g in group] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    # On the stored layout this id is the partition and, in its lower 33 bits, the place there.
    tagged = ranged.withColumn("_at", F.monotonically_increasing_id()).withColumn("_pid", F.shiftright("_at", 33))
    place = F.col("_at").bitwiseAND((1 << 33) - 1)
    runs = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("_first"))
    # Without groups this window sees one row per partition.
    before = Window.partitionBy(*(group or [F.lit(0)])).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(F.col("_pid").alias("_run"), *(F.col(g).alias(f"_run_{g}") for g in group),
                          (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    same = F.col("_pid") == F.col("_run")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_run_{g}"))
    return tagged.join(offsets, same).select(*df.columns, (F.col("_offset") + place).alias(index_col))


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[Column],
                    right_order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``; unequal sizes fail the job."""
    a = row_index(left, left_order, position_col)
    b = row_index(right, right_order, position_col)
    if a.count() != b.count():
        raise ValueError("zip_by_position: inputs have different row counts")
    return a.join(b, position_col).select(position_col, *(c for c in [*a.columns, *b.columns] if c != position_col))


def zip_within_bucket(left: DataFrame, right: DataFrame, bucket: str, left_order: Sequence[Column],
                      right_order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Pair rows position by position inside equal buckets, stopping at the shorter side."""
    a = row_index(left, left_order, position_col, group=[bucket])
    b = row_index(right, right_order, position_col, group=[bucket])
    return a.join(b, [bucket, position_col], "inner")


def running_total(df: DataFrame, order: str, amount: str, group: str, out: str = "before") -> DataFrame:
    """Add the sum of ``amount`` over all earlier rows of the group, for rows unique in (group, order).

    A group spreads over as many range partitions as it needs: each adds up its own rows, and starts from the sum of
    the partitions before it.
    """
    work_root(df.sparkSession)
    keys = [F.col(group), F.col(order)]
    ranged = (df.repartitionByRange(range_partitions(df), *keys).withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    so_far = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(group, "_pid").agg(F.sum(amount).alias("_sum")).select(
        F.col(group).alias("_group"), F.col("_pid").alias("_run"), F.coalesce(F.sum("_sum").over(so_far), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_pid", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    same = (F.col("_pid") == F.col("_run")) & F.col(group).eqNullSafe(F.col("_group"))
    return placed.join(starts, same).select(*df.columns, (F.col("_start") + F.col("_inside")).alias(out))
