"""Consecutive steps inside ordered groups (page-to-page transitions in a session).

The naive plan partitions a window by the group, which sends a hot group (a crawler's
session) to one task.  Here rows are range-partitioned on (group, order), so a hot group is
split across tasks.  Each partition counts its internal steps in one Arrow pass and reports
its first and last row; steps across a partition boundary are recovered from those edge rows,
at most two per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstat.operators.sizing import range_partitions
from loomstat.session import work_root

_OUT = T.StructType([
    T.StructField("kind", T.IntegerType()),
    T.StructField("pid", T.IntegerType()),
    T.StructField("from_value", T.StringType()),
    T.StructField("to_value", T.StringType()),
    T.StructField("steps", T.LongType()),
    T.StructField("first_group", T.StringType()),
    T.StructField("first_value", T.StringType()),
    T.StructField("last_group", T.StringType()),
    T.StructField("last_value", T.StringType()),
])
_ARROW_OUT = pa.schema([pa.field(f.name, pa.int32() if isinstance(f.dataType, T.IntegerType)
                                 else pa.int64() if isinstance(f.dataType, T.LongType)
                                 else pa.string()) for f in _OUT.fields])


def _added(total: pa.Table | None, new: pa.Table) -> pa.Table:
    """Counts of distinct rows, with those of ``new`` added."""
    keys = new.column_names
    counts = new.group_by(keys).aggregate([([], "count_all")]).rename_columns([*keys, "n"])
    if total is None:
        return counts
    return pa.concat_tables([total, counts]).group_by(keys).aggregate([("n", "sum")]).rename_columns([*keys, "n"])


def _partition_steps(batches):
    pid = TaskContext.get().partitionId()
    steps = visits = None  # counts so far: memory follows the distinct values, not the rows
    first = None
    prev = None  # last (group, value) of the previous batch
    for batch in batches:
        if batch.num_rows == 0:
            continue
        g, v = batch.column(0), batch.column(1)
        visits = _added(visits, pa.table({"v": v}))
        if first is None:
            first = (g[0].as_py(), v[0].as_py())
        if prev is not None:
            g = pa.concat_arrays([pa.array([prev[0]], pa.string()), g])
            v = pa.concat_arrays([pa.array([prev[1]], pa.string()), v])
        m = len(g)
        same = pc.equal(g.slice(1), g.slice(0, m - 1))
        steps = _added(steps, pa.table({"f": pc.filter(v.slice(0, m - 1), same),
                                        "t": pc.filter(v.slice(1), same)}))
        prev = (g[m - 1].as_py(), v[m - 1].as_py())
    if first is None:
        return
    n, m = steps.num_rows, visits.num_rows

    def col(table, name, typ):
        return table.column(name).combine_chunks().cast(typ)

    none_s = pa.array([None], pa.string())
    yield pa.RecordBatch.from_arrays([
        pa.array([0] * n + [2] * m + [1], pa.int32()),
        pa.array([pid] * (n + m + 1), pa.int32()),
        pa.concat_arrays([col(steps, "f", pa.string()), col(visits, "v", pa.string()), none_s]),
        pa.concat_arrays([col(steps, "t", pa.string()), pa.nulls(m, pa.string()), none_s]),
        pa.concat_arrays([col(steps, "n", pa.int64()), col(visits, "n", pa.int64()),
                          pa.array([None], pa.int64())]),
        pa.array([None] * (n + m) + [first[0]], pa.string()),
        pa.array([None] * (n + m) + [first[1]], pa.string()),
        pa.array([None] * (n + m) + [prev[0]], pa.string()),
        pa.array([None] * (n + m) + [prev[1]], pa.string()),
    ], schema=_ARROW_OUT)


def _partition_summaries(df: DataFrame, group: str, order: Sequence[Column], value: str,
                         num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    work_root(spark)
    n = num_partitions or range_partitions(df)
    ranged = (df.select(F.col(group).cast("string").alias("_g"), F.col(value).cast("string").alias("_v"),
                        *[o for o in order])
              .repartitionByRange(n, *[F.col("_g")] + list(order))
              .sortWithinPartitions(*[F.col("_g")] + list(order))
              .select("_g", "_v"))
    # Small output (distinct steps and values per partition plus one edge row); materialized
    # once so the internal steps and the edges come from the same range boundaries.
    return ranged.mapInArrow(_partition_steps, _OUT).checkpoint(eager=True)


def _steps_from(parts: DataFrame) -> DataFrame:
    inner = parts.where("kind = 0").select("from_value", "to_value", "steps")
    edges = parts.where("kind = 1")
    w = Window.partitionBy(F.lit(0)).orderBy("pid")  # at most one edge row per partition
    cross = (edges.select("last_group", "last_value",
                          F.lead("first_group").over(w).alias("ng"),
                          F.lead("first_value").over(w).alias("nv"))
             .where(F.col("last_group") == F.col("ng"))
             .select(F.col("last_value").alias("from_value"), F.col("nv").alias("to_value"),
                     F.lit(1).cast("bigint").alias("steps")))
    return (inner.unionByName(cross).groupBy("from_value", "to_value")
            .agg(F.sum("steps").cast("bigint").alias("step_count")))


def step_counts(df: DataFrame, group: str, order: Sequence[Column], value: str,
                num_partitions: int | None = None) -> DataFrame:
    """Count each distinct (value of a row, value of the next row in its group) pair.

    Returns ``from_value, to_value, step_count``.  ``order`` must be total inside a group.
    """
    return _steps_from(_partition_summaries(df, group, order, value, num_partitions))


def steps_and_visits(df: DataFrame, group: str, order: Sequence[Column], value: str,
                     num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Step counts as in ``step_counts`` and row counts per value, from one pass over ``df``."""
    parts = _partition_summaries(df, group, order, value, num_partitions)
    visits = (parts.where("kind = 2").groupBy(F.col("from_value").alias("value"))
              .agg(F.sum("steps").cast("bigint").alias("rows")))
    return _steps_from(parts), visits
