"""Global and per-group top-k.

Per-group top-k filters ``row_number`` against a literal, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle: a hot group sends at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """Keep at most ``n`` rows per group in ``order``; ties are cut by the order's last key."""
    w = Window.partitionBy(*group).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a total order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)
