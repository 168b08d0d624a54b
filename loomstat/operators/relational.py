"""Set-style operators with the semantics of the RDD calls they replace.

``subtract_rows`` keeps every left row (duplicates included) that has no equal row on the
right, comparing NULLs as equal, which is neither ``EXCEPT`` (deduplicates) nor
``EXCEPT ALL`` (subtracts counts).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loomstat.session import run_dir


def subtract_rows(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(columns or left.columns)
    # Stored, so that the join can split a left row that repeats very often.
    path = run_dir(left.sparkSession, "subtract")
    right.select(*cols).distinct().write.parquet(path)
    keys = left.sparkSession.read.parquet(path)
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(keys[c])
        cond = term if cond is None else cond & term
    return left.join(keys, cond, "left_anti")


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns to ``schema`` by name, reordering and casting as declared."""
    return df.to(schema)
