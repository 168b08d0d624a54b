"""Keyed aggregations, including ones whose result depends on an explicit bucket column.

Aggregations that the RDD API defines per partition (``combineByKey`` seeds,
``aggregateByKey`` partition maxima) are expressed as two levels, ``(key, bucket)`` then
``key``, so the answer depends on a bucket column the caller controls and not on the
physical layout.  Both levels are ordinary hash aggregates with map-side partial combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.operators.positional import running_total


def positional_bucket(position: Column, count: Column, buckets: int) -> Column:
    """The bucket that slicing n rows into ``buckets`` equal runs gives a 0-based position.

    Bucket i holds positions floor(i*n/b) .. floor((i+1)*n/b) - 1.
    """
    return F.floor(((position + 1) * buckets - 1) / count).cast("int")


def combine_by_key(df: DataFrame, key: str, bucket: str, value: str, seed: int,
                   out: str = "combined") -> DataFrame:
    """Per key: sum of values plus ``seed`` once for every bucket holding the key."""
    per_bucket = df.groupBy(key, bucket).agg((F.sum(F.col(value).cast("bigint")) + F.lit(seed)).alias("_p"))
    return per_bucket.groupBy(key).agg(F.sum("_p").cast("bigint").alias(out))


def sum_of_bucket_max(df: DataFrame, key: str, bucket: str, value: str, out: str = "max_sum") -> DataFrame:
    per_bucket = df.groupBy(key, bucket).agg(F.max(F.col(value).cast("bigint")).alias("_m"))
    return per_bucket.groupBy(key).agg(F.sum("_m").cast("bigint").alias(out))


def sum_of_bucket_extrema(df: DataFrame, key: str, bucket: str, value: str) -> DataFrame:
    v = F.col(value).cast("bigint")
    per_bucket = df.groupBy(key, bucket).agg(F.max(v).alias("_hi"), F.min(v).alias("_lo"))
    return per_bucket.groupBy(key).agg(F.sum("_hi").cast("bigint").alias("max_sum"),
                                       F.sum("_lo").cast("bigint").alias("min_sum"))


PIECE_VALUES = 1 << 20


def sorted_values(df: DataFrame, key: str, value: str, out: str = "vals", count_col: str = "value_count",
                  piece_values: int = PIECE_VALUES) -> DataFrame:
    """All values of each key, duplicates kept, ascending, in lists of at most ``piece_values``.

    A key has one row for each full list and one for the rest, each with the key's total count; the lists follow one
    another in value, so no task holds a whole group.  Values are first counted per (key, value), and a value that
    repeats very often is cut over lists by its count alone.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    placed = running_total(counts, value, "_c", key, "_before")
    after = F.col("_before") + F.col("_c")
    first, last = F.floor(F.col("_before") / piece_values), F.floor((after - 1) / piece_values)
    parts = placed.select(key, value, "_before", after.alias("_after"), F.explode(F.sequence(first, last)).alias("_piece"))
    begin = F.col("_piece") * piece_values
    inside = F.least("_after", begin + piece_values) - F.greatest("_before", begin)
    lists = parts.groupBy(key, "_piece").agg(F.array_sort(F.collect_list(
        F.struct(F.col(value).alias("v"), inside.cast("int").alias("c")))).alias("_vc"))
    totals = placed.groupBy(F.col(key).alias("_key")).agg(F.sum("_c").cast("bigint").alias(count_col))
    return lists.join(totals, F.col(key).eqNullSafe(F.col("_key"))).select(
        key, count_col, F.flatten(F.transform("_vc", lambda x: F.array_repeat(x["v"], x["c"]))).alias(out))


def fold_concat(df: DataFrame, value: str, order: str, bucket: str, seed: str, out: str = "folded") -> DataFrame:
    """Concatenate values with a seed entering once per bucket and once more at the merge.

    Bucket parts are built in ``order`` and merged in bucket order, giving one row.
    """
    parts = df.groupBy(bucket).agg(
        F.concat(F.lit(seed), F.expr(f"listagg({value}, '') WITHIN GROUP (ORDER BY {order})")).alias("_part"))
    return parts.agg(F.concat(F.lit(seed),
                              F.coalesce(F.expr(f"listagg(_part, '') WITHIN GROUP (ORDER BY {bucket})"),
                                         F.lit(""))).alias(out))
