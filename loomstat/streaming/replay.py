"""Stored tables as streams: the rows pass in order of arrival, a bounded number in each trigger.

Nothing is copied: triggers end at key values that Spark finds in the table itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamWriter
from pyspark.sql.types import TimestampType

from loomstat.operators.sizing import estimated_bytes
from loomstat.streaming.sinks import run_until_caught_up
from loomstat.streaming.sources import delivered, ordered_table_stream

STEP_BYTES = 64 << 30
FEWEST_STEPS = 3  # a short table also arrives in several triggers


def steps(table: DataFrame, order: str, each: bool = False, multiple: int = 1) -> list[int]:
    """The last key of each step: quantiles of about equal size, or with ``each`` every single key.

    Keys are rounded up to multiples of ``multiple``.
    """
    timed = isinstance(table.schema[order].dataType, TimestampType)
    key = F.unix_micros(order) if timed else F.col(order).cast("long")
    if each:
        return [row.key for row in table.select(key.alias("key")).where("key is not null").distinct().orderBy("key").collect()]
    count = max(FEWEST_STEPS, math.ceil((estimated_bytes(table) or 0) / STEP_BYTES))
    shares = [(i + 1) / count for i in range(count - 1)]
    found = table.agg(F.percentile_approx(key, shares, 10_000).alias("cuts"), F.max(key).alias("last")).first()
    return sorted({-(-cut // multiple) * multiple for cut in [*(found.cuts or []), found.last or 0]})


def replay(spark: SparkSession, path: str, order: str, base: str, start: Callable[[DataFrame], DataStreamWriter],
           columns: list[str] | None = None, each: bool = False, multiple: int = 1, restart: bool = False) -> None:
    """Run the query that ``start`` makes of the stream until the table at ``path`` has passed in ``order``.

    The checkpoint is in ``base``.  With ``each``, a trigger brings exactly the rows of one value of ``order``; with
    ``multiple``, triggers change only at multiples of that number (of microseconds, if ``order`` is a time).  With
    ``restart``, the query stops on the way and goes on from its checkpoint.
    """
    ends, checkpoint = steps(spark.read.parquet(path), order, each, multiple) or [0], f"{base}/checkpoint"
    for upto in ([len(ends) // 2] if restart and len(ends) > 1 else []) + [len(ends)]:
        stream = ordered_table_stream(spark, path, order, columns, ends[:upto], delivered(spark, checkpoint))
        run_until_caught_up(start(stream), checkpoint, path)
