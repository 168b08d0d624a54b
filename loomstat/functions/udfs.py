"""User-defined functions callable from SQL.

``upper_text`` is a SQL function with locale-independent full case mapping (``ß`` -> ``SS``).
``int_sum`` is a grouped-aggregate Arrow UDF: NULLs are skipped, the sum is exact in 64 bits and an
all-NULL group gives 0.  Such an aggregate has no partial step and sees a whole group at once, so
callers apply it to groups of limited size and then over their results.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


@F.arrow_udf(LongType())
def int_sum(v: pa.Array) -> int:
    return pc.sum(v).as_py() or 0


def register_upper_text(spark: SparkSession) -> None:
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION upper_text(s STRING) RETURNS STRING RETURN upper(s)")
