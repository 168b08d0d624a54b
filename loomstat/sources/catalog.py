"""The session catalog: databases visible to the session (a Hive metastore when enabled)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def list_databases(spark: SparkSession, pattern: str | None = None) -> DataFrame:
    """``SHOW DATABASES``, optionally filtered by a LIKE-style pattern."""
    return spark.sql("SHOW DATABASES" + (f" LIKE '{pattern}'" if pattern else ""))
