"""Write accepted rows and rejected lines of a parse in one job, partitioned by status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_split(df: DataFrame, accepted: str, out: str) -> tuple[str, str]:
    """Store ``df`` under ``out`` split by the boolean column ``accepted`` into status
    folders ``kept`` and ``rejected``; return both folders."""
    status = F.when(F.col(accepted), F.lit("kept")).otherwise(F.lit("rejected"))
    (df.withColumn("status", status).drop(accepted)
     .write.partitionBy("status").mode("errorifexists").parquet(out))
    return f"{out}/status=kept", f"{out}/status=rejected"


def read_part(spark: SparkSession, path: str, columns: list[str], like: DataFrame) -> DataFrame:
    """Read one status folder; a status without rows has no folder and reads as empty."""
    try:
        return spark.read.parquet(path).select(*columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return like.limit(0).select(*columns)
        raise
