"""Intermediate tables in the session's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loomstat.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written and read again: lost executors don't cost them, and their size is known."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
