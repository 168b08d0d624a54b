"""One current record per student from the relational table and the wide-column store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from loomstat.functions.text import SIGNED_DIGITS, matches, utf8_text
from loomstat.operators.relational import conform, union_all
from loomstat.session import run_dir
from loomstat.sources.tables import read_table

MASTER_SCHEMA = StructType().add("id", LongType()).add("name", StringType()).add("age", IntegerType())


def _candidate(value: Column, millis: Column, micros: Column, relational: bool) -> Column:
    """Greater is newer; then the relational value, then the greater value.  NULL is no candidate."""
    return F.when(value.isNotNull(), F.struct(millis.alias("millis"), micros.alias("micros"),
                                              F.lit(relational).alias("relational"), value.alias("value")))


def row_ids(rows: DataFrame) -> DataFrame:
    """``rows`` with the student id in their row key, or NULL where the key isn't the plain decimal text of one."""
    number = F.col("rowkey").cast("string").try_cast("bigint")
    return rows.withColumn("id", F.when(number.cast("string").cast("binary") == F.col("rowkey"), number))


def merge_students(students: DataFrame, rows: DataFrame) -> DataFrame:
    """(id, name, age) of every student in either table; the latest value of each field wins.

    ``rows`` come from ``row_ids``; those without an id are left out.  Undated values count as oldest.
    """
    at = F.unix_micros("updated_at")
    stamp = F.floor(at / F.lit(1000).cast("decimal(10,0)")).cast("bigint"), F.pmod(at, F.lit(1000)).cast("bigint")
    relational = students.select("id", _candidate(F.col("name"), *stamp, True).alias("name"),
                                 _candidate(F.col("age"), *stamp, True).alias("age"))
    cells = rows.where("id IS NOT NULL").select("id", F.explode_outer("cells").alias("cell")).select(
        "id", F.concat_ws(":", utf8_text(F.col("cell.family")), utf8_text(F.col("cell.qualifier"))).alias("cell"),
        utf8_text(F.col("cell.value")).alias("text"), F.col("cell.version").alias("version"))
    stamp = F.col("version"), F.when(F.col("version").isNotNull(), F.lit(0).cast("bigint"))
    name = F.when(F.col("cell") == "info:name", F.col("text"))
    age = F.when((F.col("cell") == "info:age") & matches(F.col("text"), SIGNED_DIGITS), F.col("text").try_cast("int"))
    wide = cells.select("id", _candidate(name, *stamp, False).alias("name"), _candidate(age, *stamp, False).alias("age"))
    latest = union_all(relational, wide).groupBy("id").agg(F.max("age").alias("age"), F.max("name").alias("name"))
    return conform(latest.select(F.col("age.value").alias("age"), F.col("name.value").alias("name"), "id"), MASTER_SCHEMA)


def student_master(spark: SparkSession, folder: str) -> DataFrame:
    """Merged students; wide-column rows with an invalid key go to a quarantine table of the run."""
    rows = row_ids(read_table(spark, folder, "student_cells"))
    rows.where("id IS NULL").select("rowkey", "cells").write.parquet(run_dir(spark, "student_key_quarantine"))
    return merge_students(read_table(spark, folder, "students"), rows)
