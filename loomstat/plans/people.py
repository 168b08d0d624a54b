"""People records from JSON Lines and comma-separated text; SQL views and UDFs over them.

Parsing binds JSON members by name (not position) and casts explicitly.  Every query here is
row-parallel except the age sum, which aggregates per bucket and then over the buckets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.json_lines import json_members, member
from loomstat.functions.text import SIGNED_DIGITS, matches, strip_one_cr
from loomstat.functions.udfs import int_sum, register_upper_text
from loomstat.operators.positional import zip_by_position
from loomstat.session import run_dir
from loomstat.sources.files import write_partition_lines
from loomstat.sources.quarantine import read_part, write_split
from loomstat.sources.tables import read_table

PEOPLE_COLUMNS = ["record_id", "name", "age"]


# ---------------------------------------------------------------------------------------------
# JSON Lines
# ---------------------------------------------------------------------------------------------

def _json_age(m: Column) -> Column:
    kind, text = m["kind"], m["value"]
    integral = F.when(matches(text, SIGNED_DIGITS), text.try_cast("bigint"))
    dec = text.try_cast("decimal(38,18)")
    zero_fraction = F.when(dec == F.floor(dec), dec.try_cast("bigint"))
    return (F.when((kind == "number") & matches(text, SIGNED_DIGITS), integral)
            .when(kind == "number", zero_fraction)
            .when((kind == "string") & matches(text, SIGNED_DIGITS), integral))


def with_json_members(raw: DataFrame) -> DataFrame:
    return raw.select("record_id", "line", json_members(F.col("line")).alias("members"))


def people_from_members(df: DataFrame) -> DataFrame:
    name = member(F.col("members"), "name")
    return df.select("record_id", F.when(name["kind"] == "string", name["value"]).alias("name"),
                     _json_age(member(F.col("members"), "age")).alias("age"))


def parsed_people(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted person_json lines as ``record_id, name, age`` (lazy, no files written)."""
    members = with_json_members(read_table(spark, folder, "person_json"))
    return people_from_members(members.where(F.col("members").isNotNull()))


def people_json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed people; lines that are not exactly one JSON object go to a quarantine folder."""
    members = with_json_members(read_table(spark, folder, "person_json"))
    ok = F.col("members").isNotNull()
    name = member(F.col("members"), "name")
    rows = members.select("record_id",
                          F.when(name["kind"] == "string", name["value"]).alias("name"),
                          _json_age(member(F.col("members"), "age")).alias("age"),
                          F.when(~ok, F.col("line")).alias("line"), ok.alias("_ok"))
    kept, _ = write_split(rows, "_ok", run_dir(spark, "person_json"))
    return read_part(spark, kept, PEOPLE_COLUMNS, rows)


def json_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level members of every JSON-object line; other lines are written to a quarantine."""
    members = with_json_members(read_table(spark, folder, "person_json"))
    rows = members.select("record_id", F.explode_outer("members").alias("m"),
                          F.when(F.col("members").isNull(), F.col("line")).alias("line"),
                          F.col("members").isNotNull().alias("_ok"))
    rows = rows.select("record_id", F.col("m.key").alias("key"), F.col("m.value").alias("value"), "line", "_ok")
    rows = rows.where(F.col("key").isNotNull() | ~F.col("_ok"))
    kept, _ = write_split(rows, "_ok", run_dir(spark, "json_entries"))
    return read_part(spark, kept, ["record_id", "key", "value"], rows)


def people_json_select(spark: SparkSession, folder: str) -> DataFrame:
    p = parsed_people(spark, folder)
    return p.select("record_id", "name", (F.col("age") + 2).alias("age_plus_2"))


def people_adults(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_people(spark, folder).where(F.col("age") > 18).select(*PEOPLE_COLUMNS)


def people_upper_names(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased names through a registered UDF over the session view ``user``."""
    parsed_people(spark, folder).createOrReplaceTempView("user")
    register_upper_text(spark)
    return spark.sql("SELECT record_id, upper_text(name) AS name, age FROM `user`")


def people_age_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of ages through a registered aggregate UDF, applied to runs of 65,536 rows, then over runs."""
    parsed_people(spark, folder).createOrReplaceTempView("user")
    spark.udf.register("int_sum", int_sum)
    return spark.sql("""
        SELECT coalesce((SELECT int_sum(part) FROM (
                   SELECT int_sum(age) AS part FROM (
                       SELECT age, shiftright(monotonically_increasing_id(), 16) AS run FROM `user`)
                   GROUP BY run)), 0) AS age_sum""")


def people_view_query(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed people shared as a global view and read back from a new session."""
    name = f"people_{uuid.uuid4().hex[:8]}"
    parsed_people(spark, folder).createOrReplaceGlobalTempView(name)
    other = spark.newSession()
    return other.sql(f"SELECT record_id, name, age FROM global_temp.{name}")


# ---------------------------------------------------------------------------------------------
# Comma-separated text and CSV
# ---------------------------------------------------------------------------------------------

NAME_AGE_SHAPE = r"^[^,]*,-?[0-9]+\z"


def _text_people(raw: DataFrame) -> DataFrame:
    """Exactly two comma fields, the second an integer fitting 32 bits (one pattern, one cast)."""
    text = strip_one_cr(F.col("line"))
    age = F.substring_index(text, ",", -1).try_cast("int")
    ok = matches(text, NAME_AGE_SHAPE) & age.isNotNull()
    return raw.select("record_id", F.when(ok, F.substring_index(text, ",", 1)).alias("name"),
                      F.when(ok, age).alias("age"),
                      F.when(~ok, F.col("line")).alias("line"), ok.alias("_ok"))


def parsed_text_people(spark: SparkSession, folder: str) -> DataFrame:
    return _text_people(read_table(spark, folder, "person_csv")).where("_ok").select(*PEOPLE_COLUMNS)


def people_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    """``name,age`` lines with exactly two fields and a 32-bit integer age; others quarantined."""
    rows = _text_people(read_table(spark, folder, "person_csv"))
    kept, _ = write_split(rows, "_ok", run_dir(spark, "person_text"))
    return read_part(spark, kept, PEOPLE_COLUMNS, rows)


def people_names_from_text(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "person_csv")
    return raw.select("record_id", F.substring_index(strip_one_cr(F.col("line")), ",", 1).alias("name"))


def csv_people(raw: DataFrame) -> DataFrame:
    """Headerless CSV: quoted fields unquoted, empty lines dropped, all columns strings."""
    text = strip_one_cr(F.col("line"))
    parsed = F.from_csv(text, "_c0 STRING, _c1 STRING", {"mode": "PERMISSIVE"})
    return (raw.where(text != "").select("record_id", parsed.alias("r"))
            .select("record_id", F.nullif(F.col("r._c0"), F.lit("")).alias("_c0"),
                    F.nullif(F.col("r._c1"), F.lit("")).alias("_c1")))


def people_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """CSV people handed to a per-partition writer of ``_c0---_c1`` lines."""
    people = csv_people(read_table(spark, folder, "person_csv"))
    out = run_dir(spark, "people_csv_export")
    line = F.concat_ws("---", F.coalesce("_c0", F.lit("null")), F.coalesce("_c1", F.lit("null")))
    write_partition_lines(people.select(line.alias("text")), out)
    return people


def people_from_all_files(spark: SparkSession, folder: str) -> DataFrame:
    json_people = parsed_people(spark, folder).select(F.lit("json").alias("source"), *PEOPLE_COLUMNS)
    text_people = parsed_text_people(spark, folder).select(
        F.lit("csv").alias("source"), "record_id", "name", F.col("age").cast("bigint").alias("age"))
    return json_people.unionByName(text_people)


def person_files_zip(spark: SparkSession, folder: str) -> DataFrame:
    """i-th person_json record paired with the i-th person_csv record; unequal counts fail."""
    a = read_table(spark, folder, "person_json").select(F.col("record_id").alias("json_record_id"))
    b = read_table(spark, folder, "person_csv").select(F.col("record_id").alias("csv_record_id"))
    z = zip_by_position(a, b, [F.col("json_record_id")], [F.col("csv_record_id")], "position")
    return z.select("position", "json_record_id", "csv_record_id")
