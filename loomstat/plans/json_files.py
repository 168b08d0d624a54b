"""JSON Lines files without a declared schema: which fields they hold, and loading them by what was found."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstat.functions.json_lines import _clean, _reject_constant
from loomstat.session import run_dir

TEXT = T.StringType()
FIELDS = T.ArrayType(T.StructType().add("field", TEXT).add("outer", T.ArrayType(TEXT)).add("kind", TEXT))
COLUMN_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}


class Number(str):
    """A number as written."""


def kind_of(value: object) -> str | None:
    if value is None:
        return None
    if isinstance(value, Number):
        whole = re.fullmatch(r"-?\d{1,19}", value) and -(1 << 63) <= int(value) < 1 << 63
        return "bigint" if whole else "double"
    return {bool: "boolean", str: "string", dict: "object", list: "array"}[type(value)]


def fields_of(members: dict, outer: tuple[str, ...] = ()) -> Iterator[dict]:
    """Each field with its full name, those of the objects around it, and the kind of its value."""
    for name, value in members.items():
        full = (f"{outer[-1]}." if outer else "") + re.sub(r"([.\\])", r"\\\1", _clean(name))
        yield {"field": full, "outer": list(outer), "kind": kind_of(value)}
        if isinstance(value, dict):
            yield from fields_of(value, (*outer, full))


@F.arrow_udf(FIELDS)
def json_fields(lines: pa.Array) -> pa.Array:
    """The fields of each line, null for one that is not exactly one JSON object."""
    decoder = json.JSONDecoder(parse_float=Number, parse_int=Number, parse_constant=_reject_constant)

    def described(line: str | None) -> list[dict] | None:
        try:
            members = decoder.decode(line) if line is not None else None
            return list(fields_of(members)) if isinstance(members, dict) else None
        except (ValueError, RecursionError):
            return None

    text = pa.string()
    return pa.array([described(line) for line in lines.to_pylist()],
                    pa.list_(pa.struct([("field", text), ("outer", pa.list_(text)), ("kind", text)])))


def found_fields(lines: DataFrame) -> DataFrame:
    """(field, type, filled_count) over lines with a column ``fields``; inner fields only of what is always an object."""
    seen = lines.select(F.explode("fields").alias("f")).select("f.*").groupBy("field", "outer").agg(
        F.collect_set("kind").alias("kinds"), F.count("kind").alias("filled_count"))  # five kinds at most
    numbers = F.size(F.array_except("kinds", F.array(F.lit("bigint"), F.lit("double")))) == 0
    seen = seen.withColumn("type", F.when(F.size("kinds") == 0, None).when(F.size("kinds") == 1, F.col("kinds")[0])
                           .when(numbers, "double").otherwise("string"))
    mixed = seen.where("type <> 'object'").select(F.col("field").alias("of"))
    hidden = seen.select("field", F.explode("outer").alias("of")).join(mixed, "of", "left_semi").select("field").distinct()
    return seen.join(hidden, "field", "left_anti").select("field", "type", "filled_count")


def found_schema(fields: DataFrame) -> T.StructType:
    """A schema for the outermost fields; objects and arrays load as text.

    The reader takes names that differ only in case for one; the most filled of them is loaded.
    """
    outermost = fields.where(~F.col("field").rlike(r"(?<!\\)(?:\\\\)*\.")).orderBy(F.desc("filled_count"), "field").collect()
    columns = {}
    for row in outermost:
        name = re.sub(r"\\(.)", r"\1", row.field)
        columns.setdefault(name.lower(), T.StructField(name, COLUMN_TYPES.get(row.type, T.StringType())))
    return T.StructType(list(columns.values()))


def load_records(lines: DataFrame, schema: T.StructType, declared: T.StructType) -> DataFrame:
    """Records of lines with a column ``fields``, read under ``schema`` and bound by name to ``declared``.

    What is not exactly one JSON object stands in the column ``rejected``; a declared field that no line has, or whose
    value has another type, is null.
    """
    accepted = F.col("fields").isNotNull()
    found = {field.name.lower(): field for field in schema}
    records = lines.select(F.from_json(F.when(accepted, F.col("value")), schema).alias("r") if found else F.lit(None).alias("r"),
                           F.when(~accepted, F.col("value")).alias("rejected"))

    def bound(field: T.StructField) -> Column:
        if (known := found.get(field.name.lower())) is None:
            return F.lit(None).cast(field.dataType)
        value = F.col("r")[known.name]
        if isinstance(known.dataType, T.DoubleType) and isinstance(field.dataType, T.IntegralType):
            value = F.when(value == F.floor(value), value)  # a fraction is another type, not to be cut off
        return value.try_cast(field.dataType)

    return records.select(*(bound(field).alias(field.name) for field in declared), "rejected")


PEOPLE = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.LongType())])


def load_people_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The fields that JSON Lines files hold, and the people in them; only a line feed ends a line."""
    described = run_dir(spark, "json-fields")
    spark.read.option("lineSep", "\n").text(path).select("value", json_fields("value").alias("fields")).write.parquet(described)
    lines = spark.read.parquet(described)
    fields = found_fields(lines)
    return fields, load_records(lines, found_schema(fields), PEOPLE)


def people_files_fields(spark: SparkSession, path: str) -> DataFrame:
    """Load the people of JSON files into a table of their own, and report the fields found on the way."""
    fields, people = load_people_files(spark, path)
    people.write.parquet(run_dir(spark, "json-people"))
    return fields
