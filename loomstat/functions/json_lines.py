"""Strict JSON-object members, as an Arrow-batched pandas UDF.

Spark's JSON functions accept text after the first object, rewrite numbers (``1e2`` becomes
``100.0``) and keep repeated names, so exact member extraction runs as a small vectorised
helper: it returns each top-level member's name, kind and text, with numbers exactly as
written, nested values as written but for white space, the last of a repeated name, and NULL when the line is
not exactly one JSON object.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBERS_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                         T.StructField("kind", T.StringType()),
                                         T.StructField("value", T.StringType())]))


SPACE = re.compile(r"[ \t\n\r]*")
SPACE_OR_STRING = re.compile(r'("(?:[^"\\]|\\.)*")|[ \t\n\r]+')
KINDS = {"{": "object", "[": "array", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _decoder() -> json.JSONDecoder:
    """Numbers stay text, so none is too long."""
    return json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=_reject_constant)


def _clean(s: str) -> str:
    """The string with lone surrogates replaced."""
    return s.encode("utf-8", "replace").decode("utf-8")


def object_members(line, decoder: json.JSONDecoder | None = None):
    """Members of a line that is exactly one JSON object, else None."""
    if line is None:
        return None
    decoder = decoder or _decoder()
    try:
        if not isinstance(decoder.decode(line), dict):
            return None
        last, at = {}, SPACE.match(line).end()
        while line[at] != "}":  # at the opening brace or a comma
            at = SPACE.match(line, at + 1).end()
            if line[at] == "}":
                break
            key, at = decoder.raw_decode(line, at)
            at = SPACE.match(line, SPACE.match(line, at).end() + 1).end()
            value, end = decoder.raw_decode(line, at)
            kind = KINDS.get(line[at], "number")
            if kind in ("object", "array"):
                value = SPACE_OR_STRING.sub(lambda m: m[1] or "", line[at:end])
            last[key] = kind, line[at:end] if kind == "boolean" else value
            at = SPACE.match(line, end).end()
    except (ValueError, RecursionError):
        return None
    return [{"key": _clean(key), "kind": kind, "value": None if value is None else _clean(value)}
            for key, (kind, value) in last.items()]


@F.pandas_udf(MEMBERS_TYPE)
def json_members(lines: pd.Series) -> pd.Series:
    decoder = _decoder()
    return lines.map(lambda line: object_members(line, decoder))


def member(members, name: str):
    """The member struct named ``name`` (NULL when absent)."""
    return F.get(F.filter(members, lambda m: m["key"] == name), 0)
