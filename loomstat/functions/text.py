"""Column expressions for raw text lines.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
Regular expressions use ``\\z`` (end of input) rather than ``$``: Java's ``$`` also matches
before a final line terminator, which would let ``"17\\r"`` pass as digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^-?[0-9]+\z"
WELL_FORMED = "|".join([  # UTF-8 sequences
    r"[\x00-\x7f]++", r"[\xc2-\xdf][\x80-\xbf]", r"\xe0[\xa0-\xbf][\x80-\xbf]",
    r"[\xe1-\xec\xee\xef][\x80-\xbf]{2}", r"\xed[\x80-\x9f][\x80-\xbf]", r"\xf0[\x90-\xbf][\x80-\xbf]{2}",
    r"[\xf1-\xf3][\x80-\xbf]{3}", r"\xf4[\x80-\x8f][\x80-\xbf]{2}"])


def strip_one_cr(line: Column) -> Column:
    """Remove exactly one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_keep_empty(text: Column, sep: str) -> Column:
    """Split on a literal separator, keeping leading, inner and trailing empty fields."""
    return F.split(text, _quote(sep), -1)


def jvm_split(text: Column, pattern: str) -> Column:
    """Split the way ``java.lang.String.split`` does.

    Trailing empty strings are dropped, leading and inner ones kept, and an empty input gives
    one empty field.
    """
    trimmed = F.regexp_replace(text, f"({pattern})+\\z", "")
    return (F.when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, pattern, -1)))


def matches(text: Column, pattern: str) -> Column:
    """NULL-safe regular-expression test: NULL input gives false."""
    return F.coalesce(text.rlike(pattern), F.lit(False))


def field(fields: Column, i: int) -> Column:
    """0-based field access that gives NULL past the end."""
    return F.get(fields, i)


def nonempty_tokens(arr: Column) -> Column:
    return F.filter(arr, lambda t: t != "")


def space_tokens(text: Column) -> Column:
    """Pieces between single U+0020 spaces, with empty pieces dropped."""
    return nonempty_tokens(F.split(text, " ", -1))


def word_tokens(text: Column) -> Column:
    """Maximal runs of ASCII letters, digits and underscore (Java's ``\\W+`` separator)."""
    return nonempty_tokens(F.split(text, "[^A-Za-z0-9_]+", -1))


def parse_utc_timestamp(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text as UTC, whatever the session time zone; invalid text gives NULL."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utf8_text(binary: Column) -> Column:
    """Decode UTF-8 bytes; every byte outside a well-formed sequence becomes U+FFFD and NULL stays NULL."""
    text = binary.cast("string")
    # One character per byte; U+FFFD is written as its own three bytes.
    bytewise = F.regexp_replace(F.decode(binary, "ISO-8859-1"), rf"\G((?:{WELL_FORMED})*+)[\x80-\xff]", "$1\u00ef\u00bf\u00bd")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(bytewise, "ISO-8859-1").cast("string"))


def _quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".[]{}()\*+?^$|" else ch for ch in sep)
