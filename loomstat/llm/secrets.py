"""Secrets in source, configuration and prose, found by reading assignments.

Known forms (keyword assignments, access keys, long hexadecimal strings) are matched by pattern.
Beyond these, text is read as name-literal pairs: ``name = "literal"``, ``name: literal``,
``"name" => 'literal'`` and the like, also with a type as in ``name: str = "literal"``, with string prefixes, triple
quotes, literals joined by a sign, and as ``<name>literal</name>``.  A pair whose value is the name of an earlier pair
takes over that pair's literal.  A literal is reported when the name it ends up under is sensitive enough for
how random the literal looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
KEYWORD = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
# What stands between the brackets of a type, with up to two more pairs inside.  Nothing here gives characters back,
# so that a line of open brackets takes no longer than any other.
PLAIN_PART = r"(?:[^<>\[\]\n:=;\"(){}]|::)"
BRACKETS = rf"[<\[]{PLAIN_PART}*+(?:[<\[]{PLAIN_PART}*+(?:[<\[]{PLAIN_PART}*+[>\]]{PLAIN_PART}*+)*+[>\]]{PLAIN_PART}*+)*+[>\]]"
# A declared type: str, Optional[str], &'static str, Map<String, String>, string | null.
TYPE = (r"""(?:&'\w++[ \t]++|[&*]|\[\]|(?:mut|dyn|readonly)[ \t]++)*+[A-Za-z_]\w*+(?:(?:\.|::)\w++)*+"""
        rf"""(?:{BRACKETS})?[?!]?(?:[ \t]*+\|[ \t]*+[\w.\[\]]++)*+""")
TYPED = rf"({TYPE})[ \t]*+:?=(?![=>])"
PAIR = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["'\]]{0,2}"""
                  rf"(?:(?:[?!]?[ \t]*+:[ \t]*+|[ \t]++(?=(?:string|\[\]byte)\b)){TYPED}|[ \t]*+(?::=|=>|[:=]))[ \t]*+"
                  r"""(?:(?:[rbufRBUFL]{1,2}|[@$])(?=["']))?+(?:\"""((?:[^"\\]|\\.|"(?!""))*+)\"""|\'\'\'((?:[^'\\]|\\.|'(?!''))*+)\'\'\'"""
                  r"""|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([^\s"'(){}\[\],;]++))""", re.ASCII | re.DOTALL)
NAME, KIND, BARE = 1, 2, 7  # groups of a pair: its name, what may be a type, a value without quotes
MORE = re.compile(r"""["']\s*+[+.&]?\s*+["']([^"'\\\n]++)(?=["'])""")  # the next part of a joined literal
ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>([^<>\n]++)</")
IN_ADDRESS = re.compile(r"://[^\s:/@\"'<>]++:([^\s/@\"'<>]{4,}+)@")
DECLARED = re.compile(TYPED, re.ASCII)
ANY_SIGN = r"[:=]|</|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
# How strongly a part of a name says that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9,
             "credentials": 0.9, "token": 0.9, "apikey": 0.9, "private": 0.7, "auth": 0.6, "bearer": 0.8,
             "signature": 0.5, "key": 0.5, "access": 0.3, "api": 0.3, "client": 0.1, "pass": 0.7}
LEAST_SCORE = 0.5
REPLACEMENT = "[REDACTED]"


class Span(NamedTuple):
    """A finding; positions are code points, ``value`` is where the secret itself begins."""

    kind: str
    start: int
    end: int
    value: int
    score: float


def sensitivity(name: str) -> float:
    return min(1.0, sum(SENSITIVE.get(part.lower(), 0.0) for part in set(NAME_PARTS.findall(name))))


def may_hold_words(name: str) -> bool:
    """Whether a name says by one of its parts alone that its value is secret, so that the value may be a phrase."""
    return any(SENSITIVE.get(part.lower(), 0.0) >= 0.9 for part in NAME_PARTS.findall(name))


def randomness(literal: str, phrase: bool = False) -> float:
    """0 for what is no secret by its form, up to 1 for about 3.5 bits a character over 8 characters or more.

    Spaces are allowed only in a ``phrase``.
    """
    if len(literal) < 6 or " " in literal and not phrase or "://" in literal or literal == REPLACEMENT:
        return 0.0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    mixed = any(c.isdigit() for c in literal) + any(c.isalpha() for c in literal)
    return min(1.0, entropy / 3.5) * (1.0 if mixed == 2 else 0.6) * min(1.0, len(literal) / 8)


def assigned_literals(text: str) -> Iterator[Span]:
    """Literals that end up under a sensitive name, and passwords in addresses."""
    literals: dict[str, tuple[str, int, int]] = {}
    reported = set()

    def judged(under: str, *parts: tuple[str, int, int]) -> Iterator[Span]:
        """The parts of a literal, if the whole of it is secret under this name."""
        score = sensitivity(under) * randomness("".join(part for part, _, _ in parts), may_hold_words(under))
        for _, start, end in parts if score >= LEAST_SCORE else ():
            if (start, end) not in reported:
                reported.add((start, end))
                yield Span("literal", start, end, start, round(score, 4))

    for pair in PAIR.finditer(text):
        name, kind, group = pair[NAME], pair[KIND] or "", pair.lastindex
        value = (pair[group], *pair.span(group))
        parts = [value]
        if group == BARE:
            if text[pair.end():pair.end() + 1] in ("[", "("):  # a call or a lookup, no literal
                continue
            value = literals.get(value[0].rstrip("."), value)
            parts = [value]
        else:
            while (more := MORE.match(text, parts[-1][2])) and len(parts) < 100:
                parts.append((more[1], *more.span(1)))
        literals[name] = value
        # In "label: name = literal" the name stands where a type would, and "name: value = ..." may be no type.
        yield from judged(max(name, kind, key=sensitivity), *parts)
        if any(c.isdigit() for c in kind):
            yield from judged(name, (kind, *pair.span(KIND)))
    for element in ELEMENT.finditer(text):
        yield from judged(element[1], (element[2], *element.span(2)))
    for address in IN_ADDRESS.finditer(text):
        if address.span(1) not in reported and address[1] != REPLACEMENT:
            yield Span("literal", *address.span(1), address.start(1), 1.0)


def find_secrets(text: str) -> list[Span]:
    """All findings, by start and then kind."""
    found = [Span("assign", *m.span(), m.start(1), 1.0) for m in KEYWORD.finditer(text) if len(m[1]) >= 6]
    found += [Span("access", *m.span(), m.start(), 1.0) for m in ACCESS_KEY.finditer(text)]
    found += [Span("hex", *m.span(), m.start(), 1.0) for m in HEXADECIMAL.finditer(text)]
    found += assigned_literals(text)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def candidates(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Positions and texts of those that hold a separator or a known form; no other text has findings."""
    for i in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, ANY_SIGN), False)).to_pylist():
        yield i, texts[i].as_py()


def scan_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) with one row for each input row and an empty list where nothing is found.

    A span has its kind (assign, access, hex or literal), start and end (exclusive) in code points,
    the position where the secret value begins, and a score from 0 to 1.  A null text is empty.
    Repeated rows and null ids stay, other columns are not read, an empty table gives no rows.
    """
    spans = "array<struct<kind:string,start:long,end:long,value:long,score:double>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("value", pa.int64()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for i, text in candidates(batch.column("text")):
                found[i] = [span._asdict() for span in find_secrets(text)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], names=["id", "spans"])

    source = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(scan, f"id {source.schema['id'].dataType.simpleString()}, spans {spans}") \
        .withColumnRenamed("id", id_col)


def is_code(text: str, span: Span) -> bool:
    """Whether a keyword assignment has only met a type, as in ``password: String = ...``, or a call or lookup in code."""
    if span.kind == "assign" and text[span.end:span.end + 1] in ("[", "(") and text[span.value - 1] not in "\"'":
        return True
    declared = span.kind == "assign" and text[span.start:span.value].rstrip().endswith(":") and DECLARED.match(text, span.value)
    return bool(declared) and not any(c.isdigit() for c in declared[1])


def redact(text: str) -> str:
    """The text with every secret value replaced; overlapping ones count as one.  Types, calls and lookups in code stay."""
    parts, done = [], 0
    for start, end in sorted((span.value, span.end) for span in find_secrets(text) if not is_code(text, span)):
        if start >= done:
            parts += [text[done:start], REPLACEMENT]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with secret values replaced in the text; null texts stay null."""
    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        changed = dict(candidates(texts))
        if not changed:
            return texts
        return pa.array([redact(changed[i]) if i in changed else text.as_py() for i, text in enumerate(texts)],
                        pa.string())

    return df.withColumn(text_col, redacted(F.col(text_col)))
