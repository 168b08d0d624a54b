"""Document fingerprints by winnowing.

Every run of GRAM characters is hashed; of each window of WINDOW successive hashes the smallest is
kept, the rightmost one if several are equal.  Two texts that share a passage of
GRAM + WINDOW - 1 = 47 characters then share at least one kept hash, with its position in either text,
so a text of which half was rewritten is recognised from 94 characters on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 16, 32  # powers of two: both are built by doubling
BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
BLOCK = 1 << 20


def gram_hashes(points: np.ndarray, gram: int) -> np.ndarray:
    """32-bit hashes of every run of ``gram`` code points, from hashes of runs half as long."""
    hashes, size, power = points.astype(np.uint64) + np.uint64(1), 1, BASE
    while size < gram:
        hashes = hashes[:-size] * np.uint64(power) + hashes[size:]
        size, power = size * 2, power * power % (1 << 64)
    hashes ^= hashes >> np.uint64(32)
    return (hashes * np.uint64(MIX)) >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """Kept hashes in order of position, each as hash * 2^32 + position.

    A text shorter than ``gram`` counts as padded with zeros; an empty one keeps nothing.
    """
    if not text:
        return np.zeros(0, np.uint64)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if len(points) < gram:
        points = np.pad(points, (0, gram - len(points)))
    kept = []
    total = len(points) - gram + 1
    window = min(window, total)
    for start in range(0, total - window + 1, BLOCK):  # blocks overlap by a window, so none is missed between them
        end = min(total, start + BLOCK + window - 1)
        at = np.arange(start, end, dtype=np.uint64)
        lowest = gram_hashes(points[start:end + gram - 1], gram) << np.uint64(32) | (np.uint64(0xFFFFFFFF) - at)
        size = 1
        while size < window:
            step = min(size, window - size)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            size += step
        kept.append(lowest[np.concatenate([[True], lowest[1:] != lowest[:-1]])])
    found = np.unique(np.concatenate(kept)) if len(kept) > 1 else kept[0]
    found = found ^ np.uint64(0xFFFFFFFF)  # back to positions
    return found[np.argsort(found & np.uint64(0xFFFFFFFF), kind="stable")] if len(kept) > 1 else found


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of distinct kept hashes that two fingerprints have in common; 1 for two empty ones."""
    a, b = np.unique(one >> np.uint64(32)), np.unique(other >> np.uint64(32))
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) + len(b) else 1.0


def as_text(kept: np.ndarray) -> str:
    """16 hexadecimal digits for each kept hash: 8 of the hash, 8 of its position."""
    return kept.astype(">u8").tobytes().hex()


def fingerprint_texts(df: DataFrame, id_col: str, text_cols: list[str]) -> DataFrame:
    """Fingerprints of one or more texts in each row, and how like the first is to the others.

    Returns (id, <text>_fingerprint for each text, likeness_<text> for each but the first).  A null
    text is empty and has an empty fingerprint.  Repeated rows and null ids stay, other columns are
    not read, and an empty table gives no rows.
    """
    columns = [f"t{i}" for i in range(len(text_cols))]
    names = ["id", *(f"f{i}" for i in range(len(columns))), *(f"l{i}" for i in range(1, len(columns)))]

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in zip(*(batch.column(c) for c in columns)):
                kept = [winnow(text.as_py() or "") for text in texts]
                rows.append([*map(as_text, kept), *(likeness(kept[0], other) for other in kept[1:])])
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, zip(*rows))], names=names)

    source = df.select(F.col(id_col).alias("id"), *(F.col(t).alias(c) for t, c in zip(text_cols, columns)))
    kinds = [source.schema["id"].dataType.simpleString(), *["string"] * len(columns), *["double"] * (len(columns) - 1)]
    result = source.mapInArrow(fingerprints, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
    return result.toDF(id_col, *(f"{t}_fingerprint" for t in text_cols), *(f"likeness_{t}" for t in text_cols[1:]))
