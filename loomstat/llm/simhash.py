"""SimHash near-duplicates, found through fuzzy keys instead of comparing all fingerprints.

A 64-bit fingerprint is cut into three segments.  With at most 4 differing bits, either

* one segment is equal, and one of the other two differs in at most 2 bits; or
* every segment differs, so two of them differ in exactly 1 bit, which leaves half of each equal,
  and the third in at most 2 bits.

So a key is either a whole segment or two equal halves, with a Golay codeword near a further
segment: 33 to 35 bits, about 95 keys for each distinct fingerprint.  Any two fingerprints that
belong together meet under at least one key, where they are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.components import connected_components
from loomstat.llm.golay import codeword_indices
from loomstat.llm.storage import stored

SEGMENTS = ((42, 22), (21, 21), (0, 21))  # lowest bit, bits
MOST_BITS = 4
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 if it has no words."""
    import xxhash

    words = text.encode("utf-8", "replace").lower().split() if text else []  # bytes: A-Z and ASCII space only
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words]) - 1
    width = min(shingle_words, len(words))
    starts = [0, *(ends[:len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_digest  # big-endian
    counts, step = np.zeros(64, np.int64), 1 << 16
    spans = list(zip(starts, ends[width - 1:].tolist()))
    for at in range(0, len(spans), step):
        hashes = b"".join([digest(joined[i:j], HASH_SEED) for i, j in spans[at:at + step]])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(spans)).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) of every row, the fingerprint as a signed 64-bit number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.int64())],
                                             names=["id", "fingerprint"])

    source = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(hashed, f"id {source.schema['id'].dataType.simpleString()}, fingerprint long")


def fuzzy_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, position in ``values``) for every key of every unsigned fingerprint."""
    parts = [(values >> np.uint64(low)).astype(np.int64) & ((1 << bits) - 1) for low, bits in SEGMENTS]
    near = [codeword_indices(part) for part in parts]
    halves = [(part >> 11, part & 0x7FF) for part in parts]
    keys, rows = [], []

    def add(kind: int, exact: np.ndarray, segment: int) -> None:
        codewords, there = near[segment]
        row, column = np.nonzero(there)
        keys.append((kind << 40) | (exact[row] << 12) | codewords[row, column])
        rows.append(row)

    kinds = iter(range(1, 1 + 6 + 12))
    for equal, segment in permutations(range(3), 2):
        add(next(kinds), parts[equal], segment)
    for segment in range(3):
        one, other = (s for s in range(3) if s != segment)
        for a, b in product((0, 1), repeat=2):
            add(next(kinds), (halves[one][a] << 11) | halves[other][b], segment)
    return np.concatenate(keys), np.concatenate(rows)


def spanning_links(values: np.ndarray) -> list[tuple[int, int]]:
    """Links within MOST_BITS that connect all of ``values`` that such links can connect.

    Walks each component once.  A fingerprint leaves the search as soon as it is reached, so a
    crowded key costs about its length, and gives fewer links than it has fingerprints.
    """
    links, waiting = [], values
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            node = frontier.pop()
            close = np.bitwise_count(waiting ^ node) <= MOST_BITS
            if close.any():
                reached = waiting[close]
                links += [(node, other) for other in reached]
                frontier += list(reached)
                waiting = waiting[~close]
    return links


def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("fingerprint").to_numpy()
        keys, rows = fuzzy_keys(values.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], names=["key", "fingerprint"])


def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each key; rows come sorted by key."""
    rest_keys, rest = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links_of(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        sizes = np.diff(starts, append=len(keys))
        pair = starts[sizes == 2]
        pair = pair[np.bitwise_count(values[pair] ^ values[pair + 1]) <= MOST_BITS] if len(pair) else pair
        more = [link for start, size in zip(starts[sizes > 2], sizes[sizes > 2])
                for link in spanning_links(values[start:start + size])]
        a = np.concatenate([values[pair], np.array([x for x, _ in more], np.uint64)]).view(np.int64)
        b = np.concatenate([values[pair + 1], np.array([y for _, y in more], np.uint64)]).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for batch in batches:
        keys = np.concatenate([rest_keys, batch.column("key").to_numpy()])
        values = np.concatenate([rest, batch.column("fingerprint").to_numpy().view(np.uint64)])
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        rest_keys, rest = keys[last:], values[last:]
        if last:
            yield links_of(keys[:last], values[:last])
    if len(rest):
        yield links_of(rest_keys, rest)


def simhash_components(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 4) -> DataFrame:
    """Near-duplicate groups: (id, fingerprint, component_id), one row for each input row.

    Rows are linked if their fingerprints differ in at most 4 of 64 bits; ``component_id`` is the
    smallest id that a row reaches over such links, itself included.  Equal texts have equal
    fingerprints, so copies are counted once and never expanded into pairs.

    Texts without words, empty ones and nulls among them, have fingerprint 0 and are linked like
    any other.  Repeated rows stay.  A null id stays null and never names a component, unless no
    row of the component has an id.  Other columns are not read; an empty table gives no rows.
    """
    rows = stored(fingerprints(df, id_col, text_col, shingle_words), "simhash")
    groups = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    keys = groups.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    edges = keys.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long")
    roots = connected_components(edges)
    named = stored(groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "simhash-groups")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Stored, so that the last join can split a crowded fingerprint.
    members = stored(named.join(smallest, "root").select("fingerprint", "component_id"), "simhash-members")
    return rows.join(members, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")
