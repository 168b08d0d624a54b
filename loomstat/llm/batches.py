"""Reading texts inside Arrow functions in runs of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def runs_by_bytes(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about ``max_bytes`` together.

    A single longer text is a run of its own, so what a run takes in memory follows the larger
    of ``max_bytes`` and the longest text, not the number of rows.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)


def distinct_parts(texts: pa.Array, separator: str = " ") -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Texts cut at a separator, each distinct part listed once.

    Returns (ends, codes, parts): text i consists of ``parts[c]`` for c in codes[ends[i]:ends[i+1]].
    A null or empty text is one empty part.
    """
    cut = pc.split_pattern(pc.fill_null(texts, ""), separator)
    listed = cut.flatten().dictionary_encode()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False))])
    return ends, listed.indices.to_numpy(zero_copy_only=False), listed.dictionary.to_pylist()
