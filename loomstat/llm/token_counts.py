"""Token counts of whole texts, without keeping the tokens.

Texts are cut at safe boundaries: places where the tokenizer never joins what stands on either
side.  For a SentencePiece model that is a space after another character, which holds if no
piece of the vocabulary has the space mark after another character; the space itself comes back
as the mark that the model puts before every text.  A text's count is then the sum over its
pieces, each distinct piece of a run of texts is encoded once, and long texts need no long encodings.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.batches import distinct_parts, runs_by_bytes

SPACE_MARK = "▁"
SAFE_BOUNDARY = re.compile(r"(?<=[^ ]) (?=.)", re.DOTALL)
RUN_BYTES = 32 << 20


class PieceCounter:
    """Counts tokens with a SentencePiece model, encoding each distinct piece of a run of texts once."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        plain = self.model.encode(["a  b ", "ﬁ"], out_type=str)
        self.splits = (not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
                       and ["".join(p) for p in plain] == ["▁a▁▁b▁", "▁ﬁ"])

    def lengths(self, pieces: list[str]) -> list[int]:
        return list(map(len, self.model.encode(pieces, num_threads=1)))

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Token counts of the texts; a null text counts as an empty one."""
        if not self.splits:
            return np.array(self.lengths(pc.fill_null(texts, "").to_pylist()), np.int64)
        ends, codes, parts = distinct_parts(texts)
        before = np.concatenate([[0], np.cumsum(np.array(self.lengths(parts), np.int64)[codes])])
        counts = before[ends[1:]] - before[ends[:-1]]
        # A text with the mark itself has no safe boundary: the model takes the mark for one more space.
        marked = pc.fill_null(pc.match_substring(texts, SPACE_MARK), False).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(marked):
            counts[i] = self.lengths([texts[int(i)].as_py()])[0]
        # Where spaces stand together, only the first of them is a boundary.
        spaced = pc.fill_null(pc.match_substring_regex(texts, "  |^ | $"), False).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(spaced & ~marked):
            counts[i] = sum(self.lengths(SAFE_BOUNDARY.split(texts[int(i)].as_py())))
        return counts


@lru_cache(maxsize=2)
def piece_counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def count_tokens(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every text: (id, n_bytes, n_tokens), one row for each input row.

    Begin, end and other special tokens are not added, and their names inside a text are ordinary
    text.  A null text counts as empty: no bytes and no tokens.  Repeated rows and null ids stay
    as they are, other columns are not read, and an empty table gives an empty result.
    ``model_file`` is opened by the workers, so every machine needs it under that path.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_file)
        for run in runs_by_bytes(batches, "text", RUN_BYTES):
            counts = pa.array(counter.counts(run.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([run.column("id"), run.column("n_bytes"), counts],
                                             names=["id", "n_bytes", "n_tokens"])

    source = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = source.schema["id"].dataType.simpleString()
    counted = source.mapInArrow(encode, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
