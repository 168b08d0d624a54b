"""Packing tokenized examples into training sequences: vector bin packing with the dot-product rule.

A sequence has three limits at once: tokens, segments (pieces of different examples) and
loss-bearing tokens.  An open sequence takes, among the pieces that fit in all three, the one
whose size vector has the largest dot product with the room that is left, each dimension
weighted by how scarce it is.  Where nothing fits, the gap is filled by cutting a piece.

Each task packs its own rows as they stream by, so no row is shuffled and memory holds one
bounded pool of pieces.  A retried task that reads the same rows in the same order packs them alike.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.batches import distinct_parts, runs_by_bytes

RUN_BYTES = 4 << 20  # of text, encoded at a time; its tokens and their indices take about 15 times as much
KNOWN_WORDS = 100_000
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN_WORD = re.compile(f"[{PLAIN_LETTERS}]+").fullmatch
POOL_PIECES = 2048
PLACED = 1e18  # the size of a piece that is already in a sequence: it fits nowhere
POOL_TOKENS = 1 << 20


class WordEncoder:
    """Token ids of texts by a lower-casing word-level BPE tokenizer, each distinct word encoded once a run.

    Such a tokenizer never joins tokens across spaces, nor a letter with a mark such as a comma, so
    texts may be cut there.  Words of plain lower-case letters go straight to the tokenizer's model;
    everything else takes its full path.  Texts with combining marks, which case changes may join to
    other letters, and with what may be a special token's name are encoded whole, and so is every
    text if the tokenizer fails the comparison made at the start.
    """

    SAMPLE = "The End, of that! Été|x; a1 b's"

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_json)
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): "".join(part for part, _ in split(c)) for c in PLAIN_LETTERS}
        self.known: dict[str, list[int]] = {}
        self.by_word = True
        texts = pa.array([self.SAMPLE])
        self.by_word = self.encode(texts)[0].tolist() == self.whole([self.SAMPLE])[0]

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for start in range(0, len(texts), 10_000)
                for e in self.tokenizer.encode_batch_fast(texts[start:start + 10_000], add_special_tokens=False)]

    def of_words(self, words: list[str]) -> list[list[int]]:
        model, spelling, known = self.tokenizer.model.tokenize, self.spelling, self.known
        new = [word for word in words if word not in known]
        other = [word for word in new if not PLAIN_WORD(word)]
        found = dict(zip(other, self.whole(other)))
        for word in new:
            if word not in found:
                found[word] = [t.id for t in model(word if word.isascii() else word.translate(spelling))]
        ids = [known.get(word) or found.get(word, []) for word in words]
        known.update(islice(found.items(), max(0, KNOWN_WORDS - len(known))))  # frequent words come early
        return ids

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; none for a null or empty one."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, r"\pM|<\|") if self.by_word else pa.array([True] * len(texts))
        plain = pc.replace_substring(pc.ascii_lower(pc.if_else(odd, "", texts)), "\n", " ")
        ends, codes, words = distinct_parts(pc.replace_substring_regex(plain, r"([a-z])([.,!?;:|*#$%&])", r"\1 \2"))
        of_word = self.of_words(words)
        sizes = np.fromiter(map(len, of_word), np.int64, len(of_word))
        flat = np.fromiter(chain.from_iterable(of_word), np.uint32, int(sizes.sum()))
        first, length = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        before = np.concatenate([[0], np.cumsum(length)])
        at = np.repeat(first - before[:-1], length)
        at += np.arange(before[-1])
        ids = np.split(flat[at], before[ends[1:-1]])
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            ids[i] = np.array(self.whole([texts[int(i)].as_py()])[0], np.uint32)
        return ids


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def fill_sequences(sizes: np.ndarray, limits: np.ndarray, cut: int) -> tuple[list[list[tuple[int, int, int]]], list]:
    """Pack pieces of ``sizes`` (n x 3: tokens, segments, loss tokens) into sequences of ``limits``.

    Returns full sequences and, in the same form, those still open to more pieces, each a list of
    (piece, first token, tokens).  Loss tokens are the last ones of a piece.  Gaps of ``cut`` tokens
    or more that no whole piece fits are filled with the beginning of a piece; with ``cut`` 0 pieces
    stay whole.
    """
    left, begin = sizes.T.astype(np.float64), np.zeros(len(sizes), np.int64)
    weight = sizes.mean(0) / limits ** 3.0
    full, open_, remaining = [], [], len(sizes)
    while remaining:
        room, sequence = limits.astype(np.float64), []
        while room[0] > 0 and room[1] > 0 and remaining:
            fits = (left[0] <= room[0]) & (left[1] <= room[1]) & (left[2] <= room[2])
            i = int(np.argmax(np.where(fits, (weight * room) @ left, -1.0)))
            if fits[i]:
                taken = left[:, i].copy()
                left[:, i] = PLACED
                remaining -= 1
            else:
                if not cut or room[0] < cut:
                    break
                i = int(np.argmax(np.where(left[0] < PLACED, left[0], -1.0)))
                quiet = left[0, i] - left[2, i]  # tokens before the first that bears loss
                tokens = min(room[0], quiet + room[2], left[0, i] - 1)
                if tokens < cut:
                    break
                taken = np.array([tokens, 1, max(0.0, tokens - quiet)])
                left[:, i] -= (taken[0], 0, taken[2])
            sequence.append((i, int(begin[i]), int(taken[0])))
            begin[i] += int(taken[0])
            room -= taken
        (full if remaining else open_).append(sequence)
    return full, open_


def pack_examples(df: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                  prompt_col: str | None = None, max_tokens: int = 2048, max_segments: int | None = None,
                  max_loss_tokens: int | None = None, end_id: int = 1, cut: int = 16) -> DataFrame:
    """Tokenize examples and place them in sequences, one row for each piece of an example.

    An example is the ids of its prompt (if ``prompt_col`` is given), then those of its text, then
    ``end_id``; all but the prompt bear loss.  Returns (id, start, length, ids, doc_tokens,
    sequence_id, offset): ``ids`` are the piece's tokens as little-endian 32-bit numbers, ``start``
    counts the example's tokens before them and ``offset`` those before them in the sequence.
    Examples over a limit are cut into pieces; with ``cut`` 0 only those are.  Without
    ``max_segments`` or ``max_loss_tokens`` only the tokens limit a sequence.

    A null text or prompt is empty, so such an example is ``end_id`` alone.  Repeated rows are
    packed as often as they occur, null ids stay null, other columns are not read, and an empty
    table gives no pieces.
    """
    limits = np.array([max_tokens, *(max_tokens if limit is None else limit for limit in (max_segments, max_loss_tokens))])
    if limits.min() < 1:
        raise ValueError("the limits of a sequence must be at least 1")

    def pieces_of(n: int, quiet: int) -> Iterator[tuple[int, int, int]]:
        """(first token, tokens, loss tokens) of pieces that each fit in an empty sequence."""
        start = 0
        while start < n:
            end = min(n, start + max_tokens, max(start, quiet) + int(limits[2]))
            yield start, end - start, end - max(start, min(quiet, end))
            start = end

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = word_encoder(tokenizer_json)
        next_sequence = TaskContext.get().partitionId() << 33
        pool: list[tuple] = []  # id, start, ids, loss tokens, tokens of the example

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal next_sequence, pool
            sizes = np.array([(len(ids), 1, loss) for _, _, ids, loss, _ in pool], np.int64).reshape(-1, 3)
            full, open_ = fill_sequences(sizes, limits, cut)
            rows = []
            for sequence in full + (open_ if last else []):
                offset = 0
                for i, begin, length in sequence:
                    key, start, ids, _, total = pool[i]
                    rows.append((key, start + begin, length, ids[begin:begin + length].astype("<u4").tobytes(),
                                 total, next_sequence, offset))
                    offset += length
                next_sequence += 1
            rest = []
            for i, begin, length in chain.from_iterable([] if last else open_):
                key, start, ids, loss, total = pool[i]
                after = len(ids) - begin - length
                rest.append((key, start + begin, ids[begin:begin + length], min(length, max(0, loss - after)), total))
            pool = rest
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 7, kinds)], names=names)

        waiting = 0
        for run in runs_by_bytes(batches, "text", RUN_BYTES):
            prompts = encoder.encode(run.column("prompt")) if prompt_col else repeat(np.empty(0, np.uint32))
            for key, prompt, text in zip(run.column("id").to_pylist(), prompts,
                                         encoder.encode(run.column("text"))):
                ids = np.concatenate([prompt, text, [end_id]]).astype(np.uint32)
                for start, length, loss in pieces_of(len(ids), len(prompt)):
                    pool.append((key, start, ids[start:start + length], loss, len(ids)))
                    waiting += length
                if len(pool) >= POOL_PIECES or waiting >= POOL_TOKENS:
                    yield flush(last=False)
                    waiting = sum(len(p[2]) for p in pool)
        if pool:
            yield flush(last=True)

    source = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       (F.col(prompt_col) if prompt_col else F.lit(None)).cast("string").alias("prompt"))
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    from pyspark.sql.pandas.types import to_arrow_type
    kinds = [to_arrow_type(source.schema["id"].dataType), pa.int64(), pa.int64(), pa.binary(), pa.int64(),
             pa.int64(), pa.int64()]
    id_type = source.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return source.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
