"""Fuzzy keys for words of up to 23 bits from the binary Golay code.

The code has 4096 codewords, and every 23-bit word lies within 3 bits of exactly one.  A word's
keys are the codewords within 4 bits: one to six of them.  Two words that differ in at most 2 bits
share a key, because the word half-way between them is within 1 bit of both and within 3 bits of
some codeword.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
LENGTH, CHECK_BITS = 23, 11
MOST_KEYS = 6


def remainder(word: int) -> int:
    """The word as a polynomial, modulo the generator; zero for codewords."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits' values; then, by remainder, the error patterns and their number."""
    high = np.array([remainder(value << CHECK_BITS) for value in range(1 << (LENGTH - CHECK_BITS))], np.int64)
    patterns = np.zeros((1 << CHECK_BITS, MOST_KEYS), np.int64)
    number = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            error = sum(1 << bit for bit in bits)
            at = remainder(error)
            patterns[at, number[at]] = error
            number[at] += 1
    return high, patterns, number


def codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (0 to 4095) of the codewords within 4 bits of each word, and which of the 6 columns hold one."""
    high, patterns, number = tables()
    words = words.astype(np.int64)
    at = high[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))
    return (words[:, None] ^ patterns[at]) >> CHECK_BITS, np.arange(MOST_KEYS) < number[at][:, None]
