"""Hashes of words and of runs of words, shared by the operators on repeated text."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE = 5
#: Two texts are near copies from this share of common shingles on.
SIMILARITY = (75, 100)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def word_hashes(text: str | None, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of every word, in order; words are what white space of ASCII
    separates.  ``fold`` lower-cases A to Z first.  Null texts have no words."""
    data = (text or "").encode()
    words = (data.translate(LOWER_ASCII) if fold else data).split()
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """The hashes with every bit made to depend on all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def run_hashes(values: np.ndarray, width: int, multiplier: np.uint64 = MULTIPLIER) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash of every run of ``width`` values.

    Runs double in length: the hash of 2n values is that of the first n, shifted
    by the multiplier's nth power, plus that of the next n.
    """
    if len(values) < width:
        return np.empty(0, dtype=np.uint64)
    done, total = np.zeros(len(values) + 1, dtype=np.uint64), 0
    block, size, power = values, 1, multiplier
    with np.errstate(over="ignore"):
        while True:
            if width & size:
                n = len(values) - total - size + 1
                done = done[:n] * power + block[total : total + n]
                total += size
            if total == width:
                return mixed(done)
            block = block[:-size] * power + block[size:]
            size, power = 2 * size, power * power


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct shingles of a text: all runs of ``SHINGLE`` words, or all of a
    shorter text's words as one; none without words."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every run of ``width`` values."""
    n, size = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size :][:n])
