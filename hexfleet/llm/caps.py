"""Spherical caps that list-decode vectors: a structured random product code.

A filter direction joins one random codeword for each part of the space.  With B
codewords in each of three parts there are B^3 directions, yet the caps that hold a
vector are found from 3 B inner products: only the best codewords of each part can
make up the best directions.  Every vector's caps are as wide as it takes for
``CAPS_PER_VECTOR`` of them to hold it, because the heights that random parts
reach differ much between vectors.
"""

from __future__ import annotations

import numpy as np

PARTS = 3
#: Near copies at the least similarity share some 20 of these; unrelated vectors hardly ever share one.
CAPS_PER_VECTOR = 64
DIRECTIONS_PER_VECTOR = 1_000
LEAST_WIDTH = 24
#: Cap numbers of different widths stay apart above this bit.
WIDTH_BIT = 44


def codewords_for(vectors: int) -> int:
    """Codewords in each part for a table of so many vectors."""
    return max(8, int(np.ceil((DIRECTIONS_PER_VECTOR * max(1, vectors)) ** (1 / PARTS))))


class ProductCode:
    """The caps for vectors of one width; equal arguments always give equal caps."""

    def __init__(self, width: int, codewords: int):
        rng = np.random.default_rng(93)
        # The rotation spreads every vector over all parts; short vectors get zeros behind them.
        padded = PARTS * -(-max(width, LEAST_WIDTH) // PARTS)
        self.width, self.codewords = width, codewords
        self.rotation = np.linalg.qr(rng.standard_normal((padded, padded)))[0][:width]
        parts = rng.standard_normal((PARTS, codewords, padded // PARTS))
        self.parts = parts / np.linalg.norm(parts, axis=2, keepdims=True)

    def decode(self, unit: np.ndarray) -> np.ndarray:
        """The caps that hold each vector, one row for each."""
        split = (unit @ self.rotation).reshape(len(unit), PARTS, -1)
        heights, caps = np.zeros((len(unit), 1)), np.zeros((len(unit), 1), np.int64)
        for part, codewords in enumerate(self.parts):
            products = split[:, part] @ codewords.T
            words = _highest(products)
            products = np.take_along_axis(products, words, axis=1)
            heights = (heights[:, :, None] + products[:, None]).reshape(len(unit), -1)
            caps = (caps[:, :, None] * self.codewords + words[:, None]).reshape(len(unit), -1)
            best = _highest(heights)
            heights, caps = np.take_along_axis(heights, best, axis=1), np.take_along_axis(caps, best, axis=1)
        return caps | (self.width << WIDTH_BIT)


def _highest(heights: np.ndarray) -> np.ndarray:
    """The places of the highest ``CAPS_PER_VECTOR`` values in each row."""
    if heights.shape[1] <= CAPS_PER_VECTOR:
        return np.broadcast_to(np.arange(heights.shape[1]), heights.shape)
    return np.argpartition(-heights, CAPS_PER_VECTOR, axis=1)[:, :CAPS_PER_VECTOR]
