"""Golomb coding of sorted 64-bit numbers with a power of two as divisor."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """``(first value, bits of a remainder, quotients, remainders)`` of ascending distinct ``uint64`` values.

    Gaps of evenly spread hashes follow a geometric distribution, for which a
    divisor near the mean gap is close to the shortest code.  Quotients are in
    unary, each closed by a zero bit, and apart from the remainders, so that
    both decode as whole arrays.
    """
    gaps = np.diff(values)
    mean = int((values[-1] - values[0]) // np.uint64(len(gaps))) if len(gaps) else 1
    width = max(0, mean.bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.ones(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    bits = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return int(values[0]), width, np.packbits(unary).tobytes(), np.packbits(bits.astype(np.uint8)).tobytes()


def decode(count: int, first: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The ``count`` values that ``encode`` was given."""
    gaps = np.zeros(count, np.uint64)
    gaps[0] = first
    if count > 1:
        closing = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)) == 0)[: count - 1]
        bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=(count - 1) * width).reshape(count - 1, width)
        low = (bits.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        gaps[1:] = ((np.diff(closing, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)) + low
    return np.cumsum(gaps, dtype=np.uint64)
