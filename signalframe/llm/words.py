"""Words of an Arrow text column as numpy arrays: where they stand and a 64-bit hash of each.

Texts are read as the UTF-8 bytes that Arrow holds, a bounded piece at a time,
so that memory does not follow the longest text.  A separator is always an
ASCII character, and its byte never occurs inside another character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SHINGLE = np.array([pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i in range(64)], np.uint64)


def byte_codes(separators: bytes, fold: bool = True) -> np.ndarray:
    """Per byte 0 for a separator, else a positive code, with ``fold`` the same for A-Z and a-z."""
    codes = np.arange(1, 257, dtype=np.uint64)
    codes[65:91] += 32 * fold
    codes[list(separators)] = 0
    return codes


#: Words are runs of anything but ASCII white space.
SPACED = byte_codes(b"\t\n\v\f\r ")
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """Parallel arrays with one entry a word, in text order."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over the others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the rows and the bytes of all texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, offsets, data = column.buffers()
    if not offsets:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1]
    return offsets.astype(np.int64), np.frombuffer(data or b"", np.uint8)


def blocks(offsets: np.ndarray, size: int = PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``size`` bytes together, or one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = last


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def words(offsets: np.ndarray, data: np.ndarray, codes: np.ndarray = SPACED, joints: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """The words of the rows between ``offsets``; ``row`` counts from 0, ``start`` and ``end`` are positions in ``data``.

    ``joints`` holds two tables over bytes: a word is also cut between a byte of the first and one of the second.
    """
    found, at, stop = [], int(offsets[0]), int(offsets[-1])
    while at < stop:
        end = min(at + PIECE, stop)
        while end < stop:  # a piece ends where no word can go on
            gap = np.flatnonzero(codes[data[end - 1 : end + PIECE]] == 0)
            end = min(end + PIECE, stop) if not len(gap) else min(end + int(gap[0]), stop)
            if len(gap):
                break
        found.append(_piece(offsets, data[at:end], at, codes, joints))
        at = end
    if not found:
        return Words(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64)))
    start, finish, hashes = (np.concatenate(x) for x in zip(*found))
    return Words(np.searchsorted(offsets, start, "right") - 1, start, finish, hashes)


def _piece(offsets: np.ndarray, data: np.ndarray, at: int, codes: np.ndarray, joints) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = codes[data]
    inside = values > 0
    breaks = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, at + len(data), "left")] - at
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[breaks] = inside[breaks]
    ends[:-1] &= ~inside[1:]
    ends[breaks - 1] = inside[breaks - 1]
    if joints:
        cut = joints[0][data[:-1]] & joints[1][data[1:]]
        begins[1:] |= cut
        ends[:-1] |= cut
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * power[: len(data)], out=sums[1:])
    return start + at, end + at, mixed((sums[end] - sums[start]) * inverse[start])


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words and their rows; a row with fewer words gives its whole sequence as one."""
    total = len(found.hash)
    if not total:
        return found.hash, found.row
    first = np.flatnonzero(np.diff(found.row, prepend=-1))
    size = np.diff(np.append(first, total))
    left = np.repeat(first + size, size) - np.arange(total)
    sums = found.hash * _SHINGLE[0]
    for k in range(1, n):
        sums[: total - k] += np.where(left[: total - k] > k, found.hash[k:] * _SHINGLE[k], np.uint64(0))
    whole = np.repeat(size < n, size)
    use = (left >= n) | (whole & (np.repeat(size, size) == left))
    return mixed(sums + np.minimum(left, n).astype(np.uint64))[use], found.row[use]
