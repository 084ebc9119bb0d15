"""Token ids of texts when a tokenizer treats words apart: every distinct word is encoded once.

Word frequencies are so uneven that most words of a text have been met before.
Ids are kept per word in arrays sorted by the word's hash, in each Python
worker, and texts are assembled from them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from signalframe.llm.words import SPACED, Words, words


class WordIds:
    """Encodes rows of text by looking up their words.

    ``encode`` takes a list of words and returns the ids of all and the number
    of ids of each.  ``most`` bounds the words remembered; beyond it the memory
    starts anew, which costs time but changes no id.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], codes: np.ndarray = SPACED, joints=None, most: int = 1_000_000):
        self._encode, self._codes, self._joints, self._most = encode, codes, joints, most
        self._forget()

    def _forget(self) -> None:
        self._keys, self._at, self._size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids, self._used = np.zeros(1 << 16, np.uint32), 0

    def rows(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after another, and where each row begins and the last ends."""
        found = words(offsets, data, self._codes, self._joints)
        keys, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
        self._learn(found, data, keys, first)
        entry = np.searchsorted(self._keys, keys)
        at, size = self._at[entry][which], self._size[entry][which]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.repeat(at - (ends - size), size) + np.arange(total)]
        bounds = np.searchsorted(found.row, np.arange(len(offsets)))
        return ids, np.append(0, ends)[bounds]

    def _learn(self, found: Words, data: np.ndarray, keys: np.ndarray, first: np.ndarray) -> None:
        if len(self._keys) > self._most:
            self._forget()
        near = np.minimum(np.searchsorted(self._keys, keys), max(0, len(self._keys) - 1))
        new = np.flatnonzero(self._keys[near] != keys) if len(self._keys) else np.arange(len(keys))
        if not len(new):
            return
        ids, size = self._encode([data[a:b].tobytes() for a, b in zip(found.start[first[new]], found.end[first[new]])])
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used : self._used + len(ids)] = ids
        at = self._used + np.cumsum(size) - size
        self._used += len(ids)
        keys = np.concatenate([self._keys, keys[new]])
        order = np.argsort(keys, kind="stable")
        self._keys, self._at, self._size = keys[order], np.concatenate([self._at, at])[order], np.concatenate([self._size, size])[order]
