"""Hashed word shingles of texts.

Every word gets a 64-bit hash from sums over its bytes, every run of ``width`` words
one from its words; A to Z count as lower case. Whole texts are worked on with array
operations, in stretches that end between words.
"""

from __future__ import annotations

import numpy as np

STRETCH = 1 << 20
_rng = np.random.default_rng(20)
_BASE = int(_rng.integers(1 << 62)) * 2 + 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A random value for each byte; letters share theirs across case.
_BYTE = _rng.integers(1 << 63, size=256, dtype=np.uint64)
_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]
_BYTE[_SPACE] = 0


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.concatenate([[1], np.full(n - 1, base)]).astype(np.uint64))


_up = _powers(_BASE, 1 << 14)
_down = _powers(pow(_BASE, -1, 1 << 64), 1 << 14)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_stretch(data: np.ndarray) -> np.ndarray:
    global _up, _down
    if len(data) >= len(_up):
        _up, _down = _powers(_BASE, 2 * len(data)), _powers(pow(_BASE, -1, 1 << 64), 2 * len(data))
    space = np.concatenate([[True], _SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * _up[: len(data)])])
    return scramble((sums[ends] - sums[starts]) * _down[starts])


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, in order."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    if len(data) <= STRETCH:
        return _hash_stretch(data)
    found, start = [], 0
    while start < len(data):
        end = start + STRETCH
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        found.append(_hash_stretch(data[start:end]))
        start = end
    return np.concatenate(found)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles in ascending order; a text with fewer words than
    ``width`` has one, of all its words; one without words has none."""
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(words):
        return words
    span = min(width, len(words))
    sums = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        sums = sums * np.uint64(_BASE) + words[i : len(words) - span + 1 + i]
    return np.unique(scramble(sums))
