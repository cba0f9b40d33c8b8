"""Word and window hashes of whole texts, computed with numpy inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are polynomials modulo 2**64, so the hash of any window comes from
two prefix sums; they are the same in every process and at every run.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 14)
        made = []
        for base in (BASE, INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which `span_hash` reads the hash of any run of `values`."""
    up, _ = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs [start, end) behind `sums`; equal runs get equal hashes."""
    _, down = _powers_to(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of `length` consecutive values, by its start."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(values) - length + 1)
    return span_hash(prefix_sums(values), starts, starts + length)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of a text start and end."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a text, in order."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    return span_hash(prefix_sums(BYTE_VALUES[data]), starts, ends)


def shingle_set(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of `size` words of a text, A-Z lower-cased.

    A text with fewer words has one shingle, its whole word sequence; one without words has
    none.
    """
    words = word_hashes(text.lower())
    if not len(words):
        return np.zeros(0, np.uint64)
    return np.unique(window_hashes(words, min(size, len(words))))


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of `n` items lie in a window of `length` items whose entry in `starts` is true."""
    before = np.zeros(n + length, np.int64)
    np.cumsum(starts, out=before[length : length + len(starts)])
    before[length + len(starts) :] = before[length + len(starts) - 1]
    return before[length:] > before[:n]
