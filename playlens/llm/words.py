"""Hashes of words and of runs of words, computed for a whole text at once."""

from __future__ import annotations

import functools

import numpy as np

_BASE, _STEP = 0x9E3779B97F4A7C15 | 1, np.uint64(0xD6E8FEB86659FD93)
_INVERSE = pow(_BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=2)
def powers_of_base(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words end at ASCII white space."""
    x = np.frombuffer(text, np.uint8)
    blank = np.ones(len(x) + 2, bool)
    blank[1:-1] = (x == 32) | ((x >= 9) & (x <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of the text, in order."""
    starts, ends = word_bounds(text)
    if not len(starts):
        return np.empty(0, np.uint64)
    size = 1 << max(12, len(text).bit_length())
    powers, inverses = powers_of_base(size)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(1)) * powers[:len(text)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring values; none where there are fewer values."""
    size = len(hashes) - length + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(size, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k:k + size]
    return mix(out)
