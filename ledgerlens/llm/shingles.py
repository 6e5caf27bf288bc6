"""Word shingles of texts as sorted arrays of 64-bit hashes, and their MinHash samples, computed with numpy.

A word is a run of characters other than space and the ASCII control characters tab to carriage return. A-Z count as
a-z; no other letters are folded. A text of fewer words than a shingle holds has one shingle, the whole sequence; a
text without words has none.
"""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_RANDOM = np.random.Generator(np.random.PCG64(20_090_112))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTER = np.where(_SPACE, np.uint64(0), _RANDOM.integers(1, _MASK, 256, dtype=np.uint64))
_FOLDED = _LETTER.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_STEPS = _RANDOM.integers(1, _MASK, 64, dtype=np.uint64) | np.uint64(1)
_powers = np.ones((2, 1), np.uint64)


def _power_table(size: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64, grown as longer texts arrive."""
    global _powers
    if _powers.shape[1] < size:
        steps = np.full((2, 1 << size.bit_length()), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None, fold_case: bool = True) -> np.ndarray:
    """One hash per word, in order; equal words have equal hashes."""
    letters = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[letters], [True])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_table(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _LETTER)[letters] * up[:len(letters)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * down[starts])


def word_runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """One hash for each run of `words` words, in order; fewer words than that are one run."""
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for step in range(size):
        runs += hashes[step:step + len(runs)] * _STEPS[step]
    return _mix(runs)


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of `words` words."""
    hashes = word_hashes(text)
    return np.unique(word_runs(hashes, words)) if len(hashes) else hashes


def minhashes(shingles: np.ndarray, samples: int) -> np.ndarray:
    """For each of `samples` hash functions, the smallest value over a non-empty shingle set."""
    factors = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, samples, dtype=np.uint32) | np.uint32(1)
    lowest = np.full(samples, 0xFFFFFFFF, np.uint32)
    for part in range(0, len(shingles), 4096):
        values = (shingles[part:part + 4096] >> np.uint64(32)).astype(np.uint32)
        np.minimum(lowest, np.multiply.outer(factors, values).min(axis=1), out=lowest)
    return lowest
