"""Words of a text and runs of them as 64-bit numbers, computed on whole arrays."""

from __future__ import annotations

import numpy as np

# A number for every byte.  Bytes with 0 stand between words.
PLAIN = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
PLAIN[[9, 10, 11, 12, 13, 32]] = 0
FOLDED = PLAIN.copy()  # the case of A to Z does not matter
FOLDED[65:91] = PLAIN[97:123]
LETTERS = FOLDED.copy()  # words end at ASCII punctuation, too
LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 0

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, dtype=np.uint64), np.full(size, b, dtype=np.uint64)]))
                        for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of each number spread over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(raw: bytes, table: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every word."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = table[np.frombuffer(raw, dtype=np.uint8)] != 0
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def word_numbers(raw: bytes, table: np.ndarray = PLAIN) -> np.ndarray:
    """A number for every word, the same for words that are equal by ``table``."""
    starts, _ = word_bounds(raw, table)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _base_powers(len(raw) + 1)
    values = table[np.frombuffer(raw, dtype=np.uint8)] * up[: len(raw)]
    return mixed(np.add.reduceat(values, starts) * down[starts])


def run_numbers(words: np.ndarray, n: int) -> np.ndarray:
    """A number for every ``n`` consecutive words."""
    size = max(0, len(words) - n + 1)
    total = np.zeros(size, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words[i:i + size]
    return mixed(total)
