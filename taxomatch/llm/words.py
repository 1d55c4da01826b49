"""Hashes of words and of word windows, computed with NumPy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base & _MASK, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def normal_words(text: str | None) -> str:
    """Lower-case words, one space apart; null gives the empty string."""
    return " ".join((text or "").lower().split())


def word_hashes(normal: str) -> np.ndarray:
    """One 64-bit hash per word of a text from ``normal_words``."""
    data = np.frombuffer(normal.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    power, inverse = _base_powers(len(data))
    spaces = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], spaces + 1))
    terms = (data.astype(np.uint64) + np.uint64(1)) * power[: len(data)]
    terms[spaces] = 0
    return _mixed(np.add.reduceat(terms, starts) * inverse[starts])


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words; a shorter text is a single run, an empty one has none."""
    n = min(n, len(hashes))
    if n == 0:
        return hashes
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + len(out)]
    return _mixed(out)
