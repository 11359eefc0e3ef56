"""Hashes of the words of a text, for many words at a time."""

from __future__ import annotations

import numpy as np

_POSITIONS = 64
_FACTORS = np.random.default_rng(20240229).integers(0, 2**64, (8, _POSITIONS), dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others; another salt gives an independent hash."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end, in bytes."""
    inside = np.concatenate([[False], ~_SPACE[np.frombuffer(text, np.uint8)], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, spans: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """A 64-bit hash of each word, in order; equal words have equal hashes in every text.

    Each byte is multiplied by a random factor for its place in the word, so that one sum per word gives the hash.
    """
    starts, ends = spans or word_spans(text)
    if not len(starts):
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(text, np.uint8)
    place = np.arange(len(raw)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(raw)]])))
    values = (raw.astype(np.uint64) + np.uint64(1)) * _FACTORS[(place // _POSITIONS) % 8, place % _POSITIONS]
    if len(raw) > _POSITIONS * 8 and (ends - starts).max() > _POSITIONS * 8:
        # The factors repeat in a long word. Only bytes from there on are mixed, so that shorter words beside it keep theirs.
        far = place >= _POSITIONS * 8
        values[far] = mix(values[far] + (place[far] // (_POSITIONS * 8)).astype(np.uint64))
    values[_SPACE[raw]] = 0
    return mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of that many consecutive words."""
    n = len(hashes) - length + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i in range(length if n > 0 else 0):
        total = mix(total + hashes[i : i + n], i + 1)
    return total
