"""64-bit hashes of words, shingles and byte windows, vectorised over many texts.

A polynomial hash over random byte codes, modulo 2**64.  Prefix sums give the
hash of any stretch of bytes in constant time; a final mix spreads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240607).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, size: int) -> np.ndarray:
    """1, b, b**2, ... for the base or its inverse; kept and grown as needed."""
    if len(_powers[name]) < size:
        base = _BASE if name == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:size]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power("up", len(data)), dtype=np.uint64, out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``starts`` to ``ends``, which depend on their bytes alone."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts joined by line breaks; places and hashes of all words; where each text's words begin and end."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(space & ~before)
    borders = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    return data, starts, stretch_hashes(prefix_sums(data), starts, ends), borders


def sequence_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of ``words`` (hashes) from ``starts`` to ``ends``."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power("up", len(words)), dtype=np.uint64, out=sums[1:])
    return stretch_hashes(sums, starts, ends)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its number of words and the sorted hashes of its distinct shingles.

    Words are runs of non-space bytes.  A text with fewer than ``width`` words has its whole
    sequence as the one shingle; a text without words has none.
    """
    _, _, words, borders = word_hashes(texts)

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        total = parts[0]
        for part in parts[1:]:
            total = mix(total * np.uint64(_BASE) + part)
        return total

    rolled = joined([words[i:len(words) - width + 1 + i] for i in range(width)]) if len(words) >= width else words[:0]
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        n = int(b - a)
        if n >= width:
            yield n, np.unique(rolled[a:b - width + 1])
        else:
            yield n, joined([words[a + i:a + i + 1] for i in range(n)]) if n else words[:0]


def balanced(sizes: list[int], most: int = 2 << 20) -> Iterator[slice]:
    """Slices of rows that hold about ``most`` bytes each."""
    start = held = 0
    for i, size in enumerate(sizes):
        held += size
        if held >= most:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))
