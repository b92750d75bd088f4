"""Hashes of a text's words and word sequences, computed with numpy."""

from __future__ import annotations

import numpy as np

# Odd multipliers of the polynomial hashes.
BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)
# Bytes hashed at a time, which bounds the memory for very long texts.
CHUNK = 2**20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all of the input."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """The powers of a base, made where they are first needed.

    They are left behind when a function that uses them is sent to the executors.
    Otherwise every such function takes 16 MB of the driver's memory.
    """

    def __init__(self, base: int):
        self.base, self.made = base, np.ones(1, dtype=np.uint64)

    def first(self, count: int) -> np.ndarray:
        if len(self.made) < count:
            factors = np.full(2 * count, self.base, dtype=np.uint64)
            factors[0] = 1
            self.made = np.multiply.accumulate(factors)
        return self.made[:count]

    def __reduce__(self) -> tuple[type, tuple[int]]:
        return Powers, (self.base,)


_UP = Powers(BASE)
_DOWN = Powers(pow(BASE, -1, 2**64))


def lowered(text: str | None) -> np.ndarray:
    """The text's UTF-8 bytes with A-Z in lower case."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than space, tab and line breaks."""
    blank = np.ones(len(data) + 2, dtype=bool)
    blank[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray, bounds: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """A 64-bit hash of each word, in order; ``bounds`` has other words than blanks separate."""
    starts, ends = bounds or word_bounds(data)
    out, first = np.empty(len(starts), dtype=np.uint64), 0
    while first < len(starts):
        at = starts[first]
        last = max(int(np.searchsorted(ends, at + CHUNK, "right")), first + 1)
        size = int(ends[last - 1] - at)
        if size > CHUNK:  # a single word longer than a chunk
            value = np.uint64(0)
            for part in range(int(at), int(ends[first]), CHUNK):
                piece = data[part : min(part + CHUNK, int(ends[first]))].astype(np.uint64) + np.uint64(1)
                value = mix(value + (piece * _UP.first(len(piece))).sum(keepdims=True))[0]
            out[first] = value
        else:
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum((data[at : at + size].astype(np.uint64) + np.uint64(1)) * _UP.first(size), out=sums[1:])
            s, e = starts[first:last] - at, ends[first:last] - at
            out[first:last] = mix((sums[e] - sums[s]) * _DOWN.first(size)[s])
        first = last
    return out


def shingles(data: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``n`` words.

    Fewer words make one run; a text without words has none.
    """
    words = word_hashes(data)
    n = min(n, len(words))
    if n == 0:
        return np.empty(0, dtype=np.uint64)
    value = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        value = value * STEP + words[i : len(words) - n + 1 + i]
    return np.unique(mix(value))
