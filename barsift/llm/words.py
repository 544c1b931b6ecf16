"""Word boundaries and 64-bit word hashes of whole texts, computed on arrays."""

from __future__ import annotations

import functools

import numpy as np

#: Bytes that belong to a word: ASCII letters and digits, and every byte of other characters.
LETTERS = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
#: Bytes that belong to a word where only ASCII white space separates words.
VISIBLE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@functools.lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return powers(BASE), powers(INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_spans(data: bytes, inside: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it."""
    mark = np.zeros(len(data) + 2, bool)
    mark[1:-1] = inside[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(mark[1:] != mark[:-1])
    return edges[::2], edges[1::2]


def value_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of 64-bit values, from running sums over all of them; equal spans hash alike."""
    forward, back = _powers(1 << max(16, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * forward[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts])


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span's bytes; equal bytes hash alike."""
    return value_hashes(BYTE_VALUES[np.frombuffer(data, np.uint8)], starts, ends)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words, without case and punctuation, in order."""
    data = (text or "").lower().encode("utf-8", "surrogatepass")
    return span_hashes(data, *word_spans(data))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` successive items; of all items where there are fewer."""
    length = min(length, len(hashes))
    if not length:
        return hashes
    count = len(hashes) - length + 1
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(BASE) + hashes[k : k + count]
    return mix(total)
