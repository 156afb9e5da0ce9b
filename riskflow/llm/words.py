"""Words of many texts at once.

Splitting and hashing run as NumPy operations over the bytes of a whole Arrow batch, so the cost
of a word does not include a Python call. UTF-8 keeps every non-ASCII character out of the byte
ranges used as separators, hence byte classes split exactly where character classes would.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Bytes that end a word: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: All ASCII but digits and letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Turns A-Z into a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64, for i below at least ``n``; ``base`` is odd."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK_BYTES)
        up, down = (np.full(size, x, np.uint64) for x in (base, pow(base, -1, 1 << 64)))
        up[0] = down[0] = 1
        have = _powers[base] = (np.cumprod(up), np.cumprod(down))
    return have


class Words(NamedTuple):
    """The words of consecutive texts. ``bounds[i]:bounds[i + 1]`` are the words of text i;
    ``first`` and ``end`` are byte positions in ``data``; ``hashes`` identify the words, lower-cased if
    that was asked for, while ``data`` holds the texts as they are."""
    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8), offsets


def split(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Yield (index of the first text, its words and those of the texts after it) for blocks of
    about ``BLOCK_BYTES``, so that memory follows the block and the longest text, not the batch."""
    data, offsets = text_buffers(texts)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield at, _words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], separators, lower)
        at = to


def _words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, lower: bool) -> Words:
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = edges[edges > 0] - 1
    ends[edges] = inside[edges]
    first, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if len(first):
        up, down = powers(_BASE, len(data))
        values = _BYTE_VALUE[LOWER[data] if lower else data]
        values *= inside
        values *= up[:len(data)]
        hashes = mix(np.add.reduceat(values, first) * down[first])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, offsets, np.searchsorted(first, offsets), first, end, hashes)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word, and the hash, of every run of ``length`` words within one text."""
    n = len(words.hashes)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers(_STEP, n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * up[:n], out=total[1:])
    text = words.text_of_word()
    start = np.flatnonzero(text[:n - length + 1] == text[length - 1:])
    return start, mix((total[start + length] - total[start]) * down[start])


def shingle_sets(words: Words, length: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``length`` words; a shorter text that has
    words counts as one run."""
    start, hashes = windows(words, length)
    cuts = np.searchsorted(start, words.bounds)
    out = []
    for a, b, low, high in zip(words.bounds, words.bounds[1:], cuts, cuts[1:], strict=False):
        if high > low:
            values = np.sort(hashes[low:high])
            out.append(values[np.concatenate(([True], values[1:] != values[:-1]))])
        elif b > a:
            run = words.hashes[a:b] * powers(_STEP, b - a)[0][:b - a]
            out.append(mix(run.sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
