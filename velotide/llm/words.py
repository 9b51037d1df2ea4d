"""Vectorised word splitting and hashing of Arrow text columns.

Texts are handled as UTF-8 bytes, a few megabytes at a time, so a task's memory
does not follow the number of rows in an Arrow batch. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 700_000
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
# Byte classes: 0 separates words; a word is a longest run of one other class.
NOT_SPACE = np.ones(256, np.uint8)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = 0
NO_FOLD = np.arange(256, dtype=np.uint8)
LOWER_ASCII = NO_FOLD.copy()
LOWER_ASCII[0x41:0x5B] += 0x20
BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(n: int) -> list[np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below n."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((BASE, INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """The words of some texts: text i has words bounds[i] to bounds[i + 1]."""

    data: np.ndarray    # the texts' bytes, after folding
    first: np.ndarray   # where each word begins in data
    end: np.ndarray     # where it ends
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        up, down = _power(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[self.data] * up[: len(self.data)], out=total[1:])
        return mix((total[self.end] - total[self.first]) * down[self.first])

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of consecutive texts, about BLOCK_BYTES at a time; one
    longer text is a block of its own."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at]
        at = to


def split_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = NOT_SPACE,
                fold: np.ndarray = NO_FOLD) -> Words:
    """Words are the longest runs of bytes of one class other than 0."""
    if fold is not NO_FOLD:
        data = fold[data]
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = classes[data]
    begins = (kind[1:] != 0) & (kind[1:] != kind[:-1])
    ends = (kind[:-1] != 0) & (kind[:-1] != kind[1:])
    starts = offsets[:-1][np.diff(offsets) > 0]  # words never reach over two texts
    begins[starts] = kind[starts + 1] != 0
    ends[starts] = kind[starts] != 0
    first = np.flatnonzero(begins)
    return Words(data, first, np.flatnonzero(ends), np.searchsorted(first, offsets))


def grams(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and where each
    text's runs begin. Texts with fewer words have none."""
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + hashes[k: k + n]
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    keep = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], counts)
    return mix(total[keep]), starts
