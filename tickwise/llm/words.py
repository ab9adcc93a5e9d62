"""Hashes of all words of an Arrow text column, computed on its byte buffer as a whole.

A word's hash is a sum over its bytes, so it comes from one running sum over the buffer; upper-case
A-Z counts as lower case.  ``SPACED`` takes words as what stands between white space,
``ALNUM`` as runs of ASCII letters, ASCII digits and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BYTE = np.arange(256)
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
SPACED = ~(((_BYTE >= 9) & (_BYTE <= 13)) | (_BYTE == 32))
ALNUM = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)

_BASE = 0x9E3779B97F4A7C15
_VALUE = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values, so that any of their bits may be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2^64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Block(NamedTuple):
    """Some texts of a column: their bytes, and their words in order."""

    first: int  # row of the first text
    rows: int
    raw: np.ndarray  # bytes of all texts
    data: np.ndarray  # the same with A-Z in lower case
    edges: np.ndarray  # where each text starts in data, and the end
    row: np.ndarray  # of each word: its text, counted within the block
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def bounds(self) -> np.ndarray:
        """Where the words of each text start, and the end."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))


def _hashed(first: int, data: np.ndarray, edges: np.ndarray, kind: np.ndarray) -> Block:
    raw, data = data, LOWER[data]
    inside = kind[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[edges[:-1][edges[:-1] < len(data)]] = False
    after[edges[1:][edges[1:] > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Block(first, len(edges) - 1, raw, data, edges, np.searchsorted(edges, start, "right") - 1, start, end, _word_hashes(data, start, end))


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word by its bytes alone, computed over about ``BLOCK_BYTES`` at a time."""
    found, low = np.empty(len(start), np.uint64), 0
    while low < len(start):
        at = start[low]
        high = max(low + 1, int(np.searchsorted(end, at + BLOCK_BYTES, "right")))
        piece = data[at:end[high - 1]]
        up, down = _powers(max(BLOCK_BYTES, 1 << int(len(piece)).bit_length()))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUE[piece] * up[:len(piece)], out=total[1:])
        found[low:high] = mix((total[end[low:high] - at] - total[start[low:high] - at]) * down[start[low:high] - at])
        low = high
    return found


def word_blocks(texts: pa.Array, kind: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Words of all texts (null: none), in blocks of about ``block_bytes``; a longer text is a block."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, places, data = texts.buffers()
    edges = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + block_bytes, "right")) - 1)
        yield _hashed(first, data[edges[first]:edges[last]], edges[first:last + 1] - edges[first], kind)
        first = last


def shingles(block: Block, k: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words, and the first word of each.

    With ``short``, a text of fewer words, but not none, has all its words as its one run.
    """
    n = len(block.hash)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(min(k, n)):
        same = block.row[i:] == block.row[:n - i]
        total[:n - i] += np.where(same, block.hash[i:] * np.uint64(pow(_BASE, i + 1, 1 << 64)), np.uint64(0))
    full = np.zeros(n, bool)
    full[:max(0, n - k + 1)] = block.row[k - 1:] == block.row[:max(0, n - k + 1)]
    if short:
        bounds = block.bounds()
        few = np.diff(bounds)
        full[bounds[:-1][(few > 0) & (few < k)]] = True
    place = np.flatnonzero(full)
    return mix(total[place]), place
