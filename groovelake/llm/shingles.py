"""Word shingles of whole texts as 64-bit hashes, computed in numpy over the
UTF-8 bytes of many documents at once.

Words are runs of characters other than space and the control characters from
tab to carriage return; A-Z count as a-z. A document's set holds its distinct
runs of `width` words. A document with fewer words has one shingle, its whole
word sequence; without words the set is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 2**64))
# Texts are hashed together up to this many bytes; a longer text goes alone.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CACHE: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _CACHE or len(_CACHE["up"]) < n:
        size = max(n, CHUNK_BYTES)
        _CACHE["up"], _CACHE["down"] = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    return _CACHE["up"][:n], _CACHE["down"]


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in `data`, the bytes of documents that begin at
    `offsets` (with the end as last entry), and each document's first word.
    `letters` says which byte each byte counts as."""
    n = len(data)
    if n == 0:
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64)
    inside = ~_SPACES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[firsts[1:] - 1] = inside[firsts[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _power_tables(n)
    sums = np.cumsum(_BYTE_CODES[letters[data]] * up, dtype=np.uint64)
    before = np.where(start > 0, sums[start - 1], _U(0))
    return mix((sums[end] - before) * down[start]), np.searchsorted(start, offsets)


def _distinct(x: np.ndarray) -> np.ndarray:
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])]


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    weights = _powers(_U(0xD6E8FEB86659FD93), width + 1)[1:]
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, side="right")) - 1)
        words, first = word_hashes(raw[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            runs += words[k:k + len(runs)] * weights[k]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= width:
                yield _distinct(runs[a:b - width + 1])
            elif b > a:
                yield mix((words[a:b] * weights[:b - a]).sum(keepdims=True) + _U(b - a))
            else:
                yield np.zeros(0, dtype=np.uint64)
        i = j
