"""Adaptive context-mixing range coder for token ids.

Ids are cut into blocks that are coded independently of each other. Within a
block three predictors compete: the id that last followed the previous two ids
(order 2), the one that last followed the previous id (order 1), and adaptive
frequencies of id ranges (order 0; ids of common tokens are low). Their mixing
weights are the counts of how often each was right so far; the weights divide
the coder's range. All ids of a range are equally likely, so an id's place in
its range is stored as plain bits. Many blocks are coded side by side in numpy
arrays, so the per-id work is a fixed number of vector operations.

A coded payload holds, in little-endian unsigned 32-bit words, the number of
ids, the block length, then each block's checksum and number of code units.
Then come all code units (16 bits each) and, range by range, the places of the
ids in their range: first the lowest bit of all places, then the next one.
"""

from __future__ import annotations

import zlib

import numpy as np

_U = np.uint64
# With `_STEP` per id, the weights of a block must fit 16 bits.
BLOCK_IDS = 1024
# First id of each order-0 range, and the end of the last.
RANGES = np.array([0, 1 << 10, 1 << 11, 1 << 12, 1 << 13, 1 << 14, 1 << 15, 1 << 16, 1 << 22], dtype=np.int32)
_BITS = np.ceil(np.log2(np.diff(RANGES))).astype(int).tolist()
_SYMBOLS = len(_BITS) + 2
_SLOTS = 1 << 8
_STEP = 16
# The coder's range has 48 bits; below 32 bits it moves on by a unit of 16.
_UNIT, _TOP, _LEAST = _U(16), _U(32), _U(1 << 32)
_REST = _LEAST - _U(1)
# Blocks coded side by side.
LANES = 2048


class _Predictors:
    """The ids that last followed the contexts of each block."""

    def __init__(self, lanes: int):
        self.first = np.arange(lanes) * _SLOTS
        self.after_one = np.full(lanes * _SLOTS, -1, dtype=np.int32)
        self.after_two = np.full(lanes * _SLOTS, -1, dtype=np.int32)
        self.one = self.two = np.zeros(lanes, dtype=np.int32)
        self.learn(np.zeros(lanes, dtype=np.int32), seen=False)

    def guesses(self) -> tuple[np.ndarray, np.ndarray]:
        return self.after_two.take(self.slot_two), self.after_one.take(self.slot_one)

    def learn(self, ids: np.ndarray, seen: bool = True) -> None:
        if seen:
            self.after_one[self.slot_one] = ids
            self.after_two[self.slot_two] = ids
        self.two, self.one = self.one, ids
        mixed = ids * 40503  # only low bits are used, so it may overflow
        self.slot_one = self.first + (mixed >> 4 & _SLOTS - 1)
        self.slot_two = self.first + (mixed + self.two * 30011 >> 4 & _SLOTS - 1)


class _Weights:
    """How often each symbol was right so far in each block, as shares of the coder's range."""

    def __init__(self, lanes: int):
        self.symbols = np.arange(_SYMBOLS, dtype=np.uint16)[:, None]
        # Row k holds the weights of all symbols below k.
        self.below = np.repeat(np.arange(_SYMBOLS + 1, dtype=np.uint16)[:, None], lanes, axis=1)
        self.lanes, self.total = np.arange(lanes), _SYMBOLS

    def share(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = symbol * len(self.lanes) + self.lanes
        flat = self.below.reshape(-1)
        low = flat.take(at)
        return low.astype(_U), (flat[len(self.lanes):].take(at) - low).astype(_U)

    def count(self, symbol: np.ndarray) -> None:
        self.below[1:] += (self.symbols >= symbol.astype(np.uint16)) * np.uint16(_STEP)
        self.total += _STEP


def _symbols(ids: np.ndarray) -> np.ndarray:
    """Which predictor is right for each id (length x blocks): 0 order 2, 1 order 1, else its range."""
    model = _Predictors(ids.shape[1])
    out = np.searchsorted(RANGES, ids, side="right") + 1
    for x, symbol in zip(ids, out):
        two, one = model.guesses()
        symbol[x == one] = 1
        symbol[x == two] = 0
        model.learn(x)
    return out


def _encode_symbols(symbols: np.ndarray) -> list[np.ndarray]:
    """Code units of each block."""
    length, lanes = symbols.shape
    weights = _Weights(lanes)
    low, span = np.zeros(lanes, _U), np.full(lanes, 1 << 48, _U)
    out, used = np.zeros((length + 4, lanes), np.uint32), np.zeros(lanes, np.int64)
    for symbol in symbols:
        below, own = weights.share(symbol)
        part = span // _U(weights.total)  # all blocks have counted as many ids
        low += part * below
        span = part * own
        at = np.flatnonzero(span < _LEAST)
        out[used[at], at] = low[at] >> _TOP
        used[at] += 1
        low[at] = (low[at] & _REST) << _UNIT
        span[at] <<= _UNIT
        weights.count(symbol)
    for _ in range(3):
        out[used, weights.lanes] = low >> _TOP
        used += 1
        low = (low & _REST) << _UNIT
    while (over := out >> 16).any():  # carries go to the unit before
        out &= 0xFFFF
        out[:-1] += over[1:]
    return [o[:n].astype("<u2") for o, n in zip(np.ascontiguousarray(out.T), used)]


def _decode_symbols(units: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The symbols (length x blocks) of blocks whose code units begin at `starts`."""
    lanes = len(starts)
    weights = _Weights(lanes)
    last = len(units) - 1
    code = np.zeros(lanes, _U)
    for k in range(3):
        code = code << _UNIT | units[np.minimum(starts + k, last)]
    place, span = starts + 3, np.full(lanes, 1 << 48, _U)
    out = np.zeros((length, lanes), np.uint8)
    for t in range(length):
        part = span // _U(weights.total)
        # Both have at most 48 bits, so the quotient's whole part is exact.
        share = np.minimum(code.astype(float) / part.astype(float), weights.total - 1).astype(np.uint16)
        out[t] = (weights.below[1:] <= share).view(np.uint8).sum(axis=0, dtype=np.uint8)
        symbol = out[t].astype(np.int64)
        below, own = weights.share(symbol)
        code -= part * below
        span = part * own
        at = np.flatnonzero(span < _LEAST)
        code[at] = code[at] << _UNIT | units[np.minimum(place[at], last)]
        place[at] += 1
        span[at] <<= _UNIT
        weights.count(symbol)
    return out


def _follow(symbols: np.ndarray, ids: np.ndarray) -> None:
    """Fill in the ids (length x blocks) that a predictor knew."""
    model = _Predictors(ids.shape[1])
    for x, symbol in zip(ids, symbols):
        two, one = model.guesses()
        np.copyto(x, one, where=symbol == 1)
        np.copyto(x, two, where=symbol == 0)
        model.learn(x)


def encode_ids(ids: np.ndarray) -> bytes:
    """A payload with `ids` (any number, each below the last range's end)."""
    ids = np.asarray(ids)
    if len(ids) and (ids.min() < 0 or ids.max() >= RANGES[-1]):
        raise ValueError(f"ids must lie in 0 .. {RANGES[-1] - 1}")
    length = min(BLOCK_IDS, max(1, len(ids)))
    blocks = np.concatenate([ids.astype("<i4"), np.zeros(-len(ids) % length, "<i4")]).reshape(-1, length)
    units: list[np.ndarray] = []
    symbols = np.zeros(blocks.shape, np.uint8)
    for i in range(0, len(blocks), LANES):
        found = _symbols(np.ascontiguousarray(blocks[i:i + LANES].T))
        symbols[i:i + LANES] = found.T
        units += _encode_symbols(found)
    head = [(zlib.crc32(b), len(u)) for b, u in zip(blocks, units)]
    out = [np.array([len(ids), length], "<u4").tobytes(), np.array(head, "<u4").tobytes(), *(u.tobytes() for u in units)]
    for k, bits in enumerate(_BITS):
        places = blocks[symbols == k + 2] - RANGES[k]
        out += [np.packbits((places >> b & 1).astype(np.uint8)).tobytes() for b in range(bits)]
    return b"".join(out)


def decode_ids(payload: bytes) -> np.ndarray:
    """The ids of a payload; a damaged block raises ValueError."""
    total, length = np.frombuffer(payload, "<u4", 2).tolist()
    count = -(-total // length)
    head = np.frombuffer(payload, "<u4", 2 * count, 8).reshape(-1, 2)
    starts = np.concatenate([[0], np.cumsum(head[:, 1], dtype=np.int64)])
    at = 8 + 8 * count
    if at + 2 * starts[-1] > len(payload):
        raise ValueError("the payload is cut off or damaged")
    units = np.frombuffer(payload, "<u2", starts[-1], at)
    at += 2 * int(starts[-1])
    symbols = np.zeros((count, length), np.uint8)
    for i in range(0, count, LANES):
        symbols[i:i + LANES] = _decode_symbols(units, starts[i:min(i + LANES, count)], length).T
    ids = np.zeros((count, length), "<i4")
    sizes = [int((symbols == k + 2).sum()) for k in range(len(_BITS))]
    if at + sum(-(-n // 8) * bits for n, bits in zip(sizes, _BITS)) != len(payload):
        raise ValueError("the payload is cut off or damaged")
    for k, (n, bits) in enumerate(zip(sizes, _BITS)):
        places = np.full(n, RANGES[k])
        for b in range(bits):
            places += np.unpackbits(np.frombuffer(payload, np.uint8, -(-n // 8), at), count=n).astype(np.int32) << b
            at += -(-n // 8)
        ids[symbols == k + 2] = places
    for i in range(0, count, LANES):
        found = np.ascontiguousarray(ids[i:i + LANES].T)
        _follow(np.ascontiguousarray(symbols[i:i + LANES].T), found)
        ids[i:i + LANES] = found.T
    for k, row in enumerate(ids):
        if zlib.crc32(row) != head[k, 0]:
            raise ValueError(f"block {k} is damaged")
    return ids.reshape(-1)[:total].astype("<u4")
