"""Array views of text columns: word hashes and word shingles of whole Arrow batches.

The functions work on the raw UTF-8 bytes of an Arrow string array, so a batch
costs a few array operations instead of a Python call for every word. Long
batches are read in pieces that end at white space, which bounds memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > PIECE_BYTES + 1:  # one word longer than a piece: not worth keeping
        return _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    if not _POWERS:
        _POWERS["up"] = _powers(_BASE, PIECE_BYTES + 1)
        _POWERS["down"] = _powers(_BASE_INVERSE, PIECE_BYTES + 1)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each run of 64-bit ``values``; runs begin at ``starts`` and end at the next one.

    Equal runs have equal hashes wherever they stand. ``values`` is used up.
    """
    up, down = _power_tables(len(values))
    values *= up
    total = np.add.reduceat(values, starts)
    total *= down[starts]
    return mix(total)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, in order, and the offsets of each row's words.

    A word is a run of bytes other than space and 0x09 to 0x0D. With ``lower``
    the letters A-Z count as a-z.
    """
    table = _BYTE_LOWER if lower else _BYTE
    hashes, counts = [], np.zeros(len(bounds), np.int64)
    at, end = 0, len(data)
    while at < end:
        stop = min(at + PIECE_BYTES, end)
        if stop < end:
            stop = _cut(data, bounds, at, stop)
        piece = data[at:stop]
        word = ~_SPACE[piece]
        first = word.copy()
        first[1:] &= ~word[:-1]
        rows = bounds[(bounds > at) & (bounds < stop)] - at
        first[rows] |= word[rows]
        starts = np.flatnonzero(first)
        if len(starts):
            hashes.append(run_hashes(table[piece] * word, starts))
            counts += np.searchsorted(starts, bounds - at)
        at = stop
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), counts


def _cut(data: np.ndarray, bounds: np.ndarray, at: int, stop: int) -> int:
    """The last place in (at, stop] where no word is cut, or else the first one after it."""
    row = bounds[np.searchsorted(bounds, stop, side="right") - 1]
    back = np.flatnonzero(_SPACE[data[at:stop]])
    best = max(int(row), at + int(back[-1]) + 1 if len(back) else 0)
    if best > at:
        return best
    limit = int(bounds[np.searchsorted(bounds, stop, side="left")])
    ahead = np.flatnonzero(_SPACE[data[stop:limit]])
    return stop + int(ahead[0]) if len(ahead) else limit


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each row's set of word shingles as sorted distinct 64-bit hashes.

    A text with fewer than ``width`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    data, bounds = text_bytes(column)
    words, offsets = word_hashes(data, bounds)
    for low, high in zip(offsets[:-1], offsets[1:]):
        own = words[low:high]
        n = min(width, len(own))
        if not n:
            yield own
            continue
        value = np.full(len(own) - n + 1, n, np.uint64)
        for k in range(n):
            value = mix(value * np.uint64(_BASE) + own[k : len(own) - n + 1 + k])
        value.sort()
        yield value[np.concatenate(([True], value[1:] != value[:-1]))]
