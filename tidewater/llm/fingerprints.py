"""Document fingerprints that survive shifted text.

A text is cut where its own content says so: a rolling gear hash of the last
bytes marks the places. Inserting or removing text moves no cut beyond the next
marked place, so two texts that share passages share chunks. The fingerprint is
the set of chunk digests with the length of each; the share of the length that
two sets have in common tells how much of one text the other contains.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.textarrays import PIECE_BYTES, mix, run_hashes, text_bytes

# Chunk sizes in bytes. Up to the normal size one place in 64 is marked, after it one in 16,
# which keeps most chunks near the normal size.
SMALLEST, NORMAL, LARGEST = 32, 64, 512
STRICT, LOOSE = np.uint32(0xFC000000), np.uint32(0xF0000000)
WINDOW = 32  # bytes that one gear hash depends on

_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_GEAR = (_BYTE >> np.uint64(32)).astype(np.uint32)
_CHUNK = np.dtype([("digest", "<u8"), ("length", "<u2")])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte the sum of the gear values of the last ``WINDOW`` bytes, each shifted by its distance."""
    total, reach = _GEAR[data], 1
    while reach < WINDOW:
        further = total.copy()
        further[reach:] += total[:-reach] << np.uint32(reach)
        total, reach = further, 2 * reach
    return total


def marked_places(data: np.ndarray) -> tuple[list[int], list[int]]:
    """The ends of bytes whose hash passes the strict test, and those that pass the loose one."""
    strict, loose = [], []
    for at in range(0, len(data), PIECE_BYTES):
        before = min(at, WINDOW - 1)
        hashes = gear_hashes(data[at - before : at + PIECE_BYTES])[before:]
        ends = np.flatnonzero(hashes & LOOSE == 0)
        loose.append(ends + at + 1)
        strict.append(ends[hashes[ends] & STRICT == 0] + at + 1)
    return (np.concatenate(strict).tolist(), np.concatenate(loose).tolist()) if strict else ([], [])


def chunk_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of all rows begin, and how many begin before each of the row ``bounds``."""
    strict, loose = marked_places(data)
    starts, counts = [], [0]
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        while low < high:
            starts.append(low)
            if high - low <= SMALLEST:
                break
            k = bisect_left(strict, low + SMALLEST)
            if k < len(strict) and strict[k] < low + NORMAL:
                low = strict[k]
            else:
                k = bisect_left(loose, low + NORMAL)
                low = min(loose[k] if k < len(loose) else high, low + LARGEST)
        counts.append(len(starts))
    return np.array(starts, np.int64), np.array(counts)


def chunk_sets(column: pa.Array) -> list[np.ndarray]:
    """Each row's distinct chunks, in order of their digests."""
    data, bounds = text_bytes(column)
    starts, counts = chunk_starts(data, bounds)
    chunks = np.zeros(len(starts), _CHUNK)
    # The last chunk of a row ends with the row, where the next one begins.
    chunks["length"] = np.diff(np.append(starts, len(data)))
    at = 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE_BYTES - LARGEST)))
        stop = starts[end] if end < len(starts) else len(data)
        chunks["digest"][at:end] = run_hashes(_BYTE[data[starts[at] : stop]], starts[at:end] - starts[at])
        at = end
    out = []
    for low, high in zip(counts[:-1], counts[1:]):
        _, first = np.unique(chunks["digest"][low:high], return_index=True)
        out.append(chunks[low:high][first])
    return out


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text: its distinct chunks, ten bytes for each, as Base64. Null counts as empty.

    Equal texts have equal fingerprints; an empty text has an empty one.
    """
    return pa.array([base64.b64encode(own.tobytes()).decode() for own in chunk_sets(texts)], pa.string())


def containment(a: str, b: str) -> float:
    """How much of the smaller of two fingerprinted texts the other one holds, from 0 to 1."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(base64.b64decode(own), _CHUNK) for own in (a, b))
    smaller = min(int(x["length"].sum(dtype=np.int64)), int(y["length"].sum(dtype=np.int64)))
    if not smaller:
        return 0.0
    _, common, _ = np.intersect1d(x["digest"], y["digest"], assume_unique=True, return_indices=True)
    return int(x["length"][common].sum(dtype=np.int64)) / smaller


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """:func:`containment` of two columns of fingerprints; null if one is null. Two empty texts are alike."""
    return pa.array(
        [None if x is None or y is None else containment(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64()
    )
