"""Vectorised work on batches of texts inside tasks.

Spark hands tasks Arrow batches; the helpers here view the text column as one byte array
with offsets, so hashing and window minima run as numpy passes over many documents at once
instead of Python loops over characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that one numpy pass works on; a longer document forms a slice of its own.
SLICE_BYTES = 1 << 16

_random = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _random.integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def byte_view(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column in UTF-8; text i is bytes[offsets[i]:offsets[i+1]].

    A null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or of one longer row."""
    start, n = 0, len(offsets) - 1
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(n, max(stop, start + 1))
        yield start, stop
        start = stop


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        grown = np.full(max(n, 1 << 16), np.uint64(base), np.uint64)
        grown[0] = 1
        have = _powers[base] = np.multiply.accumulate(grown)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums modulo 2**64, from which ``span_hashes`` gets any span's hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span [start, end); equal contents have equal hashes anywhere."""
    inverse = _power(_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(sums: np.ndarray, k: int) -> np.ndarray:
    """Rolling hash of the k bytes (or code points) that start at each position."""
    n = len(sums) - k
    if n <= 0:
        return np.empty(0, np.uint64)
    return mix((sums[k:] - sums[:n]) * _power(_INVERSE, n) + np.uint64(k))


def window_minima(h: np.ndarray, window: int) -> np.ndarray:
    """Position of the smallest hash in each run of ``window`` hashes, rightmost on ties.

    The position is kept in the low bits while minima of doubled widths are taken."""
    n = len(h) - window + 1
    if n <= 0:
        return np.empty(0, np.int64)
    bits = np.uint64(max(24, len(h).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    best = (h & ~low) | (low - np.arange(len(h), dtype=np.uint64))
    width = 1
    while width * 2 <= window:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if width < window:
        best = np.minimum(best[:n], best[window - width:window - width + n])
    return (low - (best & low)).astype(np.int64)


def distinct_runs(positions: np.ndarray) -> np.ndarray:
    """The distinct values of a non-decreasing array."""
    if not len(positions):
        return positions
    return positions[np.concatenate(([True], positions[1:] != positions[:-1]))]
