"""Many texts as one array of UTF-8 bytes, and fingerprints of stretches of it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # any odd number, as it must have an inverse modulo 2^64


def row_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of about ``size`` bytes of text; one longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, a line feed after each, and the offset behind each; null counts as empty."""
    kind = pa.large_string()
    lines = pc.binary_join_element_wise(pc.fill_null(texts.cast(kind), ""), pa.scalar("", kind), pa.scalar("\n", kind))
    if not len(lines):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, ends, data = lines.buffers()
    ends = np.frombuffer(ends, np.int64)[lines.offset:lines.offset + len(lines) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends[1:] - ends[0]


def parts(stops: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut an array at some of ``stops`` (ascending offsets, the last one its length), about every ``size`` items."""
    start = 0
    while len(stops) and start < stops[-1]:
        stop = int(stops[min(np.searchsorted(stops, start + size), len(stops) - 1)])
        yield start, stop
        start = stop


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Rabin-Karp fingerprints, modulo 2^64, of the stretches ``values[start:stop]``.

    Differences of one running sum of ``value * BASE ** place`` are shifted back to place 0, so equal
    stretches have equal fingerprints wherever they lie.
    """
    n = len(values) + 1
    if n > len(_powers[0]):
        _powers[:] = [np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)]) for base in (BASE, pow(BASE, -1, 1 << 64))]
    sums = np.zeros(n, np.uint64)
    np.cumsum(values * _powers[0][:n - 1], out=sums[1:])
    return (sums[stops] - sums[starts]) * _powers[1][starts]
