"""Words and their hashes, straight from the buffers of an Arrow text column.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
All functions work on whole slices of a batch with numpy, so no Python object
is made per word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 21
#: Longest span whose hash comes from the running sum.
SUMMED_BYTES = 32

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_slices(column: pa.Array, most: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``most`` bytes.

    Yields (first row, bytes, offsets): row ``first + i`` holds
    ``bytes[offsets[i]:offsets[i + 1]]``. A longer text makes a slice alone.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1,
                   int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can be a key."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``data[start:end]``, from one running sum modulo 2**64.

    Long spans can be built so that such sums agree, so these few are hashed one by one.
    """
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    for long in np.flatnonzero(ends - starts > SUMMED_BYTES):
        hashes[long] = xxhash.xxh64_intdigest(data[starts[long]:ends[long]].tobytes())
    return hashes


def word_spans(data: np.ndarray, offsets: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, word offsets of each row) of the words in a slice."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, word offsets of each row) of a slice."""
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(_LOWER[data], starts, ends), rows


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``rows`` offsets; empty rows give 0."""
    sums = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[rows[1:]] - sums[rows[:-1]]


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted value in sorted ``keys``, or ``len(keys)`` where absent."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.searchsorted(keys, wanted)
    return np.where(keys[np.minimum(at, len(keys) - 1)] == wanted, at, len(keys))
