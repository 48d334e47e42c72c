"""Vectorised word positions and word hashes over the UTF-8 buffers of Arrow columns.

Per-word Python loops would dominate every job that reads whole corpora. These helpers
work on the bytes of many texts at once: a word's hash is a difference of two prefix sums,
so its cost does not depend on how the text is cut into words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds the working arrays.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: Bytes with A-Z in lower case.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that are separated by blanks, tabs and line ends.
WORD = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of terms: ASCII letters and digits and all characters beyond ASCII.
TERM = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"0123456789", np.uint8)) | ((LOWER >= 97) & (LOWER <= 122))

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = (np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins in them, with the total
    length at the end. A NULL text is an empty one."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part has about ``SLICE_BYTES`` of text."""
    if batch.num_rows == 0:
        return
    _, offsets = buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def replaced(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` with new columns at its end, which take the place of those of the same names."""
    kept = [n for n in batch.schema.names if n not in columns]
    return pa.RecordBatch.from_arrays([*(batch[n] for n in kept), *columns.values()], [*kept, *columns])


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word (a stretch of bytes of one ``kind``), and for each text
    the index of its first word (with the number of words at the end)."""
    inside = kind[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, offsets)


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of every word, A-Z taken as a-z (or bytes as ``fold`` has them); equal in
    every process."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[fold[data]] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[begins]) * powers(_INVERSE, len(data) + 1)[begins])
