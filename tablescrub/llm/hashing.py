"""Vectorised hashing of many texts at once, for use inside Arrow batch functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed together; a longer text is hashed alone.
CHUNK = 1 << 20

_rng = np.random.default_rng(20240229)
#: A random number per byte value: plain, and with A-Z as a-z and white space as 0.
BYTES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORD_BYTES = BYTES.copy()
WORD_BYTES[65:91] = WORD_BYTES[97:123]
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
WORD_BYTES[SPACES] = 0

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``size`` bytes: (first row, end row, bytes, offsets).

    ``offsets`` has one entry more than there are rows. Null texts count as empty.
    """
    values = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(values):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, and each text's first word (one entry more than texts)."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = SPACES[data]
    first = ~space
    first[1:] &= space[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = ~space[cuts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    power, inverse = powers(len(data))
    sums = np.add.reduceat(WORD_BYTES[data] * power, starts)
    return mix(sums * inverse[starts]), np.searchsorted(starts, offsets)
