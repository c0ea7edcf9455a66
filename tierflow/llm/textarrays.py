"""Texts of an Arrow batch as one flat byte array, and 64-bit hashes of any ranges of it.

Python loops over words cost far more than the work on them.  The operators
that look at words therefore take the UTF-8 buffer of a whole Arrow column,
find word borders with numpy, and tell words apart by a polynomial hash that
one running sum gives for every range at once.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at a time; working arrays take some 50 times as much.  One longer text is one block.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C13
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))
_BYTE_VALUES = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in order, and the len+1 borders between texts.  NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    if not len(column):
        return flat[:0], np.zeros(1, np.int64)
    return flat[borders[0] : borders[-1]], borders - borders[0]


#: The C library's function that hands freed memory back; only some have it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: 0)


def release_memory() -> None:
    """Give freed memory back to the system: workers live on between tasks, and would keep it."""
    pa.default_memory_pool().release_unused()
    _trim(0)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``limit`` bytes: first row, end row, bytes, borders."""
    data, borders = utf8(column)
    first, rows = 0, len(borders) - 1
    while first < rows:
        end = int(np.searchsorted(borders, borders[first] + limit, "right")) - 1
        end = min(max(end, first + 1), rows)
        yield first, end, data[borders[first] : borders[end]], borders[first : end + 1] - borders[first]
        first = end
    release_memory()


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash's base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (made[0], made[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`range_hash` takes the hash of any range of ``data``."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * _powers_to(len(data))[0][: len(data)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each range ``[start, end)``; equal bytes have equal hashes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * _powers_to(len(sums))[1][starts])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, … of every range, one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


class ByteTable:
    """Byte strings by number, to lay out those of many numbers end to end."""

    def __init__(self, strings: list[bytes]):
        self.flat = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, numbers: np.ndarray) -> np.ndarray:
        return self.flat[ragged(self.starts[numbers], self.lengths[numbers])]


def strings(data: np.ndarray, borders: np.ndarray, errors: str = "replace") -> pa.Array:
    """Texts of a flat byte array; ``errors`` says how to decode what is no UTF-8."""
    offsets = pa.py_buffer(borders.astype(np.int32))
    raw = pa.Array.from_buffers(pa.binary(), len(borders) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(data))])
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([b.decode("utf-8", errors) for b in raw.to_pylist()], pa.string())


def _bytes_but(*spans: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, bool)
    for first, last in spans:
        table[first : last + 1] = False
    return table


#: Bytes of words ``[^\x20\x09-\x0D]+``.
NO_SPACE = _bytes_but((0x20, 0x20), (0x09, 0x0D))
#: Bytes of letters and digits, all characters beyond ASCII among them.
ALPHANUMERIC = _bytes_but((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def words(data: np.ndarray, borders: np.ndarray, members: np.ndarray = NO_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, A-Z taken as a-z, and the len+1 borders between texts.

    A word is a run of bytes in ``members``; it ends where its text ends.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(borders), np.int64)
    data = np.where((data >= 65) & (data <= 90), data | 32, data)
    inside = members[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = borders[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    first = np.flatnonzero(starts)
    hashes = range_hash(running_hash(data), first, np.flatnonzero(ends) + 1)
    return hashes, np.searchsorted(first, borders)
