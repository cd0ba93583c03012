"""Words and word windows of whole Arrow text columns, as flat NumPy arrays.

A word is a run of bytes other than space and the control characters tab to carriage return.  Texts of a
batch are handled together: no Python object is made for a word, so a pass over a corpus costs a few
nanoseconds a byte.  Hashes have 64 bits and depend on nothing but the text, so every task, executor and
rerun agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_IS_ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


class Words:
    """The words of some texts: ``start`` and ``end`` in ``data``, ``first[i]:first[i + 1]`` for text i.

    With ``alphanumeric``, ASCII punctuation separates words too.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, alphanumeric: bool = False):
        self.data, self.offsets = data, offsets
        solid = _IS_ALPHANUMERIC[data] if alphanumeric else ~_IS_SPACE[data]
        before, after = np.zeros_like(solid), np.zeros_like(solid)
        before[1:], after[:-1] = solid[:-1], solid[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        before[inner], after[inner - 1] = False, False
        self.start = np.flatnonzero(solid & ~before)
        self.end = np.flatnonzero(solid & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.first) - 1

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash of each word; with ``lower``, A-Z count as a-z."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        powers = np.full(len(self.data), _BASE)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_BYTE_LOWER if lower else _BYTE)[self.data] * powers, out=sums[1:])
        powers.fill(_INVERSE)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        return mix((sums[self.end] - sums[self.start]) * powers[self.start])


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of ``size`` consecutive word hashes, document borders ignored."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k : k + n]
    return mix(total)


def shingle_sets(words: Words, size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its lower-cased word windows.

    A text with fewer than ``size`` words has one hash, of its whole word sequence; without words, none.
    """
    single = words.hashes(lower=True)
    windows = combine(single, size)
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if hi - lo >= size:
            own = np.sort(windows[lo : hi - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        else:
            yield combine(single[lo:hi], hi - lo) ^ np.uint64(hi - lo) if hi > lo else single[:0]


def text_bytes(column: pa.Array) -> pa.Array:
    """The column as binary, null as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``max_bytes`` of text (one row, if it is longer): first row, end row, data, offsets."""
    column = text_bytes(column)
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1)
        yield row, stop, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def all_shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """:func:`shingle_sets` of every row of a column."""
    for _, _, data, offsets in chunks(column):
        yield from shingle_sets(Words(data, offsets), size)
