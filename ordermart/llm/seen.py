"""Bloom filters of the hashes that a corpus holds at least so many times.

The slots of a filter are dealt out in blocks.  Each task sends the slots that its hashes touch, a few bytes
for each hash; the task that owns a block counts them.  The filters come to the driver and are broadcast,
so their size is a parameter and does not follow the data.  A fuller filter lets more hashes pass that were
seen less often, never fewer: callers confirm what passes, so its size decides what they move, not what they
return.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BITS = 16
FLUSH = 1 << 21
_PROBES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def slots(hashes: np.ndarray, log2_slots: int, probe: int) -> np.ndarray:
    return (hashes * _PROBES[probe]) >> np.uint64(64 - log2_slots)


class SeenFilters:
    """One packed bitmap for each level, in the order given."""

    def __init__(self, bitmaps: list[np.ndarray], log2_slots: int, probes: int):
        self.bitmaps, self.log2_slots, self.probes = bitmaps, log2_slots, probes

    def passes(self, hashes: np.ndarray, level: int = 0) -> np.ndarray:
        """Whether each hash may have been seen as often as the level says; False is certain."""
        found = np.ones(len(hashes), bool)
        for probe in range(self.probes):
            at = slots(hashes, self.log2_slots, probe)
            found &= (self.bitmaps[level][at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def seen_filters(
    docs: DataFrame,
    hashes: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    levels: tuple[int, ...] = (2,),
    log2_slots: int = 27,
    probes: int = 2,
) -> SeenFilters:
    """Filters of the hashes seen at least ``levels`` times (each at most 255) in ``hashes`` of all batches.

    Once-seen slots stay where they are counted; only those of the levels are returned, ``2 ** log2_slots / 8``
    bytes each.
    """
    if not BLOCK_BITS < log2_slots <= 33:
        raise ValueError("log2_slots must lie between 17 and 33")
    block_bits = min(BLOCK_BITS, log2_slots - 1)

    def flush(found: list[np.ndarray]) -> pa.RecordBatch:
        at = np.sort(np.concatenate(found))
        new = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        times = np.minimum(np.diff(np.append(new, len(at))), 255).astype(np.uint8)
        at = at[new]
        block = (at >> np.uint64(block_bits)).astype(np.int32)
        own, first = np.unique(block, return_index=True)
        low = (at & np.uint64((1 << block_bits) - 1)).astype(np.uint16)
        # Gaps between slots mostly fit into a byte: high bytes, low bytes and counts, each kept together, shrink well in the shuffle.
        gap = np.diff(low, prepend=low[:1])
        gap[first] = low[first]
        columns = np.stack([(gap >> 8).astype(np.uint8), gap.astype(np.uint8), times])
        cuts = np.append(first, len(at)).tolist()
        parts = [columns[:, a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(own), pa.array(parts)], ["block", "slots"])

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for batch in batches:
            for own in hashes(batch):
                for probe in range(probes):
                    found.append(slots(own, log2_slots, probe))
                n += len(own) * probes
                if n >= FLUSH:
                    yield flush(found)
                    found, n = [], 0
        if n:
            yield flush(found)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            bits = b"".join(np.packbits(count >= level, bitorder="little").tobytes() for level in levels)
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([zlib.compress(bits, 1)])], ["block", "bits"])

        block, count = None, np.zeros(1 << block_bits, np.uint16)
        for batch in batches:
            for b, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if b != block:
                    if block is not None:
                        yield result()
                    block = b
                    count[:] = 0
                high, gap, times = np.frombuffer(part, np.uint8).reshape(3, -1)
                at = np.cumsum(high * np.uint16(256) + gap, dtype=np.uint16)
                count[at] = np.minimum(count[at] + times, 255)
        if block is not None:
            yield result()

    rows = (
        docs.mapInArrow(touched, "block int, slots binary")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(counted, "block int, bits binary")
        .toLocalIterator()
    )
    size = 1 << (block_bits - 3)
    bitmaps = [np.zeros(1 << (log2_slots - 3), np.uint8) for _ in levels]
    for row in rows:
        bits = np.frombuffer(zlib.decompress(row.bits), np.uint8)
        for level, bitmap in enumerate(bitmaps):
            bitmap[row.block * size : (row.block + 1) * size] = bits[level * size : (level + 1) * size]
    return SeenFilters(bitmaps, log2_slots, probes)
