"""Whole texts as flat arrays: words, word hashes and shingles of an Arrow batch.

The operators of this package read texts batch by batch inside Spark tasks.
These helpers cut a batch into slices of bounded size and find and hash all
words of a slice with a few array operations instead of a loop over words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Each byte with A-Z lower-cased.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_STEPS = np.array([pow(_BASE, 3 * k + 7, 1 << 64) | 1 for k in range(64)], dtype=np.uint64)


def own_columns(df: DataFrame, *names: str) -> DataFrame:
    """Only the columns an operator reads, so that extra ones cannot clash with its own."""
    return df.select(*names)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batches whose texts hold at most ``limit`` bytes, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Powers:
    """Powers of an odd base modulo 2^64 and of its inverse, as long as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n + 1:
            size = max(n + 1, SLICE_BYTES + 1)
            inverse = pow(_BASE, -1, 1 << 64)
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
                for b in (_BASE, inverse)
            )
        return self.up, self.down


POWERS = Powers()


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gives the hash of any span in constant time."""
    up, _ = POWERS.get(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, equal for equal bytes wherever they stand."""
    _, down = POWERS.get(len(prefix) - 1)
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def words(data: np.ndarray, bounds: np.ndarray, outside: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word.

    ``outside`` tells for every byte value whether it separates words.
    """
    inside = ~outside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.ones(len(data) + 1, bool)
    before[1:] = ~inside
    starts = np.flatnonzero(inside & (before | edge)[:-1])
    after = np.ones(len(data) + 1, bool)
    after[:-1] = ~inside
    ends = np.flatnonzero(inside & (after | edge)[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word with A-Z lower-cased, and the index of each text's first word."""
    starts, ends, first = words(data, bounds)
    return span_hashes(prefix_hashes(LOWER[data]), starts, ends), first


def crc32_table() -> np.ndarray:
    """Checksum steps of all byte values for the usual reflected polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC32 = crc32_table()
#: Longer spans are finished one by one.
_CRC32_TOGETHER = 64


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """The unsigned crc32 of every span's bytes, or of ``before``'s bytes followed by them if their checksums are given.

    All spans advance together by one byte a step, the longest first, so each
    step works on one leading part of the arrays.
    """
    sizes = np.minimum(ends - starts, _CRC32_TOGETHER + 1).astype(np.uint8)
    order = np.argsort(~sizes, kind="stable")
    at = starts[order]
    state = np.full(len(at), 0xFFFFFFFF, np.uint32) if before is None else ~before[order].astype(np.uint32)
    longer = len(at) - np.cumsum(np.bincount(sizes, minlength=_CRC32_TOGETHER + 2))
    for step in range(_CRC32_TOGETHER):
        if not (n := longer[step]):
            break
        own = state[:n]
        state[:n] = _CRC32[(own ^ data[at[:n] + step]) & np.uint32(255)] ^ (own >> np.uint32(8))
    out = np.empty(len(at), np.uint32)
    out[order] = ~state
    for k in order[: longer[_CRC32_TOGETHER]]:
        out[k] = zlib.crc32(data[starts[k] + _CRC32_TOGETHER : ends[k]], int(out[k]))
    return out


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words in order, and each text's first run.

    A text with fewer words has one run, its whole sequence; a text without
    words has none.
    """
    counts = np.diff(first)
    room = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(room)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(min(width, len(hashes))):
        total[: len(hashes) - k] += hashes[k:] * _STEPS[k]
    out = total[np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], room)]
    for d in np.flatnonzero((counts > 0) & (counts < width)):
        out[bounds[d]] = (hashes[first[d] : first[d + 1]] * _STEPS[: counts[d]]).sum(dtype=np.uint64)
    return mix(out), bounds


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with one value of an integer key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts, cuts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)
