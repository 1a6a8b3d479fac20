"""Arrow text columns as flat arrays of bytes, and hashes of many spans at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0xD6E8FEB86659FD93
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 1 << 20


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each starts (and the last ends)."""
    column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES):
    """(first row, slice) of consecutive rows with about ``size`` bytes of text, one row at least."""
    _, offsets = column_bytes(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, column.slice(at, end - at)
        at = end


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def spread(keys: np.ndarray) -> np.ndarray:
    """Mix 64-bit keys so that all their bits are evenly spread."""
    keys = (keys ^ (keys >> np.uint64(32))) * MULTIPLIER
    keys = (keys ^ (keys >> np.uint64(29))) * MULTIPLIER
    return keys ^ (keys >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of spans of an array, equal for equal contents wherever they stand."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if n > len(SpanHasher.powers):
            size = max(n, 2 * CHUNK_BYTES)
            SpanHasher.powers = np.cumprod(np.full(size, BASE, np.uint64))
            SpanHasher.inverses = np.cumprod(np.full(size, pow(BASE, -1, 1 << 64), np.uint64))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((values + np.uint64(1)) * self.powers[:n - 1], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return spread((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all spans of ``size`` values, by their start."""
        n = max(len(self.sums) - size, 0)
        return spread((self.sums[size:] - self.sums[:n]) * self.inverses[:n] + np.uint64(size))


def settled(df: DataFrame) -> DataFrame:
    """The same rows. Filters on them are applied to finished values; otherwise Spark would copy the
    expressions behind the values into the filter, and evaluate nested ones once per array element."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))
