"""Document fingerprints from locally consistent parsing.

A text is cut into phrases, these into longer phrases, and so on. Where to cut is decided by
deterministic coin tossing, which looks at a few neighbours only, so a passage is cut the same way
wherever it stands, except near its ends. Each phrase is named by a hash of what it consists of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.text_arrays import SpanHasher, chunks, column_bytes, spread

LEVELS = 3
# The smallest phrase names of a text, up to so many, stand for all of them.
SKETCH_SIZE = 64


def toss(left: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which neighbours differ, plus its value: still unlike the neighbour's."""
    differ = left ^ own
    low = differ & (~differ + differ.dtype.type(1))
    return (2 * np.bitwise_count(low - low.dtype.type(1)) + ((own & low) != 0)).astype(np.uint8)


BYTES = np.arange(256, dtype=np.uint8)
TOSSED = toss(np.repeat(BYTES, 256), np.tile(BYTES, 256))
TOSSED[BYTES.astype(np.int64) * 257] = 0


def parse(names: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of sequences that lie one after the other, and where each sequence's start."""
    first = np.zeros(len(names), bool)
    first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    # Repeats of one name count as one symbol, so that neighbours differ.
    new = first.copy()
    new[1:] |= names[1:] != names[:-1]
    starts = np.flatnonzero(new)
    runs = np.diff(starts, append=len(names))
    symbols, first = names[starts], first[starts]
    left = np.roll(symbols, 1)
    left[first] = ~symbols[first]
    labels = toss(left, symbols) if symbols.dtype != np.uint8 else TOSSED[left.astype(np.uint16) << 8 | symbols]
    for _ in range(3):  # 128 labels, then 14, 8 and 6
        left = np.roll(labels, 1)
        left[first] = ~labels[first]
        labels = TOSSED[left.astype(np.uint16) << 8 | labels]
    # A phrase starts where the label is higher than on both sides.
    cut = first.copy()
    cut[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[2:]
    cuts = np.flatnonzero(cut)
    symbols = symbols.astype(np.uint64)
    many = np.flatnonzero(runs > 1)
    symbols[many] = spread(symbols[many] + (runs[many].astype(np.uint64) << np.uint64(32)))
    return SpanHasher(symbols).spans(cuts, np.append(cuts[1:], len(symbols))), np.searchsorted(starts[cuts], offsets)


def sketches(column: pa.Array) -> list[np.ndarray]:
    """The smallest phrase names of each text, in order; none for empty texts."""
    out = []
    for _, part in chunks(column):
        names, offsets = column_bytes(part)
        for _ in range(LEVELS if len(names) else 0):
            names, offsets = parse(names, offsets)
        short = (names >> np.uint64(32)).astype(np.uint32)
        out += [np.unique(short[a:b])[:SKETCH_SIZE] for a, b in zip(offsets[:-1], offsets[1:])]
    return out


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each text column to a new name.

    A fingerprint is a string of eight hexadecimal digits per phrase, at most ``SKETCH_SIZE`` of them.
    Equal texts have equal fingerprints; null and empty texts have an empty one. Other columns and
    repeated rows stay; existing columns of the new names are replaced. Nothing is shuffled.
    """
    texts = list(columns)
    rest = [c for c in df.columns if c not in texts and c not in columns.values()]
    schema = T.StructType([*(df.schema[c] for c in rest), *(T.StructField(n, T.StringType()) for n in columns.values())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                # Copies within the batch are parsed once.
                coded = pa.chunked_array([c.fill_null("") for c in rows.columns[len(rest):]], pa.string()).combine_chunks().dictionary_encode()
                found = pa.array([x.astype(">u4").tobytes().hex() for x in sketches(coded.dictionary)], pa.string()).take(coded.indices)
                yield pa.RecordBatch.from_arrays([*rows.columns[:len(rest)], *(found.slice(k * rows.num_rows, rows.num_rows) for k in range(len(texts)))], schema.names)

    return df.select(*(df[c] for c in rest), *(df[c] for c in texts)).mapInArrow(compute, schema)


def shared_phrases(a: str | None, b: str | None) -> float:
    """Estimated share of phrases that two fingerprints' texts have in common, from 0 to 1.

    Equal fingerprints, two empty ones included, give 1.
    """
    if (a or "") == (b or ""):
        return 1.0
    one, two = (np.frombuffer(bytes.fromhex(x or ""), ">u4") for x in (a, b))
    least = np.union1d(one, two)[:SKETCH_SIZE]
    both = np.isin(least, np.intersect1d(one, two, assume_unique=True), assume_unique=True).mean()
    return float(2 * both / (1 + both))


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """``shared_phrases`` of two fingerprint columns."""
    return pd.Series([shared_phrases(x, y) for x, y in zip(a, b)], dtype=float)
