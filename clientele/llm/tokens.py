"""Encoding and decoding text columns with a tokenizer file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clientele.llm.bpe import load_bpe


def replaced(df: DataFrame, old: str, new: str) -> DataFrame:
    """``df`` with the column ``old`` last, under the name ``new``; a column of that name gives way."""
    return df.select(*(df[c] for c in df.columns if c not in (old, new)), df[old].alias(new))


def with_last(df: DataFrame, old: str, new: str, kind: T.DataType) -> T.StructType:
    """The schema of ``replaced`` when its last column is of another type."""
    return T.StructType([*(f for f in df.schema if f.name not in (old, new)), T.StructField(new, kind)])


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time, so that what is made of them stays small."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def encode_text(df: DataFrame, tokenizer: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Replace the column ``text`` by ``output``, the token ids of the whole text.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read. Null and empty
    texts have no ids. All other columns and repeated rows stay as they are; the rows never leave
    their partition.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer)
        for batch in small_batches(batches):
            ids, offsets = bpe.encode(batch.column(batch.num_columns - 1).to_pylist())
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], [*batch.schema.names[:-1], output])

    return replaced(df, text, output).mapInArrow(encode, with_last(df, text, output, T.ArrayType(T.IntegerType())))


def decode_tokens(df: DataFrame, tokenizer: str, tokens: str = "token_ids", output: str = "text") -> DataFrame:
    """Replace the column ``tokens`` by ``output``, the text its ids stand for ("" for null or no ids)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer)
        for batch in small_batches(batches):
            column = batch.column(batch.num_columns - 1)
            texts = pa.array([bpe.decode(row.values.to_numpy(zero_copy_only=False).astype(np.int64).tolist()) if row.is_valid else "" for row in column], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], output])

    return replaced(df, tokens, output).mapInArrow(decode, with_last(df, tokens, output, T.StringType()))
