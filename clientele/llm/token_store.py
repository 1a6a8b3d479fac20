"""Token files with direct access to any token.

A token id is split into chunks of eight bits. The lowest chunks of all ids form the first level; a
bitmap marks the ids that go on, whose next chunks form the next level, and a directory of counts finds
an id's place there. Any token can be read without decoding those before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm.bpe import load_bpe
from clientele.llm.tokens import small_batches

BLOCK_TOKENS = 1 << 20
# The directory has the number of marks before every group of so many bytes of the bitmap.
GROUP_BYTES = 64
BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)
LEVELS = "array<struct<chunks: binary, goes_on: binary, marks_before: binary>>"


def build_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        groups = np.add.reduceat(BITS[bitmap], np.arange(0, len(bitmap), GROUP_BYTES), dtype=np.uint32) if len(bitmap) else np.zeros(0, np.uint32)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "goes_on": bitmap.tobytes(),
                       "marks_before": (np.cumsum(groups) - groups).astype("<u4").tobytes()})
        if not more.any():
            return levels
        rest = rest[more] >> np.uint32(8)


def token_at(levels: list[dict[str, bytes]], at: int) -> int:
    """One token of a block, by its place."""
    value = 0
    for k, level in enumerate(levels):
        value |= level["chunks"][at] << (8 * k)
        byte, bit = divmod(at, 8)
        bitmap = level["goes_on"]
        if not bitmap[byte] >> bit & 1:
            break
        group = byte // GROUP_BYTES
        before = int.from_bytes(level["marks_before"][4 * group:4 * group + 4], "little")
        before += int(BITS[list(bitmap[group * GROUP_BYTES:byte])].sum())
        at = before + bin(bitmap[byte] & ((1 << bit) - 1)).count("1")
    return value


def all_tokens(levels: list[dict[str, bytes]]) -> np.ndarray:
    value = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        if len(value):
            more = np.unpackbits(np.frombuffer(level["goes_on"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
            chunks[more] |= value << np.uint32(8)
        value = chunks
    return value


def write_token_store(df: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode all documents in ascending ``doc_id`` order (nulls first, ties by text) into new files at ``path``.

    Each document is followed by ``end_id``; null and empty texts are just that. Other columns are left
    out. Files hold blocks of about a million tokens with their documents' ids and lengths; ``path``
    must be on storage that all executors share.
    """
    kind = df.schema[doc_id].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, shard = load_bpe(tokenizer), TaskContext.get().partitionId()
        docs, parts, lengths, size, start = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            row = {"shard": shard, "shard_start": start, "n_tokens": size, "doc_ids": [x for d in docs for x in d.to_pylist()],
                   "lengths": np.concatenate(lengths), "levels": build_levels(np.concatenate(parts))}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        arrow = None
        for rows in small_batches(batches):
            arrow = arrow or pa.schema([("shard", pa.int32()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(rows.column(0).type)), ("lengths", pa.list_(pa.int64())),
                                        ("levels", pa.list_(pa.struct([(n, pa.binary()) for n in ("chunks", "goes_on", "marks_before")])))])
            ids, offsets = bpe.encode(rows.column(1).to_pylist())
            parts.append(np.insert(ids, offsets[1:], end_id))
            docs.append(rows.column(0))
            lengths.append(np.diff(offsets) + 1)
            size += len(parts[-1])
            if size >= BLOCK_TOKENS:
                yield block()
                start, size, docs, parts, lengths = start + size, 0, [], [], []
        if size:
            yield block()

    (df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
       .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
       .mapInArrow(encode, f"shard int, shard_start bigint, n_tokens bigint, doc_ids array<{kind}>, lengths array<bigint>, levels {LEVELS}")
       .write.parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token store: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.parquet(path)
    # One row per shard, so as many as the writing job had tasks.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids = all_tokens(batch.column(3)[k].as_py()).astype("<u4")
                lengths = batch.column(2)[k].values.to_numpy()
                ends = np.cumsum(lengths)
                buffers = [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids)]
                yield pa.RecordBatch.from_arrays([batch.column(1)[k].values, pa.array(ends - lengths + batch.column(0)[k].as_py()), pa.array(lengths), pa.BinaryArray.from_buffers(pa.binary(), len(lengths), buffers)],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(shards), "shard")
            .select((F.col("before") + F.col("shard_start")).alias("start"), "doc_ids", "lengths", "levels")
            .mapInArrow(decode, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary"))
