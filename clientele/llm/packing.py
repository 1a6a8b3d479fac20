"""Packing documents into fixed-length training sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.bpe import BpeTransducer, load_bpe
from clientele.llm.tokens import small_batches

# Costs in tokens of padding: ending a sequence within a document after a sentence, or elsewhere.
SENTENCE_CUT = 4.0
PLAIN_CUT = 24.0
# Where no sentence ends for so many tokens, plain cuts are offered this far apart.
PLAIN_STEP = 64
BLOCK_TOKENS = 1 << 20
SENTENCE_ENDS = (".", "!", "?", "…", "。", "\n")


def choose_cuts(places: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """Ends of consecutive windows over ``places[0] .. places[-1]``, minimising padding plus cut costs.

    ``places`` rise, at most ``size`` apart. The best window start for each end is the least
    ``total + place`` within reach, which a monotone queue keeps in constant time per place.
    """
    where, cost = places.tolist(), costs.tolist()
    total, best = [0.0] * len(where), [0] * len(where)
    queue = deque([(where[0] + 0.0, 0)])
    for j in range(1, len(where)):
        at = where[j]
        while where[queue[0][1]] < at - size:
            queue.popleft()
        least, best[j] = queue[0]
        total[j] = least + size - at + cost[j]
        key = total[j] + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(where) - 1
    while j:
        cuts.append(where[j])
        j = best[j]
    return cuts[::-1]


def cut_places(ids: np.ndarray, ends: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, and their costs: document ends, sentence ends, and plain
    places wherever those are far apart."""
    cost = np.full(len(ids) + 1, np.inf)
    cost[np.flatnonzero(closes[ids]) + 1] = SENTENCE_CUT
    cost[ends] = cost[0] = cost[-1] = 0
    places = np.flatnonzero(cost < np.inf)
    gaps = np.diff(places)
    wide = np.flatnonzero(gaps > PLAIN_STEP)
    counts = (gaps[wide] - 1) // PLAIN_STEP
    first = np.repeat(np.cumsum(counts) - counts, counts)
    extra = np.repeat(places[wide], counts) + PLAIN_STEP * (np.arange(counts.sum()) - first + 1)
    cost[extra] = PLAIN_CUT
    places = np.sort(np.concatenate([places, extra]))
    return places, cost[places]


class Packer:
    """Packs the documents of one partition in their order, a block of tokens at a time."""

    def __init__(self, bpe: BpeTransducer, size: int, end_id: int, id_type: pa.DataType):
        self.bpe, self.size, self.end_id = bpe, size, end_id
        self.closes = np.zeros(bpe.width, bool)
        for i, token in enumerate(bpe.byte_strings):
            self.closes[i] = token.decode("utf-8", "replace").removesuffix(bpe.suffix).endswith(SENTENCE_ENDS)
        self.ids = np.zeros(0, np.int32)
        self.docs = pa.array([], id_type)
        # Per document, or what is left of it: tokens here, tokens before, tokens in all.
        self.parts = np.zeros((0, 3), np.int64)
        context = TaskContext.get()
        self.sequence = (context.partitionId() if context else 0) << 40

    def add(self, docs: pa.Array, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        ids, offsets = self.bpe.encode(texts)
        ids = np.insert(ids, offsets[1:], self.end_id)
        lengths = np.diff(offsets) + 1
        self.ids = np.concatenate([self.ids, ids])
        self.docs = pa.concat_arrays([self.docs, docs])
        self.parts = np.concatenate([self.parts, np.stack([lengths, 0 * lengths, lengths], 1)])
        if len(self.ids) >= BLOCK_TOKENS:
            yield self.emit(self.cuts()[:-1])

    def cuts(self) -> list[int]:
        return choose_cuts(*cut_places(self.ids, np.cumsum(self.parts[:, 0]), self.closes), self.size)

    def finish(self) -> Iterator[pa.RecordBatch]:
        """The rest. Its last sequence is cut into powers of two, which need no padding."""
        if len(self.ids):
            cuts = self.cuts()
            at = cuts[-2] if len(cuts) > 1 else 0
            left, tail = cuts[-1] - at, []
            while left:
                step = 1 << (left.bit_length() - 1)
                at, left = at + step, left - step
                tail.append(at)
            yield self.emit(cuts[:-1] + tail)

    def emit(self, cuts: list[int]) -> pa.RecordBatch:
        """Pieces of the sequences that end at ``cuts``; what lies behind the last stays."""
        last, ends = cuts[-1], np.cumsum(self.parts[:, 0])
        bounds = np.unique(np.concatenate([[0], cuts, ends[ends < last]]))
        starts, lengths = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(ends, starts, side="right")
        window = np.searchsorted(cuts, starts, side="right")
        data = self.ids[:last].astype("<u4")
        batch = pa.RecordBatch.from_arrays([
            self.docs.take(pa.array(doc)),
            pa.array(starts - (ends - self.parts[:, 0])[doc] + self.parts[doc, 1]),
            pa.array(lengths),
            pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(4 * bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary()),
            pa.array(self.parts[doc, 2]),
            pa.array(self.sequence + window),
            pa.array(starts - np.append(0, cuts)[window]),
        ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(cuts)
        self.ids = self.ids[last:]
        k = int(np.searchsorted(ends, last, side="right"))
        self.docs, self.parts, before = self.docs[k:], self.parts[k:].copy(), last - (ends[k - 1] if k else 0)
        if len(self.parts):
            self.parts[0, :2] += [-before, before]
        return batch


def pack_documents(df: DataFrame, tokenizer: str, end_id: int, size: int = 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole documents, each followed by ``end_id``, into sequences of at most ``size`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. Documents keep their order within an input partition and sequences never cross
    partitions, so nothing is shuffled. Null and empty texts are just their end token; repeated rows
    and null ids are packed like any others, and other columns are left out.
    """
    schema = T.StructType([T.StructField("doc_id", df.schema[doc_id].dataType), *(T.StructField(n, T.BinaryType() if n == "ids" else T.LongType()) for n in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset"))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for rows in small_batches(batches):
            packer = packer or Packer(load_bpe(tokenizer), size, end_id, rows.column(0).type)
            yield from packer.add(rows.column(0), rows.column(1).to_pylist())
        if packer:
            yield from packer.finish()

    return df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, schema)
