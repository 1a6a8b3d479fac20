"""Ranked lexical search over an index of compressed posting blocks.

Documents are indexed in shards. A shard is one row: the hashes of its terms, and per term blocks of up to
64 postings (document and frequency). For each block, the pairs of highest frequency and smallest document
that no other pair beats are stored, which give the exact maximum of its scores under any corpus totals.

A query is ranked in every shard by Block-Max MaxScore. Lists are read from the one that can add most to
the one that can add least, until all that are left can't lift a new document into the results. From then
on only documents already found are followed, and of these only blocks are decoded whose maxima can still
make a difference. The shards' best documents are merged in the end.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from clientele.llm.similar_sets import FOLD
from clientele.llm.text_arrays import SpanHasher, chunks, column_bytes, ragged
from clientele.session import checkpoint_dir

# Bytes of a term: ASCII letters and digits, and all that UTF-8 uses for other characters.
IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
BLOCK = 64
SHARD_TERMS = 1 << 21
SHARD_DOCUMENTS = 1 << 16  # so that a document's place in a shard takes 2 bytes
QUERIES_AT_ONCE = 1_000
SCALE = 1_000_000_000


def term_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all terms of the texts and the number of terms per text, some texts at a time."""
    for _, part in chunks(column):
        data, offsets = column_bytes(part)
        inside = np.append(IN_TERM[data], False)
        begins = np.append(True, ~inside[:-1])
        begins[offsets] = True
        starts = np.flatnonzero(inside & begins)
        breaks = np.flatnonzero(~inside | begins)
        ends = breaks[np.searchsorted(breaks, starts, side="right")]
        yield SpanHasher(FOLD[data]).spans(starts, ends), np.diff(np.searchsorted(starts, offsets))


def build_shard(terms: np.ndarray, sizes: np.ndarray) -> dict[str, bytes]:
    """The posting blocks of documents with ``sizes`` terms each, given all their terms in order."""
    docs = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(terms, kind="stable")
    terms, docs = terms[order], docs[order]
    new_term = np.append(True, terms[1:] != terms[:-1])[:len(terms)]
    new = np.flatnonzero(new_term | np.append(True, docs[1:] != docs[:-1])[:len(terms)])
    counts, docs, new_term = np.diff(new, append=len(terms)), docs[new], new_term[new]
    heads = np.flatnonzero(new_term)
    lengths = np.diff(heads, append=len(docs))
    blocks = -(-lengths // BLOCK)
    starts = ragged(np.zeros(len(heads), np.int64), blocks) * BLOCK + np.repeat(heads, blocks)
    # Of equal frequency only the smallest document matters, and of larger ones only higher frequencies do.
    block = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(docs)))
    best = np.lexsort((-counts, sizes[docs], block))
    block, high = block[best], counts[best]
    reach = np.maximum.accumulate(block * (int(counts.max(initial=0)) + 1) + high)
    peaks = np.append(True, reach[1:] > reach[:-1])[:len(reach)]
    return {
        "terms": terms[new][heads].tobytes(), "lists": np.append(np.cumsum(blocks) - blocks, len(starts)).astype("<u4").tobytes(),
        "blocks": np.append(starts, len(docs)).astype("<u4").tobytes(), "first_docs": docs[starts].astype("<u2").tobytes(),
        "peaks": np.searchsorted(block[peaks], np.arange(len(starts) + 1)).astype("<u4").tobytes(),
        "peak_counts": high[peaks].astype("<u4").tobytes(), "peak_sizes": sizes[docs[best][peaks]].astype("<u4").tobytes(),
        "docs": docs.astype("<u2").tobytes(), "counts": np.minimum(counts, 255).astype("u1").tobytes(),
        "large": np.stack([np.flatnonzero(counts >= 255), counts[counts >= 255]]).astype("<u4").tobytes(),
        "sizes": sizes.astype("<u4").tobytes()}


ARRAYS = {"terms": "<u8", "lists": "<u4", "blocks": "<u4", "first_docs": "<u2", "peaks": "<u4", "peak_counts": "<u4", "peak_sizes": "<u4", "docs": "<u2", "counts": "u1", "large": "<u4", "sizes": "<u4", "id_order": "<u4"}


def write_index(df: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Index all documents of ``df`` in the new folder ``path``, one row per shard.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z as a-z. Null and
    empty texts are documents without terms, and every row is a document of its own. Rows stay in their partition.
    """
    schema = T.StructType([T.StructField("ids", T.ArrayType(df.schema[doc_id].dataType)), T.StructField("n_docs", T.LongType()), T.StructField("n_terms", T.LongType()), *(T.StructField(c, T.BinaryType()) for c in ARRAYS)])

    def shard(ids: list[pa.Array], terms: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        ids, sizes = pa.concat_arrays(ids), np.concatenate(sizes)
        id_order = np.empty(len(ids), "<u4")
        id_order[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
        arrays = build_shard(np.concatenate(terms), sizes) | {"id_order": id_order.tobytes()}
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())]),
                                           *(pa.array([arrays[c]], pa.binary()) for c in ARRAYS)], schema.names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, sizes, n_terms, n_docs = [], [], [], 0, 0
        for batch in batches:
            at = 0
            for found, counts in term_hashes(batch.column(1)):
                if ids and (n_terms + len(found) > SHARD_TERMS or n_docs + len(counts) > SHARD_DOCUMENTS):
                    yield shard(ids, terms, sizes)
                    ids, terms, sizes, n_terms, n_docs = [], [], [], 0, 0
                ids.append(batch.column(0).slice(at, len(counts)))
                terms.append(found)
                sizes.append(counts)
                at, n_terms, n_docs = at + len(counts), n_terms + len(found), n_docs + len(counts)
        if ids:
            yield shard(ids, terms, sizes)

    df.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(index, schema).write.parquet(path)


class Shard:
    """One shard, ready for queries. ``n_docs`` and ``n_terms`` are those of the whole corpus."""

    def __init__(self, arrays: dict[str, bytes], n_docs: int, n_terms: int):
        for name, kind in ARRAYS.items():
            setattr(self, name, np.frombuffer(arrays[name], kind))
        self.large, self.n_docs, self.n_terms = self.large.reshape(2, -1), n_docs, n_terms
        self.length_parts = self.length_part(self.sizes)
        peaks = self.gain(self.peak_counts.astype(np.int64), self.length_part(self.peak_sizes))
        self.block_most = np.maximum.reduceat(peaks, self.peaks[:-1].astype(np.int64)) if len(peaks) else peaks
        self.list_most = np.maximum.reduceat(self.block_most, self.lists[:-1].astype(np.int64)) if len(peaks) else peaks

    def length_part(self, sizes: np.ndarray) -> np.ndarray:
        return 8 * (25 + 75 * sizes.astype(np.int64) * self.n_docs // max(self.n_terms, 1))

    @staticmethod
    def gain(counts: np.ndarray, length_parts: np.ndarray) -> np.ndarray:
        return SCALE * counts // (1000 * counts + length_parts)

    def decode(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the blocks and what the term gains in each."""
        starts = self.blocks[blocks].astype(np.int64)
        places = ragged(starts, self.blocks[blocks + 1] - starts)
        docs, counts = self.docs[places], self.counts[places].astype(np.int64)
        if len(high := np.flatnonzero(counts == 255)):
            counts[high] = self.large[1][np.searchsorted(self.large[0], places[high])]
        return docs, self.gain(counts, self.length_parts[docs])

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and their scores, leaving out those under ``least``."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = (self.terms[at] == terms) & (weights > 0)
        at, weights = at[known], weights[known]
        most = weights * self.list_most[at]
        order = np.argsort(-most, kind="stable")
        at, weights, rest = at[order], weights[order], np.append(np.cumsum(most[order][::-1])[::-1], 0)
        scores, j = np.zeros(len(self.sizes), np.int64), 0
        # Essential lists: a document in none of them can't reach the results.
        while j < len(at) and rest[j] >= least:
            docs, gains = self.decode(np.arange(self.lists[at[j]], self.lists[at[j] + 1]))
            scores[docs] += weights[j] * gains
            j += 1
            if len(scores) > k:
                least = max(least, np.partition(scores, -k)[-k])
        found = np.flatnonzero((scores > 0) & (scores + rest[j] >= least))
        for j in range(j, len(at)):
            first, last = int(self.lists[at[j]]), int(self.lists[at[j] + 1])
            block = first + np.searchsorted(self.first_docs[first:last], found, side="right") - 1
            gain = np.where(block >= first, weights[j] * self.block_most[block], 0)
            hopeful = scores[found] + gain + rest[j + 1] >= least
            found, block = found[hopeful], block[hopeful]
            docs, gains = self.decode(np.unique(block[block >= first]))
            scores[docs] += weights[j] * gains
            if len(found) > k:
                least = max(least, np.partition(scores[found], -k)[-k])
        found = found[scores[found] >= least]
        found = found[np.lexsort((self.id_order[found], -scores[found]))[:k]]
        return found, scores[found]


def term_weights(index: DataFrame, terms: np.ndarray, n_docs: int) -> np.ndarray:
    """Weights of the sorted ``terms``, from the number of documents that hold them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms), np.int64)
        for batch in batches:
            for own, lists, blocks in zip(*(c.to_pylist() for c in batch.columns)):
                own, lists, blocks = (np.frombuffer(x, ARRAYS[c]) for x, c in ((own, "terms"), (lists, "lists"), (blocks, "blocks")))
                _, mine, theirs = np.intersect1d(terms, own, assume_unique=True, return_indices=True)
                held[mine] += blocks[lists[theirs + 1]].astype(np.int64) - blocks[lists[theirs]]
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "docs"])

    held = np.zeros(len(terms), np.int64)
    # One row per term of the queries at hand.
    for row in index.select("terms", "lists", "blocks").mapInArrow(count, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs")).collect():
        held[row[0]] = row[1]
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)


def search_index(queries: DataFrame, path: str, k: int = 10, query_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents of the index at ``path`` that rank highest for each query, with scores above 0.

    Returns ``query_id``, ``rank`` (from 1; equal scores by ascending document id), ``doc_id`` and ``score``.
    Every row of ``queries`` is a query, and repeated terms count repeatedly. Queries without a term that any
    document holds have no results. Queries are handled ``QUERIES_AT_ONCE`` at a time, so any number will do.
    """
    spark = queries.sparkSession
    index = spark.read.parquet(path)
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("item", queries.schema[query_id].dataType), T.StructField("doc_id", index.schema["ids"].dataType.elementType), T.StructField("score", T.LongType())])
    target = f"{checkpoint_dir(spark)}/search-{uuid.uuid4().hex}"
    spark.createDataFrame([], schema).write.parquet(target)
    for block, rows in enumerate(batched(queries.select(query_id, text).toLocalIterator(), QUERIES_AT_ONCE)):
        hashes, sizes = (np.concatenate(x) for x in zip(*term_hashes(pa.array([r[1] for r in rows], pa.string()))))
        terms, places = np.unique(hashes, return_inverse=True)
        weights = term_weights(index, terms, n_docs)
        items, asked = [r[0] for r in rows], []
        for own in np.split(places, np.cumsum(sizes)[:-1]):
            own, times = np.unique(own, return_counts=True)
            asked.append((terms[own], weights[own] * times))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            least = [1] * len(asked)
            best = [np.zeros(0, np.int64)] * len(asked)
            for batch in batches:
                for row in range(batch.num_rows):
                    shard = Shard({c: batch.column(c)[row].as_py() for c in ARRAYS}, n_docs, n_terms)
                    if not len(shard.terms):
                        continue
                    ids = batch.column("ids")[row].values
                    numbers, docs, scores = [], [], []
                    for number, (own, weight) in enumerate(asked):
                        found, score = shard.search(own, weight, k, least[number])
                        best[number] = np.sort(np.append(best[number], score))[-k:]
                        if len(best[number]) == k:  # what the task has found so far is a bar for its next shards
                            least[number] = max(1, int(best[number][0]))
                        numbers += [number] * len(found)
                        docs.append(found)
                        scores.append(score)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([block * QUERIES_AT_ONCE + n for n in numbers], pa.int64()), pa.array([items[n] for n in numbers], schema_type),
                        ids.take(pa.array(np.concatenate(docs))), pa.array(np.concatenate(scores))], ["query", "item", "doc_id", "score"])

        schema_type = to_arrow_type(schema["item"].dataType)
        index.select("ids", *ARRAYS).mapInArrow(search, schema).write.mode("append").parquet(target)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first())
    ranked = spark.read.parquet(target).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(query_id), "rank", "doc_id", "score")
