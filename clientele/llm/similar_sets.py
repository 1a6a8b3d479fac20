"""Groups of near-duplicate documents by the exact Jaccard similarity of their word n-grams.

All n-grams have one global order, that of their hashes, and this order is cut into fragments. The first
fragment alone tells which documents can be similar at all: most documents share next to nothing there
and are done. The rest fall into small blocks, in which each fragment's overlaps are counted by itself
and summed per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.text_arrays import SpanHasher, chunks, column_bytes
from clientele.operators.graph import connected_components
from clientele.session import stable

N_WORDS = 5
# Two sets are linked if their overlap is at least SIMILAR / 100 of their union.
SIMILAR = 75
# Expected size of a set's part in the first fragment; smaller sets lie there in full.
FIRST_FRAGMENT = 64
# Sets that are linked share at least three quarters of their parts in the first fragment on average.
# A block needs only two fifths, six standard deviations less.
SHARED_LEAST = 0.4
# Sets compared at once; larger blocks are cut into tiles.
TILE_SETS = 512
FRAGMENT_CELLS = 1 << 23
# Bits for each wanted key, and in each of Spark's bitmaps.
KEY_BITS = 16
BITMAP_BITS = 1 << 15
FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def shingle_sets(column: pa.Array, n_words: int = N_WORDS) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams.

    Words are what ASCII white space separates, with A-Z as a-z. Texts of fewer words have one n-gram
    of all their words; texts without words have none.
    """
    for _, part in chunks(column):
        data, offsets = column_bytes(part)
        space = np.ones(len(data) + 1, bool)
        space[:-1] = IS_SPACE[data]
        begins = np.append(True, space[:-1])
        begins[offsets] = True
        starts = np.flatnonzero(begins[:-1] & ~space[:-1])
        # A word ends before the next space, or where its text ends.
        stops = np.flatnonzero(space)
        ends = stops[np.searchsorted(stops, starts)] if len(starts) else starts
        ends = np.minimum(ends, offsets[np.searchsorted(offsets, starts, side="right")] if len(starts) else ends)
        words = SpanHasher(SpanHasher(FOLD[data]).spans(starts, ends))
        grams = words.windows(n_words)
        bounds = np.searchsorted(starts, offsets)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= n_words:
                yield np.unique(grams[a:b - n_words + 1])
            else:
                yield words.spans(np.array([a]), np.array([b])) if b > a else grams[:0]


def describe_sets(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets) and ``part``, the set's
    n-grams in the first fragment of the global order. The fragment is wider for smaller sets."""
    schema = T.StructType([T.StructField("doc_id", df.schema[doc_id].dataType), T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.BinaryType()), T.StructField("part", T.ArrayType(T.LongType()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, parts = [], [], []
            for grams in shingle_sets(batch.column(1)):
                sizes.append(len(grams))
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                limit = (FIRST_FRAGMENT << 64) // max(len(grams), FIRST_FRAGMENT)
                parts.append((grams if limit >> 64 else grams[:np.searchsorted(grams, np.uint64(limit))]).view(np.int64))
            ends = np.cumsum([0, *map(len, parts)])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *parts])))], schema.names)

    return df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(describe, schema)


def find_blocks(sets: DataFrame) -> DataFrame:
    """``node`` and ``block`` for all sets that may be linked with another one; such sets share a block.

    Among the n-grams of a set's part, from rare to frequent, linked sets have one in common before
    all but ``SHARED_LEAST`` of the part is passed. N-grams of no other set come first, so sets made
    mostly of those are in no block, and frequent passages bring no sets together.
    """
    postings = sets.select("node", F.size("part").alias("n"), F.explode("part").alias("gram"))
    shared = postings.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    # At most a set's part is gathered per row.
    ranked = postings.join(shared, "gram").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("shared"))
    take = F.ceil((1 - SHARED_LEAST) * F.col("n")).cast("int") + 1 - F.col("n") + F.size("shared")
    members = ranked.where(take > 0).select(F.col("node").alias("customer_id"), F.explode(F.slice("shared", F.lit(1), take)).alias("x")).select("customer_id", F.col("x.gram").alias("grp"))
    return connected_components(members).select(F.col("customer_id").alias("node"), F.col("label").alias("block"))


def possible_rows(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """All rows of ``df`` whose ``key`` is in ``wanted``, a stored table with that column, and about one in 16 others.

    Each wanted key sets a bit. Every task gets these bits, two bytes a key, so that a join with ``wanted``
    need not move the texts of all other rows.
    """
    bitmaps = max(-(-KEY_BITS * wanted.count() // BITMAP_BITS), 1)
    spot = F.pmod(F.xxhash64(key), F.lit(bitmaps * BITMAP_BITS)) + 1
    bits = wanted.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("bitmap")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits"))
    at = F.bitmap_bit_position(spot).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = df.join(F.broadcast(bits), F.bitmap_bucket_number(spot) == F.col("bitmap"))
    return found.where(F.getbit(byte, at % 8) == 1).select(*df.columns)


def link_sets(sets: list[np.ndarray], similar: int = SIMILAR) -> np.ndarray:
    """The first set that each set is connected with by links."""
    m, sizes = len(sets), np.array([len(s) for s in sets])
    grams, owners = np.concatenate(sets), np.repeat(np.arange(m), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order], owners[order]
    new = np.append(True, grams[1:] != grams[:-1])
    several = np.repeat(np.diff(np.flatnonzero(new), append=len(grams)) > 1, np.diff(np.flatnonzero(new), append=len(grams)))
    owners, columns = owners[several], np.cumsum(new[several]) - 1
    overlap = np.zeros((m, m), np.float32)
    width = max(FRAGMENT_CELLS // m, 1)
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):  # fragment by fragment
        a, b = np.searchsorted(columns, [at, at + width])
        fragment = np.zeros((m, min(width, int(columns[-1]) + 1 - at)), np.float32)
        fragment[owners[a:b], columns[a:b] - at] = 1
        overlap += fragment @ fragment.T
    linked = 100 * overlap.astype(np.int64) >= similar * (sizes[:, None] + sizes - overlap.astype(np.int64))
    np.fill_diagonal(linked, True)
    labels = np.arange(m)
    while True:
        least = np.where(linked, labels, m).min(1)
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def near_duplicate_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that it is connected
    with by links, its own included.

    Null and empty texts have no n-grams and no links. Equal sets count as one from the start, so
    groups of copies cost no more than their members. Rows with the same id and text share a result;
    other columns are left out.
    """
    described = stable(describe_sets(df, doc_id, text).withColumn("row", F.monotonically_increasing_id()))
    distinct = described.where("n_shingles > 0").groupBy("set_id")
    # The parts are most of the data, so only the blocks read them.
    sets = distinct.agg(F.min(F.struct("row", "doc_id")).alias("x")).select("set_id", "x.doc_id", F.col("x.row").alias("node"))
    parts = distinct.agg(F.min(F.struct("row", "part")).alias("x")).select(F.col("x.row").alias("node"), "x.part")
    blocks = stable(find_blocks(parts))
    sizes = blocks.groupBy("block").agg(F.count("*").alias("size")).where("size > 1")
    n_tiles = F.ceil(F.col("size") / TILE_SETS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("n")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    tiles = (blocks.join(sizes, "block").withColumn("n", n_tiles).withColumn("own", own).withColumn("other", other)
             .select("node", "block", F.least("own", "other").alias("tile_a"), F.greatest("own", "other").alias("tile_b")))
    compared = stable(tiles.join(sets.select("node", F.col("doc_id").alias("id"), "set_id"), "node"))
    texts = possible_rows(df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "doc_id", compared.select(F.col("id").alias("doc_id")))
    texts = compared.join(texts, F.expr("doc_id <=> id"))

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        found: dict[int, np.ndarray] = {}
        for node, set_id, text_row in zip(table["node"].to_pylist(), table["set_id"].to_pylist(), table["text"].chunk(0).to_pylist() if table.num_rows else []):
            grams = next(shingle_sets(pa.array([text_row], pa.string())))
            if hashlib.blake2b(grams.tobytes(), digest_size=16).digest() == set_id:  # ids may repeat
                found[node] = grams
        nodes = np.array(list(found))
        return pa.table({"customer_id": nodes, "grp": nodes[link_sets(list(found.values()))]})

    links = texts.select("node", "set_id", "text", "block", "tile_a", "tile_b").groupBy("block", "tile_a", "tile_b").applyInArrow(link, "customer_id bigint, grp bigint")
    groups = connected_components(links).select(F.col("customer_id").alias("node"), "label")
    labelled = described.select("doc_id", "n_shingles", "set_id").join(
        sets.select("set_id", "node").join(groups, "node", "left").select("set_id", F.coalesce("label", "node").alias("label")), "set_id", "left")
    least = labelled.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("component_id")).withColumnRenamed("label", "group")
    return labelled.join(least, F.col("label") == F.col("group"), "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
