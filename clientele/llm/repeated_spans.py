"""Removing long passages that stand earlier in the corpus, byte for byte.

Every stretch of ``length`` bytes holds an anchor: its short string with the least hash. Equal stretches
have equal anchors, so only places with the same anchor need comparing. Places whose whole surroundings
agree are repeats of the earliest one. Where surroundings differ, a common stretch still reaches far to one
side of the anchor. Places that agree with no other on either side are done, and those that do go to a
Burrows-Wheeler transform, in which breadth-first backward extension finds the places where neighbouring
suffixes part, by increasing length of what they share. It stops at ``length``: suffixes not parted by
then share that much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.text_arrays import SpanHasher, chunks, column_bytes, ragged, spread
from clientele.session import stable

LENGTH = 100
# An anchor has so many bytes. The shorter it is, the fewer anchors there are, but the more of them meet
# by chance.
ANCHOR = 20
# Places with one anchor that are compared in one transform, at most.
BLOCK_PLACES = 5_000
# Anchors with few places share a transform, until it has so many. It takes about 100 times the memory of their surroundings.
SHARED_PLACES = 1_000
# Bytes of text whose anchors are sought at once, about; each takes some 100 bytes of memory.
ANCHOR_CHUNK = 1 << 18
# A place in one number, which keeps the largest shuffle small: where the anchor stands, how far before it
# the first and the last of its stretches start, and whether it is a known repeat.
AT, FIRST, LAST, KNOWN = 15, 8, 1, 1
PLACE = "doc bigint, version int, place bigint"


def anchor_size(length: int) -> int:
    """Bytes of an anchor in stretches of ``length``; at most 128 places in a stretch are candidates."""
    return max(min(ANCHOR, length), length - 127)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values, by doubling."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The anchors of all stretches of joined texts.

    Per anchor: ``text`` (row of its text), ``at`` (place in the text), ``first`` and ``last`` (starts of
    the stretches whose anchor it is), ``anchor`` (hash of its bytes), ``around`` (hash of all bytes
    of these stretches and of where the anchor stands in them) and ``sides`` (32 bits each of the hashes
    of the anchor with the bytes before and with those after it). Every stretch reaches over half of the
    bytes it has besides the anchor to one side at least.
    """
    n, size = len(data), anchor_size(length)
    reach = length - size
    if n < length:
        return dict.fromkeys(("text", "at", "first", "last", "anchor", "around", "sides"), np.zeros(0, np.int64))
    hasher = SpanHasher(data)
    hashes = hasher.windows(size)
    # The place in the low bits makes the leftmost of equal strings the anchor.
    low = np.uint64(max(n.bit_length(), 1))
    places = sliding_minimum((hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64), reach + 1) & np.uint64((1 << int(low)) - 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(places)]
    inside = np.arange(len(places)) + length <= offsets[text + 1]
    starts = np.flatnonzero(inside)
    places, text = places[starts].astype(np.int64), text[starts]
    new = np.append(True, (places[1:] != places[:-1]) | (text[1:] != text[:-1])) if len(starts) else np.zeros(0, bool)
    begins = np.flatnonzero(new)
    stops = np.append(begins[1:], len(starts)) - 1
    at, text, first, last = places[begins], text[begins], starts[begins], starts[stops] if len(begins) else begins
    left, right = np.maximum(at - reach, offsets[text]), np.minimum(at + length, offsets[text + 1])
    around = spread(hasher.spans(left, right) + (at - left).astype(np.uint64))
    half, high = reach // 2, np.uint64(32)
    # A side that is cut off by the end of the text belongs to no common stretch, and is like no other.
    before = np.where(at - half >= offsets[text], hasher.spans(np.maximum(at - half, 0), at + size), around)
    after = np.where(at + size + half <= offsets[text + 1], hasher.spans(at, np.minimum(at + size + half, n)), around)
    sides = (before >> high << high) | (after >> high)
    base = offsets[text]
    return {"text": text, "at": at - base, "first": first - base, "last": last - base, "anchor": hashes[at].view(np.int64), "around": around.view(np.int64), "sides": sides.view(np.int64)}


def anchor_rows(df: DataFrame, length: int) -> DataFrame:
    """One row per anchor of every text. Of anchors with equal surroundings within a batch only the
    earliest goes on to be compared; the others are ``known`` repeats and get a key of their own, so
    that a passage shared by many documents doesn't gather in one task."""
    schema = pa.schema([("anchor", pa.int64()), ("around", pa.int64()), ("sides", pa.int64()), ("doc", pa.int64()), ("version", pa.int32()), ("place", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for at, part in chunks(batch.column(2), ANCHOR_CHUNK):
                found = find_anchors(*column_bytes(part), length)
                found["text"] = found["text"] + at
                parts.append(found)
            found = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {}
            if not found:
                continue
            doc, version = (batch.column(k).to_numpy()[found["text"]] for k in (0, 1))
            order = np.lexsort((found["at"], version, doc, found["around"]))
            same = found["around"][order][1:] == found["around"][order][:-1]
            known = np.zeros(len(order), bool)
            known[order[1:]] = same
            known[order[1:]] &= ~((doc[order][1:] == doc[order][:-1]) & (version[order][1:] == version[order][:-1]) & (found["at"][order][1:] == found["at"][order][:-1]))
            key = np.where(known, spread((doc * 1_000_003 + found["at"]).astype(np.uint64)).view(np.int64), found["anchor"])
            at = found["at"]
            columns = [key, found["around"], found["sides"], doc, version, at << AT | at - found["first"] << FIRST | at - found["last"] << LAST | known]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    return df.select("doc", "version", "text").mapInArrow(rows, f"anchor bigint, around bigint, sides bigint, {PLACE}")


def compare_surroundings(anchors: DataFrame) -> DataFrame:
    """Sort out places with equal anchors, which arrive together and in order.

    Returns those that repeat an earlier place with the same surroundings (``open`` is false), and the
    earliest of each surroundings where several kinds of them share an anchor (``open`` is true).
    """
    names = ["anchor", "sides", "doc", "version", "place", "open"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None  # the earliest place of the latest surroundings
        held_open = False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
            anchor, around, doc, version, place = (rows[c].to_numpy() for c in ("anchor", "around", "doc", "version", "place"))
            known = (place & KNOWN).astype(bool)
            kin = np.append(False, (anchor[1:] == anchor[:-1]) & (known[1:] == known[:-1]) & ~known[1:])
            same = kin & np.append(False, around[1:] == around[:-1])
            heads = np.flatnonzero(~same & ~known)
            # The same place twice, from repeated rows, is no repeat.
            own = np.maximum.accumulate(np.where(~same, np.arange(len(same)), 0))
            again = same & ~((doc == doc[own]) & (version == version[own]) & (place == place[own]))
            repeats = np.flatnonzero(again | known)
            if len(heads):
                next_too = anchor[heads][1:] == anchor[heads][:-1]
                beside = np.append(next_too, False) | np.append(held_open, next_too)
                held, held_open = rows.slice(int(heads[-1]), 1).to_batches()[0], bool(beside[-1])
                heads = heads[:-1][beside[:-1]]
            chosen = np.concatenate([repeats, heads])
            table = rows.take(pa.array(chosen)).select(names[:-1]).append_column("open", pa.array(np.arange(len(chosen)) >= len(repeats)))
            yield from table.combine_chunks().to_batches()
        if held and held_open:
            yield pa.RecordBatch.from_arrays([*(held.column(held.schema.get_field_index(c)) for c in names[:-1]), pa.array([True])], names)

    return (anchors.repartition("anchor").sortWithinPartitions("anchor", "around", "doc", "version", "place")
            .mapInArrow(compare, f"anchor bigint, sides bigint, {PLACE}, open boolean"))


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``length`` symbols at least."""
    order = np.argsort(text, kind="stable")
    rank = np.zeros(len(text), np.int64)
    rank[order] = np.cumsum(np.append(0, text[order][1:] != text[order][:-1]))
    width = 1
    while width < length:
        ahead = np.zeros(len(text), np.int64)
        ahead[:-width] = rank[width:] + 1
        key = rank * (len(text) + 1) + ahead
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.append(0, key[order][1:] != key[order][:-1]))
        width *= 2
    return order


def parted_suffixes(transform: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix differs from the one before it within ``length`` symbols.

    ``transform`` is the Burrows-Wheeler transform. Round k has the intervals of suffixes that begin
    with one string of k symbols; each is extended backwards by every symbol before it. Where an
    extended interval ends, neighbours share k symbols, unless an earlier round found less.
    """
    n = len(transform)
    by_symbol = np.argsort(transform, kind="stable")
    step = np.empty(n, np.int64)
    step[by_symbol] = np.arange(n)
    equal = transform[by_symbol][1:] == transform[by_symbol][:-1]
    following, leading = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1][equal]] = by_symbol[1:][equal]
    leading[by_symbol[1:][equal]] = by_symbol[:-1][equal]
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    lows, highs = np.array([0]), np.array([n])
    for _ in range(length):
        inside = ragged(lows, highs - lows)
        low, high = np.repeat(lows, highs - lows), np.repeat(highs, highs - lows)
        # An extension goes from a symbol's first to its last place in the interval.
        lows = np.sort(step[inside[leading[inside] < low]])
        highs = np.sort(step[inside[following[inside] >= high]]) + 1
        new = ~parted[highs]
        lows, highs = lows[new], highs[new]
        parted[highs] = True
        if not len(lows):
            break
    return parted[:-1]


def repeated_starts(texts: list[bytes], firsts: np.ndarray, lasts: np.ndarray, length: int) -> list[np.ndarray]:
    """Per text, the starts from ``first`` to ``last`` whose next ``length`` bytes stand at such a start
    earlier: in a text before it, or before in the same text."""
    joined = np.frombuffer(b"\0".join(texts), np.uint8).astype(np.int64) + 1
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    joined[begins[1:] - 1] = 0
    joined = np.append(joined, 0)
    order = suffix_order(joined, length)
    group = np.cumsum(parted_suffixes(joined[order - 1], length))
    wanted = np.zeros(len(joined), bool)
    wanted[ragged(begins + firsts, lasts - firsts + 1)] = True
    rows = wanted[order]
    group, place = group[rows], order[rows]
    by_place = np.lexsort((place, group))
    group, place = group[by_place], place[by_place]
    again = np.zeros(len(joined), bool)
    again[place[1:][group[1:] == group[:-1]]] = True
    return [np.flatnonzero(again[b + f:b + z + 1]) + f for b, f, z in zip(begins, firsts, lasts)]


def block_sizes(anchor: np.ndarray, least: int) -> list[int]:
    """Sizes of consecutive blocks that end with an anchor's last row, as soon as they have ``least`` rows.

    Rows after the last block may go on in the next batch.
    """
    ends, sizes, start = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, [], 0
    while (k := int(np.searchsorted(ends, start + least))) < len(ends):
        sizes.append(int(ends[k]) - start)
        start = int(ends[k])
    return sizes


def compare_texts(places: DataFrame, texts: DataFrame, text: Column, length: int, most: int = BLOCK_PLACES) -> DataFrame:
    """Repeats among places whose surroundings differ in part: ``doc``, ``version``, ``first``, ``last``.

    ``text`` takes the text from a row of ``texts``, which also has ``doc`` and ``version``.
    """
    reach = length - anchor_size(length)
    left = F.greatest(F.col("at") - reach, F.lit(0))
    # Places meet where they agree on one side of the anchor. Each stretch belongs to the side to which it reaches far.
    middle = F.col("at") - reach // 2
    before = F.struct(F.xxhash64("anchor", F.lit("before"), F.shiftright("sides", 32)).alias("anchor"), F.col("first"), F.least("last", middle).alias("last"))
    after = F.struct(F.xxhash64("anchor", F.lit("after"), F.col("sides").bitwiseAND(F.lit((1 << 32) - 1))).alias("anchor"), F.greatest("first", middle + 1).alias("first"), F.col("last"))
    places = places.select("doc", "version", "at", F.inline(F.array(before, after))).where("first <= last")
    shared = places.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1")
    # Sides with very many different surroundings are few; their strings are dealt out one by one instead.
    shared = shared.select("anchor", F.when(F.col("places") > most, F.col("places")).alias("places"))
    cut = (places.join(shared, "anchor").join(texts, ["doc", "version"])
           .select("anchor", "places", "doc", "version", "at", left.alias("left"), (F.col("first") - left).alias("first"), (F.col("last") - left).alias("last"),
                   F.substring(text.cast("binary"), left + 1, F.col("at") - left + length).alias("around")))
    strings = (cut.where("places IS NOT NULL").select("doc", "version", "left", "around", F.explode(F.sequence("first", "last")).alias("start"))
               .select("doc", "version", (F.col("left") + F.col("start")).alias("start"), F.md5(F.substring("around", F.col("start") + 1, F.lit(length))).alias("string")))
    earliest = strings.groupBy("string").agg(F.min(F.struct("doc", "version", "start")).alias("earliest"))
    again = strings.join(earliest, "string").where(F.struct("doc", "version", "start") > F.col("earliest")).select("doc", "version", F.col("start").alias("first"), F.col("start").alias("last"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
            # Repeated rows of the table give the same place twice, side by side.
            place = [rows[c].to_numpy() for c in ("anchor", "doc", "version", "at")]
            rows = rows.filter(pa.array(np.append(True, np.any([p[1:] != p[:-1] for p in place], axis=0))[:len(rows)]))
            sizes = block_sizes(rows["anchor"].to_numpy(), SHARED_PLACES)
            for size in sizes:
                yield block(rows.slice(0, size))
                rows = rows.slice(size)
            held = rows
        if held:
            yield block(held)

    def block(rows: pa.Table) -> pa.RecordBatch:
        first, last, shift = (rows[c].to_numpy() for c in ("first", "last", "left"))
        found = repeated_starts(rows["around"].to_pylist(), first, last, length)
        out = [[], [], []]
        for k, starts in enumerate(found):
            if len(starts):
                gaps = np.flatnonzero(np.diff(starts) > 1)
                out[0] += [k] * (len(gaps) + 1)
                out[1] += (starts[np.append(0, gaps + 1)] + shift[k]).tolist()
                out[2] += (starts[np.append(gaps, len(starts) - 1)] + shift[k]).tolist()
        chosen = rows.take(pa.array(out[0], pa.int64()))
        return pa.RecordBatch.from_arrays([chosen["doc"].combine_chunks(), chosen["version"].combine_chunks(), pa.array(out[1], pa.int32()), pa.array(out[2], pa.int32())], ["doc", "version", "first", "last"])

    compared = (cut.where("places IS NULL").drop("places").repartition("anchor").sortWithinPartitions("anchor", "doc", "version", "at")
                .mapInArrow(compare, "doc bigint, version int, first int, last int"))
    return compared.unionByName(again)


def remove_repeated_spans(df: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one; repeats may overlap, and
    are judged on the input. Adds ``kept`` (the remaining bytes) and ``removed`` (array of ``start``,
    ``end`` for each maximal removed run), replacing columns of these names. Ids are whole numbers; null
    counts as the smallest. Rows with the same id and text are one document, each with its result; of
    different texts with the same id one counts as earlier. Null and empty texts stay empty. With
    ``whole_characters`` a character stays unless all its bytes are covered, so that ``kept`` is text.
    """
    names = [c for c in df.columns if c not in ("kept", "removed")]
    # The row's own columns lie in a struct, where their names clash with none of those used here.
    rows = df.select(F.struct(*(df[c] for c in names)).alias("row"), F.coalesce(df[doc_id].cast("long"), F.lit(-(1 << 63))).alias("doc"),
                     F.coalesce(F.pmod(F.xxhash64(df[text]), F.lit((1 << 31) - 1)).cast("int"), F.lit(0)).alias("version"))
    texts = rows.select("doc", "version", F.coalesce(F.col("row").getField(text), F.lit("")).alias("text"))
    at = F.shiftright("place", AT).cast("int")
    compared = stable(compare_surroundings(anchor_rows(texts, length))).select(
        "anchor", "sides", "doc", "version", "open", at.alias("at"), *((at - F.shiftright("place", bits).bitwiseAND(F.lit(127)).cast("int")).alias(name) for name, bits in (("first", FIRST), ("last", LAST))))
    # The rows are joined twice, to places and to spans. As the first join takes them whole, not only their
    # text, both joins read the same shuffle.
    spans = compared.where("NOT open").select("doc", "version", "first", "last").unionByName(
        compare_texts(compared.where("open").drop("open"), rows, F.element_at(F.array("row"), 1).getField(text), length))
    by_doc = spans.groupBy("doc", "version").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    schema = T.StructType([*(df.schema[c] for c in names), T.StructField("kept", T.BinaryType()),
                           T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, columns = [], [], batch.column(0).flatten()
            data, offsets = column_bytes(columns[names.index(text)])
            for k, spans in enumerate(batch.column(1)):
                own = data[offsets[k]:offsets[k + 1]]
                if not spans.is_valid:
                    kept.append(own.tobytes())
                    removed.append([])
                    continue
                first, last = (spans.values.field(c).to_numpy() for c in (0, 1))
                depth = np.zeros(len(own) + 1, np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, last + length, -1)
                gone = np.cumsum(depth)[:-1] > 0
                if whole_characters and len(own):
                    begins = (own & 0xC0) != 0x80
                    gone = np.logical_and.reduceat(gone, np.flatnonzero(begins))[np.cumsum(begins) - 1]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                kept.append(own[~gone].tobytes())
                removed.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], schema.names)

    return rows.join(by_doc, ["doc", "version"], "left").select("row", "spans").mapInArrow(cut, schema)
