"""Mixing sources to target weights by balanced sampling.

Every source gets a target size. Where a target is r times the source's size, each document is taken
floor(r) times for certain, and once more with the probability that is left. The cube method decides these
draws: it moves the probabilities of a few documents at a time along directions that change neither their
expected number nor their expected size, until one of them is 0 or 1. Hardly a document is left undecided
in the end, so both totals of every source come out as planned.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.session import stable

MAX_REPEATS = 3
# Documents whose draws are decided together, about. At most two of them stay open.
BUCKET_ROWS = 2_000
# Documents of a source that are left to the landing; all ways to take them are tried.
LANDING_ROWS = 12
CERTAIN = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the size of all sources out by weight, each getting ``max_repeats`` times its own size at most.

    ``sizes`` has ``source`` and ``source_size``, one row per source. The weights go round over the sources
    in code point order, null last. What a source can't take is shared by the others, by weight again: all
    others get the same multiple of their weights. Adds ``target``. The windows run over one row per source.
    """
    places = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (places % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("most", max_repeats * F.col("source_size").cast("double"))
    # Sources reach their limit in this order as the common multiple grows.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = limits.withColumn("multiple", left / open_weight)
    # The multiple is that of the first source that stays under its limit.
    multiple = F.min(F.when(F.col("multiple") * F.col("weight") < F.col("most"), F.struct(F.col("most") / F.col("weight"), "multiple"))).over(everything)["multiple"]
    return shared.select("source", "source_size", F.least("most", F.coalesce(multiple * F.col("weight"), F.col("most"))).alias("target"))


def fly(chance: np.ndarray, size: np.ndarray, draws: np.ndarray, most_open: int = 2) -> np.ndarray:
    """Move the chances to 0 or 1 while their sum and the expected size stay as they are, until ``most_open`` are open.

    Any three documents have a direction in which neither total changes. All threes move at once, each as
    far as it can go, either way with the probability that keeps every chance fair.
    """
    chance, step = chance.copy(), 0
    live = np.flatnonzero((chance > CERTAIN) & (chance < 1 - CERTAIN))
    while len(live) > most_open:
        threes = live[:len(live) // 3 * 3].reshape(-1, 3)
        p, s = chance[threes], size[threes].astype(float)
        way = np.stack([s[:, 1] - s[:, 2], s[:, 2] - s[:, 0], s[:, 0] - s[:, 1]], 1)
        way[~way.any(1)] = 1, -1, 0
        way /= np.abs(way).max(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            forth = np.where(way > 0, (1 - p) / way, np.where(way < 0, -p / way, np.inf)).min(1)
            back = np.where(way > 0, p / way, np.where(way < 0, (p - 1) / way, np.inf)).min(1)
        step += 1
        draw = (draws[threes[:, 0]] * (2 * step + 1)) % 1
        moved = p + way * np.where(draw * (forth + back) < back, forth, -back)[:, None]
        moved = np.where(moved < CERTAIN, 0, np.where(moved > 1 - CERTAIN, 1, moved))
        chance[threes] = moved
        live = live[(chance[live] > 0) & (chance[live] < 1)]
    return chance


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last documents so that the taken size comes nearest to what was expected."""
    live, chance = np.flatnonzero((chance > 0) & (chance < 1)), chance.copy()
    ways = np.array(list(product([0, 1], repeat=len(live))))
    chance[live] = ways[np.abs((ways - chance[live]) @ size[live]).argmin()]
    return chance


def mix_sources(df: DataFrame, weights: Sequence[float], source: str = "source", size: str = "size", key: str = "doc_id",
                max_repeats: int = MAX_REPEATS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """How often each document goes into a mix of the same size as all documents, with ``weights`` for the sources.

    Adds ``source_size``, ``target`` (see ``source_targets``) and ``copies``, 0 to ``max_repeats``, replacing
    columns of these names. A null size counts as 0, and null sources are a source like any other. The draws
    depend on ``key`` and the sizes alone, so another run or another partitioning takes the same documents.

    A source's documents are dealt to buckets by hashes of their keys. What stays open, at most 2 documents
    of a bucket, is dealt to fewer buckets, until the last few of each source are decided together. Pass
    only the columns that are needed: they are all moved.
    """
    df = df.select(*(df[c] for c in df.columns if c not in ("source_size", "target", "copies")))
    words = F.coalesce(F.col("row")[size], F.lit(0)).cast("long")
    # Read several times below; sizes may be costly to find.
    rows = stable(df.select(F.struct(*df.columns).alias("row")).select("row", F.col("row")[source].alias("source"), words.alias("size")))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    counts = totals.select(F.col("source").alias("of"), "n")
    targets = source_targets(totals.select("source", "source_size"), weights, max_repeats)
    plan = targets.join(counts, F.col("source").eqNullSafe(F.col("of"))).select("of", "source_size", "target", "n")
    ratio = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    undecided = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "source", "size", "source_size", "target", F.floor(ratio).cast("int").alias("sure"), (ratio - F.floor(ratio)).alias("chance"),
        F.xxhash64(F.col("row")[key]).alias("spot"), "n")

    def decide(last: bool):
        def bucket(table: pa.Table) -> pa.Table:
            spots, sizes = table.column("spot").to_numpy(), table.column("size").to_numpy()
            order = np.lexsort((sizes, spots))
            table, sizes = table.take(pa.array(order)), sizes[order]
            draws = (spots[order].astype(np.uint64) >> np.uint64(11)) / 2.0**53
            chance = fly(table.column("chance").to_numpy(), sizes, draws, LANDING_ROWS if last else 2)
            chance = land(chance, sizes) if last else chance
            return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))
        return bucket

    most, done, still_open = plan.agg(F.max("n")).first()[0] or 0, [], (F.col("chance") > 0) & (F.col("chance") < 1)
    while True:
        buckets = F.ceil(F.col("n") / bucket_rows)
        dealt = undecided.withColumn("bucket", F.pmod(F.xxhash64("spot", F.lit(len(done))), buckets))
        flown = stable(dealt.groupBy("source", "bucket").applyInArrow(decide(most <= bucket_rows), dealt.schema))
        done.append(flown.where(~still_open))
        if most <= bucket_rows:
            break
        most = 2 * -(-most // bucket_rows)
        undecided = flown.where(still_open).withColumn("n", 2 * buckets).drop("bucket")
    return reduce(DataFrame.unionByName, done).select("row.*", "source_size", "target", (F.col("sure") + F.col("chance").cast("int")).alias("copies"))
