"""Rows at given places of an order, found without sorting the rows.

Quintiles over all customers need only four rows of the order: the last of each tile but the fifth.
``cut_rows`` brackets them between round values, counts the rows of every bracket, and narrows: the brackets
that hold a wanted place are divided by exact value and by the start of the key. Only the few rows that
share all of these with a wanted row are put in order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

# Wide enough for counts and for amounts, so that different measures can be stacked exactly.
VALUE = "decimal(30,4)"
NULL_STEP = -(1 << 20)


def cut_rows(df: DataFrame, measures: Sequence[str], key: str, places: Callable[[Column], Sequence[Column]],
             by: str | None = None, held: tuple[str, str] | None = None) -> dict[tuple, tuple]:
    """The ``(value, key)`` at each wanted place, by ``(group, measure, number of the place)``.

    ``places`` gives 1-based places for a number of rows; place 0 has no row. Rows are ordered by the
    measure (nulls first), then by ``key``, a text that is unique within a group of ``by``. The groups are
    few, such as the dates of a report: one row per group, measure and place reaches the driver in each of
    the three scans of ``df``.

    Instead of ``by``, ``held`` names two columns of whole numbers: a row belongs to all groups from the first to the one
    before the second. Only the rows near a wanted place are then repeated for each of their groups.
    """
    spark, value = df.sparkSession, F.col("value")
    group = F.struct(*held) if held else F.col(by) if by else F.lit(0)
    rows = df.select(group.alias("group"), F.col(key).alias("key"), F.inline(F.array(*(
        F.struct(F.lit(i).alias("measure"), F.col(m).cast(VALUE).alias("value")) for i, m in enumerate(measures)))))
    # Steps of the value, ever wider; a step of their own for nulls.
    step = F.coalesce((F.signum(value) * F.floor(8 * F.log2(F.abs(value).cast("double") + 1))).cast("int"), F.lit(NULL_STEP))
    rows = rows.select("group", "measure", step.alias("step"), F.coalesce(value, F.lit(0)).cast(VALUE).alias("value"), F.substring("key", 1, 2).alias("start"), "key")
    bracket, wanted = ["group", "measure"], None
    for finer in (["step"], ["value", "start"]):
        # Windows over counted brackets, not over rows.
        whole = Window.partitionBy(*bracket)
        counts = _held_counts(rows, held) if held and wanted is None else rows.groupBy(*bracket, *finer).agg(F.count("*").alias("rows"))
        counted = counts.select(
            *bracket, *finer, "rows", (F.sum("rows").over(whole.orderBy(*finer)) - F.col("rows")).alias("before"), F.sum("rows").over(whole).alias("n"))
        if wanted is None:
            counted = counted.select("*", F.posexplode(F.array(*(p.cast("long") for p in places(F.col("n"))))).alias("slot", "place"))
        else:
            counted = counted.join(F.broadcast(wanted), bracket)
        bracket = bracket + finer
        inside = (F.col("place") > F.col("before")) & (F.col("place") <= F.col("before") + F.col("rows"))
        holding = counted.where(inside).select(*bracket, "slot", (F.col("place") - F.col("before")).alias("place"))
        wanted = spark.createDataFrame(holding.collect(), holding.schema)
        if held and finer == ["step"]:
            near = F.broadcast(wanted.select("measure", "step").distinct())
            rows = rows.join(near, ["measure", "step"], "left_semi").withColumn("group", F.explode(F.sequence(f"group.{held[0]}", F.col(f"group.{held[1]}") - 1)))
        rows = rows.join(F.broadcast(wanted.select(*bracket).distinct()), bracket, "left_semi")
    place = F.row_number().over(Window.partitionBy(*bracket).orderBy("key")).cast("long")
    found = rows.withColumn("place", place).join(F.broadcast(wanted), [*bracket, "place"]).collect()
    return {(r["group"] if by or held else None, measures[r["measure"]], r["slot"]): (None if r["step"] == NULL_STEP else r["value"], r["key"]) for r in found}


def _held_counts(rows: DataFrame, held: tuple[str, str]) -> DataFrame:
    """Rows per group, measure and step, from how many come and go at each group."""
    come, go = (F.struct(F.col(f"group.{c}").alias("group"), F.lit(n).alias("change")) for c, n in zip(held, (1, -1)))
    changes = rows.select("measure", "step", F.inline(F.array(come, go))).groupBy("measure", "step", "group").agg(F.sum("change").alias("change"))
    ordered = Window.partitionBy("measure", "step").orderBy("group")
    until = F.lead("group").over(ordered)
    sums = changes.select("measure", "step", "group", F.coalesce(until, F.col("group") + 1).alias("until"), F.sum("change").over(ordered).alias("rows")).where("rows > 0")
    return sums.select(F.explode(F.sequence("group", F.col("until") - 1)).alias("group"), "measure", "step", "rows")


def tile_ends(n: Column, tiles: int) -> list[Column]:
    """Last place of each tile but the last one: ``n div tiles`` rows each, the first ``n mod tiles`` tiles one more."""
    return [k * F.floor(n / tiles) + F.least(F.lit(k), n % tiles) for k in range(1, tiles)]


def tile_scores(df: DataFrame, scores: Mapping[str, str], key: str, tiles: int = 5, by: str | None = None) -> DataFrame:
    """Add equal-size tiles 1 to ``tiles`` per measure, as ``ntile`` over (measure, key), within each group of ``by``.

    ``scores`` maps measures to the new columns. ``df`` is read several times and should be stored.
    """
    measures = list(scores)
    found, kinds = _last_rows(df, measures, key, tiles, by)
    if not found:
        return df.select("*", *(F.lit(None).cast("int").alias(s) for s in scores.values()))
    if by:
        schema = T.StructType([df.schema[by], *(T.StructField(f"_{m}", kind) for m, kind in kinds.items())])
        rows = df.join(F.broadcast(df.sparkSession.createDataFrame([(g, *ends) for g, ends in found.items()], schema)), by)  # one row per group
    else:
        rows = df.select("*", *(F.array(*(F.struct(F.lit(v).alias("value"), F.lit(k).alias("key")) for v, k in ends)).cast(kind).alias(f"_{m}") for (m, kind), ends in zip(kinds.items(), found[None])))
    return rows.select(*df.columns, *(tile_of(m, key, F.col(f"_{m}"), tiles).alias(s) for m, s in scores.items()))


def tile_end_table(df: DataFrame, measures: Sequence[str], key: str, held: tuple[str, str], tiles: int = 5) -> DataFrame:
    """One row per ``group`` of ``held`` (see ``cut_rows``), with the ends of its tiles, for ``tile_of``, in a column per measure."""
    found, kinds = _last_rows(df, measures, key, tiles, held=held)
    schema = T.StructType([T.StructField("group", T.IntegerType()), *(T.StructField(m, kind) for m, kind in kinds.items())])
    return df.sparkSession.createDataFrame([(g, *ends) for g, ends in found.items()], schema)


def _last_rows(df: DataFrame, measures: Sequence[str], key: str, tiles: int, by: str | None = None,
               held: tuple[str, str] | None = None) -> tuple[dict, dict[str, T.DataType]]:
    """By group, the last (value, key) of each tile but the last one, for each measure; and the type of these lists by measure."""
    found = cut_rows(df, measures, key, lambda n: tile_ends(n, tiles), by, held)
    kinds = {m: T.ArrayType(T.StructType([T.StructField("value", df.schema[m].dataType), T.StructField("key", T.StringType())])) for m in measures}

    def ends(group, m: str) -> list[tuple]:
        whole = isinstance(df.schema[m].dataType, T.IntegralType)
        return [(int(v) if whole and v is not None else v, k) for v, k in (found[group, m, i] for i in range(tiles - 1))]

    return {g: [ends(g, m) for m in measures] for g in dict.fromkeys(g for g, _, _ in found)}, kinds


def tile_of(measure: str, key: str, ends: Column, tiles: int = 5) -> Column:
    """The tile of a row, by the rows that end the tiles."""
    row = F.struct(F.col(measure).alias("value"), F.col(key).alias("key"))
    return sum((F.when(row > ends[k], 1).otherwise(0) for k in range(tiles - 1)), F.lit(1)).cast("int")
