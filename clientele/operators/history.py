"""Applying customer change files: newest version per source record, and the
full version history with validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clientele.sources.tables import CUSTOMER_SCHEMA

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]


# After load time and file name, versions of one record are ordered by these
# values (NULL lowest) so the newest version never depends on row order.
VERSION_TIEBREAK = ["first_name", "last_name", "email", "phone", "address", "city", "country", "created_at"]


def newest_first_order() -> F.Column:
    """Version order of a source record: load time, then file name, then values (NULL lowest)."""
    parts = [F.col("loaded_at"), F.col("source_file")]
    for c in VERSION_TIEBREAK:
        parts += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*parts)


def apply_customer_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per customer_id: the version with the latest load time, then greatest file name.

    An aggregate with ``max_by``, so applying files one at a time or all at
    once gives the same snapshot, re-applying a file changes nothing, and a
    frequently changed record costs no more than any other.
    """
    rows = snapshot.select(*CUSTOMER_COLUMNS).unionByName(changes.select(*CUSTOMER_COLUMNS))
    payload = F.struct(*[F.col(c) for c in CUSTOMER_COLUMNS])
    return rows.groupBy("customer_id").agg(F.max_by(payload, newest_first_order()).alias("r")).select("r.*")


def change_history(rows: DataFrame) -> DataFrame:
    """Versions of each source record in load order with validity intervals.

    Identical repeated lines count once. A record has one version per file at
    most, so its versions fit one task; each ends when the next is loaded.
    """
    order = Window.partitionBy("customer_id").orderBy(
        F.col("loaded_at").asc(), F.col("source_file").asc(), *[F.col(c).asc_nulls_first() for c in VERSION_TIEBREAK])
    valid_to = F.lead("loaded_at").over(order)
    return rows.select(*CUSTOMER_COLUMNS).distinct().select(
        "customer_id", F.row_number().over(order).alias("version"), "email", "phone", "address", "city", "country",
        "first_name", "last_name", "source_file", F.col("loaded_at").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"))


def rollup_batch(tx: DataFrame, *by: str) -> DataFrame:
    """Per-person rollup of a batch of purchases (NULL keys excluded), split by further columns if given."""
    return tx.filter(F.col("customer_key").isNotNull()).groupBy("customer_key", *by).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("amount").alias("total_spent"),
        F.min("transaction_date").alias("first_order_date"),
        F.max("transaction_date").alias("last_order_date"),
        F.max("received_at").alias("last_received_at"))


def merge_rollups(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Combine two per-person rollups: counts and sums add, dates take min and max."""
    a, b = current.alias("a"), batch.alias("b")
    joined = a.join(b, "customer_key", "full_outer")

    def add(c: str) -> F.Column:
        return F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))

    return joined.select(
        "customer_key",
        add("total_orders").cast("bigint").alias("total_orders"),
        add("total_spent").cast("decimal(12,2)").alias("total_spent"),
        F.least(F.col("a.first_order_date"), F.col("b.first_order_date")).alias("first_order_date"),
        F.greatest(F.col("a.last_order_date"), F.col("b.last_order_date")).alias("last_order_date"),
        F.greatest(F.col("a.last_received_at"), F.col("b.last_received_at")).alias("last_received_at"))


def combine_rollups(parts: DataFrame) -> DataFrame:
    """One rollup per person from any number of partial ones."""
    return parts.groupBy("customer_key").agg(
        F.sum("total_orders").alias("total_orders"),
        F.coalesce(F.sum("total_spent"), F.lit(0)).cast("decimal(12,2)").alias("total_spent"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.max("last_received_at").alias("last_received_at"))


def empty_rollup(spark) -> DataFrame:
    return spark.createDataFrame([], "customer_key string, total_orders bigint, total_spent decimal(12,2), "
                                     "first_order_date date, last_order_date date, last_received_at timestamp")
