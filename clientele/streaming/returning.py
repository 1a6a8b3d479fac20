"""Customers who buy again after a long time away, signalled as purchases stream in."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clientele.plans import marts
from clientele.sources.publish import publish
from clientele.streaming.purchases import MergedTable, run_ingest

DAYS_AWAY = 180
# Days outside are placeholders or mistakes.
FIRST_DAY, LAST_DAY = date(2000, 1, 1), date(2025, 1, 1)
DAY_SCHEMA = "customer_key string, transaction_date date, orders bigint, revenue decimal(22,2)"


def merge_days(parts: DataFrame) -> DataFrame:
    """One row per person and purchase day from any number of partial ones."""
    return parts.groupBy("customer_key", "transaction_date").agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def purchase_days(tx: DataFrame) -> DataFrame:
    """Number and amount of the purchases per person and day; amounts that are null count as 0."""
    counted = tx.where(F.col("customer_key").isNotNull() & F.col("transaction_date").between(F.lit(FIRST_DAY), F.lit(LAST_DAY)))
    return merge_days(counted.select("customer_key", "transaction_date", F.lit(1).cast("bigint").alias("orders"), F.coalesce("amount", F.lit(0)).cast("decimal(22,2)").alias("revenue")))


def returns(days: DataFrame, days_away: int = DAYS_AWAY) -> DataFrame:
    """The purchase days that lie more than ``days_away`` after the person's previous one.

    The window holds a person's days, of which even a guest checkout has no more than the calendar.
    """
    previous = F.lag("transaction_date").over(Window.partitionBy("customer_key").orderBy("transaction_date"))
    gaps = days.withColumn("previous_date", previous).withColumn("days_away", F.datediff("transaction_date", "previous_date"))
    return gaps.where(F.col("days_away") > days_away).select(
        "customer_key", F.col("transaction_date").alias("return_date"), "previous_date", "days_away", "orders", "revenue")


def days_updater(table: MergedTable):
    def update(new_rows: DataFrame, batch_id: int, ingest) -> None:
        table.add(purchase_days(new_rows), batch_id)
    return update


def stream_returning_customers(spark: SparkSession, data_dir: str, file_glob: str | None = None,
                               max_files_per_trigger: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Stream purchases and keep ``warehouse.returning_customers`` current, with the names to write to.

    Batches append their purchase days, and signals follow from all days known. So a purchase that arrives
    late, however late, creates, changes or withdraws signals as if it had been on time.
    """
    _, tables = run_ingest(spark, data_dir, "returning_customers", {"days": (lambda root: MergedTable(spark, root, DAY_SCHEMA, merge_days), days_updater)},
                     file_glob, max_files_per_trigger, state_dir)
    people = marts.customer_dimension(spark, data_dir).select("customer_key", "full_name", "email")
    return publish(returns(tables["days"].current()).join(people, "customer_key", "left"), "warehouse", "returning_customers")[0]
