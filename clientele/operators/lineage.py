"""Person keys over time: a key comes from the email, so a corrected email gives a person a new one."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clientele.operators import history
from clientele.operators.cleaning import stage_customers
from clientele.operators.identity import keyed_records


def key_lineage(records: DataFrame, updates: DataFrame) -> DataFrame:
    """``source_key``, the key that now stands for it (``current_key``), and whether it is in use itself.

    Every key that a source record has had, in the export or a change file, has one row. A key that some
    record still has stands for itself. Any other leads to the current key of a record that once had it: of
    several, the one with the earliest sign-up date (undated last), then the smallest ``customer_id``.
    """
    snapshot = history.apply_customer_changes(records, updates)
    current = keyed_records(stage_customers(snapshot)).select(
        "customer_id", F.col("customer_key").alias("current_key"),
        F.struct(F.col("created_at_parsed").isNull(), "created_at_parsed", "customer_id").alias("order"))
    versions = records.select(*history.CUSTOMER_COLUMNS).unionByName(updates.select(*history.CUSTOMER_COLUMNS))
    had = keyed_records(stage_customers(versions)).select("customer_id", F.col("customer_key").alias("source_key"))
    return had.join(current, "customer_id").groupBy("source_key").agg(
        F.min_by("current_key", "order").alias("heir"), F.bool_or(F.col("source_key") == F.col("current_key")).alias("in_use")
    ).select("source_key", F.when(F.col("in_use"), F.col("source_key")).otherwise(F.col("heir")).alias("current_key"), "in_use")


def rekey_purchases(tx: DataFrame, lineage: DataFrame) -> DataFrame:
    """Every purchase under the key that its person has now; ``key_status`` tells what happened to the key.

    The lineage has one row per key, so no purchase is lost or doubled, and a hot key's purchases can be
    spread over tasks by adaptive execution. Doing it again changes no key.
    """
    joined = tx.withColumnRenamed("customer_key", "source_key").join(lineage, "source_key", "left")
    status = (F.when(F.col("source_key").isNull(), "missing").when(F.col("in_use"), "current")
              .when(F.col("in_use").isNotNull(), "moved").otherwise("unknown"))
    return joined.select("transaction_id", "source_key", F.coalesce("current_key", "source_key").alias("customer_key"),
                         status.alias("key_status"), "transaction_date", "amount", "received_at")
