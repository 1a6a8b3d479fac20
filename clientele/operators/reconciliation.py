"""Checks across relations: rows and money that one relation holds must turn up in those built on it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from clientele.operators.purchases import packed_key

AMOUNT = "decimal(22,2)"


def measure(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """One row per check and side from one aggregate over ``df``; keys are like ``rfm.people expected``."""
    rows = F.array(*(F.struct(F.lit(name.split(" ")[0]).alias("check_name"), F.lit(name.split(" ")[1]).alias("side"),
                              F.coalesce(value, F.lit(0)).cast(AMOUNT).alias("value")) for name, value in values.items()))
    return df.agg(rows.alias("rows")).select(F.inline("rows"))


def reconcile(customers: DataFrame, tx: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """What each stored relation should hold by its inputs, and what it does hold.

    ``stored`` has the nine warehouse relations by name. Every relation is read once, and only the columns
    that are counted or summed. Purchases are first summed up per person, so a hot buyer skews nothing.
    A check fails on lost, doubled or stale rows and on missing revenue. Sums without values are 0.
    """
    rows = F.count("*")
    people = stored["dimension"].select(packed_key(F.col("customer_key")).alias("known_key"))
    buyers = tx.where(F.col("customer_key").isNotNull()).groupBy(packed_key(F.col("customer_key")).alias("customer_key")).agg(
        F.sum("amount").alias("amount"), (F.count("transaction_date") > 0).alias("dated"))
    buyers = buyers.join(people, F.col("customer_key") == F.col("known_key"), "left")
    spent = F.sum("total_spent")
    sides = [
        measure(customers.select("customer_id"), {"staged.rows expected": rows}),
        measure(stored["staged"], {"staged.rows actual": rows, "identity.rows expected": rows}),
        measure(stored["identity"], {"identity.rows actual": rows, "deduped.records expected": rows,
                                     "dimension.people expected": F.count_distinct(packed_key(F.col("customer_key")))}),
        measure(stored["deduped"], {"deduped.records actual": F.sum("duplicate_count"), "fuzzy.rows expected": rows}),
        measure(stored["fuzzy"], {"fuzzy.rows actual": rows}),
        measure(stored["dimension"], {"dimension.people actual": rows, **{f"{m}.people expected": rows for m in ("rfm", "health", "purchase_metrics")}}),
        measure(stored["rfm"], {"rfm.people actual": rows, "rfm.revenue actual": spent, "health.revenue expected": spent, "purchase_metrics.revenue expected": spent}),
        measure(stored["health"], {"health.people actual": rows, "health.revenue actual": spent}),
        measure(stored["purchase_metrics"], {"purchase_metrics.people actual": rows, "purchase_metrics.revenue actual": F.sum("lifetime_value")}),
        measure(stored["cohort_retention"], {"cohort_retention.revenue actual": F.sum("cohort_revenue")}),
        measure(buyers, {"rfm.revenue expected": F.sum(F.when(F.col("known_key").isNotNull(), F.col("amount"))),
                         "cohort_retention.revenue expected": F.sum(F.when(F.col("dated"), F.col("amount")))}),
    ]
    pairs = reduce(DataFrame.unionByName, sides).groupBy("check_name").agg(
        *(F.max(F.when(F.col("side") == side, F.col("value"))).alias(side) for side in ("expected", "actual")))
    difference = (F.col("actual") - F.col("expected")).cast(AMOUNT)
    return pairs.select("check_name", "expected", "actual", difference.alias("difference"), F.when(difference == 0, "pass").otherwise("fail").alias("status"))
