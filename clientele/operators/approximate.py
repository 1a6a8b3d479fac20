"""Approximate variants of the reports: sketches instead of exact distinct
counts and sorts, for frequent refreshes over the whole fact table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from clientele.functions import month_start
from clientele.operators import cohorts

DISTINCT_RSD = 0.005       # HyperLogLog++ relative standard deviation (2^16 registers per group)
SUMMARY_KEYS = 10_000      # keys a task keeps of the heaviest spenders
QUANTILE_ACCURACY = 10000  # percentile_approx accuracy (relative error 1/accuracy)


def approx_monthly_buyers(tx: DataFrame) -> DataFrame:
    dated = tx.filter(F.col("transaction_date").isNotNull())
    return dated.groupBy(month_start(F.col("transaction_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double").alias("approx_buyers"))


def approx_spend_quantiles(rfm: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    per_segment = rfm.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("total_spent", list(probabilities), QUANTILE_ACCURACY).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("v"))
    return per_segment.select("customer_segment", "customers", F.explode(pairs).alias("z")).select(
        "customer_segment", F.col("z.p").alias("p"), "customers",
        F.col("z.v").cast("decimal(12,2)").alias("spend_quantile"))


def approx_quintile_scores(rfm: DataFrame) -> DataFrame:
    """Scores from four approximate cut points per measure, found in one aggregation pass.

    The eight cut points are collected to the driver (a fixed-size result)
    and applied as literals, so scoring is a plain projection.
    """
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = rfm.agg(
        F.percentile_approx("total_orders", probs, QUANTILE_ACCURACY).alias("f"),
        F.percentile_approx("total_spent", probs, QUANTILE_ACCURACY).alias("m")).first()

    def score(col: str, points) -> F.Column:
        if points is None:
            return F.lit(1)
        below = None
        for p in points:
            term = F.when(F.col(col) > F.lit(p), 1).otherwise(0)
            below = term if below is None else below + term
        return (below + 1).cast("int")

    return rfm.select("customer_key", "total_orders", "total_spent",
                      score("total_orders", cuts["f"]).alias("approx_frequency_score"),
                      score("total_spent", cuts["m"]).alias("approx_monetary_score"))


def approx_cohort_retention(tx: DataFrame) -> DataFrame:
    """The dated cells of the cohort grid with sketched distinct buyer counts."""
    aged = cohorts.cohort_ages(cohorts.assign_cohorts(cohorts.daily_purchases(tx)))
    cells = aged.filter(F.col("months_since_first").isNotNull()).groupBy("cohort_month", "months_since_first").agg(
        F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double").alias("approx_active_customers"),
        F.sum("amount").cast("decimal(12,2)").alias("cohort_revenue"))
    # Every buyer is active at offset 0 of their cohort, so that cell's sketch is the cohort size.
    sizes = cells.filter(F.col("months_since_first") == 0).select(
        "cohort_month", F.col("approx_active_customers").alias("approx_cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", F.col("months_since_first").cast("int"), "approx_cohort_size", "approx_active_customers",
        "cohort_revenue", (F.col("approx_active_customers") * 100.0 / F.col("approx_cohort_size")).alias("approx_retention_rate"))


def heavy_keys(amounts: DataFrame, capacity: int = SUMMARY_KEYS) -> DataFrame:
    """``key`` and ``amount`` of the keys that may hold much of the total, from rows of these two columns.

    Every task keeps ``capacity`` keys at most: when there are more, all lose the amount of the largest one
    that has no room, and those with nothing left go. A key's amount is short by no more than the total over
    ``capacity``, however many keys there are. Summaries of tasks are merged by adding them up.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype=float)
        for batch in batches:
            summary = summary.add(batch.groupby("key")["amount"].sum(), fill_value=0.0)
            if len(summary) > capacity:
                summary = summary - summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > 0]
        yield pd.DataFrame({"key": summary.index.astype(str), "amount": summary.to_numpy(float)})

    return amounts.mapInPandas(summarize, "key string, amount double").groupBy("key").agg(F.sum("amount").alias("amount"))


def approx_top_spenders(tx: DataFrame, k: int = 100) -> DataFrame:
    """The k heaviest-spending keys over non-negative purchases, in one pass of bounded memory (see ``heavy_keys``)."""
    spend = tx.filter(F.col("customer_key").isNotNull() & (F.col("amount") >= 0))
    found = heavy_keys(spend.select(F.col("customer_key").alias("key"), F.col("amount").cast("double").alias("amount")))
    order = [F.col("amount").desc(), F.col("key").asc()]
    # At most k rows reach the window.
    return found.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), F.col("key").alias("customer_key"), F.col("amount").alias("approx_spent"))
