"""RFM scoring: recency bands, exact quintiles of frequency and spend, segments
and lifetime value."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, functions as F

from clientele.functions import band_points, rounded_ratio
from clientele.operators.cuts import tile_scores
from clientele.session import stable

# Recency score by days since the last order (upper bounds, inclusive).
RECENCY_SCORE_BANDS = [(30, 5), (60, 4), (90, 3), (180, 2)]

# Segment names in rule order; the first matching rule wins.
SEGMENTS = ["VIP", "Champion", "Loyal", "At Risk", "Promising", "Need Attention", "Lost", "New", "Other"]

RFM_COLUMNS = [
    "customer_key", "full_name", "email", "recency_days", "total_orders", "total_spent",
    "recency_score", "frequency_score", "monetary_score", "rfm_score", "customer_segment",
    "ltv_actual", "ltv_predicted", "avg_order_value", "first_seen_date", "last_order_date",
    "first_order_date", "calculated_at",
]

MONEY = "decimal(12,2)"


def order_rollup(tx: DataFrame) -> DataFrame:
    """Per person key: purchase rows, amount sum, first and last purchase date.

    Every row counts (repeats and refunds too). Partial aggregation runs
    before the shuffle, so a hot key costs no more than any other.
    """
    return tx.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("amount").alias("total_spent"),
        F.min("transaction_date").alias("first_order_date"),
        F.max("transaction_date").alias("last_order_date"),
    )


def rfm_measures(dim: DataFrame, rollup: DataFrame, as_of: date) -> DataFrame:
    """Every dimension row with its order count, spend and recency.

    Purchases whose key has no dimension row drop out; people without orders
    get 0 orders and 0 spend, and recency from their sign-up date.
    """
    return order_measures(dim.select("customer_key", "full_name", "email", "first_seen_date").join(
        rollup, "customer_key", "left"), as_of)


def order_measures(joined: DataFrame, as_of: date, carried: Sequence[str] = ()) -> DataFrame:
    """The same from people who are joined with their rollup already. Columns named in ``carried`` stay."""
    as_of_col = F.lit(as_of).cast("date")
    return joined.select(
        "customer_key", "full_name", "email", "first_seen_date",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("total_spent"), F.lit(0)).cast(MONEY).alias("total_spent"),
        F.coalesce(F.datediff(as_of_col, F.col("last_order_date")),
                   F.datediff(as_of_col, F.col("first_seen_date"))).cast("int").alias("recency_days"),
        "first_order_date", "last_order_date", *carried,
    )


def recency_scores(df: DataFrame) -> DataFrame:
    return df.withColumn("recency_score",
                         band_points(F.col("recency_days"), RECENCY_SCORE_BANDS, 1, descending=False))


def quintile_scores(df: DataFrame, measures: dict[str, str], key: str = "customer_key",
                    tiles: int = 5, by: str | None = None) -> DataFrame:
    """Add equal-size tiles (ascending, ties broken by ``key``) per measure.

    Same result as ``ntile(tiles).over(Window.orderBy(measure, key))``, within each value of ``by`` if given,
    but from the rows that end the tiles (see ``cuts``), so nothing is sorted.
    """
    return tile_scores(stable(df), measures, key, tiles, by)


def segment_of(r: Column, f: Column, m: Column, orders: Column) -> Column:
    """Segment by the first matching rule."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "VIP")
        .when((r >= 4) & (f >= 3) & (m >= 3), "Champion")
        .when((f >= 4) & (m >= 3), "Loyal")
        .when((r <= 2) & (f >= 3) & (m >= 3), "At Risk")
        .when((r >= 4) & (f <= 2), "Promising")
        .when((r == 3) & (f == 3) & (m == 3), "Need Attention")
        .when((r <= 2) & (f <= 2) & (m <= 2), "Lost")
        .when((orders == 1) & (r >= 4), "New")
        .otherwise("Other")
    )


def rfm_segments(scored: DataFrame) -> DataFrame:
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return scored.withColumns({
        "rfm_score": F.concat(r.cast("string"), f.cast("string"), m.cast("string")),
        "customer_segment": segment_of(r, f, m, F.col("total_orders")),
    })


def lifetime_value(df: DataFrame) -> DataFrame:
    """Actual value is spend; predicted is spend / orders x (orders + 12); both in cents."""
    orders, spent = F.col("total_orders"), F.col("total_spent")
    has_orders = orders > 0
    return df.withColumns({
        "ltv_actual": spent.cast(MONEY),
        "avg_order_value": F.when(has_orders, rounded_ratio(spent, orders)),
        "ltv_predicted": F.when(has_orders, rounded_ratio(spent * (orders + 12), orders))
                          .otherwise(F.lit(0).cast(MONEY)),
    })


def customer_rfm(dim: DataFrame, tx: DataFrame, as_of: date, now: datetime) -> DataFrame:
    """The RFM mart: one row per dimension row."""
    return scored_rfm(rfm_measures(dim, order_rollup(tx), as_of), now)


def scored_rfm(measures: DataFrame, now: datetime) -> DataFrame:
    """The RFM mart from everyone's measures."""
    scored = quintile_scores(recency_scores(measures),
                             {"total_orders": "frequency_score", "total_spent": "monetary_score"})
    return rfm_from_scores(scored, now)


def rfm_from_scores(scored: DataFrame, now: datetime, carried: Sequence[str] = ()) -> DataFrame:
    """The RFM mart from measures with all three scores. Columns named in ``carried`` stay."""
    return lifetime_value(rfm_segments(scored)).withColumn(
        "calculated_at", F.lit(now).cast("timestamp")).select(*RFM_COLUMNS, *carried)
