"""RFM as it stood on past dates, for many dates in one job.

Purchases are reduced to one row per (person, first snapshot they count
for). A window over these few rows gives the periods in which a person's
orders stay the same. Quintiles are taken within each snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from clientele.operators import rfm
from clientele.operators.cuts import tile_scores
from clientele.session import stable


def _snapshot_array(snapshot_dates: Sequence[date]):
    return F.array(*[F.lit(d).cast("date") for d in sorted(set(snapshot_dates))])


def _first_snapshot_index(d: F.Column, dates: list[date], inclusive: bool) -> F.Column:
    """1-based index of the first snapshot a purchase dated ``d`` counts for (NULL if none).

    A CASE chain over the (few, sorted) snapshot dates: code-generated,
    unlike a higher-order filter over an array.
    """
    expr = None
    for i, x in enumerate(dates, start=1):
        cond = d <= F.lit(x) if inclusive else d < F.lit(x)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def order_periods(people: DataFrame, tx: DataFrame, snapshot_dates: Sequence[date], inclusive: bool) -> DataFrame:
    """Every person's order count, spend and dates, with the snapshots for which they hold.

    Counted are purchases dated before (or on, if ``inclusive``) a snapshot. A row holds from the ``_from``-th
    snapshot to the one before ``_until``, so a person has one row more than there are snapshots that found new
    purchases, and all of them meet in one shuffle by person.
    """
    dates = sorted(set(snapshot_dates))
    d = F.col("transaction_date")
    dated = tx.filter(F.col("customer_key").isNotNull() & d.isNotNull())
    bucketed = dated.withColumn("_from", _first_snapshot_index(d, dates, inclusive)) \
        .filter(F.col("_from").isNotNull()).groupBy("customer_key", "_from").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("spent"),
        F.min(d).alias("first"), F.max(d).alias("last"))
    details = [c for c in people.columns if c != "customer_key"]
    start = people.select("customer_key", F.lit(1).alias("_from"), F.struct(*details).alias("_person"))
    person = Window.partitionBy("customer_key")
    ordered = person.orderBy("_from", F.col("_person").isNull())
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    periods = start.unionByName(bucketed, allowMissingColumns=True).select(
        "customer_key", F.first("_person", ignorenulls=True).over(so_far).alias("_person"), "_from",
        F.lead("_from", 1, len(dates) + 1).over(ordered).alias("_until"),
        F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("total_orders"), F.sum("spent").over(so_far).alias("total_spent"),
        F.min("first").over(so_far).alias("first_order_date"), F.max("last").over(so_far).alias("last_order_date"))
    # Purchases of unknown people have no person before them.
    return periods.where(F.col("_person").isNotNull() & (F.col("_from") < F.col("_until"))).select("*", "_person.*").drop("_person")


def rfm_snapshots(dim: DataFrame, tx: DataFrame, snapshot_dates: Sequence[date], inclusive: bool,
                  details: Sequence[str] = ("full_name", "email")) -> DataFrame:
    """The RFM mart of every person at every snapshot date (as_of = the snapshot date), with ``details`` of the person.

    Only the periods are stored. They are spread over the dates within each scan, so people times dates are never shuffled.
    """
    periods = stable(order_periods(dim.select("customer_key", *details, "first_seen_date"), tx, snapshot_dates, inclusive))
    held = F.slice(_snapshot_array(snapshot_dates), F.col("_from"), F.col("_until") - F.col("_from"))
    x = F.col("snapshot_date")
    measures = periods.withColumn("snapshot_date", F.explode(held)).select(
        "snapshot_date", "customer_key", *details, "first_seen_date",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.coalesce(F.col("total_spent"), F.lit(0)).cast(rfm.MONEY).alias("total_spent"),
        F.coalesce(F.datediff(x, F.col("last_order_date")), F.datediff(x, F.col("first_seen_date")))
        .cast("int").alias("recency_days"),
        "first_order_date", "last_order_date")
    scored = tile_scores(rfm.recency_scores(measures), {"total_orders": "frequency_score", "total_spent": "monetary_score"},
                         "customer_key", by="snapshot_date")
    return rfm.lifetime_value(rfm.rfm_segments(scored))


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers and spend moving from each segment at one snapshot to each at another."""
    a = before.select("customer_key", F.col("customer_segment").alias("segment_from"),
                      F.col("total_spent").alias("spent_from"))
    b = after.select("customer_key", F.col("customer_segment").alias("segment_to"),
                     F.col("total_spent").alias("spent_to"))
    return a.join(b, "customer_key").groupBy("segment_from", "segment_to").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("spent_from").cast(rfm.MONEY).alias("revenue_from"),
        F.sum("spent_to").cast(rfm.MONEY).alias("revenue_to"))


def explain_changes(reports: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per segment, how customers and revenue went from the first RFM report to the last.

    Each report differs from the one before in one cause, which names it; the first one's name is not used.
    Gives ``customers_before``, ``customers_by_CAUSE`` and ``customers_after``, and the same for revenue.
    A segment that a report lacks counts as 0 there.
    """
    states = [df.groupBy("customer_segment").agg(F.count("*").alias("customers"), F.sum("total_spent").cast("decimal(22,2)").alias("revenue"))
              .withColumn("state", F.lit(k)) for k, (_, df) in enumerate(reports)]

    def value(measure: str, k: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("state") == k, F.col(measure))), F.lit(0))

    columns = []
    for measure, kind in (("customers", "bigint"), ("revenue", "decimal(22,2)")):
        columns.append(value(measure, 0).cast(kind).alias(f"{measure}_before"))
        columns += [(value(measure, k) - value(measure, k - 1)).cast(kind).alias(f"{measure}_by_{reports[k][0]}") for k in range(1, len(reports))]
        columns.append(value(measure, len(reports) - 1).cast(kind).alias(f"{measure}_after"))
    return reduce(DataFrame.unionByName, states).groupBy("customer_segment").agg(*columns)


def ltv_errors(forecast: DataFrame, tx: DataFrame, first: date, last: date) -> DataFrame:
    """Per segment of ``forecast`` (an RFM mart), its forecast of further spend against the spend from ``first`` to ``last``.

    Only people with orders before are judged. The forecast is the predicted minus the actual lifetime value.
    """
    later = tx.where(F.col("transaction_date").between(F.lit(first), F.lit(last))).groupBy("customer_key").agg(
        F.count("*").alias("further"), F.sum("amount").alias("spent"))
    spent, further = F.coalesce("spent", F.lit(0)), F.coalesce("further", F.lit(0))
    expected = F.col("ltv_predicted") - F.col("ltv_actual")
    return forecast.where("total_orders > 0").join(later, "customer_key", "left").groupBy("customer_segment").agg(
        F.count("*").alias("customers"), F.count_if(further > 0).alias("returned"), F.avg(further).alias("avg_further_orders"),
        F.sum(expected).cast("decimal(22,2)").alias("forecast_spend"), F.sum(spent).cast("decimal(22,2)").alias("actual_spend"),
        F.avg(F.abs(expected - spent).cast("double")).alias("mean_abs_error"))


def segment_history(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("snapshot_date", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("total_orders") > 0).alias("buyers"),
        F.sum("total_spent").cast(rfm.MONEY).alias("total_spent"))


def churn_outcomes(tx: DataFrame, cutoff: date, horizon_days: int = 180) -> DataFrame:
    """Persons who bought within ``horizon_days`` after ``cutoff`` (the non-churned)."""
    d = F.col("transaction_date")
    c = F.lit(cutoff).cast("date")
    return (tx.filter(F.col("customer_key").isNotNull() & (d > c) & (d <= F.date_add(c, horizon_days)))
            .select("customer_key").distinct().withColumn("bought_after", F.lit(True)))


def label_churn(people: DataFrame, tx: DataFrame, cutoff: date, horizon_days: int = 180) -> DataFrame:
    joined = people.join(churn_outcomes(tx, cutoff, horizon_days), "customer_key", "left")
    return joined.withColumn("churned", F.col("bought_after").isNull()).drop("bought_after")
