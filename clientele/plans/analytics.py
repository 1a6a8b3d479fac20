"""Analytical jobs: snapshots over time, churn backtest and model, clustering,
approximate reports and the identity graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clientele.operators import approximate, cleaning, forecasting, graph, health, history, identity, modeling, rfm, snapshots
from clientele.plans import marts
from clientele.plans.common import REPORT_DATE, RUN_TIME
from clientele.session import stable
from clientele.sources import tables

MIGRATION_FROM = date(2024, 7, 1)
CHURN_CUTOFF = date(2024, 7, 1)
CHURN_HORIZON_DAYS = 180
LTV_CUTOFF = date(2024, 1, 1)
EXPLAINED = (date(2025, 1, 6), date(2025, 1, 20))
# Keys whose first hex digit is 0-b train the churn model; c-f are held out.
TRAIN_KEY_PATTERN = "^[0-9a-b]"


def monthly_snapshot_dates(first: date = date(2022, 2, 1), last: date = REPORT_DATE) -> list[date]:
    out, y, m = [], first.year, first.month
    while date(y, m, 1) <= last:
        out.append(date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement between segments from mid-2024 to the reporting date."""
    dim = stable(marts.customer_dimension(spark, data_dir))
    snaps = stable(snapshots.rfm_snapshots(dim, tables.purchases(spark, data_dir), [MIGRATION_FROM, REPORT_DATE],
                                           inclusive=True))
    return snapshots.segment_migration(snaps.filter(F.col("snapshot_date") == F.lit(MIGRATION_FROM)),
                                       snaps.filter(F.col("snapshot_date") == F.lit(REPORT_DATE)))


def monthly_segment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes and spend at the start of every month of the purchase history."""
    dim = marts.customer_dimension(spark, data_dir)
    snaps = snapshots.rfm_snapshots(dim, tables.purchases(spark, data_dir), monthly_snapshot_dates(), inclusive=False, details=())
    return snapshots.segment_history(snaps)


def _backtest_people(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = stable(marts.customer_dimension(spark, data_dir))
    tx = tables.purchases(spark, data_dir)
    snap = snapshots.rfm_snapshots(dim, tx, [CHURN_CUTOFF], inclusive=True).drop("snapshot_date")
    predicted = health.customer_health(snap, RUN_TIME).filter(F.col("total_orders") > 0)
    return snapshots.label_churn(predicted.select("customer_key", F.col("high_churn_risk").alias("predicted_churn")),
                                 tx, CHURN_CUTOFF, CHURN_HORIZON_DAYS)


def ltv_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted lifetime value as of 2024 against what people spent in that year, per segment."""
    tx = tables.purchases(spark, data_dir)
    past = tx.where(F.col("transaction_date") < F.lit(LTV_CUTOFF))
    forecast = rfm.customer_rfm(marts.customer_dimension(spark, data_dir), past, LTV_CUTOFF, RUN_TIME)
    return snapshots.ltv_errors(forecast, tx, LTV_CUTOFF, date(LTV_CUTOFF.year, 12, 31))


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each buyer is expected to spend in the year from the reporting date, and how that method did a year before."""
    return forecasting.spend_forecast(marts.customer_dimension(spark, data_dir), tables.purchases(spark, data_dir),
                                      [LTV_CUTOFF, REPORT_DATE], known_until=REPORT_DATE)


def explain_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why segments differ between the reports of 6 and 20 January 2025: changed records, new purchases, or time."""
    first, last = EXPLAINED
    rows = tables.customer_records(spark, data_dir).unionByName(tables.customer_updates(spark, data_dir))

    def people(until: date) -> DataFrame:
        known = rows.where(F.col("loaded_at") < F.lit(until))
        snapshot = history.apply_customer_changes(known, known.limit(0))
        return stable(identity.customer_dimension(identity.dedupe(cleaning.stage_customers(snapshot)), RUN_TIME))

    def received(until: date) -> DataFrame:
        return tables.purchases(spark, data_dir).where(F.col("received_at") < F.lit(until))

    before, after = people(first), people(last)
    states = [("start", before, first, first), ("records", after, first, first), ("purchases", after, last, first), ("time", after, last, last)]
    return snapshots.explain_changes([(cause, rfm.customer_rfm(dim, received(until), as_of, RUN_TIME)) for cause, dim, until, as_of in states])


def churn_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and accuracy of the health mart's churn rule, cut off mid-2024."""
    cells = _backtest_people(spark, data_dir).groupBy("predicted_churn", "churned").agg(
        F.count(F.lit(1)).alias("customers"))
    # At most four cells: the window totals run over those rows only.
    whole = Window.partitionBy()
    agree = F.sum(F.when(F.col("predicted_churn") == F.col("churned"), F.col("customers")).otherwise(0)).over(whole)
    return cells.select("predicted_churn", "churned", "customers",
                        (agree / F.sum("customers").over(whole)).alias("accuracy"))


def churn_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probabilities for held-out people from a model trained on the others."""
    dim = stable(marts.customer_dimension(spark, data_dir))
    tx = tables.purchases(spark, data_dir)
    people = stable(snapshots.label_churn(modeling.churn_features(dim, tx, CHURN_CUTOFF), tx, CHURN_CUTOFF,
                                          CHURN_HORIZON_DAYS))
    train = people.filter(F.col("customer_key").rlike(TRAIN_KEY_PATTERN))
    test = people.filter(~F.col("customer_key").rlike(TRAIN_KEY_PATTERN))
    return modeling.score_churn(modeling.train_churn_model(train), test)


def rfm_cluster_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-driven segments from k-means on recency, frequency and spend."""
    return modeling.rfm_clusters(stable(marts.customer_rfm(spark, data_dir)))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_monthly_buyers(tables.purchases(spark, data_dir))


def approx_spend_quantiles_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_spend_quantiles(marts.customer_rfm(spark, data_dir))


def approx_rfm_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rollup = rfm.order_rollup(tables.purchases(spark, data_dir))
    return approximate.approx_quintile_scores(stable(rfm.rfm_measures(marts.customer_dimension(spark, data_dir), rollup, REPORT_DATE)))


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_cohort_retention(tables.purchases(spark, data_dir))


def approx_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_spenders(tables.purchases(spark, data_dir))


def identity_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records linked through shared clean emails or phone numbers, by component."""
    keyed = identity.keyed_records(marts.stage_customers(spark, data_dir))
    return graph.identity_components(keyed)
