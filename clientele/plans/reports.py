"""Report jobs over a raw-data folder: each rebuilds the marts it reads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clientele.operators import identity, reports
from clientele.plans import marts
from clientele.plans.common import REPORT_DATE
from clientele.session import stable
from clientele.sources import tables
from clientele.sources.runlog import read_run_log

RUN_HISTORY_DAY = date(2025, 1, 10)


def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_rfm(spark, data_dir)


def _rfm_and_health(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rfm_mart = stable(_rfm(spark, data_dir))
    return rfm_mart, marts.customer_health(spark, data_dir, rfm_mart=rfm_mart)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_kpis(_rfm(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per RFM segment with shares of the whole."""
    return reports.segment_summary(_rfm(spark, data_dir))


def health_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.health_distribution(marts.customer_health(spark, data_dir))


def top_at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_at_risk(_rfm(spark, data_dir), 20)


def churn_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_watchlist(marts.customer_health(spark, data_dir), 50)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retention_curve(marts.cohort_grid(spark, data_dir), REPORT_DATE)


def customer_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm_mart, health_mart = _rfm_and_health(spark, data_dir)
    return reports.customer_drilldown(rfm_mart, health_mart)


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dedup_summary(identity.keyed_records(marts.stage_customers(spark, data_dir)))


def segment_value_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which acquisition months turned into valuable segments."""
    return reports.segment_value_cohorts(_rfm(spark, data_dir))


def run_history(spark: SparkSession, data_dir: str | None = None, day: date = RUN_HISTORY_DAY) -> DataFrame:
    """Each load job's latest run and its failures on ``day``, from the folder's run log, or from the
    warehouse's own one if no folder is given."""
    return reports.run_history(tables.run_log(spark, data_dir) if data_dir else read_run_log(spark), day)


def customer_full_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    m = marts.marts(spark, data_dir)
    return reports.customer_full_profile(m["dimension"], m["rfm"], m["health"], m["purchase_metrics"])


def segment_health_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_health_matrix(marts.customer_health(spark, data_dir))


def churn_risk_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm_mart, health_mart = _rfm_and_health(spark, data_dir)
    return reports.churn_risk_by_cohort(rfm_mart, health_mart)


def _rfm_and_metrics(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    dim = stable(marts.customer_dimension(spark, data_dir))
    return (marts.customer_rfm(spark, data_dir, dim=dim), marts.purchase_metrics(spark, data_dir, dim=dim))


def spending_trend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spending_trend_by_segment(*_rfm_and_metrics(spark, data_dir))


def overdue_customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overdue_customers_by_segment(*_rfm_and_metrics(spark, data_dir))


def next_purchase_due_list(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm_mart, metrics = _rfm_and_metrics(spark, data_dir)
    return reports.next_purchase_due_list(metrics, rfm_mart, REPORT_DATE)


def country_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = stable(marts.customer_dimension(spark, data_dir))
    return reports.country_segment_revenue(dim, marts.customer_rfm(spark, data_dir, dim=dim))


def ltv_by_signup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ltv_by_signup_month(_rfm(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_concentration(_rfm(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue_trend(tables.purchases(spark, data_dir))


def orphan_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orphan_purchase_report(tables.purchases(spark, data_dir),
                                          marts.customer_dimension(spark, data_dir))


def purchase_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purchase_quality_profile(tables.purchases(spark, data_dir),
                                            marts.customer_dimension(spark, data_dir), REPORT_DATE)


def fuzzy_block_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fuzzy_block_skew_report(marts.fuzzy_match_customers(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_vs_returning_revenue(tables.purchases(spark, data_dir))


def late_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_purchase_report(tables.purchases(spark, data_dir))


def dedupe_purchase_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries of a purchase collapsed to its first arrival."""
    return reports.dedupe_deliveries(tables.purchases(spark, data_dir))


def segment_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly purchases, buyers and revenue split by each buyer's current RFM segment."""
    return reports.segment_revenue_by_month(tables.purchases(spark, data_dir), _rfm(spark, data_dir))


def duplicate_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose merged records disagree, for stewards to review before trusting golden records."""
    return reports.duplicate_conflicts(identity.keyed_records(marts.stage_customers(spark, data_dir)))


def email_domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved people per email domain, with malformed addresses and merged duplicates."""
    return reports.email_domains(marts.dedupe_customers(spark, data_dir))


def cohort_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue per cohort member as each acquisition cohort ages."""
    return reports.cohort_ltv_curve(marts.cohort_grid(spark, data_dir))
