"""Warehouse layers, each a job over a raw-data folder.

staged -> identity -> deduped -> fuzzy (not read further)
                           \\-> dimension -> rfm -> health
                                        \\-> purchase metrics
purchases -> cohort retention

Functions named ``build_*`` publish their relation as a catalog table
(replacing the previous version atomically) and return it; the other
functions return the relation lazily.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from clientele.operators import cleaning, cohorts, health, identity, masters, purchases, rfm
from clientele.plans.common import REPORT_DATE, RUN_TIME
from clientele.session import stable
from clientele.sources import tables
from clientele.sources.publish import publish

WAREHOUSE = "warehouse"


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and typed customer records, one per raw record."""
    return cleaning.stage_customers(tables.customer_records(spark, data_dir))


def resolve_customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged record with its person key, rank and duplicate count."""
    return identity.resolve_identity(stage_customers(spark, data_dir))


def dedupe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One golden record per person key."""
    return identity.dedupe(stage_customers(spark, data_dir))


def fuzzy_match_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden records relabelled by phonetic name block."""
    return identity.fuzzy_match(dedupe_customers(spark, data_dir))


def customer_dimension(spark: SparkSession, data_dir: str, now: datetime = RUN_TIME) -> DataFrame:
    """The customer dimension, unpublished."""
    return identity.customer_dimension(dedupe_customers(spark, data_dir), now)


def customer_rfm(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE,
                 now: datetime = RUN_TIME, dim: DataFrame | None = None) -> DataFrame:
    dim = dim if dim is not None else customer_dimension(spark, data_dir, now)
    return rfm.customer_rfm(dim, tables.purchases(spark, data_dir), as_of, now)


def customer_health(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE,
                    now: datetime = RUN_TIME, rfm_mart: DataFrame | None = None) -> DataFrame:
    rfm_mart = rfm_mart if rfm_mart is not None else customer_rfm(spark, data_dir, as_of, now)
    return health.customer_health(rfm_mart, now)


def purchase_metrics(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE,
                     now: datetime = RUN_TIME, dim: DataFrame | None = None) -> DataFrame:
    dim = dim if dim is not None else customer_dimension(spark, data_dir, now)
    return purchases.customer_purchase_metrics(dim, tables.purchases(spark, data_dir), as_of, now)


def cohort_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(tables.purchases(spark, data_dir))


def marts(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE,
          now: datetime = RUN_TIME) -> dict[str, DataFrame]:
    """Dimension, RFM, health and purchase metrics sharing one materialised dimension."""
    dim = stable(customer_dimension(spark, data_dir, now))
    rfm_mart = stable(customer_rfm(spark, data_dir, as_of, now, dim=dim))
    return {
        "dimension": dim,
        "rfm": rfm_mart,
        "health": health.customer_health(rfm_mart, now),
        "purchase_metrics": purchase_metrics(spark, data_dir, as_of, now, dim=dim),
    }


def build_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension as ``warehouse.dimension``."""
    return publish(customer_dimension(spark, data_dir), WAREHOUSE, "dimension")[0]


def build_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the RFM mart as ``warehouse.rfm``."""
    return publish(customer_rfm(spark, data_dir), WAREHOUSE, "rfm")[0]


def build_customer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the health mart as ``warehouse.health``."""
    return publish(customer_health(spark, data_dir), WAREHOUSE, "health")[0]


def build_purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the purchase-metrics mart as ``warehouse.purchase_metrics``."""
    return publish(purchase_metrics(spark, data_dir), WAREHOUSE, "purchase_metrics")[0]


def build_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cohort grid as ``warehouse.cohort_retention``, returned in cohort order."""
    published = publish(cohort_grid(spark, data_dir), WAREHOUSE, "cohort_retention")[0]
    return published.orderBy(F.col("cohort_month").asc(), F.col("months_since_first").asc_nulls_last())


def unify_split_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish master customers as ``warehouse.master_customers``, and every person's master as ``warehouse.master_map``."""
    people = stable(dedupe_customers(spark, data_dir))
    known = publish(masters.master_map(people), WAREHOUSE, "master_map")[0]
    return publish(masters.master_customers(people, known, tables.purchases(spark, data_dir)), WAREHOUSE, "master_customers")[0]
