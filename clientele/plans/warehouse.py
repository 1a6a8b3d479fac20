"""Refreshing, rebuilding and checking every layer, and exporting the marts for reporting tools."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from clientele.operators import cleaning, cohorts, health, identity, purchases, quality, rfm
from clientele.operators.changes import count_differences
from clientele.operators.reconciliation import reconcile
from clientele.plans.common import REPORT_DATE, RUN_TIME
from clientele.plans.history import upsert_customer_updates
from clientele.plans.ingest import ingest_purchases
from clientele.session import stable, warehouse_root
from clientele.sources import tables
from clientele.sources.csv import export_csv, read_export
from clientele.sources.publish import new_version, publish, table_location, withdraw

RELATIONS = ["staged", "identity", "deduped", "fuzzy", "dimension", "rfm", "health", "purchase_metrics",
             "cohort_retention"]
# What counts as revenue in the tables that have any.
REVENUE = {"transactions": "amount", "rfm": "total_spent", "health": "total_spent", "purchase_metrics": "lifetime_value",
           "cohort_retention": "cohort_revenue"}
MARTS = ["dimension", "rfm", "health", "purchase_metrics", "cohort_retention"]


def publish_relations(spark: SparkSession, customers: DataFrame, tx: DataFrame, as_of: date = REPORT_DATE,
                      now: datetime = RUN_TIME) -> list[tuple[str, int]]:
    """Build and publish all nine relations from raw customers and purchases, in dependency order.

    Each relation is written as a new version and its table repointed only
    when complete, and later layers read the published tables, so a stop at
    any point leaves every table at a complete version and a rerun converges
    to the same relations. All marts share one ``as_of`` and ``now``.
    Returns the relations with their row counts.
    """
    version = new_version()
    counts: list[tuple[str, int]] = []

    def put(name: str, df: DataFrame) -> DataFrame:
        table, rows = publish(df, "warehouse", name, version=version)
        counts.append((name, rows))
        return table

    staged = put("staged", cleaning.stage_customers(customers))
    keyed = identity.keyed_records(staged)
    ranked = put("identity", identity.rank_identity_records(keyed))
    deduped = put("deduped", identity.first_ranked(ranked))
    put("fuzzy", identity.fuzzy_match(deduped))
    dim = put("dimension", identity.customer_dimension(deduped, now))
    # The purchases are summed up once for all marts.
    totals = purchases.person_totals(tx)
    people = stable(purchases.with_totals(dim, totals))
    rfm_mart = put("rfm", rfm.scored_rfm(rfm.order_measures(purchases.as_orders(people), as_of), now))
    put("health", health.customer_health(rfm_mart, now))
    put("purchase_metrics", purchases.purchase_metrics(people, as_of, now))
    put("cohort_retention", cohorts.retention_grid(cohorts.activity_from_totals(totals)))
    return counts


def rebuild_warehouse(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE,
                      now: datetime = RUN_TIME) -> DataFrame:
    """Rebuild and publish all nine relations from the folder's customers and purchases."""
    counts = publish_relations(spark, tables.customer_records(spark, data_dir), tables.purchases(spark, data_dir), as_of, now)
    return spark.createDataFrame(counts, "relation string, row_count bigint")


def daily_warehouse_refresh(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE,
                            now: datetime = RUN_TIME) -> DataFrame:
    """Load the raw tables, rebuild every relation from them, and test what was published.

    The export with its change files replaces ``raw.csv_customers``, and the
    purchases replace ``raw.transactions``, with unusable rows set aside.
    Each load is logged, failed ones too; a failed load stops the refresh
    before any relation changes. The relations are built from the two stored
    tables alone, and the declared tests read the stored relations. Returns
    one row per table with its rows, its revenue (where it has any) and how
    many of its tests fail (where it has any).
    """
    upsert_customer_updates(spark, data_dir)
    ingest_purchases(spark, data_dir)
    raw = {name: spark.table(f"raw.{name}") for name in ("csv_customers", "transactions")}
    publish_relations(spark, raw["csv_customers"], raw["transactions"], as_of, now)
    stored = {name: spark.table(f"warehouse.{name}") for name in RELATIONS}
    tests = quality.quality_suite(*(stored[name] for name in ("staged", "identity", "deduped", "dimension", "rfm")))
    failed = tests.groupBy(F.substring_index("test_name", ".", 1).alias("tested")).agg(F.count_if(F.col("status") == "fail").alias("failed_tests"))

    def summary(name: str, df: DataFrame) -> DataFrame:
        money = F.coalesce(F.sum(REVENUE[name]), F.lit(0)) if name in REVENUE else F.lit(None)
        return df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), money.cast("decimal(22,2)").alias("revenue"))

    summaries = reduce(DataFrame.unionByName, [summary(*x) for x in (raw | stored).items()])
    return summaries.join(failed, F.col("table_name") == F.col("tested"), "left").drop("tested")


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published relations, as they are stored, with each other and with their raw tables."""
    stored = {name: spark.table(f"warehouse.{name}") for name in RELATIONS}
    return reconcile(tables.customer_records(spark, data_dir), tables.purchases(spark, data_dir), stored)


def roll_back_warehouse(spark: SparkSession) -> DataFrame:
    """Return all published relations to their previous versions, and count what that undoes.

    The catalog is repointed for all of them before any row is read, so nothing is reloaded or rebuilt.
    """
    names = [f"warehouse.{name}" for name in RELATIONS]
    bad = {name: table_location(spark, name) for name in names}
    withdraw(spark, names)
    report = []
    for relation, name in zip(RELATIONS, names):
        withdrawn, restored = count_differences(spark.read.parquet(bad[name]), spark.table(name))
        report.append((relation, spark.table(name).count(), withdrawn, restored))
    return spark.createDataFrame(report, "relation string, row_count bigint, rows_withdrawn bigint, rows_restored bigint")


def export_marts_csv(spark: SparkSession, data_dir: str, export_root: str | None = None) -> DataFrame:
    """Rebuild the marts and export each as a headed CSV folder.

    Each export goes to a new version folder and table ``exports.<mart>`` is
    repointed to it, replacing the previous export for readers.
    """
    rebuild_warehouse(spark, data_dir)
    root = export_root or f"{warehouse_root(spark)}/exports"
    version = new_version()
    counts = []
    spark.sql("CREATE DATABASE IF NOT EXISTS exports")
    for mart in MARTS:
        path = f"{root}/{mart}/version={version}"
        export_csv(spark.table(f"warehouse.{mart}"), path)
        counts.append((mart, read_export(spark, path, spark.table(f"warehouse.{mart}").schema).count()))
        spark.sql(f"DROP TABLE IF EXISTS exports.{mart}")
        spark.sql(f"CREATE TABLE exports.{mart} USING csv LOCATION '{path}' "
                  "OPTIONS (header 'true', multiLine 'true', escape '\"')")
    return spark.createDataFrame(counts, "mart string, row_count bigint")
