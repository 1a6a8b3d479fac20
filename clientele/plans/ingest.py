"""Audited loads: customer CSV exports and purchase event files into raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from clientele.sources import tables
from clientele.sources.csv import ingest_csv, stamp_lineage
from clientele.sources.loads import LoadRejected, audited_load, failures_logged, load_full_refresh
from clientele.sources.publish import publish
from clientele.sources.runlog import log_run, utc_now

__all__ = ["LoadRejected", "ingest_customer_csv", "ingest_purchases"]


def ingest_customer_csv(spark: SparkSession, landing: str, loaded_at: datetime | None = None,
                        run_log_location: str | None = None) -> DataFrame:
    """Load headed customer CSV files into ``raw.csv_customers`` by full replacement.

    Every column is read as text, each row is stamped with its file name and
    one load time for the batch, and the batch is validated against the raw
    table's rules before it replaces the table. Either way one run-log row is
    appended; an unreadable folder or an invalid batch raises ``LoadRejected`` after logging.
    Returns the run-log row.
    """
    stamp = loaded_at or utc_now()

    def load() -> int:
        batch = stamp_lineage(ingest_csv(spark, landing, tables.CUSTOMER_TEXT_COLUMNS), stamp)
        batch = batch.select(*[f.name for f in tables.CUSTOMER_SCHEMA.fields])
        return load_full_refresh(batch, "raw", "csv_customers")[1]

    return audited_load(spark, load, pipeline_name="ingest_csv", schema_name="raw", table_name="csv_customers",
                        run_log_location=run_log_location)


REQUIRED_PURCHASE_COLUMNS = ["transaction_id", "customer_key", "transaction_date", "amount"]


def reject_reason() -> F.Column:
    """The first required column that is NULL, in declared order."""
    expr = None
    for c in REQUIRED_PURCHASE_COLUMNS:
        cond = F.col(c).isNull()
        expr = F.when(cond, F.lit(f"null_{c}")) if expr is None else expr.when(cond, F.lit(f"null_{c}"))
    return expr


def ingest_purchases(spark: SparkSession, data_dir: str, source: str | None = None,
                     run_log_location: str | None = None) -> DataFrame:
    """Load purchase events into ``raw.transactions``, quarantining unusable rows.

    Events are read with the declared schema; rows missing an id, key, date
    or amount go to ``raw.transactions_quarantine`` with the reason. Both
    tables are replaced atomically and one run-log row is appended, for a
    failure too.
    Returns the accepted rows.
    """
    started, target = utc_now(), dict(pipeline_name="ingest_transactions", schema_name="raw", table_name="transactions", location=run_log_location)
    with failures_logged(spark, **target):
        accepted, rows = _load_purchases(tables.scan_source(spark, source or tables.table_path(data_dir, "purchases"), tables.PURCHASE_SCHEMA))
    log_run(spark, run_status="success", started_at=started, completed_at=utc_now(), rows_inserted=rows, **target)
    return accepted


def _load_purchases(events: DataFrame) -> tuple[DataFrame, int]:
    tagged = events.withColumn("reject_reason", reject_reason())
    publish(tagged.filter(F.col("reject_reason").isNotNull()), "raw", "transactions_quarantine")
    return publish(tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason"), "raw", "transactions")
