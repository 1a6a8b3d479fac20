"""Jobs applying the daily customer change files to the raw snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clientele.operators import history, lineage
from clientele.session import stable
from clientele.sources import tables
from clientele.sources.loads import failures_logged
from clientele.sources.publish import publish
from clientele.sources.runlog import log_runs, utc_now

APPLIED_FILES = "raw.applied_customer_files"


def upsert_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change files into the export, publish it as ``raw.csv_customers``.

    Appends one run-log row per newly applied file, or one for a failure.
    Because the merge keeps the newest version per record, applying all
    pending files at once equals applying them one by one, and a file applied
    twice changes nothing. Applied files are listed in ``raw.applied_customer_files``.
    """
    started, target = utc_now(), dict(pipeline_name="upsert_customer_updates", schema_name="raw", table_name="csv_customers")
    records, updates = tables.customer_records(spark, data_dir), tables.customer_updates(spark, data_dir)
    with failures_logged(spark, **target):
        published, _ = publish(history.apply_customer_changes(records, updates), "raw", "csv_customers")
    per_file = updates.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_inserted"),
                                                  F.max("loaded_at").alias("loaded_at"))
    # One row per landed file.
    files = per_file.select("source_file", "loaded_at", "rows_inserted")
    if spark.catalog.tableExists(APPLIED_FILES):
        new = stable(files.join(spark.table(APPLIED_FILES), files.columns, "left_anti"))
        files = spark.table(APPLIED_FILES).unionByName(new)
    else:
        new = files = stable(files)
    if not new.isEmpty():
        log_runs(spark, new, started_at=started, **target)
        publish(files, *APPLIED_FILES.split("."))
    return published


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the version history of every source record as ``raw.customer_history``."""
    rows = tables.customer_records(spark, data_dir).unionByName(tables.customer_updates(spark, data_dir))
    return publish(history.change_history(rows), "raw", "customer_history")[0]


def rekey_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the purchases under people's current keys as ``warehouse.rekeyed_purchases``.

    A person whose email was changed by a change file has a new key; without this their earlier purchases
    would belong to nobody.
    """
    keys = lineage.key_lineage(tables.customer_records(spark, data_dir), tables.customer_updates(spark, data_dir))
    return publish(lineage.rekey_purchases(tables.purchases(spark, data_dir), keys), "warehouse", "rekeyed_purchases")[0]
