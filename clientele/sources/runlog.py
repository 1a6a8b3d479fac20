"""The load audit log: one row per load attempt, appended to a stored table."""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clientele.session import warehouse_root
from clientele.sources.tables import RUN_LOG_SCHEMA


RUN_LOG_TABLE = "warehouse.pipeline_metadata"


def run_log_table(spark: SparkSession) -> str:
    """The run log's table, created at its fixed folder where the catalog doesn't know it yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {RUN_LOG_TABLE.split('.')[0]}")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RUN_LOG_SCHEMA.fields)
    location = f"{warehouse_root(spark)}/{RUN_LOG_TABLE.replace('.', '/')}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {RUN_LOG_TABLE} ({columns}) USING parquet LOCATION '{location}'")
    return RUN_LOG_TABLE


def append_runs(entries: DataFrame, location: str | None = None) -> None:
    """Add rows to the stored run log, or to the Parquet folder ``location``."""
    if location:
        entries.write.mode("append").parquet(location)
    else:
        entries.write.insertInto(run_log_table(entries.sparkSession))


def new_run_id() -> int:
    """Run ids increase with time (microseconds since the epoch) and never repeat within a process."""
    return time.time_ns() // 1000


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def log_run(spark: SparkSession, *, pipeline_name: str, schema_name: str, table_name: str,
            run_status: str, started_at: datetime, completed_at: datetime,
            rows_inserted: int | None = None, rows_updated: int | None = None,
            error_message: str | None = None, run_id: int | None = None,
            location: str | None = None) -> DataFrame:
    """Append one run-log row and return it."""
    row = (run_id or new_run_id(), pipeline_name, schema_name, table_name, rows_inserted,
           rows_updated, run_status, started_at, completed_at, error_message)
    entry = spark.createDataFrame([row], RUN_LOG_SCHEMA)
    append_runs(entry, location)
    return entry


def read_run_log(spark: SparkSession, location: str | None = None) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(location) if location else spark.table(run_log_table(spark))


def log_runs(spark: SparkSession, per_item: DataFrame, *, pipeline_name: str, schema_name: str,
             table_name: str, started_at: datetime, run_status: str = "success",
             location: str | None = None) -> DataFrame:
    """Append one successful run-log row per row of ``per_item`` (which has ``rows_inserted``).

    The rows are written in one append straight from the DataFrame, in the
    order of ``loaded_at`` when present.
    """
    completed = utc_now()
    order = F.col("loaded_at") if "loaded_at" in per_item.columns else F.lit(0)
    base = new_run_id()
    # One row per applied file: a whole-table window over that small set.
    entries = per_item.select(
        (F.lit(base) + F.row_number().over(Window.orderBy(order, *per_item.columns[:1])) - 1).cast("bigint").alias("run_id"),
        F.lit(pipeline_name).alias("pipeline_name"), F.lit(schema_name).alias("schema_name"),
        F.lit(table_name).alias("table_name"), F.col("rows_inserted").cast("bigint"),
        F.lit(None).cast("bigint").alias("rows_updated"), F.lit(run_status).alias("run_status"),
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(completed).cast("timestamp").alias("completed_at"),
        F.lit(None).cast("string").alias("error_message"))
    append_runs(entries, location)
    return entries
