"""Streaming alerting view over the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clientele.sources.tables import RUN_LOG_SCHEMA
from clientele.streaming.common import run_to_completion, state_locations, table_stream
from clientele.streaming.purchases import VersionedTable

FAILURES_SCHEMA = ("pipeline_name string, run_day date, runs bigint, failures bigint, running bigint, "
                   "last_error string")


def run_failures(log: DataFrame) -> DataFrame:
    """Runs, failures and running jobs per pipeline and day, with the latest failure's message."""
    failed = F.col("run_status") == "failed"
    latest = F.when(failed, F.struct(F.col("started_at"), F.col("run_id")))
    return log.filter(F.col("started_at").isNotNull()).groupBy(
        "pipeline_name", F.to_date("started_at").alias("run_day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(failed).alias("failures"),
        F.count_if(F.col("run_status") == "running").alias("running"),
        F.max_by(F.when(failed, F.col("error_message")), latest).alias("last_error"))


def stream_run_failures(spark: SparkSession, data_dir: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Keep the per-day failure view current as run-log rows stream in (complete mode)."""
    checkpoint, out = state_locations(spark, "run_failures", state_dir)
    table = VersionedTable(spark, f"{out}/failures", FAILURES_SCHEMA)

    def handler(batch: DataFrame, batch_id: int) -> None:
        applied, _ = table.latest()
        if batch_id > applied:
            table.commit(batch, batch_id)

    stream = table_stream(spark, data_dir, "run_log", RUN_LOG_SCHEMA, file_glob, max_files_per_trigger)
    run_to_completion(run_failures(stream), handler, checkpoint, output_mode="complete")
    return table.current()
