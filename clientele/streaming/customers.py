"""Streaming upserts of customer change files into the raw snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clientele.operators import history
from clientele.sources import tables
from clientele.sources.publish import publish
from clientele.sources.tables import CUSTOMER_SCHEMA
from clientele.streaming.common import run_to_completion, state_locations, table_stream
from clientele.streaming.purchases import MergedTable

SNAPSHOT_SCHEMA = CUSTOMER_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")


def apply_change_stream(spark: SparkSession, start: DataFrame, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Start from snapshot ``start`` and upsert the change files landing in ``folder`` as a stream.

    Each micro-batch appends its changes, and the newest version of every record counts, so a batch costs no
    more than its own rows. When all files at hand are applied, the snapshot is published as
    ``raw.csv_customers``. With the ``state_dir`` of an earlier run, its snapshot goes on instead of ``start``.
    """
    checkpoint, out = state_locations(spark, "customer_upserts", state_dir)
    table = MergedTable(spark, f"{out}/changes", SNAPSHOT_SCHEMA, lambda rows: history.apply_customer_changes(rows, rows.limit(0)))
    if not table.started():
        table.add(start.select(*history.CUSTOMER_COLUMNS), -1)
    stream = table_stream(spark, folder, "customer_updates", CUSTOMER_SCHEMA, file_glob, max_files_per_trigger)
    conformed = stream.select(*[F.col(f.name).cast(f.dataType) for f in CUSTOMER_SCHEMA.fields])
    run_to_completion(conformed, table.add, checkpoint)
    return publish(table.current(), "raw", "csv_customers")[0]


def stream_customer_upserts(spark: SparkSession, data_dir: str, file_glob: str | None = None,
                            max_files_per_trigger: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Start from the export and apply change files as a stream, in landing order."""
    return apply_change_stream(spark, tables.customer_records(spark, data_dir), data_dir, file_glob,
                               max_files_per_trigger, state_dir)
