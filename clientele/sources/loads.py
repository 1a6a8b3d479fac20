"""Gated full-refresh loads and the audit wrapper that logs every attempt."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from clientele.operators.quality import contract_violations
from clientele.sources.publish import publish
from clientele.sources.runlog import log_run, utc_now
from clientele.sources.tables import CUSTOMER_MAX_LENGTHS


class LoadRejected(Exception):
    """A load failed and nothing was replaced. ``run`` is the logged run-log row."""

    def __init__(self, message: str, run: DataFrame):
        super().__init__(message)
        self.run = run


class ContractViolation(ValueError):
    """The batch breaks the target table's rules (NULL or repeated key, over-long text)."""


def load_full_refresh(df: DataFrame, layer: str, name: str, key: str = "customer_id",
                      max_lengths: Mapping[str, int] = CUSTOMER_MAX_LENGTHS) -> tuple[DataFrame, int]:
    """Replace table ``layer.name`` with ``df`` if it satisfies the table's rules.

    Validation is one aggregate over the batch; only a valid batch is
    published, and publishing is atomic, so a rejected or interrupted load
    leaves the previous rows in place. Returns the table and its row count.
    """
    summary = contract_violations(df, key, max_lengths).agg(
        F.count(F.lit(1)).alias("n"), F.sum("row_count").alias("rows"),
        F.min(F.concat_ws(" ", "violation", key)).alias("example")).first()
    if summary["n"] > 0:
        raise ContractViolation(f"{summary['n']} contract violations over {summary['rows']} rows, "
                                f"for example {summary['example']}")
    return publish(df, layer, name)


@contextmanager
def failures_logged(spark: SparkSession, location: str | None = None, **target: str) -> Iterator[None]:
    """Log any error inside as a failed run of ``target`` (pipeline, schema and table name) and raise ``LoadRejected``."""
    started = utc_now()
    try:
        yield
    except Exception as exc:
        run = log_run(spark, run_status="failed", started_at=started, completed_at=utc_now(),
                      error_message=f"{type(exc).__name__}: {exc}", location=location, **target)
        raise LoadRejected(str(exc), run) from exc


def audited_load(spark: SparkSession, load: Callable[[], int], *, pipeline_name: str, schema_name: str,
                 table_name: str, run_log_location: str | None = None) -> DataFrame:
    """Run ``load`` (which returns the rows written) and append one run-log row.

    Success logs the row count; any failure logs the message with status
    'failed' and is re-raised as ``LoadRejected`` after logging. Start and end
    times are both recorded. Returns the logged row.
    """
    meta = dict(pipeline_name=pipeline_name, schema_name=schema_name, table_name=table_name, location=run_log_location)
    started = utc_now()
    with failures_logged(spark, **meta):
        rows = load()
    return log_run(spark, run_status="success", started_at=started, completed_at=utc_now(), rows_inserted=rows, **meta)
