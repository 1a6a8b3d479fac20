"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession, functions as F

# Settings every job in this package assumes: UTC wall-clock for timestamps,
# adaptive execution (runtime broadcast of small join sides, coalescing of
# small shuffle partitions, splitting of skewed join partitions), ANSI
# arithmetic so silent overflows become errors, and removal of checkpoint
# files once the data they hold is no longer referenced.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "clientele",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults, overridable by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir``). Only a local-mode
    session without one gets a fresh private folder, since a machine-local
    folder is useless to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="clientele-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder.

    Used where a result must be identical each time it is read (for example
    row positions taken after a sampled range partitioning) and to cut long
    lineages so a lost executor does not force a recomputation from the
    sources.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Let joins send the stored ``df`` to every task if it has at most ``rows`` (narrow) rows.

    Spark estimates a filtered or joined table by its inputs, and would shuffle the other side of the join.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def warehouse_root(spark: SparkSession) -> str:
    """Root folder under which published relations are written."""
    root = spark.conf.get("clientele.warehouse.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")
