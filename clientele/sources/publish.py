"""Publishing relations as catalog tables that are replaced atomically.

Each publication writes a new, never-before-used version folder under the
warehouse root and only then repoints the catalog table at it. Readers of
the table see either the old complete version or the new complete one,
never a partly written folder; a job stopped midway leaves the previous
version in place, and rerunning it simply publishes another version.

A table remembers where its previous version lies, so that a bad one can be
withdrawn at once. Versions before that are removed if the same run wrote
them; those of earlier runs are left to the storage's own retention rules.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clientele.session import warehouse_root


def new_version() -> str:
    """A unique, time-ordered version label."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


PREVIOUS = "clientele.previous"
# Versions written by this run, by table.
_written: dict[str, list[str]] = {}


def table_location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def _point_table(spark: SparkSession, table: str, path: str) -> str:
    """Let ``table`` read ``path`` from now on. Remembers and returns what it read before ('' for a new table)."""
    layer = table.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    previous = table_location(spark, table) if spark.catalog.tableExists(table) else ""
    if previous and spark.table(table).schema.simpleString() == spark.read.parquet(path).schema.simpleString():
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        # The catalog entry is external, so dropping it keeps every version's files.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PREVIOUS}' = '{previous}')")
    spark.catalog.refreshTable(table)
    return previous


def _remove_others(spark: SparkSession, table: str, path: str, previous: str) -> None:
    """Of the versions of ``table`` that this run wrote, keep only ``path`` and ``previous``."""
    kept = [path]
    for old in _written.get(table, []):
        if previous.endswith(old.rsplit("/", 1)[-1]):
            kept.append(old)
        else:
            remove_version(spark, old)
    _written[table] = kept


def remove_version(spark: SparkSession, path: str) -> None:
    """Delete the folder of a version that this run wrote and nothing reads any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def withdraw(spark: SparkSession, tables: Sequence[str]) -> None:
    """Return all ``tables`` to their previous versions, without reading or writing rows.

    Nothing changes unless every table has a previous version. Withdrawing twice brings the newer version back.
    """
    previous = {t: {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {t}").collect()}.get(PREVIOUS) for t in tables}
    if missing := [t for t, path in previous.items() if not path]:
        raise ValueError(f"no previous version of {', '.join(missing)}")
    for table, path in previous.items():
        _point_table(spark, table, path)


def publish(df: DataFrame, layer: str, name: str, version: str | None = None,
            root: str | None = None) -> tuple[DataFrame, int]:
    """Write ``df`` as a new version of table ``layer.name`` and repoint the table.

    Returns the published table and its row count, read from the written
    files' metadata rather than by recomputing ``df``.
    """
    spark = df.sparkSession
    version = version or new_version()
    path = f"{root or warehouse_root(spark)}/{layer}/{name}/version={version}"
    # Person keys are hexadecimal digits, which zstd packs far better than the default codec.
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path).count()
    table = f"{layer}.{name}"
    _remove_others(spark, table, path, _point_table(spark, table, path))
    return spark.table(table), rows


def publish_view(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Expose ``df`` lazily as a session view named ``layer_name``."""
    df.createOrReplaceTempView(f"{layer}_{name}")
    return df


def publish_relation(df: DataFrame, layer: str, name: str, kind: str = "table") -> DataFrame:
    """Publish as a stored ``table`` (atomic, versioned) or a lazy ``view``."""
    if kind == "view":
        return publish_view(df, layer, name)
    if kind == "table":
        return publish(df, layer, name)[0]
    raise ValueError(f"unknown relation kind {kind!r}; use 'table' or 'view'")
