"""Declared schemas of the raw tables and readers that enforce them.

Parquet files carry their own schema; the readers still project and cast to
the declared columns so that every job sees the same types whatever wrote
the files, and so that only the needed columns reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

CUSTOMER_TEXT_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone",
    "address", "city", "country", "created_at",
]

# Raw customer export: nine text columns as exported plus two lineage columns.
CUSTOMER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CUSTOMER_TEXT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampType()), T.StructField("source_file", T.StringType())]
)

# Purchase facts keyed by resolved person.
PURCHASE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_key", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("received_at", T.TimestampType()),
])

# Load audit log.
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_updated", T.LongType()),
    T.StructField("run_status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
])

# Maximum characters per raw customer column; address has no limit.
CUSTOMER_MAX_LENGTHS = {
    "customer_id": 100, "first_name": 100, "last_name": 100, "email": 255,
    "phone": 50, "city": 100, "country": 10, "created_at": 50, "source_file": 255,
}

SCHEMAS = {
    "customer_records": CUSTOMER_SCHEMA,
    "customer_updates": CUSTOMER_SCHEMA,
    "purchases": PURCHASE_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared column order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_source(spark: SparkSession, location: str, schema: T.StructType,
                columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet source against a declared schema, optionally only some columns."""
    df = conform(spark.read.parquet(location), schema)
    return df.select(*columns) if columns else df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return scan_source(spark, table_path(data_dir, name), SCHEMAS[name])


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_records")


def customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_updates")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def read_or_empty(spark: SparkSession, schema: T.StructType | str, *paths: str) -> DataFrame:
    """Parquet folders with a declared schema; no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
