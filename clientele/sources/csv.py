"""Headed CSV in and out, keeping padding, quotes and line breaks inside fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

# Reader and writer options that make a CSV round trip lossless for text:
# quoted fields may span lines, doubled quotes escape quotes, padding is
# kept, an empty unquoted field is NULL and a quoted "" is the empty text.
_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
# Spark reads a quoted empty field as NULL when nullValue is empty, so the
# reader marks quoted empties with this sentinel and turns it back into ''.
_EMPTY_MARK = "\u0000empty\u0000"
CSV_READ_OPTIONS = {**_COMMON, "multiLine": "true", "emptyValue": _EMPTY_MARK, "mode": "FAILFAST"}
CSV_WRITE_OPTIONS = {**_COMMON, "emptyValue": '""'}


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def _unmark(c: str, empty: str | None) -> F.Column:
    return F.when(F.col(c) == _EMPTY_MARK, F.lit(empty)).otherwise(F.col(c)).alias(c)


def ingest_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headed CSV files with every column as text, plus each row's file name.

    An empty field is NULL, whether quoted or not.

    A multi-line CSV file cannot be split, so parallelism comes from the
    number of files.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).schema(text_schema(columns)).csv(path)
    return df.select(*[_unmark(c, None) for c in columns], F.col("_metadata.file_name").alias("_file_name"))


def stamp_lineage(df: DataFrame, loaded_at) -> DataFrame:
    """Name each row's source file and stamp one load time on the whole batch."""
    return df.withColumn("source_file", F.col("_file_name")).drop("_file_name") \
        .withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV; text survives a read back with ``read_export``."""
    df.write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported folder as text and cast back to ``schema``."""
    text = spark.read.options(**CSV_READ_OPTIONS).schema(text_schema(schema.fieldNames())).csv(path)
    return text.select(*[_unmark(f.name, "").cast(f.dataType).alias(f.name) for f in schema.fields])
