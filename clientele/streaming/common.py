"""Stream sources, run helpers and batch-keyed sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clientele.session import checkpoint_dir, warehouse_root
from clientele.sources.publish import new_version


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append") -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of one table as a stream: ``NAME.parquet``, be it a file or a folder of part files.

    With ``file_glob``, all files of ``data_dir`` that match it.
    """
    # A pattern, since a stream's path has to be a folder or a pattern.
    folder = data_dir if file_glob else f"{data_dir}/{name}.parque[t]"
    return file_stream(spark, folder, schema, file_glob, max_files_per_trigger)


def state_locations(spark: SparkSession, job: str, state_dir: str | None = None) -> tuple[str, str]:
    """Folders for the checkpoint and the tables of ``job``.

    A run that gets the ``state_dir`` of an earlier one resumes after its last batch. Without one, both
    folders are new.
    """
    if state_dir:
        return f"{state_dir.rstrip('/')}/checkpoint", f"{state_dir.rstrip('/')}/tables"
    run = new_version()
    return (f"{checkpoint_dir(spark).rstrip('/')}/streams/{job}/run={run}",
            f"{warehouse_root(spark)}/streams/{job}/run={run}")
