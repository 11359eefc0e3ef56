"""Streaming readers over landed tables and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.sources.tables import TABLE_SCHEMAS


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of one landed table as they appear in ``data_dir``.

    The table may be single files or folders of part files named after it;
    the folder may hold other tables.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def folder_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream Parquet files of one table landing in their own folder (subfolders included)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
