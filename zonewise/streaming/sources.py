"""Streaming readers over folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zonewise.sources.tables import CSV_LINES_SCHEMA, TRIPS_SCHEMA, with_month


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def stream_trips(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip records arriving as Parquet files, with ``month`` from their source month."""
    return with_month(stream_parquet(spark, folder, TRIPS_SCHEMA, file_glob, max_files_per_trigger))


def stream_csv_lines(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip CSV lines arriving as Parquet files; each incoming file carries whole CSV files."""
    return stream_parquet(spark, folder, CSV_LINES_SCHEMA, file_glob, max_files_per_trigger)
