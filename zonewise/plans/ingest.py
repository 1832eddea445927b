"""Batch ingest of raw trip CSV lines into a trips table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.session import fresh_dir
from zonewise.sources import trip_csv
from zonewise.sources.tables import CSV_LINES, read_csv_lines, table_path


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines``, write both tables under ``out_dir`` in one pass, and read them back."""
    trip_csv.write_parsed(trip_csv.parse_lines(lines), out_dir)
    stored = spark.read.schema(trip_csv.PARSED_SCHEMA).parquet(out_dir)
    trips = stored.where(F.col("kind") == trip_csv.TRIPS_KIND).select(*trip_csv.TRIP_ROW_COLUMNS)
    bad = stored.where(F.col("kind") == trip_csv.QUARANTINE_KIND).select(*trip_csv.QUARANTINE_COLUMNS)
    return trips, bad


def trip_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed trip rows from the ``trip_csv_lines`` table of ``data_dir``; invalid lines go to quarantine."""
    lines = read_csv_lines(spark, table_path(data_dir, CSV_LINES))
    trips, _ = ingest_lines(spark, lines, out_dir or fresh_dir(spark, "ingest"))
    return trips


def trip_csv_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantined lines of the ``trip_csv_lines`` table, with reasons."""
    lines = read_csv_lines(spark, table_path(data_dir, CSV_LINES))
    _, bad = ingest_lines(spark, lines, out_dir or fresh_dir(spark, "ingest"))
    return bad
