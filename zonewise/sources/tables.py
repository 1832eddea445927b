"""Readers for the three input tables.

Columns are bound by name and cast to their declared types, so a source whose
files order or type columns differently still yields the same DataFrame.
Readers stay lazy: filters and column choices of later steps reach the Parquet
scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIPS = "taxi_trips"
ZONES = "taxi_zones"
CSV_LINES = "trip_csv_lines"

# The 17 fields a trip record carries, in feed order, with their types.
TRIP_FIELDS = (
    ("vendor_id", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("ratecode_id", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pu_location_id", T.IntegerType()),
    ("do_location_id", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
)

TRIPS_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType()), T.StructField("source_month", T.IntegerType())]
    + [T.StructField(name, dtype) for name, dtype in TRIP_FIELDS]
)

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(data_dir: str, table: str) -> str:
    """Location of a table stored as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def streamed_path(data_dir: str, table: str) -> str:
    """The table's location as a pattern, which a stream accepts for a single file and a folder alike."""
    path = table_path(data_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_month(trips: DataFrame) -> DataFrame:
    """Tag each trip with ``month``: the month of the file it came in, not of its timestamps."""
    return trips.withColumn("month", F.col("source_month"))


def append_months(*frames: DataFrame) -> DataFrame:
    """Append monthly tables by column name, keeping repeated rows."""
    return reduce(DataFrame.unionByName, frames)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Trip records with their declared types and a ``month`` column."""
    return with_month(conform(spark.read.parquet(path), TRIPS_SCHEMA))


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup: ``location_id, borough, zone, service_zone``."""
    return conform(spark.read.parquet(path), ZONES_SCHEMA)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of incoming trip CSV files: ``file_name, line_number, line``."""
    return conform(spark.read.parquet(path), CSV_LINES_SCHEMA)


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Trips and zones from a folder holding ``taxi_trips`` and ``taxi_zones``."""
    return (
        read_trips(spark, table_path(data_dir, TRIPS)),
        read_zones(spark, table_path(data_dir, ZONES)),
    )
