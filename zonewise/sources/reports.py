"""Reports as CSV files with a header, and reading them back with types.

Reports are small (bounded by zones and months), but they are still written
by executors, never collected to the driver. Whitespace is written as it is,
so zone names survive a round trip exactly; NULL is an empty field and the
literal text 'NA' stays text.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Name of the folder-level copy of ``month`` used to write one report per month.
MONTH_PART = "report_month"

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Declared column types of the reports, in written order.
ROUTE_GRAPH = "src string, dst string, trips bigint, month int, avg_fare double"
TOP_ROUTES = "month int, rank int, src string, dst string, trips bigint, avg_fare double, tier int"
ZONE_PICKUPS = "pu_zone string, month int, trips bigint, rank int"
TOP_ZONES = "month int, rank int, pu_zone string, trips bigint"
DAYPART_PICKUPS = "daypart string, pu_zone string, month int, trips bigint, rank int"
TOP_DAYPART_ZONES = "month int, daypart string, rank int, pu_zone string, trips bigint"
LONGEST_TRIPS = "month int, rank int, pu_zone string, do_zone string, max_distance double"
PRICIEST_TRIPS = "month int, rank int, pu_zone string, do_zone string, max_fare double"
ZONE_VERTICES = "zone string"
ROUTE_EDGES = "src string, dst string, weight bigint"
OPEN_TRIP_COUNTS = "level int, month int, src string, dst string, day date, hour int, trips bigint"
CLUSTER_PROFILE = (
    "cluster int, avg_fare double, avg_distance double, avg_passenger double, avg_tip double, "
    "var_fare double, var_distance double, var_passenger double, var_tip double"
)


# NULL in a one-column report: an empty field there would be a blank line,
# which CSV readers skip.
SINGLE_COLUMN_NULL = "\\N"


def _options(columns: int) -> dict:
    return {**_CSV_OPTIONS, "nullValue": SINGLE_COLUMN_NULL if columns == 1 else ""}


def relabel(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rename report columns to readable headers, e.g. ``{"max_fare": "Highest fare"}``."""
    return df.withColumnsRenamed(labels)


def write_report(df: DataFrame, path: str, order_by: Sequence[Column | str] = ()) -> str:
    """Write ``df`` as header CSV under ``path``; rows sorted by ``order_by`` across files.

    Fails if ``path`` exists, so a report never replaces other files.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.options(**_options(len(df.columns))).csv(path)
    return path


def write_report_by_month(df: DataFrame, path: str, order_by: Sequence[Column | str] = ()) -> str:
    """Write one CSV report per month under ``path/report_month=<m>``, each keeping ``month``."""
    out = df.withColumn(MONTH_PART, F.col("month")).repartition(MONTH_PART)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.options(**_options(len(df.columns))).partitionBy(MONTH_PART).csv(path)
    return path


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a written report back with declared types; per-month folders are read together."""
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    df = spark.read.options(**_options(len(columns))).schema(schema).csv(path)
    return df.select(*columns)


def write_single_file(df: DataFrame, folder: str, name: str, labels: dict[str, str], order_by: Sequence[Column | str]) -> str:
    """Write a small report as one CSV file called ``name``, which a web page can load.

    The file holds the columns that ``labels`` names, in that order and under those headers. One task writes the rows next to their final place; the file then gets its name there.
    """
    spark, staging = df.sparkSession, f"{folder}/_writing_{uuid.uuid4().hex}"
    ordered = df.repartition(1).sortWithinPartitions(*order_by)
    relabel(ordered.select(*labels), labels).write.options(**_options(len(labels))).csv(staging)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    files = path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    (part,) = files.globStatus(path(f"{staging}/part-*"))
    if files.exists(path(f"{folder}/{name}")) or not files.rename(part.getPath(), path(f"{folder}/{name}")):
        raise FileExistsError(f"{folder}/{name} exists or cannot be written")
    files.delete(path(staging), True)
    return f"{folder}/{name}"


def read_single_file(spark: SparkSession, path: str) -> DataFrame:
    """A published file under its own header, every value as text."""
    return spark.read.options(**_options(2)).csv(path)
