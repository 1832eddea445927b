"""A stored route graph that newly arrived trip files are added to.

The graph holds trips and fare sums for each month and pair of location ids, and the names of the
files it covers. A delivery reads the graph and the new files only, never the trips counted before.
The new graph, with its list of files, becomes current in one step, so a delivery that stops midway
changes nothing and can be run again, and no file counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewise.operators.enrich import ZoneLookup, label_names
from zonewise.operators.routes import id_route_totals
from zonewise.plans.reports import inputs
from zonewise.session import fresh_dir
from zonewise.sources import committed, trip_csv
from zonewise.sources.tables import CSV_LINES, read_csv_lines, table_path

KEYS = ("month", "pu_location_id", "do_location_id")
MEASURES = ("trips", "fare_sum", "fare_n")
# Rows with a file name list the files; the others are the routes.
GRAPH = "file_name string, month int, pu_location_id int, do_location_id int, trips bigint, fare_sum double, fare_n bigint, attempt string"
QUARANTINE = "file_name string, line_number bigint, month int, line string, reason string, delivery bigint, attempt string"


def _totals(trips: DataFrame) -> DataFrame:
    return id_route_totals(trips).select(F.lit(None).cast("string").alias("file_name"), *KEYS, *MEASURES)


def store_graph(trips: DataFrame, graph_dir: str) -> None:
    """Start a stored graph below ``graph_dir`` with all of ``trips``."""
    committed.append_attempt(_totals(trips), f"{graph_dir}/graph", {})


def read_graph(spark: SparkSession, graph_dir: str) -> DataFrame:
    """The current graph with its list of files."""
    return committed.read_committed(spark, f"{graph_dir}/graph", T.StructType.fromDDL(GRAPH), [])


def quarantine(spark: SparkSession, graph_dir: str) -> DataFrame:
    """All lines of the added files that aren't valid trips, with their text and the reason."""
    rows = committed.read_committed(spark, f"{graph_dir}/quarantine", T.StructType.fromDDL(QUARANTINE), ["delivery"])
    return rows.select(*trip_csv.QUARANTINE_COLUMNS)


def add_files(lines: DataFrame, lookup: ZoneLookup, graph_dir: str) -> DataFrame:
    """Add the CSV files in ``lines`` that the graph lacks; return every route with new trips.

    Columns: ``month, src, dst, trips_before, trips_after, avg_fare_before, avg_fare_after``.
    """
    spark = lines.sparkSession
    before = read_graph(spark, graph_dir)
    routes, files = before.where("file_name IS NULL"), before.where("file_name IS NOT NULL").select("file_name")
    arrived = lines.join(files, "file_name", "left_anti")
    parsed = trip_csv.parse_lines(arrived)
    path = fresh_dir(spark, "delivered_trips")
    parsed.write.parquet(path)
    parsed = spark.read.schema(parsed.schema).parquet(path)

    # The same number until the new graph is current, so a repeated delivery replaces its lines.
    delivery = spark.read.parquet(f"{graph_dir}/graph/{committed.COMMITS}").count()
    committed.append_attempt(trip_csv.quarantined(parsed), f"{graph_dir}/quarantine", {"delivery": delivery})
    new = _totals(trip_csv.trip_rows(parsed))
    merged = routes.unionByName(new).groupBy("file_name", *KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])
    names = files.unionByName(arrived.select("file_name").distinct())
    committed.append_attempt(merged.unionByName(names, allowMissingColumns=True), f"{graph_dir}/graph", {})

    both = routes.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    named = label_names(both, lookup)
    old = {m: F.sum(F.when(~F.col("is_new"), F.col(m))) for m in MEASURES}
    return named.groupBy("month", F.col("pu_zone").alias("src"), F.col("do_zone").alias("dst")).agg(
        F.coalesce(old["trips"], F.lit(0)).alias("trips_before"),
        F.sum("trips").alias("trips_after"),
        F.try_divide(old["fare_sum"], old["fare_n"]).alias("avg_fare_before"),
        F.try_divide(F.sum("fare_sum"), F.sum("fare_n")).alias("avg_fare_after"),
    ).where("trips_after > trips_before")


def route_graph_changes(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Bring the stored graph up to date with the incoming trip files, and list every route that changed.

    Without the folder of a stored graph, one is started from the trips table first.
    """
    trips, lookup = inputs(spark, data_dir)
    if graph_dir is None:
        graph_dir = fresh_dir(spark, "route_graph")
        store_graph(trips, graph_dir)
    return add_files(read_csv_lines(spark, table_path(data_dir, CSV_LINES)), lookup, graph_dir)
