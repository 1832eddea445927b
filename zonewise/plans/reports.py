"""Report jobs over a data folder holding ``taxi_trips`` and ``taxi_zones``.

Each job validates the zone lookup, builds its report lazily from the
operators, writes it as header CSV into a fresh folder under the session's
work root (or ``out_dir``), and returns the report read back with declared
types, so what callers see is what was written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions.tiers import HIGH_VOLUME, LOW_VOLUME
from zonewise.operators import demand, graph, ranking, routes
from zonewise.operators.enrich import ZoneLookup, check_zones
from zonewise.session import fresh_dir
from zonewise.sources import reports as rep
from zonewise.sources.tables import load
from zonewise.sources.trip_csv import TRIPS_KIND
from zonewise.sources.trip_files import read_trip_files, read_zones_csv


def inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ZoneLookup]:
    """Trips with their month, and the checked zone lookup."""
    trips, zones = load(spark, data_dir)
    return trips, check_zones(zones)


def _target(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or fresh_dir(spark, "reports", name)


def route_graph_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trips and mean total fare per month and directed pair of zone names."""
    trips, lookup = inputs(spark, data_dir)
    df = routes.route_stats(trips, lookup)
    path = rep.write_report(df, _target(spark, out_dir, "route_graph"), ["month", F.desc("trips"), "src", "dst"])
    return rep.read_report(spark, path, rep.ROUTE_GRAPH)


def route_graph_from_files(
    spark: SparkSession, trip_files: Mapping[int, str | Sequence[str]], zones_file: str, out_dir: str | None = None
) -> DataFrame:
    """The route graph straight from monthly trip CSV files, given by month, and the zone CSV.

    Rows that don't parse are left out; ``read_trip_files`` lists them with the reason. The parsed
    rows are stored first, which keeps the parsing out of the report's plan.
    """
    parsed, stored = read_trip_files(spark, trip_files), fresh_dir(spark, "parsed_trips")
    parsed.write.parquet(stored)
    trips = spark.read.schema(parsed.schema).parquet(stored).where(F.col("kind") == TRIPS_KIND)
    df = routes.route_stats(trips, check_zones(read_zones_csv(spark, zones_file)))
    path = rep.write_report(df, _target(spark, out_dir, "route_graph_files"), ["month", F.desc("trips"), "src", "dst"])
    return rep.read_report(spark, path, rep.ROUTE_GRAPH)


def busiest_routes_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 50, high: int = HIGH_VOLUME, low: int = LOW_VOLUME
) -> DataFrame:
    """Top routes between known zones per month with tier, one CSV per month."""
    trips, lookup = inputs(spark, data_dir)
    df = routes.top_routes(routes.route_metrics(trips, lookup), k=k, known_only=True, high=high, low=low)
    path = rep.write_report_by_month(df, _target(spark, out_dir, "busiest_routes"), ["rank"])
    return rep.read_report(spark, path, rep.TOP_ROUTES)


def zone_pickups_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pickups per zone name and month, every month busiest first."""
    trips, lookup = inputs(spark, data_dir)
    ranked = demand.rank_by_volume(demand.zone_pickups(trips, lookup))
    df = ranked.select("pu_zone", "month", "trips", "rank")
    path = rep.write_report(df, _target(spark, out_dir, "zone_pickups"), ["month", "rank"])
    return rep.read_report(spark, path, rep.ZONE_PICKUPS)


def best_pickup_zones_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 20) -> DataFrame:
    """Top pickup zones per month, one CSV per month."""
    trips, lookup = inputs(spark, data_dir)
    df = demand.top_zones(demand.zone_pickups(trips, lookup), k)
    path = rep.write_report_by_month(df, _target(spark, out_dir, "best_pickup_zones"), ["rank"])
    return rep.read_report(spark, path, rep.TOP_ZONES)


def daypart_pickups_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pickups per time of day, zone and month, busiest first within each month."""
    trips, lookup = inputs(spark, data_dir)
    ranked = demand.rank_by_volume(demand.daypart_pickups(trips, lookup), tie_keys=["daypart"])
    df = ranked.select("daypart", "pu_zone", "month", "trips", "rank")
    path = rep.write_report(df, _target(spark, out_dir, "daypart_pickups"), ["month", "rank"])
    return rep.read_report(spark, path, rep.DAYPART_PICKUPS)


def top_daypart_zones_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Top pickup zones for each month and time of day."""
    trips, lookup = inputs(spark, data_dir)
    df = demand.top_zones_by_daypart(demand.daypart_pickups(trips, lookup), k)
    path = rep.write_report(df, _target(spark, out_dir, "top_daypart_zones"), ["month", "daypart", "rank"])
    return rep.read_report(spark, path, rep.TOP_DAYPART_ZONES)


def longest_trips_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The longest individual trips of each month, months appended in order."""
    trips, lookup = inputs(spark, data_dir)
    df = ranking.longest_trips(trips, lookup, k)
    path = rep.write_report(df, _target(spark, out_dir, "longest_trips"), ["month", "rank"])
    return rep.read_report(spark, path, rep.LONGEST_TRIPS)


def priciest_trips_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The most expensive individual trips of each month, months appended in order."""
    trips, lookup = inputs(spark, data_dir)
    df = ranking.priciest_trips(trips, lookup, k)
    path = rep.write_report(df, _target(spark, out_dir, "priciest_trips"), ["month", "rank"])
    return rep.read_report(spark, path, rep.PRICIEST_TRIPS)


def zone_vertices_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, month: int = 1) -> DataFrame:
    """Zone names at either end of a trip in one month."""
    trips, lookup = inputs(spark, data_dir)
    df = graph.zone_vertices(trips, lookup, month)
    path = rep.write_report(df, _target(spark, out_dir, "zone_vertices"), [F.asc_nulls_last("zone")])
    return rep.read_report(spark, path, rep.ZONE_VERTICES)


def route_edges_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, month: int = 1) -> DataFrame:
    """Weighted edges between zone names in one month."""
    trips, lookup = inputs(spark, data_dir)
    df = graph.route_edges(trips, lookup, month)
    path = rep.write_report(df, _target(spark, out_dir, "route_edges"), [F.desc("weight"), "src", "dst"])
    return rep.read_report(spark, path, rep.ROUTE_EDGES)


def report_read_back(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 50) -> DataFrame:
    """Write the per-month busiest-routes reports, then read all month files back with declared types."""
    return busiest_routes_report(spark, data_dir, out_dir, k)
