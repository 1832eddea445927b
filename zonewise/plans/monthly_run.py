"""The whole batch run: every monthly report, the January graph files and the
cluster profile, from one read of the zone lookup and as few passes over the
trips as the outputs allow.

All aggregate reports come from one route cube: trips, fare sum, fare count
and longest distance per (month, daypart, pickup id, drop-off id). The cube
is built in a single scan with a map-side partial aggregate, so its size is
bounded by months x dayparts x id pairs whatever the number of trips. It is
written to the run folder and read back, which cuts the lineage: every report
after it reads the small cube, not the trips. The two top-trip lists need
individual trips and share two narrow scans (a floor aggregate and a filtered
pass, see ``ranking.top_trip_lists``); the clustering reads January only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.operators import clustering as km
from zonewise.operators import demand, ranking, routes
from zonewise.operators.enrich import ZoneLookup, check_zones
from zonewise.plans.ingest import ingest_lines
from zonewise.plans.reports import inputs
from zonewise.plans.segments import fit_month
from zonewise.session import fresh_dir
from zonewise.sources import reports as rep
from zonewise.sources.trip_files import read_zones_csv

GRAPH_MONTH = 1


def route_cube(trips: DataFrame) -> DataFrame:
    """Trip totals per month, daypart and id pair."""
    return demand.with_daypart(trips).groupBy("month", "daypart", "pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("fare_sum"),
        F.count("total_amount").alias("fare_n"),
        F.max("trip_distance").alias("max_distance"),
    )


def stored_cube(trips: DataFrame, root: str) -> DataFrame:
    """The route cube written below ``root`` and read back."""
    path = f"{root}/work/route_cube"
    route_cube(trips).write.parquet(path)
    return trips.sparkSession.read.parquet(path)


def _id_totals(cube: DataFrame) -> DataFrame:
    return cube.groupBy("month", "pu_location_id", "do_location_id").agg(
        F.sum("trips").alias("trips"), F.sum("fare_sum").alias("fare_sum"),
        F.sum("fare_n").alias("fare_n"), F.max("max_distance").alias("max_distance"),
    )


def monthly_reports(cube: DataFrame, trips: DataFrame, lookup: ZoneLookup) -> dict[str, tuple[DataFrame, str, list, bool]]:
    """Every report of the run: name -> (rows, declared schema, sort order, one file per month)."""
    metrics = routes.name_routes(_id_totals(cube), lookup)
    zone_counts = demand.pickup_counts(cube, lookup, weight="trips")
    daypart_counts = demand.pickup_counts(cube, lookup, ["daypart"], weight="trips")
    january = metrics.where(F.col("month") == F.lit(GRAPH_MONTH))
    longest, priciest = ranking.top_trip_lists(trips, lookup)
    return {
        "route_graph": (routes.route_stats_from(metrics), rep.ROUTE_GRAPH, ["month", F.desc("trips"), "src", "dst"], False),
        "busiest_routes": (routes.top_routes(metrics), rep.TOP_ROUTES, ["rank"], True),
        "zone_pickups": (
            demand.rank_by_volume(zone_counts).select("pu_zone", "month", "trips", "rank"),
            rep.ZONE_PICKUPS, ["month", "rank"], False,
        ),
        "best_pickup_zones": (demand.top_zones(zone_counts), rep.TOP_ZONES, ["rank"], True),
        "daypart_pickups": (
            demand.rank_by_volume(daypart_counts, tie_keys=["daypart"]).select("daypart", "pu_zone", "month", "trips", "rank"),
            rep.DAYPART_PICKUPS, ["month", "rank"], False,
        ),
        "top_daypart_zones": (demand.top_zones_by_daypart(daypart_counts), rep.TOP_DAYPART_ZONES, ["month", "daypart", "rank"], False),
        "longest_trips": (longest, rep.LONGEST_TRIPS, ["month", "rank"], False),
        "priciest_trips": (priciest, rep.PRICIEST_TRIPS, ["month", "rank"], False),
        "zone_vertices": (
            january.select(F.explode(F.array("src", "dst")).alias("zone")).distinct(),
            rep.ZONE_VERTICES, [F.asc_nulls_last("zone")], False,
        ),
        "route_edges": (
            january.select("src", "dst", F.col("trips").alias("weight")),
            rep.ROUTE_EDGES, [F.desc("weight"), "src", "dst"], False,
        ),
    }


def _write(spark: SparkSession, path: str, df: DataFrame, schema: str, order: list, by_month: bool) -> int:
    """Write one report and count the rows it reads back."""
    (rep.write_report_by_month if by_month else rep.write_report)(df, path, order)
    return rep.read_report(spark, path, schema).count()


def _cluster_report(spark: SparkSession, trips: DataFrame, path: str) -> int:
    model, features = fit_month(trips)
    profile = km.cluster_profile(km.assign_segments(model, features)).select(
        "cluster", "avg_fare", "avg_distance", "avg_passenger", "avg_tip",
        "var_fare", "var_distance", "var_passenger", "var_tip",
    )
    rep.write_report(profile, path, ["cluster"])
    return rep.read_report(spark, path, rep.CLUSTER_PROFILE).count()


def monthly_reports_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, concurrent_reports: int = 4) -> DataFrame:
    """Write every report under ``out_dir`` (a fresh work folder by default); return ``report, path, rows``.

    The reports are independent once the cube is stored, so up to
    ``concurrent_reports`` of them are submitted at a time and share the
    cluster instead of queueing behind each other's small final stages.
    """
    trips, lookup = inputs(spark, data_dir)
    root = out_dir or fresh_dir(spark, "monthly_run")
    listed = monthly_reports(stored_cube(trips, root), trips, lookup)
    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        futures = {name: pool.submit(_write, spark, f"{root}/{name}", *spec) for name, spec in listed.items()}
        futures["cluster_stats"] = pool.submit(_cluster_report, spark, trips, f"{root}/cluster_stats")
        written = [(name, f"{root}/{name}", future.result()) for name, future in futures.items()]
    return spark.createDataFrame(written, "report string, path string, rows bigint")


# Reports that an incoming feed is turned into.
FEED_REPORTS = ("route_graph", "longest_trips", "priciest_trips", "daypart_pickups", "zone_pickups")


def feed_reports(
    spark: SparkSession, lines: DataFrame, zones_file: str, out_dir: str | None = None, concurrent_reports: int = 4
) -> DataFrame:
    """From the lines of trip CSV files and the zone CSV to the monthly reports; returns the route graph.

    Below ``out_dir``, ``trips`` holds the parsed trips and the invalid lines with their reasons;
    every report has a folder of its name.
    """
    root = out_dir or fresh_dir(spark, "feed_reports")
    trips, _ = ingest_lines(spark, lines, f"{root}/trips")
    listed = monthly_reports(stored_cube(trips, root), trips, check_zones(read_zones_csv(spark, zones_file)))
    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        list(pool.map(lambda name: _write(spark, f"{root}/{name}", *listed[name]), FEED_REPORTS))
    return rep.read_report(spark, f"{root}/route_graph", rep.ROUTE_GRAPH)
