"""Data files for the web pages: one CSV file each, under readable headers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.plans.monthly_run import monthly_reports, stored_cube
from zonewise.plans.reports import inputs
from zonewise.plans.segments import cluster_stats_report
from zonewise.session import fresh_dir
from zonewise.sources import reports as rep

MONTHS = {1: "Jan", 2: "Feb", 3: "Mar", 4: "Apr"}
# Report columns in the order of each page's file, with the headers that the page expects.
BEST_LOCATIONS = {"pu_zone": "PUZone", "month": "month", "trips": "count"}
GRAPH = {"src": "src", "dst": "dst", "trips": "count", "month": "month", "avg_fare": "avg_fare", "tier": "cat"}
BY_TIME = {"daypart": "PUHour", "pu_zone": "PUZone", "month": "month", "trips": "count"}
MAX_DISTANCE = {"pu_zone": "Pick Up Zone", "do_zone": "Drop Off Zone", "max_distance": "Distance", "month": "month"}
MAX_FARE = {"pu_zone": "Pick Up Zone", "do_zone": "Drop Off Zone", "max_fare": "Total Fare", "month": "month"}
CLUSTERS = {
    "cluster": "cluster",
    "avg_fare": "Mean Fare", "avg_distance": "Mean Distance",
    "avg_passenger": "Mean passenger count", "avg_tip": "Mean tip amount",
    "var_fare": "Variance Fare", "var_distance": "Variance Distance",
    "var_passenger": "Variance passenger count", "var_tip": "Variance tip amount",
}
# Columns whose sum describes a file.
MEASURES = ("count", "Distance", "Total Fare")


def _summary(spark: SparkSession, name: str, path: str) -> DataFrame:
    found = rep.read_single_file(spark, path)
    measure = next((c for c in found.columns if c in MEASURES), None)
    total = F.sum(F.col(f"`{measure}`").cast("double")) if measure else F.lit(None).cast("double")
    return found.agg(F.count(F.lit(1)).alias("lines"), total.alias("total")).select(
        F.lit(name).alias("file"), F.array(*[F.lit(c) for c in found.columns]).alias("header"), "lines", "total"
    )


def publish_site_data(spark: SparkSession, data_dir: str, out_dir: str | None = None, concurrent_files: int = 4) -> DataFrame:
    """Write the pages' files to ``out_dir`` and return ``file, header, lines, total`` as read back from them."""
    trips, lookup = inputs(spark, data_dir)
    trips = trips.where(F.col("month").isin(list(MONTHS)))
    root = out_dir or fresh_dir(spark, "site_data")
    found = monthly_reports(stored_cube(trips, fresh_dir(spark, "site_work")), trips, lookup)
    reports = {name: spec[0] for name, spec in found.items()}
    files = {
        "ByTime.csv": (reports["top_daypart_zones"], BY_TIME, ["month", "daypart", "rank"]),
        "Max_distance.csv": (reports["longest_trips"], MAX_DISTANCE, ["month", "rank"]),
        "Max_fare.csv": (reports["priciest_trips"], MAX_FARE, ["month", "rank"]),
        "Cluster_stat_jan.csv": (cluster_stats_report(spark, data_dir), CLUSTERS, ["cluster"]),
    }
    for month, short in MONTHS.items():
        for name, report, headers in (("BestLocs", "best_pickup_zones", BEST_LOCATIONS), ("Graph", "busiest_routes", GRAPH)):
            files[f"{name}{short}.csv"] = (reports[report].where(F.col("month") == month), headers, ["rank"])

    def publish(name: str) -> DataFrame:
        rows, headers, order = files[name]
        return _summary(spark, name, rep.write_single_file(rows, root, name, headers, order))

    with ThreadPoolExecutor(max_workers=max(1, concurrent_files)) as pool:
        return reduce(DataFrame.unionByName, pool.map(publish, files))
