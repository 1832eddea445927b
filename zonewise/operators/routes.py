"""Route aggregates: trips, mean total fare and longest distance per month and
directed pair of zones.

Trips are first aggregated on the integer key (month, pickup id, drop-off id).
That partial aggregate runs map-side, so a zone holding a large share of all
pickups is collapsed before any shuffle, and its output is bounded by the
number of id pairs, not by the number of trips. Names are attached to that
small table and the pairs re-aggregated by name, which merges ids sharing a
name. Means are carried as sum and count so they re-aggregate exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.functions.tiers import HIGH_VOLUME, LOW_VOLUME, volume_tier
from zonewise.operators.enrich import ZoneLookup, label_names
from zonewise.operators.ranking import top_k

# Zone names that stand for an unknown location in the lookup.
UNKNOWN_ZONES = ("NV", "NA")


def id_route_totals(trips: DataFrame) -> DataFrame:
    """Per month and id pair: trips, fare sum, fare count and longest distance."""
    return trips.groupBy("month", "pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("fare_sum"),
        F.count("total_amount").alias("fare_n"),
        F.max("trip_distance").alias("max_distance"),
    )


def name_routes(id_totals: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Re-aggregate id-pair totals by zone names: ``month, src, dst, trips, avg_fare, max_distance``.

    NULL (an id the lookup lacks) is one name of its own on either side.
    """
    named = label_names(id_totals, lookup)
    return named.groupBy("month", F.col("pu_zone").alias("src"), F.col("do_zone").alias("dst")).agg(
        F.sum("trips").alias("trips"),
        F.try_divide(F.sum("fare_sum"), F.sum("fare_n")).alias("avg_fare"),
        F.max("max_distance").alias("max_distance"),
    )


def route_metrics(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """All route metrics by zone names in one plan."""
    return name_routes(id_route_totals(trips), lookup)


def route_stats_from(metrics: DataFrame) -> DataFrame:
    """The route graph columns of a route metrics table: ``src, dst, trips, month, avg_fare``."""
    return metrics.select("src", "dst", "trips", "month", "avg_fare")


def route_stats(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """The monthly route graph: ``src, dst, trips, month, avg_fare``."""
    return route_stats_from(route_metrics(trips, lookup))


def route_counts(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Trips per month and pair of zone names."""
    return route_metrics(trips, lookup).select("month", "src", "dst", "trips")


def route_avg_fare(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Mean total fare per month and pair of zone names."""
    return route_metrics(trips, lookup).select("month", "src", "dst", "avg_fare")


def route_max_distance(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Longest single trip per month and pair of zone names."""
    return route_metrics(trips, lookup).select("month", "src", "dst", "max_distance")


def route_fare_distance(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Trips, mean total fare and longest distance per month and pair of names."""
    return route_metrics(trips, lookup).select("month", "src", "dst", "trips", "avg_fare", "max_distance")


def join_route_metrics(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left equi-join of two route tables on month and both names.

    A plain equality join: a NULL name matches nothing, so routes with an
    unmatched end keep their left columns and get NULLs from the right.
    """
    return left.join(right, ["month", "src", "dst"], "left")


def metrics_joined(metrics: DataFrame) -> DataFrame:
    """Join a route metrics table's counts with its own mean fares by plain equality."""
    counts = metrics.select("month", "src", "dst", "trips")
    fares = metrics.select("month", "src", "dst", "avg_fare")
    return join_route_metrics(counts, fares).select("month", "src", "dst", "trips", "avg_fare")


def route_metrics_joined(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Trip counts joined with mean fares by plain equality.

    Both sides come from one route aggregate; callers reading large tables
    should pass a stored or checkpointed metrics table to :func:`metrics_joined`
    so the trips are scanned once.
    """
    return metrics_joined(route_metrics(trips, lookup))


def known_routes(routes: DataFrame, unknown: Sequence[str] = UNKNOWN_ZONES) -> DataFrame:
    """Drop routes with a NULL or unknown-zone end."""
    names = list(unknown)
    return routes.where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & ~F.col("src").isin(names) & ~F.col("dst").isin(names)
    )


def route_order() -> list:
    """Busiest first; ties by source then destination name in code-point order, NULL last."""
    return [F.col("trips").desc(), F.col("src").asc_nulls_last(), F.col("dst").asc_nulls_last()]


def top_routes(
    routes: DataFrame,
    k: int = 50,
    known_only: bool = True,
    high: int = HIGH_VOLUME,
    low: int = LOW_VOLUME,
    unknown: Sequence[str] = UNKNOWN_ZONES,
) -> DataFrame:
    """Each month's ``k`` busiest routes with rank and volume tier."""
    base = known_routes(routes, unknown) if known_only else routes
    ranked = top_k(base.select("month", "src", "dst", "trips", "avg_fare"), ["month"], route_order(), k)
    return ranked.select(
        "month", "rank", "src", "dst", "trips", "avg_fare", volume_tier("trips", high, low).alias("tier")
    )


ROUTE_METRICS_SQL = """
SELECT t.source_month AS month, p.zone AS src, d.zone AS dst,
       count(*) AS trips, avg(t.total_amount) AS avg_fare, max(t.trip_distance) AS max_distance
FROM taxi_trips t
LEFT JOIN taxi_zones p ON p.location_id = t.pu_location_id
LEFT JOIN taxi_zones d ON d.location_id = t.do_location_id
GROUP BY 1, 2, 3
"""

ROUTE_GRAPH_SQL = f"SELECT src, dst, trips, month, avg_fare FROM ({ROUTE_METRICS_SQL}) m"
ROUTE_COUNTS_SQL = f"SELECT month, src, dst, trips FROM ({ROUTE_METRICS_SQL}) m"
ROUTE_AVG_FARE_SQL = f"SELECT month, src, dst, avg_fare FROM ({ROUTE_METRICS_SQL}) m"
ROUTE_MAX_DISTANCE_SQL = f"SELECT month, src, dst, max_distance FROM ({ROUTE_METRICS_SQL}) m"
ROUTE_FARE_DISTANCE_SQL = f"SELECT month, src, dst, trips, avg_fare, max_distance FROM ({ROUTE_METRICS_SQL}) m"
ROUTE_METRICS_JOINED_SQL = f"""
SELECT c.month, c.src, c.dst, c.trips, f.avg_fare
FROM (SELECT month, src, dst, trips FROM ({ROUTE_METRICS_SQL}) m) c
LEFT JOIN (SELECT month, src, dst, avg_fare FROM ({ROUTE_METRICS_SQL}) m) f
  ON c.month = f.month AND c.src = f.src AND c.dst = f.dst
"""


def top_routes_sql(k: int = 50, known_only: bool = True, high: int = HIGH_VOLUME, low: int = LOW_VOLUME) -> str:
    """DuckDB SQL that states what :func:`top_routes` returns over the raw tables."""
    where = "WHERE src IS NOT NULL AND dst IS NOT NULL AND src NOT IN ('NV', 'NA') AND dst NOT IN ('NV', 'NA')"
    return f"""
SELECT month, rank, src, dst, trips, avg_fare,
       CASE WHEN trips > {high} THEN 1 WHEN trips >= {low} THEN 2 ELSE 3 END AS tier
FROM (
  SELECT month, src, dst, trips, avg_fare,
         CAST(row_number() OVER (PARTITION BY month
              ORDER BY trips DESC, src ASC NULLS LAST, dst ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({ROUTE_METRICS_SQL}) m
  {where if known_only else ''}) r
WHERE rank <= {k}
"""


BUSIEST_ROUTES_SQL = top_routes_sql()
TOP_ROUTES_UNFILTERED_SQL = top_routes_sql(known_only=False)
