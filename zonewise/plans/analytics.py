"""Jobs that return an analysis table without writing a report.

Each takes the session and a data folder holding ``taxi_trips`` and
``taxi_zones`` and returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewise.functions.tiers import HIGH_VOLUME, LOW_VOLUME
from zonewise.operators import demand, flows, graph, routes
from zonewise.operators.enrich import enrich_trips
from zonewise.plans.reports import inputs
from zonewise.session import work_root
from zonewise.sources.tables import TRIPS, read_trips, table_path


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, TRIPS))


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip labelled at both ends, in the analysis schema."""
    trips, lookup = inputs(spark, data_dir)
    return enrich_trips(trips, lookup)


def route_fare_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean total fare and longest distance per month and pair of names."""
    trips, lookup = inputs(spark, data_dir)
    return routes.route_fare_distance(trips, lookup)


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month and pair of names."""
    trips, lookup = inputs(spark, data_dir)
    return routes.route_counts(trips, lookup)


def route_avg_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total fare per month and pair of names."""
    trips, lookup = inputs(spark, data_dir)
    return routes.route_avg_fare(trips, lookup)


def hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per month, pickup hour and zone name."""
    trips, lookup = inputs(spark, data_dir)
    return demand.hourly_pickups(trips, lookup)


def route_max_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest trip per month and pair of names."""
    trips, lookup = inputs(spark, data_dir)
    return routes.route_max_distance(trips, lookup)


def route_metrics_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route counts left-joined with route mean fares by plain equality.

    The route metrics (bounded by month and name pairs) are checkpointed once,
    so both sides of the join read them instead of scanning the trips twice.
    """
    trips, lookup = inputs(spark, data_dir)
    work_root(spark)
    return routes.metrics_joined(routes.route_metrics(trips, lookup).checkpoint())


def top_routes_unfiltered(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Top routes per month with unknown and unmatched zones kept."""
    trips, lookup = inputs(spark, data_dir)
    return routes.top_routes(routes.route_metrics(trips, lookup), k=k, known_only=False)


def known_top_routes(
    spark: SparkSession, data_dir: str, k: int = 50, high: int = HIGH_VOLUME, low: int = LOW_VOLUME
) -> DataFrame:
    """Top routes per month between known zones, the input of the chord chart.

    The result (at most ``k`` rows per month) is checkpointed into the shared
    checkpoint folder: the chord structures read it several times with
    different columns, and the checkpoint keeps them from recomputing the
    route aggregation once per reader.
    """
    trips, lookup = inputs(spark, data_dir)
    work_root(spark)
    return routes.top_routes(routes.route_metrics(trips, lookup), k=k, known_only=True, high=high, low=low).checkpoint()


def vertex_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chord-chart index of the zones of each month's top routes."""
    return flows.vertex_index(known_top_routes(spark, data_dir))


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow matrix of the top routes, rows by destination."""
    return flows.od_matrix(known_top_routes(spark, data_dir))


def od_matrix_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow matrix of the top routes, rows by source."""
    return flows.od_matrix(known_top_routes(spark, data_dir), transpose=True)


def zone_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound and outbound top-route trips per zone."""
    return flows.zone_flow(known_top_routes(spark, data_dir))


def zone_tier(spark: SparkSession, data_dir: str, high: int = HIGH_VOLUME, low: int = LOW_VOLUME) -> DataFrame:
    """Arc colour tier per zone of the top routes; ``high`` and ``low`` bound the tiers."""
    return flows.zone_tier(known_top_routes(spark, data_dir, high=high, low=low))


def two_way_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both directions between zones of the top routes."""
    return flows.two_way_flows(known_top_routes(spark, data_dir))


def chord_chart_data(
    spark: SparkSession, data_dir: str, label_threshold: int = flows.LABEL_INBOUND_TRIPS
) -> DataFrame:
    """Everything the chord chart draws per zone and month."""
    return flows.chord_chart_data(known_top_routes(spark, data_dir), label_threshold)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: id vertices, trip edges, distinct edges, source rows."""
    return graph.graph_summary(_trips(spark, data_dir))


def trip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One id edge per trip."""
    return graph.trip_edges(_trips(spark, data_dir))


def weighted_edges_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month and id pair."""
    return graph.weighted_edges_by_id(_trips(spark, data_dir))


def vertices_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ids used per month."""
    return graph.vertices_by_id(_trips(spark, data_dir))


def labelled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id edges with both zone names."""
    trips, lookup = inputs(spark, data_dir)
    return graph.labelled_edges(trips, lookup)


def endpoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct origin, destination and vertex names per month."""
    trips, lookup = inputs(spark, data_dir)
    return graph.endpoint_counts(trips, lookup)


def pickup_slice(spark: SparkSession, data_dir: str, month: int = 1, daypart: str = "morning") -> DataFrame:
    """Pickups per zone in one month and time of day."""
    trips, lookup = inputs(spark, data_dir)
    return demand.pickup_slice(trips, lookup, month, daypart)


def slice_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak zone count per month and time of day."""
    trips, lookup = inputs(spark, data_dir)
    return demand.slice_peak(demand.daypart_pickups(trips, lookup))


def major_zones_flag(spark: SparkSession, data_dir: str, threshold: int = demand.MAJOR_ZONE_PICKUPS) -> DataFrame:
    """Monthly pickups per zone with the major-zone flag."""
    trips, lookup = inputs(spark, data_dir)
    return demand.flag_major(demand.zone_pickups(trips, lookup), threshold).select("month", "pu_zone", "trips", "major")


def zone_share(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top zones with their share of the month's top pickups."""
    trips, lookup = inputs(spark, data_dir)
    return demand.zone_share(demand.top_zones(demand.zone_pickups(trips, lookup), k))


def bubble_chart_data(
    spark: SparkSession, data_dir: str, k: int = 20, threshold: int = demand.MAJOR_ZONE_PICKUPS
) -> DataFrame:
    """Top zones with share and major flag, as the bubble chart draws them."""
    trips, lookup = inputs(spark, data_dir)
    return demand.bubble_chart_data(demand.top_zones(demand.zone_pickups(trips, lookup), k), threshold)


def daypart_chart_data(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top zones per time of day with bar heights."""
    trips, lookup = inputs(spark, data_dir)
    return demand.daypart_chart_data(demand.top_zones_by_daypart(demand.daypart_pickups(trips, lookup), k))


def leaderboard_wide(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The four monthly leaderboards side by side."""
    trips, lookup = inputs(spark, data_dir)
    return demand.leaderboard_wide(demand.top_zones(demand.zone_pickups(trips, lookup), k))
