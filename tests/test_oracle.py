"""Every query with a checking SQL statement returns the same rows as DuckDB
running that statement over the same Parquet tables, on the regular data and
on the copy with nulls, repeated rows and repeated keys."""

import pytest

from tests.compare import diff, duckdb_rows
from zonewise.operators import demand, enrich, fleet, flows, graph, ranking, routes, travel_times
from zonewise.plans import analytics, month_store, planning, reports
from zonewise.streaming import jobs as streams

CASES = {
    "trips_enriched": (analytics.trips_enriched, enrich.ENRICHED_TRIPS_SQL),
    "route_graph_report": (reports.route_graph_report, routes.ROUTE_GRAPH_SQL),
    "busiest_routes_report": (reports.busiest_routes_report, routes.BUSIEST_ROUTES_SQL),
    "zone_pickups_report": (reports.zone_pickups_report, demand.ZONE_PICKUPS_REPORT_SQL),
    "best_pickup_zones_report": (reports.best_pickup_zones_report, demand.TOP_ZONES_SQL),
    "daypart_pickups_report": (reports.daypart_pickups_report, demand.DAYPART_PICKUPS_REPORT_SQL),
    "top_daypart_zones_report": (reports.top_daypart_zones_report, demand.TOP_DAYPART_ZONES_SQL),
    "longest_trips_report": (reports.longest_trips_report, ranking.LONGEST_TRIPS_SQL),
    "priciest_trips_report": (reports.priciest_trips_report, ranking.PRICIEST_TRIPS_SQL),
    "zone_vertices_report": (reports.zone_vertices_report, graph.ZONE_VERTICES_SQL),
    "route_edges_report": (reports.route_edges_report, graph.ROUTE_EDGES_SQL),
    "report_read_back": (reports.report_read_back, routes.BUSIEST_ROUTES_SQL),
    "route_fare_distance": (analytics.route_fare_distance, routes.ROUTE_FARE_DISTANCE_SQL),
    "route_counts": (analytics.route_counts, routes.ROUTE_COUNTS_SQL),
    "route_avg_fare": (analytics.route_avg_fare, routes.ROUTE_AVG_FARE_SQL),
    "hourly_pickups": (analytics.hourly_pickups, demand.HOURLY_PICKUPS_SQL),
    "route_max_distance": (analytics.route_max_distance, routes.ROUTE_MAX_DISTANCE_SQL),
    "route_metrics_joined": (analytics.route_metrics_joined, routes.ROUTE_METRICS_JOINED_SQL),
    "top_routes_unfiltered": (analytics.top_routes_unfiltered, routes.TOP_ROUTES_UNFILTERED_SQL),
    "vertex_index": (analytics.vertex_index, flows.VERTEX_INDEX_SQL),
    "od_matrix": (analytics.od_matrix, flows.OD_MATRIX_SQL),
    "od_matrix_transposed": (analytics.od_matrix_transposed, flows.OD_MATRIX_TRANSPOSED_SQL),
    "zone_flow": (analytics.zone_flow, flows.ZONE_FLOW_SQL),
    "zone_tier": (analytics.zone_tier, flows.ZONE_TIER_SQL),
    "two_way_flows": (analytics.two_way_flows, flows.TWO_WAY_FLOWS_SQL),
    "chord_chart_data": (analytics.chord_chart_data, flows.CHORD_CHART_SQL),
    "graph_summary": (analytics.graph_summary, graph.GRAPH_SUMMARY_SQL),
    "trip_edges": (analytics.trip_edges, graph.TRIP_EDGES_SQL),
    "weighted_edges_by_id": (analytics.weighted_edges_by_id, graph.WEIGHTED_EDGES_BY_ID_SQL),
    "vertices_by_id": (analytics.vertices_by_id, graph.VERTICES_BY_ID_SQL),
    "labelled_edges": (analytics.labelled_edges, graph.LABELLED_EDGES_SQL),
    "endpoint_counts": (analytics.endpoint_counts, graph.ENDPOINT_COUNTS_SQL),
    "pickup_slice": (analytics.pickup_slice, demand.PICKUP_SLICE_SQL),
    "slice_peak": (analytics.slice_peak, demand.SLICE_PEAK_SQL),
    "major_zones_flag": (analytics.major_zones_flag, demand.MAJOR_ZONES_SQL),
    "zone_share": (analytics.zone_share, demand.ZONE_SHARE_SQL),
    "bubble_chart_data": (analytics.bubble_chart_data, demand.BUBBLE_CHART_SQL),
    "daypart_chart_data": (analytics.daypart_chart_data, demand.DAYPART_CHART_SQL),
    "leaderboard_wide": (analytics.leaderboard_wide, demand.LEADERBOARD_WIDE_SQL),
    "month_append_upsert": (month_store.month_append_upsert, routes.ROUTE_GRAPH_SQL),
    "fleet_in_use": (planning.fleet_in_use, fleet.FLEET_IN_USE_SQL),
    "route_travel_times": (planning.route_travel_times, travel_times.ROUTE_TRAVEL_TIMES_SQL),
    "streaming_zone_pickups": (streams.streaming_zone_pickups, demand.PICKUPS_SQL),
    "streaming_hourly_pickups": (streams.streaming_hourly_pickups, streams.HOURLY_PICKUPS_SQL),
    "streaming_route_stats": (streams.streaming_route_stats, routes.ROUTE_GRAPH_SQL),
    "streaming_daypart_pickups": (streams.streaming_daypart_pickups, demand.DAYPART_PICKUPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_checking_sql(spark, sf001, name):
    job, sql = CASES[name]
    got = job(spark, sf001).toPandas()
    assert diff(got, duckdb_rows(sql, sf001)) is None


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_checking_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    got = job(spark, odd).toPandas()
    assert diff(got, duckdb_rows(sql, odd)) is None
