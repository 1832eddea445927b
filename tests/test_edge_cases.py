"""Operators on a nine-trip table whose answers were worked out by hand:
hour boundaries, ties, NULLs, an id the lookup lacks, two ids sharing a name,
the literal 'NV'/'NA' zones, a trip outside its file's month and a NULL time."""

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EXPECTED_DAYPART, trips_df, zones_df
from zonewise.functions import volume_tier
from zonewise.operators import clustering, demand, flows, graph, ranking, routes
from zonewise.operators.enrich import check_zones, enrich_trips


@pytest.fixture(scope="module")
def trips(spark):
    return trips_df(spark)


@pytest.fixture(scope="module")
def lookup(spark):
    return check_zones(zones_df(spark))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_dayparts_follow_hour_boundaries(trips):
    got = {r["record_id"]: r["daypart"] for r in demand.with_daypart(trips).collect()}
    assert got == EXPECTED_DAYPART


def test_enrichment_keeps_rows_and_splits_times(trips, lookup):
    out = enrich_trips(trips, lookup)
    assert out.count() == 9
    first = out.where(F.col("pu_location_id") == 7).first()
    assert first["pu_zone"] is None and first["pu_zone_id"] is None and first["do_zone"] == "Alpha"
    midnight = out.where((F.col("pu_location_id") == 1) & (F.col("do_location_id") == 2)).first()
    assert midnight["pu_time"] == "00:00:00" and str(midnight["pu_date"]) == "2017-01-05"
    no_time = out.where(F.col("month") == 2).first()
    assert no_time["pu_time"] is None and no_time["pu_date"] is None
    late = out.where((F.col("pu_location_id") == 1) & (F.col("do_location_id") == 1)).first()
    assert late["month"] == 1 and str(late["pu_date"]) == "2016-12-31"


def test_repeated_location_id_is_rejected(spark):
    zones = zones_df(spark).unionByName(zones_df(spark).limit(1))
    with pytest.raises(ValueError):
        check_zones(zones)


def test_route_stats_merge_shared_names_and_keep_null(trips, lookup):
    got = rows(routes.route_stats(trips, lookup).where("month = 1"), "src", "dst", "trips", "avg_fare")
    assert got == sorted(
        [("Alpha", "Beta", 2, 15.0), ("NV", "NV", 2, 5.0), ("Beta", "Alpha", 1, 20.0),
         ("Alpha", "NA", 1, 300.0), (None, "Alpha", 1, 12.0), ("Alpha", "Alpha", 1, None)],
        key=repr,
    )


def test_joined_metrics_lose_mean_of_null_named_routes(trips, lookup):
    got = {(r["src"], r["dst"]): r["avg_fare"] for r in routes.route_metrics_joined(trips, lookup).where("month = 1").collect()}
    assert got[(None, "Alpha")] is None
    assert got[("Alpha", "Beta")] == 15.0


def test_zone_pickups(trips, lookup):
    got = rows(demand.zone_pickups(trips, lookup).where("month = 1"), "pu_zone", "trips")
    assert got == sorted([("Alpha", 4), ("NV", 2), ("Beta", 1), (None, 1)], key=repr)


def test_longest_trips_rank_ties_and_nulls(trips, lookup):
    got = ranking.longest_trips(trips, lookup, k=3).where("month = 1").orderBy("rank").collect()
    assert [(r["pu_zone"], r["do_zone"], r["max_distance"]) for r in got] == [
        ("Alpha", "NA", 90.0), (None, "Alpha", 3.0), ("Alpha", "Beta", 2.0)]
    everything = ranking.longest_trips(trips, lookup, k=10).where("month = 1").orderBy("rank").collect()
    assert everything[-1]["max_distance"] is None and len(everything) == 8


def test_top_routes_drop_unknown_and_break_ties_by_name(trips, lookup):
    top = routes.top_routes(routes.route_metrics(trips, lookup), k=50)
    got = [(r["rank"], r["src"], r["dst"], r["trips"], r["tier"]) for r in top.where("month = 1").orderBy("rank").collect()]
    assert got == [(1, "Alpha", "Beta", 2, 3), (2, "Alpha", "Alpha", 1, 3), (3, "Beta", "Alpha", 1, 3)]


def test_chord_structures(trips, lookup):
    top = routes.top_routes(routes.route_metrics(trips, lookup), k=50).where("month = 1")
    assert rows(flows.vertex_index(top), "zone", "vertex_index") == [("Alpha", 0), ("Beta", 1)]
    assert rows(flows.zone_flow(top), "zone", "inbound_trips", "outbound_trips") == [("Alpha", 2, 3), ("Beta", 2, 1)]
    assert rows(flows.zone_tier(top), "zone", "tier") == [("Alpha", 3), ("Beta", 3)]
    assert rows(flows.od_matrix(top), "row_idx", "col_idx", "trips") == [(0, 0, 1), (0, 1, 1), (1, 0, 2), (1, 1, 0)]
    assert rows(flows.od_matrix(top, transpose=True), "row_idx", "col_idx", "trips") == [(0, 0, 1), (0, 1, 2), (1, 0, 1), (1, 1, 0)]
    assert rows(flows.two_way_flows(top), "zone_a", "zone_b", "a_to_b", "b_to_a", "heavier_src", "heavier_dst") == [
        ("Alpha", "Alpha", 1, 0, "Alpha", "Alpha"), ("Alpha", "Beta", 2, 1, "Alpha", "Beta")]


def test_vertex_sets(trips, lookup):
    by_name = graph.zone_vertices(trips, lookup, month=1)
    assert rows(by_name, "zone") == sorted([("Alpha",), ("Beta",), ("NA",), ("NV",), (None,)], key=repr)
    by_id = graph.vertices_by_id(trips).where("month = 1")
    assert sorted(r["location_id"] for r in by_id.collect()) == [1, 2, 3, 7, 8, 9]


def test_graph_counts(trips, lookup):
    counts = graph.endpoint_counts(trips, lookup).where("month = 1").first()
    assert (counts["origins"], counts["destinations"], counts["role_total"], counts["vertices"]) == (4, 4, 8, 5)
    summary = graph.graph_summary(trips).where("month = 1").first()
    assert (summary["vertices"], summary["edges"], summary["distinct_edges"], summary["source_rows"]) == (6, 8, 7, 8)


def test_volume_tier_boundaries(spark):
    df = spark.createDataFrame([(19999,), (20000,), (40000,), (40001,)], "trips long")
    got = [r[0] for r in df.select(volume_tier("trips")).collect()]
    assert got == [3, 2, 2, 1]


def test_profile_uses_sample_variance(spark):
    df = spark.createDataFrame(
        [(1, 625901.6, 0.0, 2, 0.0), (1, 538580.0, 0.0, 2, 0.0), (2, 10.0, 1.0, 1, 1.0)],
        "cluster int, total_amount double, trip_distance double, passenger_count int, tip_amount double",
    )
    prof = {r["cluster"]: r for r in clustering.cluster_profile(df).collect()}
    assert prof[1]["avg_fare"] == pytest.approx(582240.8)
    assert prof[1]["var_fare"] == pytest.approx(3812530913.28)
    assert prof[2]["var_fare"] is None and prof[2]["trips"] == 1


def test_slice_and_peak(trips, lookup):
    got = rows(demand.pickup_slice(trips, lookup, 1, "afternoon"), "pu_zone", "trips")
    assert got == [("Alpha", 1), ("NV", 1)]
    peaks = rows(demand.slice_peak(demand.daypart_pickups(trips, lookup)).where("month = 1"), "daypart", "peak_trips")
    assert peaks == [("afternoon", 1), ("evening", 1), ("midnight", 2), ("morning", 1)]
    with pytest.raises(ValueError):
        demand.pickup_slice(trips, lookup, 1, "Morning")


def test_time_parts_ignore_the_session_time_zone(spark, lookup):
    from datetime import datetime

    from zonewise.sources.tables import TRIPS_SCHEMA, with_month

    # 02:30 on 2025-03-09 does not exist in New York (clocks jump to 03:00).
    row = (1, 3, 1, datetime(2025, 3, 9, 2, 30, 15), datetime(2025, 3, 9, 2, 45, 0), 1, 1.0, 1, "N", 1, 2, 1,
           5.0, 0.0, 0.5, 0.0, 0.0, 0.3, 5.8)
    df = with_month(spark.createDataFrame([row], TRIPS_SCHEMA))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = enrich_trips(df, lookup).first()
        part = demand.with_daypart(df).first()["daypart"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (str(out["pu_date"]), out["pu_time"], out["do_time"]) == ("2025-03-09", "02:30:15", "02:45:00")
    assert part == "midnight"


def test_endpoint_sets_by_role(trips, lookup):
    origins = rows(graph.endpoints(trips, lookup, "origin").where("month = 1"), "zone")
    dests = rows(graph.endpoints(trips, lookup, "destination").where("month = 1"), "zone")
    assert origins == sorted([("Alpha",), ("Beta",), ("NV",), (None,)], key=repr)
    assert dests == sorted([("Alpha",), ("Beta",), ("NV",), ("NA",)], key=repr)
    both = graph.union_endpoints(
        graph.endpoints(trips, lookup, "origin").where("month = 1").select("zone"),
        graph.endpoints(trips, lookup, "destination").where("month = 1").select("zone"),
    )
    assert rows(both, "zone") == rows(graph.name_vertices(trips, lookup).where("month = 1"), "zone")
