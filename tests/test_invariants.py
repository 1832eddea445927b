"""Laws that hold whatever the data: totals add up to the input, flows
balance, and results do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from zonewise.operators import demand, flows, graph, routes
from zonewise.plans.reports import inputs


@pytest.fixture(scope="module")
def data(spark, odd):
    return inputs(spark, odd)


def _per_month(df, col="trips"):
    return {r["month"]: r["n"] for r in df.groupBy("month").agg(F.sum(col).alias("n")).collect()}


def test_counts_sum_to_rows(data):
    trips, lookup = data
    rows = {r["month"]: r["count"] for r in trips.groupBy("month").count().collect()}
    assert _per_month(routes.route_metrics(trips, lookup)) == rows
    assert _per_month(demand.zone_pickups(trips, lookup)) == rows
    assert _per_month(demand.daypart_pickups(trips, lookup)) == rows
    assert _per_month(graph.weighted_edges_by_id(trips), "weight") == rows


def test_flows_balance(data):
    trips, lookup = data
    top = routes.top_routes(routes.route_metrics(trips, lookup))
    flow = flows.zone_flow(top).groupBy("month").agg(F.sum("inbound_trips").alias("i"), F.sum("outbound_trips").alias("o"))
    totals = _per_month(top)
    for r in flow.collect():
        assert r["i"] == r["o"] == totals[r["month"]]
    matrix = _per_month(flows.od_matrix(top))
    assert matrix == totals


def test_enrichment_keeps_row_count(data):
    from zonewise.operators.enrich import enrich_trips

    trips, lookup = data
    assert enrich_trips(trips, lookup).count() == trips.count()


def test_results_do_not_depend_on_partitioning(data):
    trips, lookup = data
    shuffled = trips.repartition(13, "record_id")
    a = routes.route_metrics(trips, lookup).select("month", "src", "dst", "trips")
    b = routes.route_metrics(shuffled, lookup).select("month", "src", "dst", "trips")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ta = routes.top_routes(routes.route_metrics(trips, lookup)).select("month", "rank", "src", "dst", "trips")
    tb = routes.top_routes(routes.route_metrics(shuffled, lookup)).select("month", "rank", "src", "dst", "trips")
    assert ta.exceptAll(tb).count() == 0


def test_shared_top_trip_lists_equal_the_single_lists(data):
    from zonewise.operators import ranking

    trips, lookup = data
    longest, priciest = ranking.top_trip_lists(trips, lookup, k=10)
    for shared, single in ((longest, ranking.longest_trips(trips, lookup)), (priciest, ranking.priciest_trips(trips, lookup))):
        assert shared.exceptAll(single).count() == 0 and single.exceptAll(shared).count() == 0
