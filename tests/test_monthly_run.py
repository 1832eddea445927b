"""The whole batch run, which builds every aggregate report from one stored
route cube, writes the same rows as the checking SQL of each report."""

import pytest

from tests.compare import diff, duckdb_rows
from zonewise.operators import demand, graph, ranking, routes
from zonewise.plans.monthly_run import monthly_reports_run
from zonewise.sources import reports as rep

EXPECTED = {
    "route_graph": (rep.ROUTE_GRAPH, routes.ROUTE_GRAPH_SQL),
    "busiest_routes": (rep.TOP_ROUTES, routes.BUSIEST_ROUTES_SQL),
    "zone_pickups": (rep.ZONE_PICKUPS, demand.ZONE_PICKUPS_REPORT_SQL),
    "best_pickup_zones": (rep.TOP_ZONES, demand.TOP_ZONES_SQL),
    "daypart_pickups": (rep.DAYPART_PICKUPS, demand.DAYPART_PICKUPS_REPORT_SQL),
    "top_daypart_zones": (rep.TOP_DAYPART_ZONES, demand.TOP_DAYPART_ZONES_SQL),
    "longest_trips": (rep.LONGEST_TRIPS, ranking.LONGEST_TRIPS_SQL),
    "priciest_trips": (rep.PRICIEST_TRIPS, ranking.PRICIEST_TRIPS_SQL),
    "zone_vertices": (rep.ZONE_VERTICES, graph.ZONE_VERTICES_SQL),
    "route_edges": (rep.ROUTE_EDGES, graph.ROUTE_EDGES_SQL),
}


@pytest.fixture(scope="module")
def run(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("monthly") / "out")
    manifest = {r["report"]: r for r in monthly_reports_run(spark, odd, root).collect()}
    return root, manifest


def test_manifest_lists_every_report(run):
    _, manifest = run
    assert set(manifest) == set(EXPECTED) | {"cluster_stats"}
    assert manifest["cluster_stats"]["rows"] >= 1


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_matches_checking_sql(spark, odd, run, name):
    root, manifest = run
    schema, sql = EXPECTED[name]
    got = rep.read_report(spark, f"{root}/{name}", schema).toPandas()
    assert len(got) == manifest[name]["rows"]
    assert diff(got, duckdb_rows(sql, odd)) is None
