"""Physical-plan properties the jobs rely on at scale: the zone lookup is
broadcast, aggregates are partial before their shuffle, top-k is limited
before its shuffle, scans read only the needed columns and take the month
filter, and no Python runs in the data path."""

import contextlib
import io

import pytest

from zonewise.operators import demand, graph, ranking, routes, sketches
from zonewise.operators.enrich import enrich_trips
from zonewise.plans.reports import inputs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data(spark, sf001):
    return inputs(spark, sf001)


def test_route_graph_plan(data):
    trips, lookup = data
    text = plan(routes.route_stats(trips, lookup))
    assert text.count("BroadcastHashJoin LeftOuter") >= 2
    assert "SortMergeJoin" not in text
    assert "partial_count" in text
    assert "vendor_id" not in text and "tip_amount" not in text


def test_top_trips_are_limited_before_the_shuffle(data):
    trips, lookup = data
    text = plan(ranking.longest_trips(trips, lookup))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_month_filter_reaches_the_scan(data):
    trips, lookup = data
    text = plan(demand.pickup_slice(trips, lookup, 2, "evening"))
    assert "PushedFilters: [IsNotNull(source_month), EqualTo(source_month,2)]" in text


@pytest.mark.parametrize(
    "build",
    [
        lambda t, z: enrich_trips(t, z),
        lambda t, z: routes.route_metrics_joined(t, z),
        lambda t, z: demand.daypart_pickups(t, z),
        lambda t, z: graph.endpoint_counts(t, z),
        lambda t, z: sketches.approx_top_routes(t, z),
    ],
)
def test_no_python_in_the_data_path(data, build):
    trips, lookup = data
    text = plan(build(trips, lookup))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text
