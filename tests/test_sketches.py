"""Sketch estimates against exact counts, within the promised error."""

import pytest

from zonewise.operators import graph, routes
from zonewise.plans import estimates
from zonewise.plans.reports import inputs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_endpoint_estimates_within_five_percent(spark, request, folder):
    data = request.getfixturevalue(folder)
    trips, lookup = inputs(spark, data)
    exact = {r["month"]: r for r in graph.endpoint_counts(trips, lookup).collect()}
    for r in estimates.approx_endpoint_counts(spark, data).collect():
        e = exact[r["month"]]
        for c in ("origins", "destinations", "vertices"):
            assert abs(r[c] - e[c]) <= max(1, 0.05 * e[c])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_routes_within_error_bound(spark, request, folder):
    data = request.getfixturevalue(folder)
    trips, lookup = inputs(spark, data)
    true = routes.known_routes(routes.route_metrics(trips, lookup)).select("month", "src", "dst", "trips")
    counts = {}
    for r in true.collect():
        counts.setdefault(r["month"], {})[(r["src"], r["dst"])] = r["trips"]
    approx = {}
    for r in estimates.approx_top_routes(spark, data).collect():
        approx.setdefault(r["month"], {})[(r["src"], r["dst"])] = r["trips"]
    for month, by_route in counts.items():
        n = sum(by_route.values())
        e = 0.001 * n
        ordered = sorted(by_route.values(), reverse=True)
        c50 = ordered[49] if len(ordered) >= 50 else 0
        got = approx[month]
        assert len(got) <= 50
        for route, est in got.items():
            assert abs(est - by_route[route]) <= e
        for route, t in by_route.items():
            if t > c50 + 2 * e:
                assert route in got
            if t < c50 - 2 * e:
                assert route not in got


def test_fare_quantiles_within_rank_error(spark, odd):
    from collections import defaultdict

    from tests.compare import duckdb_rows
    from zonewise.operators import sketches

    trips, lookup = inputs(spark, odd)
    got = sketches.route_fare_quantiles(trips, lookup).collect()
    fares = duckdb_rows(
        """SELECT t.source_month AS month, p.zone AS src, d.zone AS dst, t.total_amount AS fare
           FROM taxi_trips t LEFT JOIN taxi_zones p ON p.location_id = t.pu_location_id
           LEFT JOIN taxi_zones d ON d.location_id = t.do_location_id""",
        odd,
    )
    values = defaultdict(list)
    for r in fares.itertuples(index=False):
        values[(r.month, r.src if isinstance(r.src, str) else None, r.dst if isinstance(r.dst, str) else None)].append(r.fare)
    assert len(got) == len(values)
    eps = 0.03
    for row in got:
        v = sorted(x for x in values[(row["month"], row["src"], row["dst"])] if x == x)
        assert row["trips"] == len(values[(row["month"], row["src"], row["dst"])])
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90")):
            est = row[col]
            below = sum(1 for x in v if x < est) / len(v)
            at_most = sum(1 for x in v if x <= est) / len(v)
            assert below - eps <= q <= at_most + eps
