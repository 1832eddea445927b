"""Jobs on zones and months against plain versions: shortest paths, an unpruned segmentation, a full recount."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import diff, duckdb_rows
from zonewise.operators import shifts
from zonewise.operators.communities import zone_communities
from zonewise.operators.enrich import check_zones
from zonewise.operators.routes import route_stats
from zonewise.plans import graph_store, ingest, insights
from zonewise.sources.tables import TRIP_FIELDS, ZONES_SCHEMA, load, read_csv_lines, table_path

DIRECT_SQL = """
WITH records AS (
  SELECT DISTINCT record_id, p.zone AS src, d.zone AS dst, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS minutes
  FROM taxi_trips JOIN taxi_zones p ON p.location_id = pu_location_id JOIN taxi_zones d ON d.location_id = do_location_id
  WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND p.zone NOT IN ('NV', 'NA') AND d.zone NOT IN ('NV', 'NA') AND p.zone <> d.zone)
SELECT src, dst, median(minutes) AS minutes FROM records GROUP BY src, dst HAVING count(*) >= 5
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fastest_connections_are_shortest_paths(spark, request, folder):
    data = request.getfixturevalue(folder)
    direct = {(r.src, r.dst): r.minutes for r in duckdb_rows(DIRECT_SQL, data).itertuples()}
    names = sorted({name for pair in direct for name in pair})
    at = {name: i for i, name in enumerate(names)}
    times = np.full((len(names), len(names)), np.inf)
    for (src, dst), minutes in direct.items():
        times[at[src], at[dst]] = minutes
    for via in range(len(names)):
        times = np.minimum(times, times[:, via, None] + times[via])
    np.fill_diagonal(times, np.inf)
    got = insights.fastest_connections(spark, data).collect()
    assert len(got) == np.isfinite(times).sum() and any(len(row.stops) > 1 for row in got)
    for row in got:
        assert row.minutes == pytest.approx(times[at[row.src], at[row.dst]])
        chain = [row.src, *row.stops, row.dst]
        assert row.minutes == pytest.approx(sum(direct[leg] for leg in zip(chain, chain[1:])))
        assert row.direct_minutes == (pytest.approx(direct[row.src, row.dst]) if (row.src, row.dst) in direct else None)


def unpruned(pickups):
    """The starts of the cheapest segmentation, from the costs of all stretches."""
    n = len(pickups)
    cost, following = [0.0] * (n + 1), [n] * (n + 1)
    for i in range(n - 1, -1, -1):
        ways = []
        for j in range(i + 1, n + 1):
            s = pickups[i:j].sum()
            ways.append((s * np.log((j - i) / s) if s else 0.0) + (cost[j] + np.log(n) if j < n else 0.0))
        cost[i] = min(ways)
        following[i] = i + 1 + next(k for k, way in enumerate(ways) if way <= cost[i] + shifts.EQUAL)
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(following[starts[-1]])
    return starts


def test_pruned_segmentation_equals_the_full_one():
    found = 0
    for seed in range(150):
        rng = np.random.default_rng(seed)
        levels = rng.choice([0, 0.3, 2, 9, 40], rng.integers(1, 5))
        pickups = np.concatenate([rng.poisson(level, rng.integers(1, 40)) for level in levels])
        got = shifts.steady_stretches(pickups)
        assert got == unpruned(pickups)
        found += len(got) > 1
    assert 50 < found < 150


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_demand_shifts_cover_every_hour_of_every_zone(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = insights.demand_shifts(spark, data).toPandas().sort_values(["location_id", "from_hour"])
    hours = (dt := pd.Timestamp("2025-05-01") - pd.Timestamp("2025-01-01")).days * 24
    assert dt.days == 120 and (got.groupby("location_id").hours.sum() == hours).all()
    counted = duckdb_rows(
        """SELECT pu_location_id AS id, date_trunc('hour', tpep_pickup_datetime) AS hour, count(DISTINCT record_id) AS n
           FROM taxi_trips WHERE tpep_pickup_datetime >= '2025-01-01' AND tpep_pickup_datetime < '2025-05-01' GROUP BY ALL""", data)
    assert set(got.location_id) == set(counted.id) and got.pickups.sum() == counted.n.sum()
    for row in got.sample(40, random_state=1).itertuples():
        own = counted[(counted.id == row.location_id) & (counted.hour >= row.from_hour) & (counted.hour < row.from_hour + pd.Timedelta(hours=row.hours))]
        assert own.n.sum() == row.pickups and row.per_hour == pytest.approx(row.pickups / row.hours)


EXCHANGED_SQL = """
WITH records AS (
  SELECT DISTINCT record_id, p.zone AS src, d.zone AS dst
  FROM taxi_trips JOIN taxi_zones p ON p.location_id = pu_location_id JOIN taxi_zones d ON d.location_id = do_location_id
  WHERE p.zone NOT IN ('NV', 'NA') AND d.zone NOT IN ('NV', 'NA') AND p.zone <> d.zone)
SELECT src, dst, count(*) AS trips FROM records GROUP BY src, dst
"""


def total_score(trips, groups):
    """``trips[i, j]`` go between zones i and j; ``groups`` numbers each zone's group."""
    total = trips.sum() / 2
    return sum(trips[np.ix_(g, g)].sum() / 2 / total - (trips[g].sum() / 2 / total) ** 2 for g in (np.flatnonzero(groups == k) for k in set(groups)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_no_move_or_merger_improves_the_communities(spark, request, folder):
    data = request.getfixturevalue(folder)
    exchanged = duckdb_rows(EXCHANGED_SQL, data)
    names = sorted({*exchanged.src, *exchanged.dst})
    at = {name: i for i, name in enumerate(names)}
    trips = np.zeros((len(names), len(names)))
    for row in exchanged.itertuples():
        trips[at[row.src], at[row.dst]] += row.trips
        trips[at[row.dst], at[row.src]] += row.trips
    found = {row.zone: row.community for row in insights.zone_communities(spark, data).collect()}
    assert sorted(found) == names and all(found[c] == c and c <= zone for zone, c in found.items())
    groups = np.array([at[found[name]] for name in names])
    score, used = total_score(trips, groups), sorted(set(groups))
    rng = np.random.default_rng(0)
    for zone in rng.permutation(len(names))[:60]:
        for target in (*used, -1):
            moved = groups.copy()
            moved[zone] = target
            assert total_score(trips, moved) <= score + 1e-9
    for a in used:
        for b in used:
            assert total_score(trips, np.where(groups == a, b, groups)) <= score + 1e-9


def test_planted_communities_are_found(spark):
    # Made-up trips: many within each of three groups of zones, few between them.
    zones = spark.createDataFrame([(i, "b", f"zone {i:02}", "x") for i in range(12)], ZONES_SCHEMA)
    pairs = [(a, b) for a in range(12) for b in range(12) if a != b for _ in range(9 if a % 3 == b % 3 else 1)]
    trips = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "record_id bigint, pu_location_id int, do_location_id int")
    found = {row.zone: row.community for row in zone_communities(trips, check_zones(zones)).collect()}
    assert found == {f"zone {i:02}": f"zone {i % 3:02}" for i in range(12)}
    assert zone_communities(trips.limit(0), check_zones(zones)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_check_compares_every_value(spark, request, folder):
    data = request.getfixturevalue(folder)
    records = duckdb_rows("SELECT DISTINCT ON (record_id) * FROM taxi_trips", data)
    got = {(row.month, row.field): row for row in insights.month_feed_check(spark, data).collect()}
    assert len(got) == 3 * len(TRIP_FIELDS)
    for (month, field), row in got.items():
        new, old = (records.loc[records.source_month == m, field] for m in (month, month - 1))
        assert (row.missing, row.missing_before) == pytest.approx((new.isna().mean(), old.isna().mean()))
        if field.endswith("datetime"):
            new, old = (x - x.dt.normalize() for x in (new, old))
        new, old = (np.sort(x.dropna().to_numpy()) for x in (new, old))
        values = np.unique(np.concatenate([new, old]))
        share_new, share_old = (np.searchsorted(x, values, side="right") / len(x) for x in (new, old))
        assert row.shift == pytest.approx(np.abs(share_new - share_old).max(), abs=1e-12)


def test_added_files_give_the_graph_of_a_full_recount(spark, sf001, tmp_path):
    trips, zones = load(spark, sf001)
    lookup, folder = check_zones(zones), str(tmp_path / "graph")
    lines = read_csv_lines(spark, table_path(sf001, "trip_csv_lines"))
    added, bad = ingest.ingest_lines(spark, lines, str(tmp_path / "ingest"))
    before = route_stats(trips, lookup).toPandas()
    after = route_stats(trips.unionByName(added, allowMissingColumns=True), lookup).toPandas()
    want = after.merge(before, on=["month", "src", "dst"], how="left", suffixes=("_after", "_before")).fillna({"trips_before": 0})
    want = want[want.trips_after > want.trips_before].astype({"trips_before": "int64"})

    graph_store.store_graph(trips, folder)
    first = lines.select("file_name").distinct().orderBy("file_name").first()[0]
    early = graph_store.add_files(lines.where(lines.file_name == first), lookup, folder).toPandas()
    late = graph_store.add_files(lines, lookup, folder).toPandas()
    assert (early.trips_after - early.trips_before).sum() + (late.trips_after - late.trips_before).sum() == added.count()
    assert diff(insights_columns(graph_store.route_graph_changes(spark, sf001).toPandas()), insights_columns(want)) is None

    # Nothing is new the second time, and the stored graph is that of all trips, unchanged routes included.
    assert graph_store.add_files(lines, lookup, folder).count() == 0
    stored = graph_store.read_graph(spark, folder).where("file_name IS NULL")
    assert stored.agg({"trips": "sum"}).first()[0] == trips.count() + added.count()
    assert stored.select("month", "pu_location_id", "do_location_id").distinct().count() == stored.count()
    assert diff(graph_store.quarantine(spark, folder).toPandas(), bad.toPandas()) is None


def insights_columns(changes):
    return changes[["month", "src", "dst", "trips_before", "trips_after", "avg_fare_before", "avg_fare_after"]]
