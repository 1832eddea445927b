"""Jobs on single trips and their neighbours, against SQL that looks at every pair and a plain simulation."""

from collections import defaultdict, deque
from datetime import datetime
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duckdb_rows
from tests.fixtures import trip_rows, zones_df
from zonewise.operators import profiles, sequences, tradeoffs
from zonewise.operators.enrich import check_zones
from zonewise.plans import insights
from zonewise.plans.reports import inputs
from zonewise.sources.tables import TRIPS_SCHEMA, read_trips, table_path, with_month

CASES = {
    "fare_against_last_trip": (insights.fare_against_last_trip, sequences.FARE_AGAINST_LAST_TRIP_SQL),
    "shareable_trips": (insights.shareable_trips, sequences.SHAREABLE_TRIPS_SQL),
    "route_tradeoffs": (insights.route_tradeoffs, tradeoffs.ROUTE_TRADEOFFS_SQL),
    "frequent_trip_profiles": (insights.frequent_trip_profiles, profiles.FREQUENT_TRIP_PROFILES_SQL),
    "open_trip_counts": (insights.open_trip_counts, profiles.OPEN_TRIP_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_checking_sql(spark, request, name, folder):
    data, (job, sql) = request.getfixturevalue(folder), CASES[name]
    got = job(spark, data).toPandas()
    assert len(got) and diff(got, duckdb_rows(sql, data)) is None


def simulated_queues(trips):
    """Every cab followed through its zone's queue, one event after the other."""
    events = defaultdict(list)
    for start, end, pickup_id, dropoff_id in trips:
        events[dropoff_id, end.date()].append((end, 0))
        events[pickup_id, start.date()].append((start, 1))
    for (place, day), moments in events.items():
        waiting, waits, sent = deque(), [], 0
        for at, is_pickup in sorted(moments):
            if not is_pickup:
                waiting.append(at)
            elif waiting:
                waits.append((at - waiting.popleft()).total_seconds() / 60)
            else:
                sent += 1
        pickups = sum(is_pickup for _, is_pickup in moments)
        yield place, day, len(moments) - pickups, pickups, sent, len(waiting), median(waits) if waits else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rebalancing_equals_a_simulation(spark, request, folder):
    data = request.getfixturevalue(folder)
    start, end = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    records = read_trips(spark, table_path(data, "taxi_trips")).where(F.col(start) < F.col(end)).select("record_id", start, end, "pu_location_id", "do_location_id")
    want = sorted(simulated_queues(tuple(r)[1:] for r in records.distinct().collect()))
    got = sorted(map(tuple, insights.cab_rebalancing(spark, data).collect()))
    assert [row[:6] for row in got] == [row[:6] for row in want]
    assert [row[6] for row in got] == pytest.approx([row[6] for row in want])
    assert any(row[4] and row[5] and row[6] for row in got)


PARTED = {
    "fare_against_last_trip": lambda trips, lookup, size: sequences.fare_against_last_trip(trips, rows_per_part=size),
    "shareable_trips": lambda trips, lookup, size: sequences.shareable_trips(trips, lookup, rows_per_part=size),
    "open_trip_counts": lambda trips, lookup, size: profiles.open_trip_counts(trips, lookup, rows_per_part=size),
}


@pytest.mark.parametrize("name", sorted(PARTED))
def test_more_trips_are_dealt_into_more_parts(spark, sf001, name):
    trips, lookup = inputs(spark, sf001)
    size = trips.count() // 20
    found = PARTED[name](trips, lookup, size)
    assert ", 21), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert diff(found.toPandas(), duckdb_rows(CASES[name][1], sf001)) is None


def test_open_counts_of_a_zone_name_in_two_boroughs(spark):
    """Trips from Beta in the north and Beta in the south fill one group, unless only boroughs are left."""
    at = [datetime(2017, 1, 1 + i, 8) for i in range(8)]
    ends = [(t, 2 + i % 2, 1) for i, t in enumerate(at)] + [(at[0], 3, 2)] * 3
    first = trip_rows()[0]
    rows = [(i, 1, first[2], t, t, *first[5:9], pu, do, *first[11:]) for i, (t, pu, do) in enumerate(ends)]
    trips = with_month(spark.createDataFrame(rows, TRIPS_SCHEMA))

    def counts(min_group):
        return sorted(tuple(r)[:4] + (r["trips"],) for r in profiles.open_trip_counts(trips, check_zones(zones_df(spark)), min_group).collect())

    assert counts(8) == [(3, 1, "Beta", "Alpha", 8)]
    assert counts(4) == [(3, 1, "Beta", "Alpha", 8)]
    assert counts(3) == [(1, 1, "Beta", "Beta", 3), (3, 1, "Beta", "Alpha", 8)]
    assert counts(9) == []
