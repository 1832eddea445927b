"""The planning jobs: worked answers on small tables, and held-out error on the regular data."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duckdb_rows
from tests.fixtures import trips_df, zones_df
from zonewise.operators.cleaning import TRIP_ISSUES_SQL, check_trips
from zonewise.operators.enrich import check_zones
from zonewise.operators.fares import fit_fares, score_fares
from zonewise.operators.fleet import fleet_in_use
from zonewise.operators.importance import zone_importance
from zonewise.plans import planning, publish
from zonewise.sources.tables import read_trips, table_path

DAY = dt.datetime(2025, 1, 1)


def rides(spark, *spans):
    """Made-up trips as (record_id, start, end) in hours from the first day's midnight; None is no time."""
    rows = [(i, *(None if h is None else DAY + dt.timedelta(hours=h) for h in span)) for i, *span in spans]
    return spark.createDataFrame(rows, "record_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")


def test_fleet_counts_cabs_under_way(spark):
    # Record 2 is resent; 3 starts as 1 ends; 4 runs over two midnights; 5 and 6 never are under way.
    trips = rides(spark, (1, 8, 9), (2, 8.5, 10), (2, 8.5, 10), (3, 9, 9.5), (4, 23, 49), (5, 7, 7), (6, None, 8))
    got = [(r.day.day, r.peak_trips, r.peak_time) for r in fleet_in_use(trips).orderBy("day").collect()]
    assert got == [(1, 2, DAY.replace(hour=8, minute=30)), (2, 1, DAY.replace(day=2)), (3, 1, DAY.replace(day=3))]


def test_fleet_leaves_out_a_day_on_whose_midnight_all_trips_end(spark):
    got = fleet_in_use(rides(spark, (1, 22, 24), (2, 23, 24))).collect()
    assert [(r.day.day, r.peak_trips) for r in got] == [(1, 2)]
    assert fleet_in_use(rides(spark, (1, None, None))).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trip_issues_match_checking_sql(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    got = planning.clean_trip_store(spark, data, str(tmp_path / "store"))
    assert diff(got.withColumn("issues", F.array_join("issues", ",")).toPandas(), duckdb_rows(TRIP_ISSUES_SQL, data)) is None
    kept = spark.read.parquet(str(tmp_path / "store")).where("status = 'kept'")
    assert kept.where(F.size("issues") > 0).isEmpty() and kept.count() == got.where(F.size("issues") == 0).count()


def test_issues_are_listed_in_order(spark):
    checked = check_trips(trips_df(spark), check_zones(zones_df(spark)))
    issues = {r.record_id: r.issues for r in checked.collect()}
    assert issues[1] == [] and issues[4] == ["no_distance", "not_forward", "unknown_zone"]
    assert issues[8] == ["not_forward", "outside_month"] and issues[9] == ["no_time"]


def test_importance_solves_the_linear_system(spark):
    trips = trips_df(spark)
    got = zone_importance(trips, check_zones(zones_df(spark))).where("month = 1").orderBy("location_id").collect()
    edges = trips.where("month = 1").select("pu_location_id", "do_location_id").collect()
    ids = sorted({i for e in edges for i in e})
    follow = np.zeros((len(ids), len(ids)))
    for start, end in edges:
        follow[ids.index(end), ids.index(start)] += 1
    leaving = follow.sum(axis=0)
    # No trip leaves some of these zones.
    assert (leaving == 0).any()
    follow = np.where(leaving > 0, follow / np.maximum(leaving, 1), 1 / len(ids))
    expected = np.linalg.solve(np.eye(len(ids)) - 0.85 * follow, np.full(len(ids), 0.15 / len(ids)))
    assert [r.location_id for r in got] == ids
    np.testing.assert_allclose([r.importance for r in got], expected, rtol=1e-7)


def test_expected_fares_halve_the_error_of_a_flat_fare(spark, sf001):
    found = planning.expected_fares(spark, sf001).toPandas()
    flat = duckdb_rows("SELECT median(total_amount) AS m FROM taxi_trips WHERE source_month < 4", sf001)["m"][0]
    assert not found["expected_total"].isna().any() and found["record_id"].is_unique
    assert found["excess"].abs().median() <= 0.5 * (found["total_amount"] - flat).abs().median()


def test_long_trips_are_priced_by_their_length(spark, sf0001):
    trips = read_trips(spark, table_path(sf0001, "taxi_trips"))
    model = fit_fares(trips.where("month < 4"))
    # Made-up trips of one kind: 60 and 100 miles in two hours, 100 and 5000 miles in ten minutes.
    rows = [(i, miles, DAY, DAY + dt.timedelta(minutes=minutes), 1, 1, 0.0) for i, (miles, minutes) in enumerate([(60.0, 120), (100.0, 120), (100.0, 10), (5000.0, 10)])]
    columns = "record_id bigint, trip_distance double, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, payment_type int, ratecode_id int, total_amount double"
    cost = {row.record_id: row.expected_total for row in score_fares(spark.createDataFrame(rows, columns), model).collect()}
    assert cost[1] > cost[0] + 40 and cost[2] == cost[3] < cost[0]


def test_forecast_beats_last_week(spark, sf001):
    found = planning.pickup_forecast(spark, sf001).toPandas()
    last_week = duckdb_rows(
        """SELECT zone, CAST(tpep_pickup_datetime AS DATE) + 7 AS day, hour(tpep_pickup_datetime) AS hour, count(*) AS w
           FROM taxi_trips JOIN taxi_zones ON location_id = pu_location_id WHERE source_month IN (3, 4) GROUP BY ALL""", sf001)
    found["day"], last_week["day"] = found["day"].astype("datetime64[us]"), last_week["day"].astype("datetime64[us]")
    both = found.merge(last_week, on=["zone", "day", "hour"], how="left").fillna({"w": 0})
    assert len(both) == found["zone"].nunique() * 30 * 24 and (found["expected"] >= 0).all()
    assert ((both.expected - both.pickups) ** 2).mean() <= 0.6 * ((both.w - both.pickups) ** 2).mean()


def test_published_files_are_single_and_keep_na_as_text(spark, sf0001, tmp_path):
    listed = {r.file: r for r in publish.publish_site_data(spark, sf0001, str(tmp_path)).collect()}
    assert set(listed) == {f for f in os.listdir(tmp_path) if not f.startswith(".")} and len(listed) == 12
    assert listed["Max_fare.csv"].header == ["Pick Up Zone", "Drop Off Zone", "Total Fare", "month"]
    lines = (tmp_path / "BestLocsJan.csv").read_text(encoding="utf-8").splitlines()
    assert lines[0] == "PUZone,month,count" and len(lines) == listed["BestLocsJan.csv"].lines + 1
    assert sum(int(line.rsplit(",", 1)[1]) for line in lines[1:]) == listed["BestLocsJan.csv"].total
