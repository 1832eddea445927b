"""Thresholds that show in results, tables stored as folders, and reads that skip old loads."""

import pytest
from pyspark.sql import functions as F

from tests.compare import data_root
from tests.fixtures import trips_df, zones_df
from zonewise.operators import clustering, demand, flows, ranking
from zonewise.operators.enrich import check_zones
from zonewise.plans import analytics
from zonewise.sources import committed
from zonewise.streaming import jobs


@pytest.fixture(scope="module")
def small():
    return f"{data_root()}/sf0.001"


def test_a_count_on_the_threshold_is_not_major(spark):
    counts = spark.createDataFrame([("a", 4), ("b", 5), ("c", 6)], "pu_zone string, trips bigint")
    assert {r.pu_zone: r.major for r in demand.flag_major(counts, 5).collect()} == {"a": False, "b": False, "c": True}


def test_low_bounds_give_all_three_tiers(spark, small):
    tiers = {r.tier for r in analytics.zone_tier(spark, small, high=3, low=3).collect()}
    assert tiers >= {1, 2, 3}


def test_slice_takes_its_daypart_by_name(spark, small):
    evening = analytics.pickup_slice(spark, small, month=2, daypart="evening")
    trips = spark.read.parquet(f"{small}/taxi_trips.parquet").where("source_month = 2 AND hour(tpep_pickup_datetime) >= 18")
    assert evening.agg(F.sum("trips")).first()[0] == trips.count()


def test_streams_read_tables_stored_as_folders(spark, small, tmp_path):
    for table in ("taxi_trips", "taxi_zones"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    found = [sorted(map(tuple, jobs.streaming_zone_pickups(spark, d).collect()), key=str) for d in (str(tmp_path), small)]
    assert found[0] == found[1] and found[0]


def test_unsettled_segments_are_an_error(spark, small):
    trips = analytics._trips(spark, small)
    with pytest.raises(RuntimeError, match="not settled"):
        clustering.fit_segments(clustering.trip_features(trips), max_iter=1)


def test_top_trips_leave_the_trips_in_place(spark):
    lookup = check_zones(zones_df(spark))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        plan = ranking.longest_trips(trips_df(spark), lookup, 2)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan


def test_a_reloaded_scope_reads_one_attempt(spark, tmp_path):
    for value in range(3):
        committed.append_attempt(spark.createDataFrame([(value,)], "v int"), str(tmp_path), {"month": 1})
    schema = spark.createDataFrame([], "v int, month bigint, attempt string").schema
    rows = committed.read_committed(spark, str(tmp_path), schema, ["month"])
    assert [r.v for r in rows.collect()] == [2]
    assert len(rows.inputFiles()) == 3 and "PartitionFilters: [isnotnull(attempt" in rows._jdf.queryExecution().toString()


def test_zone_tier_follows_the_last_ranked_inbound_route(spark):
    top = spark.createDataFrame(
        [(1, 1, "a", "c", 9, 1.0, 1), (1, 2, "b", "c", 4, 1.0, 2), (1, 3, "c", "a", 1, 1.0, 3)],
        "month int, rank int, src string, dst string, trips bigint, avg_fare double, tier int",
    )
    assert {r.zone: r.tier for r in flows.zone_tier(top).collect()}["c"] == 2
