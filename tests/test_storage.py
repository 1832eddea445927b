"""Re-runnable month loads and CSV report round trips."""

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duckdb_rows
from zonewise.operators import routes
from zonewise.operators.enrich import check_zones
from zonewise.plans import month_store
from zonewise.sources import committed, reports
from zonewise.sources.tables import read_trips, read_zones, table_path


@pytest.fixture(scope="module")
def trips(spark, sf001):
    return read_trips(spark, table_path(sf001, "taxi_trips"))


def test_reload_replaces_a_month(spark, trips, tmp_path):
    store = str(tmp_path / "store")
    for month in (3, 1, 1, 2, 4, 3):
        month_store.load_month(trips, month, store)
    stored = month_store.stored_trips(spark, store)
    assert stored.count() == trips.count()
    by_month = {r["month"]: r["count"] for r in stored.groupBy("month").count().collect()}
    assert by_month == {r["month"]: r["count"] for r in trips.groupBy("month").count().collect()}


def test_stopped_load_is_invisible(spark, trips, tmp_path, sf001):
    store = str(tmp_path / "store")
    for month in (1, 2, 3, 4):
        month_store.load_month(trips, month, store)
    # A load of month 2 that wrote its rows but stopped before committing.
    half = trips.where("source_month = 2").drop("month", "source_month")
    half.withColumn("source_month", F.lit(2).cast("long")).withColumn(committed.ATTEMPT, F.lit(committed.new_attempt())) \
        .write.mode("append").partitionBy("source_month", committed.ATTEMPT).parquet(f"{store}/{committed.DATA}")
    stored = month_store.stored_trips(spark, store)
    assert stored.count() == trips.count()
    lookup = check_zones(read_zones(spark, table_path(sf001, "taxi_zones")))
    got = routes.route_stats(stored, lookup).select("month", "src", "dst", "trips", "avg_fare")
    assert diff(got.toPandas(), duckdb_rows(routes.ROUTE_GRAPH_SQL, sf001)) is None


def test_report_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up names with spaces, commas, quotes, accents, dashes and literal NA.
    rows = [
        (1, 1, " Leading space", "Trailing space ", 3, 1.0 / 3.0, 3),
        (1, 2, "Comma, Place", 'Quote "Q" Row', 2, 123456.789012345, 3),
        (2, 1, "Saint-Élise Market", "Örnvik Quay", 1, -0.5, 1),
        (2, 2, "NA", "NV", 1, None, 2),
        (3, 1, None, "N/A", 7, 2.0, 3),
    ]
    df = spark.createDataFrame(rows, reports.TOP_ROUTES)
    path = reports.write_report_by_month(df, str(tmp_path / "by_month"), ["rank"])
    back = reports.read_report(spark, path, reports.TOP_ROUTES)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    assert {p.name for p in (tmp_path / "by_month").iterdir() if p.name.startswith("report_month=")} == {
        "report_month=1", "report_month=2", "report_month=3"}


def test_single_column_report_keeps_null(spark, tmp_path):
    df = spark.createDataFrame([("Alpha",), (None,), ("NA",)], reports.ZONE_VERTICES)
    path = reports.write_report(df, str(tmp_path / "v"))
    back = reports.read_report(spark, path, reports.ZONE_VERTICES)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_report_never_replaces_existing_files(spark, tmp_path):
    df = spark.createDataFrame([("Alpha",)], reports.ZONE_VERTICES)
    path = reports.write_report(df, str(tmp_path / "v"))
    with pytest.raises(Exception):
        reports.write_report(df, path)
