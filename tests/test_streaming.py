"""Streaming jobs stopped and restarted between arrivals, and replaying a
batch after a simulated crash, end with exactly the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duckdb_rows
from zonewise.operators import demand, routes
from zonewise.streaming import jobs
from zonewise.sources.tables import CSV_LINES_SCHEMA, read_trips, table_path

PARTS = [[4], [2], [1, 3]]


def _arrive(spark, table, folder, months, step):
    # Rows arrive out of month order: later months first, earlier months late.
    table.where(F.col("source_month").isin(months)).repartition(2).write.parquet(f"{folder}/arrival-{step}")


def _forget_last_batch(checkpoint):
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    last = commits[-1]
    os.remove(f"{checkpoint}/commits/{last}")
    if os.path.exists(f"{checkpoint}/commits/.{last}.crc"):
        os.remove(f"{checkpoint}/commits/.{last}.crc")


@pytest.mark.parametrize(
    "build,columns,sql",
    [
        (jobs.zone_pickup_counts, jobs.ZONE_PICKUPS, demand.PICKUPS_SQL),
        (jobs.route_stat_counts, jobs.ROUTE_STATS, routes.ROUTE_GRAPH_SQL),
        (jobs.daypart_pickup_counts, jobs.DAYPART_PICKUPS, demand.DAYPART_PICKUPS_SQL),
    ],
)
def test_counters_survive_restarts(spark, sf001, tmp_path, build, columns, sql):
    source, run = str(tmp_path / "incoming"), str(tmp_path / "run")
    trips = spark.read.parquet(table_path(sf001, "taxi_trips"))
    zones = table_path(sf001, "taxi_zones")
    result = None
    for step, months in enumerate(PARTS):
        _arrive(spark, trips, source, months, step)
        if step == 1:
            _forget_last_batch(f"{run}/checkpoint")
        result = jobs.run_counter(
            spark, f"{source}/*", zones, build, columns, f"{run}/counts", f"{run}/checkpoint",
            max_files_per_trigger=1,
        )
    assert diff(result.toPandas(), duckdb_rows(sql, sf001)) is None


def test_resent_records_count_once_however_late(spark, sf0001, tmp_path):
    source, run = str(tmp_path / "incoming"), str(tmp_path / "run")
    trips = spark.read.parquet(table_path(sf0001, "taxi_trips"))
    # The third delivery repeats a part of the first, with far later records in between.
    deliveries = [trips.where("source_month < 3"), trips.where("source_month >= 3"), trips.where("source_month < 3 AND record_id % 7 = 0")]
    for step, delivery in enumerate(deliveries):
        delivery.repartition(2).write.parquet(f"{source}/arrival-{step}")
        if step == 2:
            _forget_last_batch(f"{run}/checkpoint")
        with jobs.state_on_disk(spark):
            result = jobs.run_counter(
                spark, f"{source}/*", table_path(sf0001, "taxi_zones"), jobs.hourly_pickup_counts, jobs.HOURLY_PICKUPS,
                f"{run}/counts", f"{run}/checkpoint", max_files_per_trigger=1,
            )
    assert diff(result.toPandas(), duckdb_rows(jobs.HOURLY_PICKUPS_SQL, sf0001)) is None


def test_ingest_survives_restarts(spark, sf001, tmp_path):
    source, run = str(tmp_path / "incoming"), str(tmp_path / "run")
    lines = spark.read.schema(CSV_LINES_SCHEMA).parquet(table_path(sf001, "trip_csv_lines"))
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    got = None
    for step, name in enumerate(reversed(names)):
        # Each arriving Parquet file carries one whole CSV file.
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{source}/arrival-{step}")
        if step == 1:
            _forget_last_batch(f"{run}/checkpoint")
        got = jobs.run_ingest(spark, f"{source}/*", f"{run}/tables", f"{run}/checkpoint")
    from zonewise.plans.ingest import ingest_lines

    expected, _ = ingest_lines(spark, lines, str(tmp_path / "batch"))
    assert diff(got.toPandas(), expected.toPandas()) is None
    assert got.count() == got.select("file_name", "line_number").distinct().count()


def test_stream_reads_only_the_named_table(spark, sf001):
    trips = read_trips(spark, table_path(sf001, "taxi_trips"))
    counts = jobs.streaming_zone_pickups(spark, sf001)
    assert counts.agg(F.sum("trips")).first()[0] == trips.count()


def test_route_counter_on_odd_rows(spark, odd, tmp_path):
    source, run = str(tmp_path / "incoming"), str(tmp_path / "run")
    trips = spark.read.parquet(table_path(odd, "taxi_trips"))
    for step, months in enumerate(PARTS):
        _arrive(spark, trips, source, months, step)
    result = jobs.run_counter(
        spark, f"{source}/*", table_path(odd, "taxi_zones"), jobs.route_stat_counts, jobs.ROUTE_STATS,
        f"{run}/counts", f"{run}/checkpoint", max_files_per_trigger=2,
    )
    assert diff(result.toPandas(), duckdb_rows(routes.ROUTE_GRAPH_SQL, odd)) is None


def test_ingest_stream_on_odd_lines(spark, odd, tmp_path):
    source, run = str(tmp_path / "incoming"), str(tmp_path / "run")
    lines = spark.read.schema(CSV_LINES_SCHEMA).parquet(table_path(odd, "trip_csv_lines"))
    for step, row in enumerate(lines.select("file_name").distinct().collect()):
        # Each arriving Parquet file carries one whole CSV file.
        lines.where(F.col("file_name") == row[0]).coalesce(1).write.parquet(f"{source}/arrival-{step}")
    got = jobs.run_ingest(spark, f"{source}/*", f"{run}/tables", f"{run}/checkpoint", max_files_per_trigger=2)
    from zonewise.plans.ingest import ingest_lines

    expected, _ = ingest_lines(spark, lines, str(tmp_path / "batch"))
    assert diff(got.toPandas(), expected.toPandas()) is None
