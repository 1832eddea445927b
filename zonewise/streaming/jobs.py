"""Streaming ingest and running counters.

Counters are stateful aggregations without a watermark: a record counts in its
source month however late it arrives, and the state is bounded by the number
of groups (months x zones x dayparts), not by the number of records. Each
micro-batch writes the complete current counts as a new committed attempt
ordered by batch id; readers see the newest. The ingest writes each batch's
parsed lines as one committed attempt per batch id, so a batch replayed after
a restart replaces its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonewise.functions.time_parts import hour_start
from zonewise.operators.demand import with_daypart
from zonewise.operators.enrich import ZoneLookup, check_zones, label, label_names
from zonewise.sources import committed, trip_csv
from zonewise.session import fresh_dir
from zonewise.sources.tables import CSV_LINES, TRIPS, ZONES, read_zones, streamed_path, table_path
from zonewise.streaming.sources import stream_csv_lines, stream_trips


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, not in memory: for state that grows with the records."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _result_schema(columns: str) -> T.StructType:
    schema = T.StructType.fromDDL(columns)
    return T.StructType(list(schema.fields) + [T.StructField(committed.ATTEMPT, T.StringType())])


ZONE_PICKUPS = "month int, pu_zone string, trips bigint"
ROUTE_STATS = "month int, src string, dst string, trips bigint, avg_fare double"
DAYPART_PICKUPS = "month int, daypart string, pu_zone string, trips bigint"
HOURLY_PICKUPS = "hour_start timestamp_ntz, pu_zone string, trips bigint"


def zone_pickup_counts(stream: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Running pickups per month and pickup zone name."""
    named = label(stream, lookup, "pu_location_id", "pu")
    return named.groupBy("month", "pu_zone").agg(F.count(F.lit(1)).alias("trips"))


def route_stat_counts(stream: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Running trips and mean total fare per month and pair of zone names."""
    named = label_names(stream, lookup)
    return named.groupBy("month", F.col("pu_zone").alias("src"), F.col("do_zone").alias("dst")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_fare")
    )


def daypart_pickup_counts(stream: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Running pickups per month, time of day and pickup zone name."""
    named = label(with_daypart(stream), lookup, "pu_location_id", "pu")
    return named.groupBy("month", "daypart", "pu_zone").agg(F.count(F.lit(1)).alias("trips"))


def hourly_pickup_counts(stream: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Running pickups per clock hour and pickup zone name, resent records counted once.

    A copy may arrive at any time after its record, so the ids seen stay in the state for good.
    """
    records = stream.select("record_id", "pu_location_id", hour_start("tpep_pickup_datetime").alias("hour_start")).dropDuplicates(["record_id"])
    return label(records, lookup, "pu_location_id", "pu").groupBy("hour_start", "pu_zone").agg(F.count(F.lit(1)).alias("trips"))


def write_snapshots(counts: DataFrame, out: str, checkpoint: str, columns: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that stores the complete counts after every micro-batch."""
    names = [c.strip().split(" ")[0] for c in columns.split(",")]

    def store(batch: DataFrame, batch_id: int) -> None:
        committed.append_attempt(batch.select(*names), out, {}, attempt=committed.new_attempt(batch_id))

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_snapshot(spark: SparkSession, out: str, columns: str) -> DataFrame:
    """The newest committed counts."""
    names = [c.strip().split(" ")[0] for c in columns.split(",")]
    return committed.read_committed(spark, out, _result_schema(columns), []).select(*names)


def run_counter(
    spark: SparkSession,
    source: str,
    zones_path: str,
    build: Callable[[DataFrame, ZoneLookup], DataFrame],
    columns: str,
    out: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Run (or resume) a counter over the trip files in ``source`` until they are consumed; return the counts."""
    lookup = check_zones(read_zones(spark, zones_path))
    counts = build(stream_trips(spark, source, file_glob, max_files_per_trigger), lookup)
    write_snapshots(counts, out, checkpoint, columns, trigger).awaitTermination()
    return read_snapshot(spark, out, columns)


def _counter(spark: SparkSession, data_dir: str, run_dir: str | None, build, columns: str, name: str) -> DataFrame:
    run = run_dir or fresh_dir(spark, "streams", name)
    return run_counter(
        spark, streamed_path(data_dir, TRIPS), table_path(data_dir, ZONES), build, columns,
        out=f"{run}/counts", checkpoint=f"{run}/checkpoint",
    )


def streaming_zone_pickups(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the trip files of a data folder into running pickups per month and zone."""
    return _counter(spark, data_dir, run_dir, zone_pickup_counts, ZONE_PICKUPS, "zone_pickups")


def streaming_route_stats(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the trip files of a data folder into the running monthly route graph."""
    return _counter(spark, data_dir, run_dir, route_stat_counts, ROUTE_STATS, "route_stats")


def streaming_daypart_pickups(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the trip files of a data folder into running pickups per month, time of day and zone."""
    return _counter(spark, data_dir, run_dir, daypart_pickup_counts, DAYPART_PICKUPS, "daypart_pickups")


def streaming_hourly_pickups(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the trip files of a data folder into running pickups per hour and zone."""
    with state_on_disk(spark):
        return _counter(spark, data_dir, run_dir, hourly_pickup_counts, HOURLY_PICKUPS, "hourly_pickups")


INGEST_SCHEMA = T.StructType(
    list(trip_csv.PARSED_SCHEMA.fields)
    + [T.StructField("batch_id", T.LongType()), T.StructField(committed.ATTEMPT, T.StringType())]
)


def start_ingest(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start parsing streamed CSV lines batch by batch into ``out``.

    Each batch must hold whole CSV files (header and lines), which holds when
    every arriving Parquet file carries complete CSV files.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        # Parsing counts the batch's headers before writing, so the batch is
        # read twice; keep it for the length of this call.
        batch.persist()
        try:
            parsed = trip_csv.parse_lines(batch)
            committed.append_attempt(parsed, out, {"batch_id": int(batch_id)}, partition_by=("kind", "month"))
        finally:
            batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingested(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The trips and quarantine tables written by the streaming ingest."""
    rows = committed.read_committed(spark, out, INGEST_SCHEMA, ["batch_id"])
    trips = rows.where(F.col("kind") == trip_csv.TRIPS_KIND).select(*trip_csv.TRIP_ROW_COLUMNS)
    bad = rows.where(F.col("kind") == trip_csv.QUARANTINE_KIND).select(*trip_csv.QUARANTINE_COLUMNS)
    return trips, bad


def run_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Run (or resume) the ingest over the CSV-line files in ``source``; return the trips table."""
    lines = stream_csv_lines(spark, source, file_glob, max_files_per_trigger)
    start_ingest(lines, out, checkpoint, trigger).awaitTermination()
    return ingested(spark, out)[0]


def streaming_trip_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the ``trip_csv_lines`` files of a data folder through the ingest."""
    run = run_dir or fresh_dir(spark, "streams", "trip_ingest")
    return run_ingest(spark, streamed_path(data_dir, CSV_LINES), f"{run}/tables", f"{run}/checkpoint")


HOURLY_PICKUPS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, zone AS pu_zone, count(DISTINCT record_id) AS trips
FROM taxi_trips LEFT JOIN taxi_zones ON location_id = pu_location_id GROUP BY ALL
"""
