"""Trips compared with those before and after them on their route.

A route may hold a large share of all trips, so its trips aren't put in order in one piece. Each
day of a route is ordered on its own; a short list with one row for each route and day carries the
last and first trip over to the neighbouring days. Trips are shuffled once, into more parts the more
there are, so that a task orders about as many in a large table as in a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.parts import ROWS_PER_PART, parts_for
from zonewise.functions.time_parts import wall_micros
from zonewise.operators.enrich import ZoneLookup, label_names
from zonewise.operators.routes import known_routes

PARTNER_MINUTES = 5


def _daily_records(trips: DataFrame, ends: tuple[str, str], parts: int) -> DataFrame:
    """Every dated record once as ``record_id, total_amount, at``, those of a route's day together in one of ``parts``."""
    time = "tpep_pickup_datetime"
    dated = trips.where(F.col(time).isNotNull())
    dated = dated.select(*ends, F.to_date(time).alias("day"), "record_id", "total_amount", wall_micros(time).alias("at"))
    return dated.repartition(parts, *ends, "day").dropDuplicates([*ends, "day", "record_id"])


def fare_against_last_trip(trips: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``record_id, total_amount, last_record_id, last_total, change`` for every record with a pickup time.

    The last trip is the latest one picked up earlier on the same pair of location ids, however
    long ago; of several at that moment, the one with the largest record id.
    """
    route = ("pu_location_id", "do_location_id")
    records = _daily_records(trips, route, parts_for(trips, rows_per_part))
    trip = F.struct("at", "record_id", "total_amount")
    latest = records.groupBy(*route, "day").agg(F.max(trip).alias("latest"))
    earlier_days = Window.partitionBy(*route).orderBy("day")
    carried = latest.select(*route, "day", F.lag("latest").over(earlier_days).alias("carried"))
    earlier = Window.partitionBy(*route, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    last = F.coalesce(F.max(trip).over(earlier), F.col("carried"))
    return records.join(carried, [*route, "day"]).withColumn("last", last).select(
        "record_id",
        "total_amount",
        F.col("last.record_id").alias("last_record_id"),
        F.col("last.total_amount").alias("last_total"),
        (F.col("total_amount") - F.col("last.total_amount")).alias("change"),
    )


def shareable_trips(trips: DataFrame, lookup: ZoneLookup, minutes: int = PARTNER_MINUTES, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``src, dst, trips, shareable`` for every route between known zones.

    A trip is shareable if another one of its route starts at most ``minutes`` earlier or later.
    Only the nearest starts on either side matter, so no pairs of trips are formed.
    """
    route = ("src", "dst")
    named = label_names(trips, lookup).withColumnsRenamed({"pu_zone": "src", "do_zone": "dst"})
    starts = _daily_records(known_routes(named), route, parts_for(trips, rows_per_part)).groupBy(*route, "day", "at").agg(F.count(F.lit(1)).alias("trips"))
    days = Window.partitionBy(*route).orderBy("day")
    edges = starts.groupBy(*route, "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    edges = edges.select(*route, "day", F.lag("last").over(days).alias("day_before"), F.lead("first").over(days).alias("day_after"))
    within = Window.partitionBy(*route, "day").orderBy("at")
    before, after = F.coalesce(F.lag("at").over(within), "day_before"), F.coalesce(F.lead("at").over(within), "day_after")
    gap = F.least(F.col("at") - before, after - F.col("at"))
    near = (F.col("trips") > 1) | F.coalesce(gap <= minutes * 60_000_000, F.lit(False))
    return starts.join(edges, [*route, "day"]).withColumn("near", near).groupBy(*route).agg(
        F.sum("trips").alias("trips"), F.sum(F.when(F.col("near"), F.col("trips")).otherwise(0)).alias("shareable")
    )


FARE_AGAINST_LAST_TRIP_SQL = """
WITH records AS (
  SELECT DISTINCT record_id, pu_location_id AS pu, do_location_id AS dropoff, tpep_pickup_datetime AS moment, total_amount
  FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL),
moments AS (
  SELECT pu, dropoff, moment, max(record_id) AS last_record_id, arg_max(total_amount, record_id) AS last_total FROM records GROUP BY ALL)
SELECT record_id, total_amount, last_record_id, last_total, total_amount - last_total AS change
FROM records r ASOF LEFT JOIN moments m ON r.pu = m.pu AND r.dropoff = m.dropoff AND r.moment > m.moment
"""

SHAREABLE_TRIPS_SQL = """
WITH records AS (
  SELECT DISTINCT record_id, p.zone AS src, d.zone AS dst, tpep_pickup_datetime AS moment
  FROM taxi_trips JOIN taxi_zones p ON p.location_id = pu_location_id JOIN taxi_zones d ON d.location_id = do_location_id
  WHERE tpep_pickup_datetime IS NOT NULL AND p.zone NOT IN ('NV', 'NA') AND d.zone NOT IN ('NV', 'NA'))
SELECT src, dst, count(*) AS trips,
       count(*) FILTER (EXISTS (
         SELECT 1 FROM records o WHERE o.src = r.src AND o.dst = r.dst AND o.record_id <> r.record_id
         AND o.moment BETWEEN r.moment - INTERVAL 5 MINUTE AND r.moment + INTERVAL 5 MINUTE)) AS shareable
FROM records r GROUP BY src, dst
"""
