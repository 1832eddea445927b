"""Each trip record once, with everything that makes it suspect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.operators.enrich import ZoneLookup, label

UNKNOWN_BOROUGH = "Unknown"


def _first_of_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn("pickup_month", F.trunc("tpep_pickup_datetime", "month"))


def usual_months(trips: DataFrame) -> DataFrame:
    """``source_month, usual_month``: the calendar month most of its records were picked up in.

    Resent records count once; the earliest month wins a tie. One row for each monthly file.
    """
    dated = _first_of_month(trips).where("pickup_month IS NOT NULL").select("source_month", "pickup_month", "record_id").distinct()
    counted = dated.groupBy("source_month", "pickup_month").agg(F.count(F.lit(1)).alias("records"))
    first = F.min(F.struct((-F.col("records")).alias("negated"), "pickup_month"))
    return counted.groupBy("source_month").agg(first.alias("first")).select("source_month", F.col("first.pickup_month").alias("usual_month"))


def most_common_month(trips: DataFrame) -> DataFrame:
    """The calendar month of most pickups, as its first day; every row counts, and the earliest month wins a tie."""
    counted = _first_of_month(trips).where("pickup_month IS NOT NULL").groupBy("pickup_month").agg(F.count(F.lit(1)).alias("pickups"))
    return counted.orderBy(F.desc("pickups"), "pickup_month").limit(1).select("pickup_month")


def check_trips(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Every record once, in all its columns, with ``issues``: the names of the checks it fails, or none."""
    columns = trips.columns
    records = _first_of_month(trips.dropDuplicates(["record_id"])).join(F.broadcast(usual_months(trips)), "source_month", "left")
    placed = label(label(records, lookup, "pu_location_id", "pu", ("borough",)), lookup, "do_location_id", "do", ("borough",))
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")

    def unknown(end_of_trip: str):
        return F.col(f"{end_of_trip}_zone_id").isNull() | F.col(f"{end_of_trip}_borough").eqNullSafe(F.lit(UNKNOWN_BOROUGH))

    checks = {
        "no_distance": F.col("trip_distance") <= 0,
        "no_time": start.isNull() | end.isNull(),
        "not_forward": end <= start,
        "outside_month": F.col("pickup_month") != F.col("usual_month"),
        "unknown_zone": unknown("pu") | unknown("do"),
    }
    issues = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))
    return placed.select(*columns, issues.alias("issues"))


TRIP_ISSUES_SQL = """
WITH records AS (SELECT DISTINCT ON (record_id) * FROM taxi_trips),
months AS (
  SELECT source_month, date_trunc('month', tpep_pickup_datetime) AS m, count(*) AS n
  FROM records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2),
usual AS (SELECT source_month, arg_min(m, (-n, m)) AS m FROM months GROUP BY 1)
SELECT record_id, r.source_month AS month, concat_ws(',',
  CASE WHEN trip_distance <= 0 THEN 'no_distance' END,
  CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'no_time' END,
  CASE WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'not_forward' END,
  CASE WHEN date_trunc('month', tpep_pickup_datetime) <> u.m THEN 'outside_month' END,
  CASE WHEN coalesce(p.borough, 'Unknown') = 'Unknown' OR coalesce(d.borough, 'Unknown') = 'Unknown' THEN 'unknown_zone' END
  ) AS issues
FROM records r
LEFT JOIN usual u ON u.source_month = r.source_month
LEFT JOIN taxi_zones p ON p.location_id = r.pu_location_id
LEFT JOIN taxi_zones d ON d.location_id = r.do_location_id
"""
