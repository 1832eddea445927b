"""The best deals of each route: trips that no other beats in both time and fare.

Only the lowest fare for each duration can be a best deal, so trips are first reduced to that inside
each task; a route then has no more rows than different durations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.time_parts import elapsed_seconds

ROUTE = ("pu_location_id", "do_location_id")


def route_tradeoffs(trips: DataFrame) -> DataFrame:
    """``record_id, pu_location_id, do_location_id, minutes, total_amount`` of the unbeaten trips.

    A trip is beaten if another of its route takes no longer and costs no more, and is better in one
    of the two; equal trips all stay. Trips count if they end after they start and cost something.
    """
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    paid = trips.where((start < end) & (F.col("total_amount") > 0))
    paid = paid.select("record_id", *ROUTE, elapsed_seconds(start, end).alias("seconds"), "total_amount")
    cheapest = paid.groupBy(*ROUTE, "seconds").agg(F.min("total_amount").alias("total_amount"))
    quicker = Window.partitionBy(*ROUTE).orderBy("seconds").rowsBetween(Window.unboundedPreceding, -1)
    unbeaten = cheapest.withColumn("to_beat", F.min("total_amount").over(quicker)).where("to_beat IS NULL OR total_amount < to_beat")
    best = paid.join(unbeaten.drop("to_beat"), [*ROUTE, "seconds", "total_amount"], "left_semi").dropDuplicates(["record_id"])
    return best.select("record_id", *ROUTE, (F.col("seconds").cast("double") / 60).alias("minutes"), "total_amount")


ROUTE_TRADEOFFS_SQL = """
WITH records AS (
  SELECT DISTINCT record_id, pu_location_id, do_location_id, total_amount,
         (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS minutes
  FROM taxi_trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND total_amount > 0)
SELECT record_id, pu_location_id, do_location_id, minutes, total_amount
FROM records r WHERE NOT EXISTS (
  SELECT 1 FROM records o
  WHERE o.pu_location_id = r.pu_location_id AND o.do_location_id = r.do_location_id AND o.minutes <= r.minutes
    AND o.total_amount <= r.total_amount AND (o.minutes < r.minutes OR o.total_amount < r.total_amount))
"""
