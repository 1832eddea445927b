"""How long a ride between two zones usually takes.

Rides are counted by id pair, time of day and duration before anything is sorted, so the exact
median is taken over the distinct durations of a route, not over its rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.functions.time_parts import elapsed_seconds
from zonewise.operators.demand import with_daypart
from zonewise.operators.enrich import ZoneLookup, label_names
from zonewise.operators.routes import known_routes


def route_travel_times(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """``src, dst, daypart, trips, median_minutes`` for rides between known zones that end after they start."""
    rides = with_daypart(trips.where(F.col("tpep_pickup_datetime") < F.col("tpep_dropoff_datetime")))
    seconds = elapsed_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("seconds")
    counted = rides.groupBy("pu_location_id", "do_location_id", "daypart", seconds).agg(F.count(F.lit(1)).alias("rides"))
    named = label_names(counted, lookup).withColumnsRenamed({"pu_zone": "src", "do_zone": "dst"})
    return known_routes(named).groupBy("src", "dst", "daypart").agg(
        F.sum("rides").alias("trips"),
        (F.percentile(F.col("seconds").cast("double"), 0.5, F.col("rides")) / 60).alias("median_minutes"),
    )


ROUTE_TRAVEL_TIMES_SQL = """
SELECT p.zone AS src, d.zone AS dst,
       CASE WHEN hour(tpep_pickup_datetime) < 6 THEN 'midnight' WHEN hour(tpep_pickup_datetime) < 12 THEN 'morning'
            WHEN hour(tpep_pickup_datetime) < 18 THEN 'afternoon' ELSE 'evening' END AS daypart,
       count(*) AS trips,
       quantile_cont(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime), 0.5) / 6e7 AS median_minutes
FROM taxi_trips t
JOIN taxi_zones p ON p.location_id = t.pu_location_id
JOIN taxi_zones d ON d.location_id = t.do_location_id
WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND p.zone NOT IN ('NV', 'NA') AND d.zone NOT IN ('NV', 'NA')
GROUP BY 1, 2, 3
"""
