"""The quickest way between any two zones, also through others.

Direct rides are reduced to one median per route. Ways are then put together from two known halves,
so each round doubles the number of rides in a way; it ends when no way gets quicker. A round costs
the number of zones to the third power at most, however many trips there are. Times are whole
numbers, so that sums are equal whatever the order of their parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.functions.time_parts import elapsed_seconds
from zonewise.operators.enrich import ZoneLookup, label_names
from zonewise.operators.routes import known_routes
from zonewise.session import fresh_dir

MIN_TRIPS = 5
# Half microseconds: medians of two whole microseconds are whole numbers.
PER_SECOND = 2_000_000


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "connections")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def direct_rides(trips: DataFrame, lookup: ZoneLookup, min_trips: int = MIN_TRIPS) -> DataFrame:
    """``src, dst, cost``: the median time between different known zones with at least ``min_trips`` records."""
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    records = trips.where(start < end).select("record_id", "pu_location_id", "do_location_id", elapsed_seconds(start, end).alias("seconds"))
    counted = records.dropDuplicates(["record_id"]).groupBy("pu_location_id", "do_location_id", "seconds").agg(F.count(F.lit(1)).alias("rides"))
    named = known_routes(label_names(counted, lookup).withColumnsRenamed({"pu_zone": "src", "do_zone": "dst"})).where("src <> dst")
    median = F.percentile((F.col("seconds") * PER_SECOND).cast("double"), 0.5, F.col("rides")).cast("bigint")
    return named.groupBy("src", "dst").agg(F.sum("rides").alias("rides"), median.alias("cost")).where(F.col("rides") >= min_trips).drop("rides")


def fastest_connections(trips: DataFrame, lookup: ZoneLookup, min_trips: int = MIN_TRIPS) -> DataFrame:
    """``src, dst, minutes, stops, direct_minutes`` for every pair of zones that rides connect."""
    direct = _stored(direct_rides(trips, lookup, min_trips))
    ways = direct.withColumns({"stops": F.array().cast("array<string>"), "fresh": F.lit(True)})
    while True:
        first = ways.select("src", F.col("dst").alias("via"), F.col("cost").alias("cost_1"), F.col("fresh").alias("fresh_1"))
        second = ways.select(F.col("src").alias("via"), "dst", F.col("cost").alias("cost_2"), F.col("fresh").alias("fresh_2"))
        # Two halves that both are old have met before.
        met = first.join(second, "via").where("src <> dst AND (fresh_1 OR fresh_2)").withColumn("cost", F.col("cost_1") + F.col("cost_2"))
        best = met.groupBy("src", "dst").agg(F.min("cost").alias("new_cost"), F.min_by("via", "cost").alias("via"))
        better = ways.join(best, ["src", "dst"], "full").where("cost IS NULL OR new_cost < cost").select("src", "dst", F.col("new_cost").alias("cost"), "via")
        better = _stored(better)
        if better.isEmpty():
            break
        stops_1, stops_2 = (ways.select(F.col(a).alias(c), F.col(b).alias(d), F.col("stops").alias(s)) for a, b, c, d, s in (("src", "dst", "src", "via", "stops_1"), ("src", "dst", "via", "dst", "stops_2")))
        joined = better.join(stops_1, ["src", "via"]).join(stops_2, ["via", "dst"])
        fresh = joined.select("src", "dst", "cost", F.concat("stops_1", F.array("via"), "stops_2").alias("stops"), F.lit(True).alias("fresh"))
        kept = ways.join(better, ["src", "dst"], "left_anti").withColumn("fresh", F.lit(False))
        ways = _stored(fresh.unionByName(kept))

    def minutes(cost: str):
        return F.col(cost) / (60 * PER_SECOND)

    known = direct.select("src", "dst", F.col("cost").alias("direct"))
    return ways.join(known, ["src", "dst"], "left").select("src", "dst", minutes("cost").alias("minutes"), "stops", minutes("direct").alias("direct_minutes"))
