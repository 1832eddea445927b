"""Pickups to expect in each zone, by day of the week and hour.

A zone's history in one such slot is thin, so it is weighed against what the zone's total and the
whole city's week would give it: the mean of a Poisson rate under a gamma prior. The more pickups
a slot is expected to have, the more its own history decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.operators.enrich import ZoneLookup, label

# Pickups that the prior weighs as much as.
PRIOR_PICKUPS = 50.0


def dated_pickups(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """``zone, day, hour, pickups``; trips without a pickup time have NULL as day and hour."""
    at = F.col("tpep_pickup_datetime")
    counted = trips.groupBy("pu_location_id", F.to_date(at).alias("day"), F.hour(at).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    named = label(counted, lookup, "pu_location_id", "pu").where("pu_zone_id IS NOT NULL")
    return named.groupBy(F.col("pu_zone").alias("zone"), "day", "hour").agg(F.sum("n").alias("pickups"))


def weekly_rates(pickups: DataFrame, first: Column, last: Column, prior: float = PRIOR_PICKUPS) -> DataFrame:
    """``zone, weekday, hour, expected`` for all 168 slots of every zone, learnt from the days ``first`` to ``last``."""
    spark = pickups.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    weekdays = days.groupBy(F.weekday("day").alias("weekday")).agg(F.count(F.lit(1)).alias("days"))
    within = F.col("day").between(first, last)
    slots = pickups.where(within).groupBy("zone", F.weekday("day").alias("weekday"), "hour").agg(F.sum("pickups").alias("seen"))
    # One week of hours for the whole city, and one row for each zone.
    city = slots.groupBy("weekday", "hour").agg(F.sum("seen").alias("city_seen"))
    zones = pickups.groupBy("zone").agg(F.coalesce(F.sum(F.when(within, F.col("pickups"))), F.lit(0)).alias("zone_seen"))
    total = F.greatest(F.coalesce(slots.agg(F.sum("seen")).scalar(), F.lit(0)), F.lit(1))
    week = zones.select("zone", "zone_seen", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    week = week.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    joined = week.join(F.broadcast(weekdays), "weekday").join(F.broadcast(city), ["weekday", "hour"], "left").join(slots, ["zone", "weekday", "hour"], "left")
    usual = F.col("zone_seen") * F.coalesce("city_seen", F.lit(0)) / total
    # Both counts are over all of the slot's days.
    rate = usual * (F.coalesce("seen", F.lit(0)) + prior) / (usual + prior) / F.col("days")
    return joined.select("zone", "weekday", "hour", rate.alias("expected"))


def forecast_month(rates: DataFrame, actual: DataFrame, first: Column, last: Column) -> DataFrame:
    """``zone, day, hour, pickups, expected`` for every hour from ``first`` to ``last``."""
    days = rates.withColumn("day", F.explode(F.sequence(first, last))).where(F.weekday("day") == F.col("weekday"))
    return days.join(actual, ["zone", "day", "hour"], "left").select(
        "zone", "day", "hour", F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"), "expected"
    )
