"""Pickup demand: trips per pickup zone, per time of day, and the leaderboards,
slices and chart measures built on them.

Counts are taken on (month, [daypart,] pickup id) first, map-side, then
labelled and re-summed by zone name, so the shuffle carries one row per id per
task whatever the skew of pickups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.time_parts import DAYPARTS, daypart, pickup_hour
from zonewise.operators.enrich import ZoneLookup, label
from zonewise.operators.ranking import rank_all, top_k

# Monthly pickups above which the bubble chart labels a zone as major.
MAJOR_ZONE_PICKUPS = 7480


def with_daypart(trips: DataFrame) -> DataFrame:
    """Add ``daypart`` from the pickup hour; a NULL pickup time gives NULL."""
    return trips.withColumn("daypart", daypart(pickup_hour("tpep_pickup_datetime")))


def pickup_counts(trips: DataFrame, lookup: ZoneLookup, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Trips per month, extra keys ``by`` and pickup zone name: ``month, *by, pu_zone, trips``.

    Each row counts once, or ``weight`` times when the input is already a count table.
    """
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    ids = trips.groupBy("month", *by, "pu_location_id").agg(measure.alias("trips"))
    named = label(ids, lookup, "pu_location_id", "pu")
    return named.groupBy("month", *by, "pu_zone").agg(F.sum("trips").alias("trips"))


def zone_pickups(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Pickups per month and pickup zone name."""
    return pickup_counts(trips, lookup)


def daypart_pickups(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Pickups per month, time of day and pickup zone name; NULL daypart is a group."""
    return pickup_counts(with_daypart(trips), lookup, ["daypart"])


def hourly_pickups(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Pickups per month, pickup hour and pickup zone name; NULL hour is a group."""
    with_hour = trips.withColumn("pickup_hour", pickup_hour("tpep_pickup_datetime"))
    return pickup_counts(with_hour, lookup, ["pickup_hour"]).select("month", "pickup_hour", "pu_zone", "trips")


def zone_order() -> list:
    """Busiest first; ties by zone name in code-point order, NULL last."""
    return [F.col("trips").desc(), F.col("pu_zone").asc_nulls_last()]


def rank_by_volume(counts: DataFrame, within: Sequence[str] = ("month",), tie_keys: Sequence[str] = ()) -> DataFrame:
    """Number every count row within ``within`` groups, busiest first."""
    order = [F.col("trips").desc(), *[F.col(c).asc_nulls_last() for c in tie_keys], F.col("pu_zone").asc_nulls_last()]
    return rank_all(counts, list(within), order)


def top_zones(zone_counts: DataFrame, k: int = 20) -> DataFrame:
    """Each month's ``k`` busiest pickup zones: ``month, rank, pu_zone, trips``."""
    return top_k(zone_counts, ["month"], zone_order(), k).select("month", "rank", "pu_zone", "trips")


def top_zones_by_daypart(daypart_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones of each month and time of day; no-time trips left out."""
    known = daypart_counts.where(F.col("daypart").isNotNull())
    return top_k(known, ["month", "daypart"], zone_order(), k).select("month", "daypart", "rank", "pu_zone", "trips")


def pickup_slice(trips: DataFrame, lookup: ZoneLookup, month: int = 1, part: str = "morning") -> DataFrame:
    """Pickups per zone name for one month and time of day: ``month, daypart, pu_zone, trips``."""
    if part not in DAYPARTS:
        raise ValueError(f"daypart must be one of {DAYPARTS}")
    chosen = with_daypart(trips.where(F.col("month") == F.lit(month))).where(F.col("daypart") == F.lit(part))
    return pickup_counts(chosen, lookup, ["daypart"]).select("month", "daypart", "pu_zone", "trips")


def slice_peak(daypart_counts: DataFrame) -> DataFrame:
    """Largest zone count per month and time of day, which scales the bar chart."""
    return (
        daypart_counts.where(F.col("daypart").isNotNull())
        .groupBy("month", "daypart")
        .agg(F.max("trips").alias("peak_trips"))
    )


def flag_major(zone_counts: DataFrame, threshold: int = MAJOR_ZONE_PICKUPS) -> DataFrame:
    """Add ``major``: strictly more than ``threshold`` trips."""
    return zone_counts.withColumn("major", F.col("trips") > F.lit(threshold))


def zone_share(top: DataFrame) -> DataFrame:
    """Each listed zone's share of its month's listed pickups."""
    total = F.sum("trips").over(Window.partitionBy("month"))
    return (
        top.withColumn("top_total", total)
        .withColumn("share", F.col("trips") / F.col("top_total"))
        .select("month", "rank", "pu_zone", "trips", "top_total", "share")
    )


def bubble_chart_data(top: DataFrame, threshold: int = MAJOR_ZONE_PICKUPS) -> DataFrame:
    """Top zones with their share of the month's listed pickups and the major flag."""
    return flag_major(zone_share(top), threshold).select("month", "rank", "pu_zone", "trips", "share", "major")


def daypart_chart_data(top_by_daypart: DataFrame) -> DataFrame:
    """Top zones per time of day with bar heights relative to the slice's peak."""
    peak = F.max("trips").over(Window.partitionBy("month", "daypart"))
    return (
        top_by_daypart.withColumn("peak_trips", peak)
        .withColumn("height", F.col("trips") / F.col("peak_trips"))
        .select("month", "daypart", "rank", "pu_zone", "trips", "peak_trips", "height")
    )


def leaderboard_wide(top: DataFrame, months: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Monthly leaderboards side by side: one row per rank, a zone and count per month."""
    wide = top.where(F.col("month").isin(list(months))).groupBy("rank").pivot("month", list(months)).agg(
        F.first("pu_zone").alias("zone"), F.first("trips").alias("trips")
    )
    cols = [F.col("rank")]
    for m in months:
        cols += [F.col(f"{m}_zone").alias(f"zone_m{m}"), F.col(f"{m}_trips").alias(f"trips_m{m}")]
    return wide.select(*cols)


PICKUPS_SQL = """
SELECT t.source_month AS month, z.zone AS pu_zone, count(*) AS trips
FROM taxi_trips t LEFT JOIN taxi_zones z ON z.location_id = t.pu_location_id
GROUP BY 1, 2
"""

DAYPART_SQL = """CASE WHEN hour(t.tpep_pickup_datetime) < 6 THEN 'midnight'
            WHEN hour(t.tpep_pickup_datetime) < 12 THEN 'morning'
            WHEN hour(t.tpep_pickup_datetime) < 18 THEN 'afternoon'
            WHEN hour(t.tpep_pickup_datetime) <= 23 THEN 'evening' END"""

DAYPART_PICKUPS_SQL = f"""
SELECT t.source_month AS month, {DAYPART_SQL} AS daypart, z.zone AS pu_zone, count(*) AS trips
FROM taxi_trips t LEFT JOIN taxi_zones z ON z.location_id = t.pu_location_id
GROUP BY 1, 2, 3
"""

HOURLY_PICKUPS_SQL = """
SELECT t.source_month AS month, CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       z.zone AS pu_zone, count(*) AS trips
FROM taxi_trips t LEFT JOIN taxi_zones z ON z.location_id = t.pu_location_id
GROUP BY 1, 2, 3
"""

ZONE_PICKUPS_REPORT_SQL = f"""
SELECT pu_zone, month, trips,
       CAST(row_number() OVER (PARTITION BY month ORDER BY trips DESC, pu_zone ASC NULLS LAST) AS INTEGER) AS rank
FROM ({PICKUPS_SQL}) c
"""

DAYPART_PICKUPS_REPORT_SQL = f"""
SELECT daypart, pu_zone, month, trips,
       CAST(row_number() OVER (PARTITION BY month
            ORDER BY trips DESC, daypart ASC NULLS LAST, pu_zone ASC NULLS LAST) AS INTEGER) AS rank
FROM ({DAYPART_PICKUPS_SQL}) c
"""

TOP_ZONES_SQL = f"""
SELECT month, rank, pu_zone, trips FROM (
  SELECT month, pu_zone, trips,
         CAST(row_number() OVER (PARTITION BY month ORDER BY trips DESC, pu_zone ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({PICKUPS_SQL}) c) r
WHERE rank <= 20
"""

TOP_DAYPART_ZONES_SQL = f"""
SELECT month, daypart, rank, pu_zone, trips FROM (
  SELECT month, daypart, pu_zone, trips,
         CAST(row_number() OVER (PARTITION BY month, daypart
              ORDER BY trips DESC, pu_zone ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({DAYPART_PICKUPS_SQL}) c WHERE daypart IS NOT NULL) r
WHERE rank <= 10
"""

PICKUP_SLICE_SQL = f"""
SELECT month, daypart, pu_zone, trips FROM ({DAYPART_PICKUPS_SQL}) c
WHERE month = 1 AND daypart = 'morning'
"""

SLICE_PEAK_SQL = f"""
SELECT month, daypart, max(trips) AS peak_trips
FROM ({DAYPART_PICKUPS_SQL}) c WHERE daypart IS NOT NULL GROUP BY 1, 2
"""

MAJOR_ZONES_SQL = f"SELECT month, pu_zone, trips, trips > 7480 AS major FROM ({PICKUPS_SQL}) c"

ZONE_SHARE_SQL = f"""
SELECT month, rank, pu_zone, trips, sum(trips) OVER (PARTITION BY month) AS top_total,
       trips / sum(trips) OVER (PARTITION BY month) AS share
FROM ({TOP_ZONES_SQL}) t
"""

BUBBLE_CHART_SQL = f"""
SELECT month, rank, pu_zone, trips, trips / sum(trips) OVER (PARTITION BY month) AS share,
       trips > 7480 AS major
FROM ({TOP_ZONES_SQL}) t
"""

DAYPART_CHART_SQL = f"""
SELECT month, daypart, rank, pu_zone, trips, max(trips) OVER (PARTITION BY month, daypart) AS peak_trips,
       trips / max(trips) OVER (PARTITION BY month, daypart) AS height
FROM ({TOP_DAYPART_ZONES_SQL}) t
"""

LEADERBOARD_WIDE_SQL = f"""
SELECT rank,
  max(CASE WHEN month = 1 THEN pu_zone END) AS zone_m1, max(CASE WHEN month = 1 THEN trips END) AS trips_m1,
  max(CASE WHEN month = 2 THEN pu_zone END) AS zone_m2, max(CASE WHEN month = 2 THEN trips END) AS trips_m2,
  max(CASE WHEN month = 3 THEN pu_zone END) AS zone_m3, max(CASE WHEN month = 3 THEN trips END) AS trips_m3,
  max(CASE WHEN month = 4 THEN pu_zone END) AS zone_m4, max(CASE WHEN month = 4 THEN trips END) AS trips_m4
FROM ({TOP_ZONES_SQL}) t WHERE month BETWEEN 1 AND 4
GROUP BY rank
"""
