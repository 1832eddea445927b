"""Groups of similar trips: the frequent ones, and those large enough to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.parts import ROWS_PER_PART, parts_for
from zonewise.operators.demand import with_daypart
from zonewise.operators.enrich import ZoneLookup, label

TRAITS = ("borough", "daypart", "payment_type", "ratecode_id")
MIN_SHARE = 0.01
MIN_GROUP = 10
# Columns that the trips of a published group agree in, from the finest level to the coarsest.
LEVELS = (
    ("month", "src", "dst", "day", "hour"),
    ("month", "src", "dst", "day"),
    ("month", "src", "dst"),
    ("month", "src_borough", "dst_borough"),
)


def frequent_trip_profiles(trips: DataFrame, lookup: ZoneLookup, min_share: float = MIN_SHARE) -> DataFrame:
    """``traits``, the four traits and ``trips``: every combination that fits ``min_share`` of all trips or more.

    Trips are counted by all four traits first. The few rows that leaves are then added up for
    every choice of traits.
    """
    placed = label(with_daypart(trips.dropDuplicates(["record_id"])), lookup, "pu_location_id", "pu", ("borough",))
    counted = placed.withColumnRenamed("pu_borough", "borough").groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"))
    fixed = F.concat_ws(",", *[F.when(F.grouping(trait) == 0, F.lit(trait)) for trait in TRAITS])
    cube = counted.cube(*TRAITS).agg(fixed.alias("traits"), F.sum("n").alias("trips"))
    # The profile without traits fits all trips.
    everything = F.max("trips").over(Window.partitionBy(F.lit(0)))
    return cube.withColumn("everything", everything).where(F.col("trips") >= min_share * F.col("everything")).select("traits", *TRAITS, "trips")


def open_trip_counts(trips: DataFrame, lookup: ZoneLookup, min_group: int = MIN_GROUP, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``level, month, src, dst, day, hour, trips``: trip counts in which no small group shows.

    At each of the ``LEVELS``, groups of at least ``min_group`` trips are published and only the
    other trips go on to the next. What is left after the last is withheld.
    """
    parts = parts_for(trips, rows_per_part)
    ends = trips.repartition(parts, "record_id").dropDuplicates(["record_id"])
    for column, end in (("pu_location_id", "pu"), ("do_location_id", "do")):
        ends = label(ends, lookup, column, end, ("zone", "borough"))
    time = F.col("tpep_pickup_datetime")
    open_ = F.col("level").isNull()
    group, boroughs = ("level", *LEVELS[0]), ("src_borough", "dst_borough")
    cells = ends.select(
        F.lit(None).cast("int").alias("level"), "month", F.col("pu_zone").alias("src"), F.col("do_zone").alias("dst"),
        F.to_date(time).alias("day"), F.hour(time).alias("hour"),
        F.col("pu_borough").alias("src_borough"), F.col("do_borough").alias("dst_borough"), F.lit(1).alias("n"),
    )
    # Trips still open lose the columns that a level lacks and are added up again, so that a group is
    # a few rows, one for each pair of boroughs its zone names occur in, however many trips it has.
    for number, columns in enumerate(LEVELS[:-1], 1):
        lacking = [column for column in ("day", "hour") if column not in columns]
        cells = cells.withColumns({column: F.when(~open_, F.col(column)) for column in lacking})
        if number != 2:  # The days of a route are still together from the level before.
            cells = cells.repartition(parts, *[column for column in columns if column != "hour"])
        cells = cells.groupBy(*group, *boroughs).agg(F.sum("n").alias("n"))
        size = F.sum("n").over(Window.partitionBy(*group))
        cells = cells.withColumn("level", F.coalesce("level", F.when(size >= min_group, F.lit(number))))
    last = {"src": "src_borough", "dst": "dst_borough", "day": None, "hour": None}
    shown = {column: F.when(~open_, F.col(column)).otherwise(F.col(other) if other else F.lit(None)) for column, other in last.items()}
    counted = cells.withColumns(shown).groupBy(*group).agg(F.sum("n").alias("trips"))
    level = F.coalesce("level", F.when(F.col("trips") >= min_group, F.lit(len(LEVELS))))
    return counted.withColumn("level", level).where("level IS NOT NULL")


FREQUENT_TRIP_PROFILES_SQL = """
WITH records AS (
  SELECT DISTINCT record_id, borough, payment_type, ratecode_id,
         ['midnight', 'morning', 'afternoon', 'evening'][hour(tpep_pickup_datetime) // 6 + 1] AS daypart
  FROM taxi_trips LEFT JOIN taxi_zones ON location_id = pu_location_id)
SELECT concat_ws(',', CASE WHEN grouping(borough) = 0 THEN 'borough' END, CASE WHEN grouping(daypart) = 0 THEN 'daypart' END,
                 CASE WHEN grouping(payment_type) = 0 THEN 'payment_type' END, CASE WHEN grouping(ratecode_id) = 0 THEN 'ratecode_id' END) AS traits,
       borough, daypart, payment_type, ratecode_id, count(*) AS trips
FROM records GROUP BY CUBE (borough, daypart, payment_type, ratecode_id)
HAVING count(*) >= 0.01 * (SELECT count(*) FROM records)
"""

OPEN_TRIP_COUNTS_SQL = """
WITH records AS (
  SELECT DISTINCT record_id, source_month AS month, p.zone AS src, d.zone AS dst, p.borough AS src_borough, d.borough AS dst_borough,
         CAST(tpep_pickup_datetime AS DATE) AS day, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour
  FROM taxi_trips LEFT JOIN taxi_zones p ON p.location_id = pu_location_id LEFT JOIN taxi_zones d ON d.location_id = do_location_id),
a AS (SELECT *, count(*) OVER (PARTITION BY month, src, dst, day, hour) AS n1 FROM records),
b AS (SELECT *, count(*) OVER (PARTITION BY month, src, dst, day) AS n2 FROM a WHERE n1 < 10),
c AS (SELECT *, count(*) OVER (PARTITION BY month, src, dst) AS n3 FROM b WHERE n2 < 10)
SELECT 1 AS level, month, src, dst, day, hour, count(*) AS trips FROM a WHERE n1 >= 10 GROUP BY ALL
UNION ALL SELECT 2, month, src, dst, day, NULL, count(*) FROM b WHERE n2 >= 10 GROUP BY ALL
UNION ALL SELECT 3, month, src, dst, NULL, NULL, count(*) FROM c WHERE n3 >= 10 GROUP BY ALL
UNION ALL SELECT 4, month, src_borough, dst_borough, NULL, NULL, count(*) FROM c WHERE n3 < 10 GROUP BY ALL HAVING count(*) >= 10
"""
