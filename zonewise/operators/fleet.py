"""How many cabs are on a trip at once.

A trip adds one cab when it starts and takes it away when it ends, so the number under way is a
running sum of these changes. Changes are first added up by moment, which leaves at most one row
for each second however many trips there are. The running sum is taken within hours, on top of the
number under way when the hour begins; only that short list of hours is summed in one piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.session import work_root


def _by_hour(changes: DataFrame) -> DataFrame:
    """Per hour with a change: ``before``, the number under way as it begins, and ``after``."""
    order = Window.orderBy("day", "hour")
    hours = changes.groupBy(F.to_date("at").alias("day"), F.hour("at").alias("hour")).agg(F.sum("change").alias("change"))
    after = F.sum("change").over(order)
    return hours.select(
        "day", "hour", (after - F.col("change")).alias("before"), after.alias("after"), F.lead("day").over(order).alias("next_day")
    )


def fleet_in_use(trips: DataFrame) -> DataFrame:
    """Per calendar day, the most trips under way at one moment, and the first such moment.

    Resent records count once. A trip is under way from its pickup up to, not including, its
    drop-off; trips without both times in that order never are. Days on which trips only run on
    are listed too, with midnight as their first moment.
    """
    work_root(trips.sparkSession)
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    records = trips.where(start < end).select("record_id", start.alias("start"), end.alias("end")).dropDuplicates(["record_id"])
    both = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    changes = records.select(F.inline(both)).groupBy("at").agg(F.sum("change").alias("change")).checkpoint()

    # Every midnight that trips run across is a moment of its own day.
    across = _by_hour(changes).where((F.col("after") > 0) & (F.col("next_day") > F.col("day")))
    days = across.select(F.explode(F.sequence(F.date_add("day", 1), "next_day")).alias("day"))
    midnights = days.select(F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))
    moments = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.withColumns({"day": F.to_date("at"), "hour": F.hour("at")})

    within = Window.partitionBy("day", "hour").orderBy("at")
    running = moments.join(_by_hour(moments).select("day", "hour", "before"), ["day", "hour"]).select(
        "day", "at", (F.col("before") + F.sum("change").over(within)).alias("under_way")
    )
    peak = F.min(F.struct((-F.col("under_way")).alias("negated"), "at")).alias("peak")
    found = running.where("under_way > 0").groupBy("day").agg(peak)
    return found.select("day", (-F.col("peak.negated")).alias("peak_trips"), F.col("peak.at").alias("peak_time"))


FLEET_IN_USE_SQL = """
WITH records AS (
  SELECT DISTINCT record_id, tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e
  FROM taxi_trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime),
days AS (
  SELECT DISTINCT CAST(unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS TIMESTAMP) AS moment
  FROM records),
changes AS (
  SELECT moment, sum(change) AS change
  FROM (SELECT s AS moment, 1 AS change FROM records UNION ALL SELECT e, -1 FROM records UNION ALL SELECT moment, 0 FROM days) c
  GROUP BY moment),
running AS (SELECT moment, sum(change) OVER (ORDER BY moment) AS n FROM changes)
SELECT CAST(moment AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_time
FROM running WHERE n > 0 GROUP BY 1
"""
