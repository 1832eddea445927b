"""Empty cabs that pile up in a zone, are missing there, and wait for their next trip.

The n-th cab taken from a zone is the n-th that came free there, so waits follow from running counts
and no queue is simulated. Arrivals and departures are first counted by moment, which leaves at most
one row for each second of a zone's day however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.time_parts import wall_micros

PLACE = ("location_id", "day")


def _moments(trips: DataFrame) -> DataFrame:
    """``location_id, day, at, dropoffs, pickups``: what happens at each moment."""
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    records = trips.where(start < end).select("record_id", "pu_location_id", "do_location_id", start.alias("start"), end.alias("end"))

    def event(place: str, time: str, dropoffs: int):
        return F.struct(F.col(place).alias("location_id"), F.col(time).alias("time"), F.lit(dropoffs).alias("dropoffs"), F.lit(1 - dropoffs).alias("pickups"))

    both = F.array(event("do_location_id", "end", 1), event("pu_location_id", "start", 0))
    events = records.dropDuplicates(["record_id"]).select(F.inline(both))
    return events.groupBy("location_id", F.to_date("time").alias("day"), wall_micros("time").alias("at")).agg(
        F.sum("dropoffs").alias("dropoffs"), F.sum("pickups").alias("pickups")
    )


def _waits(running: DataFrame) -> DataFrame:
    """``location_id, day, median_wait_minutes`` of the cabs taken.

    The counts at which the cab taken, or the moment it is taken, changes cut the queue into
    stretches of cabs that came and left together.
    """
    cut = F.array(
        F.struct(F.col("came").alias("n"), F.when(F.col("dropoffs") > 0, F.col("at")).alias("came_at"), F.lit(None).cast("bigint").alias("left_at")),
        F.struct(F.col("left").alias("n"), F.lit(None).cast("bigint").alias("came_at"), F.when(F.col("taken") > 0, F.col("at")).alias("left_at")),
    )
    cuts = running.select(*PLACE, F.inline(cut)).where("came_at IS NOT NULL OR left_at IS NOT NULL")
    cuts = cuts.groupBy(*PLACE, "n").agg(F.min("came_at").alias("came_at"), F.min("left_at").alias("left_at"))
    # From the last cab backwards, the least moment so far is that of the next cut at or after this one.
    backwards = Window.partitionBy(*PLACE).orderBy(F.desc("n"))
    stretches = cuts.select(
        *PLACE,
        (F.col("n") - F.lead("n", 1, 0).over(backwards)).alias("cabs"),
        (F.min("left_at").over(backwards) - F.min("came_at").over(backwards)).alias("wait"),
    )
    median = F.percentile(F.col("wait").cast("double"), 0.5, F.col("cabs")) / 60_000_000
    return stretches.where("wait IS NOT NULL").groupBy(*PLACE).agg(median.alias("median_wait_minutes"))


def cab_rebalancing(trips: DataFrame) -> DataFrame:
    """Per location id and day: ``dropoffs, pickups, sent_in, left_over, median_wait_minutes``.

    Every place starts its day without cabs. A pickup takes the cab that has waited longest, or one
    sent from elsewhere if none waits; drop-offs come before pickups of the same moment. Records
    count once, and only if they end after they start.
    """
    so_far = Window.partitionBy(*PLACE).orderBy("at")
    counted = _moments(trips).withColumns({"came": F.sum("dropoffs").over(so_far), "asked": F.sum("pickups").over(so_far)})
    # Cabs sent in so far: the most that pickups have ever been ahead of drop-offs.
    sent = F.greatest(F.lit(0), F.max(F.col("asked") - F.col("came")).over(so_far))
    running = counted.withColumn("left", F.col("asked") - sent)
    running = running.withColumn("taken", F.col("left") - F.lag("left", 1, 0).over(so_far))
    totals = running.groupBy(*PLACE).agg(F.sum("dropoffs").alias("dropoffs"), F.sum("pickups").alias("pickups"), F.max("left").alias("taken"))
    return totals.join(_waits(running), [*PLACE], "left").select(
        *PLACE, "dropoffs", "pickups",
        (F.col("pickups") - F.col("taken")).alias("sent_in"), (F.col("dropoffs") - F.col("taken")).alias("left_over"),
        "median_wait_minutes",
    )
