"""The hours at which a zone's demand moved to another level.

Trips are counted by zone and hour first, so a zone's series grows with the calendar, not with the
trips. Each series is then cut into stretches of steady demand at the least total cost. A cut costs
as much as a chance improvement is worth, so only real shifts are cut.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.operators.cleaning import usual_months

# Costs that differ by less are equal.
EQUAL = 1e-9


def steady_stretches(pickups: np.ndarray) -> list[int]:
    """Where the stretches of the cheapest segmentation of hourly ``pickups`` begin.

    A stretch of ``h`` hours with ``s`` pickups costs ``s * ln(h / s)`` and each cut ``ln(n)``. Within
    hours without pickups a cut is cheapest at either end, so only places next to a pickup matter.
    Solved from the last one backwards; ends that no earlier start can prefer again are given up.
    """
    n = len(pickups)
    busy = np.concatenate([[True], pickups > 0, [True]])
    places = np.flatnonzero(busy[1:] | busy[:-1])
    total = np.concatenate([[0], np.cumsum(pickups)])[places].astype(np.float64)
    cut, last = np.log(n), len(places) - 1
    cost, next_cut = np.zeros(last + 1), np.zeros(last + 1, np.int64)
    cost[last] = -cut
    ends = np.array([last])
    for i in range(last - 1, -1, -1):
        s = total[ends] - total[i]
        own = s * np.log((places[ends] - places[i]) / np.maximum(s, 1)) + cost[ends]
        least = own.min()
        cost[i] = least + cut
        # Among equals, the earliest end; ends are in descending order.
        next_cut[i] = ends[np.flatnonzero(own <= least + EQUAL)[-1]]
        ends = np.append(ends[own <= cost[i] + EQUAL], i)
    starts = [0]
    while next_cut[starts[-1]] < last:
        starts.append(int(next_cut[starts[-1]]))
    return places[starts].tolist()


def demand_shifts(trips: DataFrame) -> DataFrame:
    """``location_id, from_hour, hours, pickups, per_hour``: each zone's stretches of steady demand.

    Covers all hours of the calendar months that most of a monthly file's records were picked up in.
    Records count once; those outside these months, or without a time, don't count.
    """
    time = F.col("tpep_pickup_datetime")
    months = sorted({row["usual_month"] for row in usual_months(trips).select("usual_month").distinct().collect()})
    starts = np.concatenate([np.zeros(0, "datetime64[h]"), *[np.arange(np.datetime64(m, "M"), np.datetime64(m, "M") + 1, dtype="datetime64[M]").astype("datetime64[h]") for m in months]])
    ends = (starts.astype("datetime64[M]") + 1).astype("datetime64[h]")
    hours = np.concatenate([np.zeros(0, "datetime64[h]"), *[np.arange(a, b) for a, b in zip(starts, ends, strict=True)]])

    def cut(zone: pd.DataFrame) -> pd.DataFrame:
        at = (zone["day"].to_numpy("datetime64[D]").astype("datetime64[h]") + zone["hour"].to_numpy("timedelta64[h]"))
        pickups = np.zeros(len(hours), np.int64)
        pickups[np.searchsorted(hours, at)] = zone["pickups"]
        first = np.array(steady_stretches(pickups))
        found = pd.DataFrame({
            "location_id": zone["location_id"].iloc[0], "from_hour": hours[first].astype("datetime64[us]"),
            "hours": np.diff(first, append=len(hours)), "pickups": np.add.reduceat(pickups, first),
        })
        return found.assign(per_hour=found["pickups"] / found["hours"])

    records = trips.where(F.trunc(time, "month").isin(months)).select("record_id", F.col("pu_location_id").alias("location_id"), F.to_date(time).alias("day"), F.hour(time).alias("hour"))
    counted = records.dropDuplicates(["record_id"]).groupBy("location_id", "day", "hour").agg(F.count(F.lit(1)).alias("pickups"))
    # The counts are few but the work on them isn't, so their partitions must not be merged.
    spread = counted.repartition(int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions")), "location_id")
    return spread.groupBy("location_id").applyInPandas(cut, "location_id int, from_hour timestamp_ntz, hours bigint, pickups bigint, per_hour double")
