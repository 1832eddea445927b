"""Groups of zones that exchange more trips with each other than chance would bring.

A group's score is the share of all trips that stay inside it, less the share expected if its zones'
trips ended anywhere. Every zone starts alone. The best move of a zone, to another group or to one
of its own, is made until no move raises the score; then the best merger of two groups, and so on
until neither helps.

Trips are added up by pair of zones first. That leaves a table that depends on the zones alone, not
on the trips, and is small enough for a single task; more than ``MAX_ZONES`` names are an error.
Ties go by name, so reruns and rows in another order give the same groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.operators.enrich import ZoneLookup, label_names
from zonewise.operators.routes import known_routes

MAX_ZONES = 5000
# A change that raises the score by less isn't made.
MIN_GAIN = 5e-10


def exchanged_trips(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """``zone, other, trips`` between different known zones in either direction; each pair in both orders."""
    records = trips.select("record_id", "pu_location_id", "do_location_id").dropDuplicates(["record_id"])
    counted = records.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("trips"))
    named = known_routes(label_names(counted, lookup).withColumnsRenamed({"pu_zone": "src", "do_zone": "dst"})).where("src <> dst")
    ends = F.array(*[F.struct(F.col(a).alias("zone"), F.col(b).alias("other"), "trips") for a, b in (("src", "dst"), ("dst", "src"))])
    return named.select(F.inline(ends)).groupBy("zone", "other").agg(F.sum("trips").alias("trips"))


def _best(gains: np.ndarray) -> tuple[int, int] | None:
    """Row and column of the largest gain, if any is worth its change; the first of equal ones."""
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    return (int(row), int(column)) if gains[row, column] > MIN_GAIN else None


def group_zones(trips: np.ndarray) -> np.ndarray:
    """The number of each zone's group, given the trips between every two zones in either direction."""
    n, everything = len(trips), trips.sum() / 2
    share, ends = trips / everything, trips.sum(axis=1) / everything / np.sqrt(2)
    group = np.arange(n)
    # What each zone exchanges with each group, and each group's part of all ends of trips.
    drawn, size = share.copy(), ends.copy()
    while True:
        held, rest = drawn[np.arange(n), group], size[group] - ends
        gains = drawn - held[:, None] - ends[:, None] * (size - rest[:, None])
        # Its own group stands for the zone leaving it to be alone.
        gains[np.arange(n), group] = ends * rest - held
        if change := _best(gains):
            zone, target = change
            if target == group[zone]:
                target = int(np.setdiff1d(np.arange(n), group)[0])
            drawn[:, group[zone]] -= share[:, zone]
            size[group[zone]] -= ends[zone]
            drawn[:, target] += share[:, zone]
            size[target] += ends[zone]
            group[zone] = target
            continue
        together = np.zeros((n, n))
        np.add.at(together, group, drawn)
        change = _best(np.triu(together - np.outer(size, size), 1))
        if change is None:
            return group
        kept, joined = change
        group[group == joined] = kept
        drawn[:, kept] += drawn[:, joined]
        size[kept] += size[joined]
        drawn[:, joined] = size[joined] = 0


def _communities(pairs: pd.DataFrame) -> pd.DataFrame:
    names = np.array(sorted(pairs["zone"].unique()), object)
    if len(names) > MAX_ZONES:
        raise ValueError(f"more than {MAX_ZONES} zone names")
    trips = np.zeros((len(names), len(names)))
    trips[np.searchsorted(names, pairs["zone"]), np.searchsorted(names, pairs["other"])] = pairs["trips"]
    _, first, group = np.unique(group_zones(trips), return_index=True, return_inverse=True)
    return pd.DataFrame({"zone": names, "community": names[first][group]})


def zone_communities(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """``zone, community`` for every known zone with a trip to or from another; groups are named after their first zone."""
    pairs = exchanged_trips(trips, lookup)
    return pairs.groupBy().applyInPandas(_communities, "zone string, community string")
