"""PageRank of each month's trip graph.

Trips are first added up to one weighted edge for each pair of location ids, so a round costs the
same however many trips there are. Rounds are joins and aggregates; after every few of them the
ranks are stored, which cuts their lineage, and compared with the round before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.operators.enrich import ZoneLookup, label
from zonewise.operators.graph import weighted_edges_by_id
from zonewise.session import fresh_dir

JUMP = 0.15
# Rounds end when the ranks of all months together move by less than this.
TOLERANCE = 1e-9
ROUNDS_PER_STORE = 5


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "zone_importance")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _transitions(trips: DataFrame) -> DataFrame:
    """``month, src, dst, share, vertices``: where trips from ``src`` lead.

    Each vertex also has an edge of share 0 to itself, so that it takes part in every round.
    """
    edges = _stored(weighted_edges_by_id(trips).withColumnRenamed("weight", "trips"))
    leaving = edges.groupBy("month", "src").agg(F.sum("trips").alias("leaving"))
    shares = edges.join(leaving, ["month", "src"]).select("month", "src", "dst", (F.col("trips") / F.col("leaving")).alias("share"))
    ids = edges.select("month", F.explode(F.array("src", "dst")).alias("src")).distinct()
    sizes = ids.groupBy("month").agg(F.count(F.lit(1)).alias("vertices"))
    own = ids.select("month", "src", F.col("src").alias("dst"), F.lit(0.0).alias("share"))
    return _stored(shares.unionByName(own).join(sizes, "month"))


def _next_round(ranks: DataFrame, transitions: DataFrame, jump: float) -> DataFrame:
    """What the jumps bring to every vertex, and what trips carry there."""
    carried = F.sum(F.col("importance") * F.col("share"))
    return (
        ranks.select("month", F.col("location_id").alias("src"), "importance")
        .join(transitions, ["month", "src"])
        .groupBy("month", F.col("dst").alias("location_id"))
        .agg(
            (jump / F.max("vertices") + (1.0 - jump) * carried).alias("importance"),
            F.max(F.when(F.col("src") == F.col("dst"), F.col("importance"))).alias("before"),
        )
    )


def zone_importance(trips: DataFrame, lookup: ZoneLookup, jump: float = JUMP) -> DataFrame:
    """``month, location_id, zone, importance``; a month's values sum to 1.

    ``jump`` is the chance, above 0, that a cab goes on from any place instead of following a trip.
    """
    if not 0 < jump <= 1:
        raise ValueError("jump must be above 0 and at most 1")
    transitions = _transitions(trips)
    ranks = transitions.where("src = dst AND share = 0").select("month", F.col("src").alias("location_id"), (1 / F.col("vertices")).alias("importance")).distinct()
    moved = 1.0
    while moved > TOLERANCE:
        for _ in range(ROUNDS_PER_STORE):
            ranks = _next_round(ranks, transitions, jump)
        ranks = _stored(ranks)
        moved = ranks.agg(F.sum(F.abs(F.col("importance") - F.col("before")))).first()[0] or 0.0
    # A cab at a dead end goes on from any place. That adds the same to all, as the jumps do, so
    # scaling each month to 1 accounts for it.
    scaled = F.col("importance") / F.sum("importance").over(Window.partitionBy("month"))
    ranks = ranks.withColumn("importance", scaled)
    return label(ranks, lookup, "location_id", "at").select("month", "location_id", F.col("at_zone").alias("zone"), "importance")
