"""The trip graph: zones as vertices, trips as directed edges.

Two keyings exist. The id graph uses location ids, so ids sharing a zone name
stay apart and ids the lookup lacks are vertices too. The name graph uses zone
names, merging ids that share one; NULL (an unmatched id) is one vertex. No
graph library is needed: vertex and edge sets are distinct-projections and
aggregates, and the endpoint roles are computed per id before labelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.operators.enrich import ZoneLookup, label, label_names
from zonewise.operators.routes import route_metrics


def trip_edges(trips: DataFrame) -> DataFrame:
    """One directed edge per trip: ``month, src, dst`` location ids."""
    return trips.select("month", F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))


def weighted_edges_by_id(trips: DataFrame) -> DataFrame:
    """Trips per month and directed id pair: ``month, src, dst, weight``."""
    return (
        trip_edges(trips)
        .groupBy("month", "src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def vertices_by_id(trips: DataFrame) -> DataFrame:
    """Every location id used at either end of a trip, per month."""
    ends = trips.select("month", F.explode(F.array("pu_location_id", "do_location_id")).alias("location_id"))
    return ends.distinct()


def labelled_edges(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Id-keyed weighted edges with both endpoints' zone names attached."""
    counted = weighted_edges_by_id(trips).withColumnRenamed("src", "src_id").withColumnRenamed("dst", "dst_id")
    named = label_names(counted, lookup, "src_id", "dst_id")
    return named.select("month", "src_id", "dst_id", F.col("pu_zone").alias("src"), F.col("do_zone").alias("dst"), F.col("weight").alias("trips"))


def graph_summary(trips: DataFrame) -> DataFrame:
    """Per month: id vertices, trip edges, distinct id edges and source rows.

    One chain over the weighted edges gives the graph sizes: each edge row
    sends its weight and a distinct-edge mark with its source end and nothing
    with its destination end, so per-vertex sums add up to the month's totals
    while the vertex rows count the vertices. ``source_rows`` is counted from
    the trips on their own (a one-column scan), so the two totals check each
    other.
    """
    edges = weighted_edges_by_id(trips)
    ends = edges.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("weight").alias("w"), F.lit(1).alias("e")),
                F.struct(F.col("dst").alias("id"), F.lit(0).cast("bigint").alias("w"), F.lit(0).alias("e")),
            )
        ).alias("end"),
    ).select("month", "end.*")
    per_vertex = ends.groupBy("month", "id").agg(F.sum("w").alias("w"), F.sum("e").alias("e"))
    sizes = per_vertex.groupBy("month").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.sum("w").alias("edges"),
        F.sum("e").cast("bigint").alias("distinct_edges"),
    )
    rows = trips.groupBy("month").agg(F.count(F.lit(1)).alias("source_rows"))
    return sizes.join(rows, "month").select("month", "vertices", "edges", "distinct_edges", "source_rows")


def endpoint_roles(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Per month and zone name (NULL included): whether it is an origin, a destination.

    Roles are first collected per location id, a map-side aggregate bounded by
    the number of ids, then labelled and merged by name.
    """
    ends = trips.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.col("pu_location_id").alias("id"), F.lit(True).alias("origin"), F.lit(False).alias("destination")),
                F.struct(F.col("do_location_id").alias("id"), F.lit(False).alias("origin"), F.lit(True).alias("destination")),
            )
        ).alias("end"),
    ).select("month", "end.*")
    by_id = ends.groupBy("month", "id").agg(F.max("origin").alias("origin"), F.max("destination").alias("destination"))
    named = label(by_id, lookup, "id", "v")
    return named.groupBy("month", F.col("v_zone").alias("zone")).agg(
        F.max("origin").alias("origin"), F.max("destination").alias("destination")
    )


def endpoint_counts(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Per month: distinct origin names, destination names, their sum, and names in either role.

    NULL counts as one name when some trip has an unmatched end.
    """
    roles = endpoint_roles(trips, lookup)
    return (
        roles.groupBy("month")
        .agg(
            F.count_if("origin").alias("origins"),
            F.count_if("destination").alias("destinations"),
            F.count(F.lit(1)).alias("vertices"),
        )
        .select(
            "month", "origins", "destinations",
            (F.col("origins") + F.col("destinations")).alias("role_total"), "vertices",
        )
    )


def endpoints(trips: DataFrame, lookup: ZoneLookup, role: str = "origin") -> DataFrame:
    """Distinct zone names per month in one role, ``origin`` or ``destination``; NULL once."""
    if role not in ("origin", "destination"):
        raise ValueError("role must be 'origin' or 'destination'")
    return endpoint_roles(trips, lookup).where(F.col(role)).select("month", "zone")


def name_vertices(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Zone names at either end of a trip, per month: the name-keyed vertex set."""
    return endpoint_roles(trips, lookup).select("month", "zone")


def union_endpoints(origins: DataFrame, destinations: DataFrame) -> DataFrame:
    """Set union of two single-column name tables; NULL stays one value."""
    return origins.unionByName(destinations).distinct()


def zone_vertices(trips: DataFrame, lookup: ZoneLookup, month: int = 1) -> DataFrame:
    """The name vertex set of one month: ``zone``."""
    one = trips.where(F.col("month") == F.lit(month))
    return endpoint_roles(one, lookup).select("zone")


def route_edges(trips: DataFrame, lookup: ZoneLookup, month: int = 1) -> DataFrame:
    """Weighted name edges of one month: ``src, dst, weight``."""
    one = trips.where(F.col("month") == F.lit(month))
    return route_metrics(one, lookup).select("src", "dst", F.col("trips").alias("weight"))


TRIP_EDGES_SQL = "SELECT source_month AS month, pu_location_id AS src, do_location_id AS dst FROM taxi_trips"

WEIGHTED_EDGES_BY_ID_SQL = """
SELECT source_month AS month, pu_location_id AS src, do_location_id AS dst, count(*) AS weight
FROM taxi_trips GROUP BY 1, 2, 3
"""

VERTICES_BY_ID_SQL = """
SELECT source_month AS month, pu_location_id AS location_id FROM taxi_trips
UNION
SELECT source_month, do_location_id FROM taxi_trips
"""

LABELLED_EDGES_SQL = """
SELECT e.month, e.src_id, e.dst_id, p.zone AS src, d.zone AS dst, e.trips
FROM (SELECT source_month AS month, pu_location_id AS src_id, do_location_id AS dst_id, count(*) AS trips
      FROM taxi_trips GROUP BY 1, 2, 3) e
LEFT JOIN taxi_zones p ON p.location_id = e.src_id
LEFT JOIN taxi_zones d ON d.location_id = e.dst_id
"""

GRAPH_SUMMARY_SQL = """
SELECT month,
       (SELECT count(*) FROM (SELECT pu_location_id FROM taxi_trips t2 WHERE t2.source_month = m.month
                              UNION SELECT do_location_id FROM taxi_trips t3 WHERE t3.source_month = m.month)) AS vertices,
       edges, distinct_edges, edges AS source_rows
FROM (SELECT source_month AS month, count(*) AS edges,
             count(DISTINCT (pu_location_id, do_location_id)) AS distinct_edges
      FROM taxi_trips GROUP BY 1) m
"""

_NAMED_ENDS_SQL = """
SELECT t.source_month AS month, p.zone AS src, d.zone AS dst
FROM taxi_trips t
LEFT JOIN taxi_zones p ON p.location_id = t.pu_location_id
LEFT JOIN taxi_zones d ON d.location_id = t.do_location_id
"""

ENDPOINT_COUNTS_SQL = f"""
WITH e AS ({_NAMED_ENDS_SQL}),
o AS (SELECT DISTINCT month, src AS zone FROM e),
d AS (SELECT DISTINCT month, dst AS zone FROM e),
v AS (SELECT month, zone FROM o UNION SELECT month, zone FROM d)
SELECT m.month,
       (SELECT count(*) FROM o WHERE o.month = m.month) AS origins,
       (SELECT count(*) FROM d WHERE d.month = m.month) AS destinations,
       (SELECT count(*) FROM o WHERE o.month = m.month) + (SELECT count(*) FROM d WHERE d.month = m.month) AS role_total,
       (SELECT count(*) FROM v WHERE v.month = m.month) AS vertices
FROM (SELECT DISTINCT month FROM e) m
"""

ZONE_VERTICES_SQL = f"""
WITH e AS ({_NAMED_ENDS_SQL})
SELECT src AS zone FROM e WHERE month = 1 UNION SELECT dst FROM e WHERE month = 1
"""

ROUTE_EDGES_SQL = f"""
WITH e AS ({_NAMED_ENDS_SQL})
SELECT src, dst, count(*) AS weight FROM e WHERE month = 1 GROUP BY 1, 2
"""
