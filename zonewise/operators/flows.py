"""Chord-chart structures over each month's top routes.

The top-routes table has at most k rows per month, so every structure here is
bounded by k (at most 2k zones, (2k)^2 matrix cells) however many trips the
month holds. The dense matrix is generated from per-month index ranges rather
than by joining zones with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Inbound trips above which the chart prints a zone's label.
LABEL_INBOUND_TRIPS = 110


def vertex_index(top: DataFrame) -> DataFrame:
    """Number each month's zones from 0 by first appearance, walking routes by rank, source first."""
    ends = top.select("month", "rank", F.posexplode(F.array("src", "dst")).alias("pos", "zone"))
    first_seen = ends.groupBy("month", "zone").agg(F.min(F.col("rank") * 2 + F.col("pos")).alias("first_seen"))
    order = Window.partitionBy("month").orderBy("first_seen")
    return first_seen.select("month", "zone", (F.row_number().over(order) - 1).alias("vertex_index"))


def indexed_edges(top: DataFrame) -> DataFrame:
    """Top routes with both ends replaced by vertex indexes: ``month, src_idx, dst_idx, trips``."""
    index = vertex_index(top)
    src = index.select("month", F.col("zone").alias("src"), F.col("vertex_index").alias("src_idx"))
    dst = index.select("month", F.col("zone").alias("dst"), F.col("vertex_index").alias("dst_idx"))
    return top.join(src, ["month", "src"]).join(dst, ["month", "dst"]).select("month", "src_idx", "dst_idx", "trips")


def od_matrix(top: DataFrame, transpose: bool = False) -> DataFrame:
    """Zero-filled square flow matrix per month.

    Rows are destinations and columns sources; ``transpose`` swaps them.
    """
    sizes = vertex_index(top).groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    cells = sizes.select(
        "month",
        F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("row_idx"),
        F.col("n"),
    ).select("month", "row_idx", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("col_idx"))
    edges = indexed_edges(top)
    row_key, col_key = ("src_idx", "dst_idx") if transpose else ("dst_idx", "src_idx")
    flows = edges.select("month", F.col(row_key).alias("row_idx"), F.col(col_key).alias("col_idx"), "trips")
    return (
        cells.join(flows, ["month", "row_idx", "col_idx"], "left")
        .select("month", F.col("row_idx").cast("int"), F.col("col_idx").cast("int"), F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))
    )


def zone_flow(top: DataFrame) -> DataFrame:
    """Inbound and outbound top-route trips per month and zone; a self-loop counts in both."""
    moves = top.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("zone"), F.col("trips").alias("inbound"), F.lit(0).cast("bigint").alias("outbound")),
                F.struct(F.col("src").alias("zone"), F.lit(0).cast("bigint").alias("inbound"), F.col("trips").alias("outbound")),
            )
        ).alias("m"),
    ).select("month", "m.*")
    return moves.groupBy("month", "zone").agg(
        F.sum("inbound").alias("inbound_trips"), F.sum("outbound").alias("outbound_trips")
    )


def zone_tier(top: DataFrame) -> DataFrame:
    """Each zone's colour: the tier of its inbound top route with the largest rank, NULL if none."""
    zones = vertex_index(top).select("month", "zone")
    inbound = top.groupBy("month", F.col("dst").alias("zone")).agg(F.max_by("tier", "rank").alias("tier"))
    return zones.join(inbound, ["month", "zone"], "left")


def two_way_flows(top: DataFrame) -> DataFrame:
    """Both directions between each pair of zones, and the heavier one."""
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    pairs = top.groupBy("month", a.alias("zone_a"), b.alias("zone_b")).agg(
        F.sum(F.when(F.col("src") == a, F.col("trips")).otherwise(F.lit(0))).alias("a_to_b"),
        F.sum(F.when(F.col("src") != a, F.col("trips")).otherwise(F.lit(0))).alias("b_to_a"),
    )
    a_heavier = F.col("a_to_b") >= F.col("b_to_a")
    return pairs.select(
        "month", "zone_a", "zone_b", "a_to_b", "b_to_a",
        F.when(a_heavier, F.col("zone_a")).otherwise(F.col("zone_b")).alias("heavier_src"),
        F.when(a_heavier, F.col("zone_b")).otherwise(F.col("zone_a")).alias("heavier_dst"),
    )


def chord_chart_data(top: DataFrame, label_threshold: int = LABEL_INBOUND_TRIPS) -> DataFrame:
    """Per month and zone: index, inbound and outbound totals, tier and label flag."""
    return (
        vertex_index(top)
        .join(zone_flow(top), ["month", "zone"])
        .join(zone_tier(top), ["month", "zone"])
        .select(
            "month", "zone", "vertex_index", "inbound_trips", "outbound_trips", "tier",
            (F.col("inbound_trips") > F.lit(label_threshold)).alias("labelled"),
        )
    )


def _flows_sql(body: str, more: str = "") -> str:
    from zonewise.operators.routes import BUSIEST_ROUTES_SQL

    return f"""
WITH top AS ({BUSIEST_ROUTES_SQL}),
ends AS (SELECT month, src AS zone, 2 * rank AS pos FROM top
         UNION ALL SELECT month, dst AS zone, 2 * rank + 1 AS pos FROM top),
vi AS (SELECT month, zone,
              CAST(row_number() OVER (PARTITION BY month ORDER BY min(pos)) - 1 AS INTEGER) AS vertex_index
       FROM ends GROUP BY month, zone),
flow AS (SELECT month, zone, CAST(sum(inb) AS BIGINT) AS inbound_trips, CAST(sum(outb) AS BIGINT) AS outbound_trips
         FROM (SELECT month, dst AS zone, trips AS inb, 0 AS outb FROM top
               UNION ALL SELECT month, src AS zone, 0 AS inb, trips AS outb FROM top) m
         GROUP BY month, zone),
tier AS (SELECT v.month, v.zone, t.tier FROM vi v
         LEFT JOIN (SELECT month, dst AS zone, arg_max(tier, rank) AS tier FROM top GROUP BY 1, 2) t
           ON t.month = v.month AND t.zone = v.zone){more}
{body}
"""


VERTEX_INDEX_SQL = _flows_sql("SELECT month, zone, vertex_index FROM vi")
ZONE_FLOW_SQL = _flows_sql("SELECT month, zone, inbound_trips, outbound_trips FROM flow")
ZONE_TIER_SQL = _flows_sql("SELECT month, zone, tier FROM tier")
CHORD_CHART_SQL = _flows_sql("""
SELECT v.month, v.zone, v.vertex_index, f.inbound_trips, f.outbound_trips, t.tier, f.inbound_trips > 110 AS labelled
FROM vi v JOIN flow f ON f.month = v.month AND f.zone = v.zone
JOIN tier t ON t.month = v.month AND t.zone = v.zone
""")
TWO_WAY_FLOWS_SQL = _flows_sql("""
SELECT month, zone_a, zone_b, a_to_b, b_to_a,
       CASE WHEN a_to_b >= b_to_a THEN zone_a ELSE zone_b END AS heavier_src,
       CASE WHEN a_to_b >= b_to_a THEN zone_b ELSE zone_a END AS heavier_dst
FROM (SELECT month, least(src, dst) AS zone_a, greatest(src, dst) AS zone_b,
             CAST(sum(CASE WHEN src = least(src, dst) THEN trips ELSE 0 END) AS BIGINT) AS a_to_b,
             CAST(sum(CASE WHEN src <> least(src, dst) THEN trips ELSE 0 END) AS BIGINT) AS b_to_a
      FROM top GROUP BY 1, 2, 3) p
""")


def _matrix_sql(transpose: bool) -> str:
    row, col = ("src_idx", "dst_idx") if transpose else ("dst_idx", "src_idx")
    more = """,
sizes AS (SELECT month, count(*) AS n FROM vi GROUP BY month),
rows_ AS (SELECT month, n, unnest(range(n)) AS row_idx FROM sizes),
cells AS (SELECT month, row_idx, unnest(range(n)) AS col_idx FROM rows_),
e AS (SELECT t.month, s.vertex_index AS src_idx, d.vertex_index AS dst_idx, t.trips FROM top t
      JOIN vi s ON s.month = t.month AND s.zone = t.src
      JOIN vi d ON d.month = t.month AND d.zone = t.dst)"""
    return _flows_sql(f"""
SELECT c.month, CAST(c.row_idx AS INTEGER) AS row_idx, CAST(c.col_idx AS INTEGER) AS col_idx,
       CAST(coalesce(e.trips, 0) AS BIGINT) AS trips
FROM cells c LEFT JOIN e ON e.month = c.month AND e.{row} = c.row_idx AND e.{col} = c.col_idx
""", more)


OD_MATRIX_SQL = _matrix_sql(False)
OD_MATRIX_TRANSPOSED_SQL = _matrix_sql(True)
