"""Labelling trips with zones, and the analysis schema of an enriched trip.

The zone lookup is a dimension of a few hundred rows. It is checked once per
job: location ids must be present and unique (a repeated id would multiply
trips in the join), and its row count decides whether it may be broadcast.
Joining it by broadcast keeps the trip table where it is: no shuffle, one hash
probe per trip, and a hot pickup zone costs nothing extra.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.functions.time_parts import clock_text, wall_date

# Largest lookup, in rows, that is shipped whole to every task.
MAX_BROADCAST_ZONES = 100_000


@dataclass(frozen=True)
class ZoneLookup:
    """A validated zone table and whether its size allows broadcasting it."""

    zones: DataFrame
    rows: int
    broadcast: bool

    def side(self, fields: tuple[str, ...] = ("zone",)) -> DataFrame:
        """``location_id`` and ``fields``, hinted for broadcast when the size allows.

        Both join roles use this same plan, so one broadcast serves both.
        """
        side = self.zones.select("location_id", *fields)
        return F.broadcast(side) if self.broadcast else side


def check_zones(zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ZONES) -> ZoneLookup:
    """Validate the lookup in one small aggregate and measure it.

    Raises ``ValueError`` when a location id is NULL or repeated.
    """
    stats = zones.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("location_id").alias("ids"),
        F.count_distinct("location_id").alias("distinct_ids"),
    ).first()
    if stats["ids"] != stats["rows"]:
        raise ValueError("zone lookup has rows without a location_id")
    if stats["distinct_ids"] != stats["rows"]:
        raise ValueError("zone lookup repeats a location_id")
    return ZoneLookup(zones, stats["rows"], stats["rows"] <= max_broadcast_rows)


def label(df: DataFrame, lookup: ZoneLookup, id_col: str, prefix: str, fields: tuple[str, ...] = ("zone",)) -> DataFrame:
    """Left-join zone fields onto ``df`` by ``id_col``; unmatched ids get NULLs.

    Adds ``<prefix>_zone_id`` (the matched id) and ``<prefix>_<field>`` columns.
    """
    role = f"{prefix}_lookup"
    side = lookup.side(fields).alias(role)
    joined = df.join(side, df[id_col] == F.col(f"{role}.location_id"), "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.col(f"{role}.location_id").alias(f"{prefix}_zone_id"),
        *[F.col(f"{role}.{f}").alias(f"{prefix}_{f}") for f in fields],
    )


def label_names(df: DataFrame, lookup: ZoneLookup, pu_col: str = "pu_location_id", do_col: str = "do_location_id") -> DataFrame:
    """Add ``pu_zone`` and ``do_zone`` names for the two ends of each row."""
    out = label(df, lookup, pu_col, "pu").drop("pu_zone_id")
    return label(out, lookup, do_col, "do").drop("do_zone_id")


# Columns an analysis row leaves out.
PRUNED_COLUMNS = ("vendor_id", "store_and_fwd_flag", "improvement_surcharge", "record_id")
# Source names renamed in the analysis schema.
ANALYSIS_NAMES = {
    "trip_distance": "distance",
    "ratecode_id": "rate_code",
    "fare_amount": "fare",
    "tip_amount": "tip",
    "tolls_amount": "toll",
    "total_amount": "total_fare",
}


def prune_trips(trips: DataFrame) -> DataFrame:
    """Drop the columns no analysis uses: vendor, store-and-forward flag, surcharge, record id."""
    return trips.drop(*PRUNED_COLUMNS)


def normalize_trips(trips: DataFrame) -> DataFrame:
    """Rename source columns to the analysis schema (distance, rate_code, fare, tip, toll, total_fare)."""
    return trips.withColumnsRenamed(ANALYSIS_NAMES)


# Output columns of an enriched trip, in order.
ENRICHED_COLUMNS = (
    "month", "pu_zone_id", "pu_borough", "pu_zone", "do_zone_id", "do_borough", "do_zone",
    "passenger_count", "distance", "rate_code", "pu_location_id", "do_location_id", "payment_type",
    "fare", "extra", "mta_tax", "tip", "toll", "total_fare", "pu_date", "pu_time", "do_date", "do_time",
)


def enrich_trips(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """One analysis row per trip: both ends labelled, amounts renamed, dates and times split.

    Keeps every input row, repeated ones included. Vendor, store-and-forward
    flag, surcharge and record id are dropped.
    """
    fields = ("borough", "zone")
    labelled = label(label(trips, lookup, "pu_location_id", "pu", fields), lookup, "do_location_id", "do", fields)
    timed = labelled.select(
        "*",
        wall_date("tpep_pickup_datetime").alias("pu_date"),
        clock_text("tpep_pickup_datetime").alias("pu_time"),
        wall_date("tpep_dropoff_datetime").alias("do_date"),
        clock_text("tpep_dropoff_datetime").alias("do_time"),
    )
    return normalize_trips(prune_trips(timed)).select(*ENRICHED_COLUMNS)


ENRICHED_TRIPS_SQL = """
SELECT t.source_month AS month,
       p.location_id AS pu_zone_id, p.borough AS pu_borough, p.zone AS pu_zone,
       d.location_id AS do_zone_id, d.borough AS do_borough, d.zone AS do_zone,
       t.passenger_count, t.trip_distance AS distance, t.ratecode_id AS rate_code,
       t.pu_location_id, t.do_location_id, t.payment_type,
       t.fare_amount AS fare, t.extra, t.mta_tax, t.tip_amount AS tip,
       t.tolls_amount AS toll, t.total_amount AS total_fare,
       CAST(t.tpep_pickup_datetime AS DATE) AS pu_date,
       strftime(t.tpep_pickup_datetime, '%H:%M:%S') AS pu_time,
       CAST(t.tpep_dropoff_datetime AS DATE) AS do_date,
       strftime(t.tpep_dropoff_datetime, '%H:%M:%S') AS do_time
FROM taxi_trips t
LEFT JOIN taxi_zones p ON p.location_id = t.pu_location_id
LEFT JOIN taxi_zones d ON d.location_id = t.do_location_id
"""
