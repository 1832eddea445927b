"""Jobs on single trips and their neighbours: fares, shared rides, idle cabs, best deals,
common and open groups; and on zones and months: quickest ways, shifts of demand, changes of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewise.operators import communities, connections, feed_check, profiles, rebalancing, sequences, shifts, tradeoffs
from zonewise.plans.reports import inputs
from zonewise.session import fresh_dir
from zonewise.sources import reports as rep
from zonewise.sources.tables import TRIPS, read_trips, table_path


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, TRIPS))


def fare_against_last_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's fare and that of the trip before it on the same route."""
    return sequences.fare_against_last_trip(_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, how many trips started within five minutes of another."""
    return sequences.shareable_trips(*inputs(spark, data_dir))


def cab_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and day, the cabs left over and missing, and how long cabs wait."""
    return rebalancing.cab_rebalancing(_trips(spark, data_dir))


def route_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the trips that no other beats in both time and fare."""
    return tradeoffs.route_tradeoffs(_trips(spark, data_dir))


def fastest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quickest way between any two zones, through others where that is quicker."""
    return connections.fastest_connections(*inputs(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of zones that exchange most trips with each other."""
    return communities.zone_communities(*inputs(spark, data_dir))


def demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours at which each zone's demand moved to another level."""
    return shifts.demand_shifts(_trips(spark, data_dir))


def month_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each field of a monthly delivery has moved since the month before."""
    return feed_check.month_feed_check(_trips(spark, data_dir))


def frequent_trip_profiles(spark: SparkSession, data_dir: str, min_share: float = profiles.MIN_SHARE) -> DataFrame:
    """Every combination of traits that makes up ``min_share`` of all trips."""
    return profiles.frequent_trip_profiles(*inputs(spark, data_dir), min_share)


def open_trip_counts(spark: SparkSession, data_dir: str, min_group: int = profiles.MIN_GROUP, out_dir: str | None = None) -> DataFrame:
    """Trip counts for open data, written as CSV: no row stands for fewer than ``min_group`` trips."""
    counts = profiles.open_trip_counts(*inputs(spark, data_dir), min_group)
    path = rep.write_report(counts, out_dir or fresh_dir(spark, "reports", "open_trip_counts"), ["level", "month", "src", "dst", "day", "hour"])
    return rep.read_report(spark, path, rep.OPEN_TRIP_COUNTS)
