"""Bounded-memory estimate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewise.operators import sketches
from zonewise.plans.reports import inputs


def approx_endpoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct origin, destination and vertex names per month."""
    trips, lookup = inputs(spark, data_dir)
    return sketches.approx_endpoint_counts(trips, lookup)


def approx_top_routes(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Estimated heaviest known routes per month."""
    trips, lookup = inputs(spark, data_dir)
    return sketches.approx_top_routes(trips, lookup, k)


def route_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile total fare per month and route, from mergeable sketches."""
    trips, lookup = inputs(spark, data_dir)
    return sketches.route_fare_quantiles(trips, lookup)
