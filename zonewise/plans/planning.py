"""Jobs for planning: the cleaned trip store, fleet size, travel times, zone importance, expected fares, pickup forecast."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.operators import cleaning, fares, fleet, forecast, importance, travel_times
from zonewise.plans.reports import inputs
from zonewise.session import fresh_dir
from zonewise.sources.tables import TRIPS, read_trips, table_path


def clean_trip_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every record once, kept and set-aside ones apart; return ``record_id, month, issues``.

    ``status=kept/month=<m>`` below ``out_dir`` is the store that analyses start from;
    ``status=set_aside`` holds the suspect trips with their issues.
    """
    trips, lookup = inputs(spark, data_dir)
    path = out_dir or fresh_dir(spark, "clean_trips")
    status = F.when(F.size("issues") == 0, F.lit("kept")).otherwise(F.lit("set_aside"))
    checked = cleaning.check_trips(trips, lookup).withColumn("status", status)
    checked.write.partitionBy("status", "month").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select("record_id", "month", "issues")


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most cabs on a trip at once, and when, for every day."""
    return fleet.fleet_in_use(read_trips(spark, table_path(data_dir, TRIPS)))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median minutes of a ride per route and time of day."""
    return travel_times.route_travel_times(*inputs(spark, data_dir))


def zone_importance(spark: SparkSession, data_dir: str, jump: float = importance.JUMP) -> DataFrame:
    """PageRank of every location in each month's trip graph."""
    return importance.zone_importance(*inputs(spark, data_dir), jump)


def expected_fares(spark: SparkSession, data_dir: str, month: int = 4, model_dir: str | None = None) -> DataFrame:
    """What the trips of ``month`` should have cost by the months before it.

    The fitted model is saved to ``model_dir``, from where later months can be scored with it.
    """
    trips = read_trips(spark, table_path(data_dir, TRIPS))
    path = model_dir or fresh_dir(spark, "models", "fares")
    fares.fit_fares(trips.where(F.col("month") < month)).save(path)
    return fares.score_fares(trips.where(F.col("month") == month), PipelineModel.load(path))


def pickup_forecast(spark: SparkSession, data_dir: str, month: int = 4, months_back: int = 3, rates_dir: str | None = None) -> DataFrame:
    """Expected and actual pickups per zone, day and hour of the month after the last known one.

    The weekly rates behind the forecast are saved to ``rates_dir``.
    """
    trips, lookup = inputs(spark, data_dir)
    past = trips.where(F.col("month").between(month - months_back, month - 1))
    latest = cleaning.most_common_month(trips.where(F.col("month") == month - 1)).first()
    start = F.add_months(F.lit(latest[0] if latest else None).cast("date"), 1)
    pickups = forecast.dated_pickups(past, lookup)
    rates = forecast.weekly_rates(pickups, F.add_months(start, -months_back), F.date_sub(start, 1))
    path = rates_dir or fresh_dir(spark, "models", "pickup_rates")
    rates.write.parquet(path)
    actual = forecast.dated_pickups(trips.where(F.col("month") == month), lookup)
    return forecast.forecast_month(spark.read.schema(rates.schema).parquet(path), actual, start, F.last_day(start))
