"""A trip table loaded one month at a time, where reloading a month replaces it.

Loads go through a committed table (see ``zonewise.sources.committed``): a
month's rows are appended under a new attempt and committed afterwards, and
readers see only each month's newest committed attempt. A load that stops
midway is invisible, and rerunning it leaves the month as if loaded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewise.operators import routes
from zonewise.plans.reports import inputs
from zonewise.session import fresh_dir
from zonewise.sources import committed
from zonewise.sources.tables import TRIPS_SCHEMA, with_month

STORE_SCHEMA = T.StructType(
    [f for f in TRIPS_SCHEMA.fields if f.name != "source_month"]
    + [T.StructField("source_month", T.LongType()), T.StructField(committed.ATTEMPT, T.StringType())]
)


def load_month(trips: DataFrame, month: int, store: str) -> str:
    """Store all trips of ``month`` (by source month), replacing any earlier load of it."""
    rows = trips.where(F.col("source_month") == F.lit(month)).drop("month")
    return committed.append_attempt(rows, store, {"source_month": int(month)})


def stored_trips(spark: SparkSession, store: str) -> DataFrame:
    """The stored trips: each month's newest committed load, with ``month``."""
    rows = committed.read_committed(spark, store, STORE_SCHEMA, ["source_month"])
    return with_month(rows.withColumn("source_month", F.col("source_month").cast("int")))


def month_append_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load every month of ``taxi_trips`` into the store, then the route graph of the stored table."""
    trips, lookup = inputs(spark, data_dir)
    store = store or fresh_dir(spark, "month_store")
    months = [r[0] for r in trips.select("source_month").distinct().orderBy("source_month").collect()]
    for month in months:
        load_month(trips, month, store)
    stored = stored_trips(spark, store)
    return routes.route_stats(stored, lookup).select("month", "src", "dst", "trips", "avg_fare")
