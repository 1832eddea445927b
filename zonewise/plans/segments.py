"""Trip segment jobs: fit k-means on January, profile, save and score.

The fit iterates over the cached January features; scoring and profiling are
single passes. Models are saved under the session's work root (or a given
folder) so later jobs score with the same centres.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.operators import clustering as km
from zonewise.session import fresh_dir
from zonewise.sources import reports as rep
from zonewise.sources.tables import TRIPS, read_trips, table_path

TRAINING_MONTH = 1


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, TRIPS))


def fit_month(trips: DataFrame, month: int = TRAINING_MONTH, columns=km.FEATURES) -> tuple[KMeansModel, DataFrame]:
    """Fit the segments on one month's complete rows; returns the model and those rows' features."""
    features = km.trip_features(trips.where(F.col("source_month") == F.lit(month)), columns)
    return km.fit_segments(features), features


def save_model(model: KMeansModel, path: str) -> str:
    """Save a fitted model; fails if ``path`` exists."""
    model.save(path)
    return path


def cluster_stats_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Means and sample variances of January's three segments, written as CSV."""
    model, features = fit_month(_trips(spark, data_dir))
    profile = km.cluster_profile(km.assign_segments(model, features)).select(
        "cluster", "avg_fare", "avg_distance", "avg_passenger", "avg_tip",
        "var_fare", "var_distance", "var_passenger", "var_tip",
    )
    path = rep.write_report(profile, out_dir or fresh_dir(spark, "reports", "cluster_stats"), ["cluster"])
    return rep.read_report(spark, path, rep.CLUSTER_PROFILE)


def segment_fare_13(spark: SparkSession, data_dir: str, cluster: int = 1) -> DataFrame:
    """Mean total fare of one segment, clustering January on thirteen features (no hour)."""
    model, features = fit_month(_trips(spark, data_dir), columns=km.FEATURES_WITHOUT_HOUR)
    return km.cluster_mean_fare(km.assign_segments(model, features), cluster)


def segment_centres(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """January's segment centres and sizes; the fitted model is saved for later scoring."""
    model, features = fit_month(_trips(spark, data_dir))
    path = save_model(model, model_dir or fresh_dir(spark, "models", "segments"))
    saved = KMeansModel.load(path)
    return km.segment_centres(saved, km.assign_segments(saved, features))


def trip_segments(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every complete trip of every month with the January segment it falls in.

    Fits and saves the January model, then scores all months with the saved
    copy; an existing ``model_dir`` holding a model is used as it is.
    """
    trips = _trips(spark, data_dir)
    path = model_dir
    if path is None:
        model, _ = fit_month(trips)
        path = save_model(model, fresh_dir(spark, "models", "segments"))
    model = KMeansModel.load(path)
    scored = km.assign_segments(model, km.trip_features(trips))
    return scored.select("record_id", F.col("source_month").alias("month"), "cluster")


def monthly_segment_profiles(spark: SparkSession, data_dir: str, concurrent_fits: int = 4) -> DataFrame:
    """The segmentation repeated for each month on its own, with each cluster's profile.

    Months are fitted independently, up to ``concurrent_fits`` at a time, so
    their small iteration stages share the cluster.
    """
    trips = _trips(spark, data_dir)
    months = [r[0] for r in trips.select("source_month").distinct().orderBy("source_month").collect()]

    def profile(month: int) -> DataFrame:
        model, features = fit_month(trips, month)
        return km.cluster_profile(km.assign_segments(model, features)).withColumn("month", F.lit(month))

    with ThreadPoolExecutor(max_workers=max(1, concurrent_fits)) as pool:
        profiles = list(pool.map(profile, months))
    columns = [
        "month", "cluster", "trips", "avg_fare", "avg_distance", "avg_passenger", "avg_tip",
        "var_fare", "var_distance", "var_passenger", "var_tip",
    ]
    if not profiles:
        return spark.createDataFrame([], "month int, cluster int, trips bigint, avg_fare double, avg_distance double, "
                                         "avg_passenger double, avg_tip double, var_fare double, var_distance double, "
                                         "var_passenger double, var_tip double")
    return reduce(DataFrame.unionByName, [p.select(*columns) for p in profiles])
