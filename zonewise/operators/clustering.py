"""Trip segments: k-means over unscaled trip features.

Fourteen features describe a trip: passengers, distance, rate code, both
location ids, payment type, the six amounts, its month and its pickup hour.
Rows with a NULL feature are left out. Lloyd iterations run until no centre
moves by more than the order of summation may shift it, so every trip's nearest
centre is its own and every centre is the mean of its trips; a fit that has not
settled is an error. Cluster numbers are arbitrary labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.functions.parts import ROWS_PER_PART, parts_for

# Feature columns, in vector order; the last is derived from the pickup time.
FEATURES = (
    "passenger_count", "trip_distance", "ratecode_id", "pu_location_id", "do_location_id",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "total_amount", "source_month", "pickup_hour",
)
FEATURES_WITHOUT_HOUR = FEATURES[:-1]

SEGMENTS = 3
SEED = 1
MAX_ITERATIONS = 200
TOLERANCE = 1e-6


def trip_features(trips: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Trips with all ``columns`` non-NULL and their ``features`` vector."""
    with_hour = trips.withColumn("pickup_hour", F.hour("tpep_pickup_datetime"))
    complete = with_hour.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(complete)


def spread_features(features: DataFrame, parts: int) -> DataFrame:
    """The ``features`` column dealt evenly into ``parts``.

    The fit pairs the rows of a part with their norms by position, so the rows of a part have a
    fixed order, whichever way they arrive.
    """
    numbered = features.select("features", F.monotonically_increasing_id().alias("row"))
    return numbered.repartition(parts, "row").sortWithinPartitions("row").select("features")


def fit_segments(
    features: DataFrame, k: int = SEGMENTS, seed: int = SEED, max_iter: int = MAX_ITERATIONS, tol: float = TOLERANCE,
    rows_per_part: int = ROWS_PER_PART,
) -> KMeansModel:
    """Fit k-means (k-means|| start, Euclidean) until the centres stop moving.

    A month may lie in a few large pieces of the input, and every round reads a piece whole. More
    than ``rows_per_part`` rows are therefore dealt into parts of that size and kept for the fit.
    Raises an error if the centres still move after ``max_iter`` rounds.
    """
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="cluster")
    parts = parts_for(features, rows_per_part)
    if parts == 1:
        model = km.fit(features)
    else:
        spread = spread_features(features, parts).persist()
        try:
            model = km.fit(spread)
        finally:
            spread.unpersist()
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means has not settled after {max_iter} iterations; raise max_iter")
    return model


def assign_segments(model: KMeansModel, features: DataFrame) -> DataFrame:
    """Add ``cluster``, the index of each trip's nearest centre."""
    return model.transform(features)


def cluster_profile(assigned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per cluster: size, and mean and sample variance of fare, distance, passengers and tip."""
    measures = {"fare": "total_amount", "distance": "trip_distance", "passenger": "passenger_count", "tip": "tip_amount"}
    return assigned.groupBy(*by, "cluster").agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.avg(c).alias(f"avg_{m}") for m, c in measures.items()],
        *[F.var_samp(c).alias(f"var_{m}") for m, c in measures.items()],
    )


def cluster_mean_fare(assigned: DataFrame, cluster: int = 1) -> DataFrame:
    """One row: ``cluster`` and the mean total fare of its trips, NULL when it has none."""
    chosen = F.when(F.col("cluster") == F.lit(cluster), F.col("total_amount"))
    return assigned.agg(F.avg(chosen).alias("avg_fare")).select(F.lit(cluster).alias("cluster"), "avg_fare")


def segment_centres(model: KMeansModel, assigned: DataFrame) -> DataFrame:
    """Per non-empty cluster: its centre as a list of doubles and its number of trips."""
    spark = assigned.sparkSession
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>",
    )
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("trips"))
    return centres.join(sizes, "cluster").select("cluster", "centre", "trips")


def features_as_array(features: DataFrame) -> DataFrame:
    """The feature vector as ``array<double>``, for checks and exports."""
    return features.withColumn("feature_values", vector_to_array("features"))
