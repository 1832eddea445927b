"""k-means segments are checked by their defining laws, never by cluster
numbers: every trip's nearest centre is its own, every centre is the mean of
its trips, sizes add up, and clearly separated groups are found."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from zonewise.operators import clustering as km
from zonewise.plans import segments
from zonewise.sources.tables import read_trips, table_path


@pytest.fixture(scope="module")
def january(spark, sf001):
    trips = read_trips(spark, table_path(sf001, "taxi_trips"))
    model, features = segments.fit_month(trips)
    return trips, model, features


def test_fixed_point(january):
    _, model, features = january
    centres = np.array(model.clusterCenters())
    x = np.array([r["feature_values"] for r in km.features_as_array(features).select("feature_values").collect()])
    nearest = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assigned = np.array([r["cluster"] for r in km.assign_segments(model, features).select("cluster").collect()])
    assert (nearest == assigned).all()
    for c in set(nearest):
        assert np.allclose(x[nearest == c].mean(axis=0), centres[c], rtol=1e-6, atol=1e-6)


def test_only_complete_january_rows(spark, january):
    trips, _, features = january
    cols = list(km.FEATURES[:-1])
    complete = trips.where("source_month = 1").where(F.col("tpep_pickup_datetime").isNotNull())
    for c in cols:
        complete = complete.where(F.col(c).isNotNull())
    assert features.count() == complete.count()


def test_centres_job_saves_model_and_sizes_sum(spark, sf001, january, tmp_path):
    _, _, features = january
    path = str(tmp_path / "model")
    out = segments.segment_centres(spark, sf001, model_dir=path)
    rows = out.collect()
    assert sum(r["trips"] for r in rows) == features.count()
    assert all(len(r["centre"]) == 14 for r in rows)
    assert len(KMeansModel.load(path).clusterCenters()) == 3


def test_scoring_all_months_with_saved_model(spark, sf001):
    scored = segments.trip_segments(spark, sf001)
    trips = read_trips(spark, table_path(sf001, "taxi_trips"))
    assert scored.count() == km.trip_features(trips).count()
    assert scored.select("month").distinct().count() == 4
    assert scored.where(~F.col("cluster").isin(0, 1, 2)).count() == 0


def test_separated_groups_are_recovered(spark):
    rows = []
    for group, base in enumerate([0.0, 1000.0, 50000.0]):
        for i in range(30):
            rows.append((group, [base + (i % 5), base + (i % 3)]))
    df = spark.createDataFrame([(g, Vectors.dense(v)) for g, v in rows], ["group", "features"])
    model = km.fit_segments(df)
    out = km.assign_segments(model, df)
    pairs = out.groupBy("group").agg(F.countDistinct("cluster").alias("n"), F.first("cluster").alias("c")).collect()
    assert all(p["n"] == 1 for p in pairs)
    assert len({p["c"] for p in pairs}) == 3


def test_profiles_per_month_add_up(spark, sf001):
    prof = segments.monthly_segment_profiles(spark, sf001)
    trips = read_trips(spark, table_path(sf001, "taxi_trips"))
    eligible = {r["source_month"]: r["count"] for r in km.trip_features(trips).groupBy("source_month").count().collect()}
    sizes = {r["month"]: r["n"] for r in prof.groupBy("month").agg(F.sum("trips").alias("n")).collect()}
    assert sizes == eligible


def test_cluster_mean_fare_of_empty_cluster_is_null(spark):
    df = spark.createDataFrame([(0, 5.0)], "cluster int, total_amount double")
    row = km.cluster_mean_fare(df, 1).first()
    assert row["cluster"] == 1 and row["avg_fare"] is None


def test_thirteen_feature_mean_fare_matches_brute_force(spark, january):
    trips, _, _ = january
    model, features = segments.fit_month(trips, columns=km.FEATURES_WITHOUT_HOUR)
    centres = np.array(model.clusterCenters())
    rows = km.features_as_array(features).select("feature_values", "total_amount").collect()
    x = np.array([r["feature_values"] for r in rows])
    fares = np.array([r["total_amount"] for r in rows])
    nearest = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    for c in range(len(centres)):
        got = km.cluster_mean_fare(km.assign_segments(model, features), c).first()["avg_fare"]
        if (nearest == c).any():
            assert got == pytest.approx(fares[nearest == c].mean(), rel=1e-9)
        else:
            assert got is None


def test_fit_reads_rows_in_small_parts(spark):
    values = [(float(i % 7 + 1000 * (i % 3)), float(i % 5)) for i in range(3000)]
    in_one_piece = spark.createDataFrame([(Vectors.dense(v),) for v in values], ["features"]).coalesce(1)
    fitted = km.fit_segments(in_one_piece, rows_per_part=200).summary.predictions
    sizes = fitted.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.sum() == 3000 and sizes.max() < 400
    assert sorted(tuple(r.features) for r in fitted.collect()) == sorted(values)
