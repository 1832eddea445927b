"""What a trip should have cost, judged by everything but its money columns.

A linear model with the Huber loss: beyond a few units of spread an error counts by its size, not
its square, so absurd fares among the training trips hardly move it. The features are SQL
expressions inside the fitted pipeline, which is saved and applied as one piece.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.functions.time_parts import elapsed_seconds

# The model is learnt from trips up to these; the records hold impossible ones.
MAX_MILES, MAX_MINUTES = 60, 180
# Longer trips count as far as distance and duration bear each other out.
MILES_A_MINUTE, MINUTES_A_MILE = 1.5, 6
RATE_CODES = (2, 3, 4, 5, 6)

MILES = f"least(greatest(coalesce(trip_distance, 0), 0), greatest({MAX_MILES}, coalesce(minutes, 0) * {MILES_A_MINUTE}))"
MINUTES = f"least(greatest(coalesce(minutes, 0), 0), greatest({MAX_MINUTES}, coalesce(trip_distance, 0) * {MINUTES_A_MILE}))"
# Passengers who pay by card add a tip, which grows with the fare.
CARD = "double(coalesce(payment_type = 1, false))"
UNKNOWN_PAYMENT = "double(payment_type IS NULL)"
HOUR = "coalesce(hour(tpep_pickup_datetime), 12)"
FEATURES = {
    "miles": MILES,
    "ride_minutes": MINUTES,
    "card": CARD,
    "card_miles": f"{CARD} * {MILES}",
    "card_minutes": f"{CARD} * {MINUTES}",
    "unknown_payment": UNKNOWN_PAYMENT,
    "unknown_payment_miles": f"{UNKNOWN_PAYMENT} * {MILES}",
    "rush_hour": f"double({HOUR} BETWEEN 16 AND 19)",
    "night": f"double({HOUR} >= 20 OR {HOUR} < 6)",
    **{f"rate_{code}": f"double(coalesce(ratecode_id = {code}, false))" for code in RATE_CODES},
    **{f"rate_{code}_miles": f"double(coalesce(ratecode_id = {code}, false)) * {MILES}" for code in RATE_CODES},
}


def _with_minutes(trips: DataFrame) -> DataFrame:
    seconds = elapsed_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return trips.withColumn("minutes", seconds.cast("double") / 60)


def fit_fares(trips: DataFrame) -> PipelineModel:
    """Learn ``expected_total`` from trips of ordinary length with a total amount."""
    features = ", ".join(f"{expression} AS {name}" for name, expression in FEATURES.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {features} FROM __THIS__"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="fare_features"),
        LinearRegression(
            featuresCol="fare_features", labelCol="total_amount", predictionCol="expected_total", loss="huber", regParam=1e-4, maxIter=200
        ),
    ]
    known = trips.where(F.col("total_amount").isNotNull() & ~F.isnan("total_amount"))
    ordinary = _with_minutes(known).where(f"coalesce(trip_distance, 0) <= {MAX_MILES} AND coalesce(minutes, 0) <= {MAX_MINUTES}")
    return Pipeline(stages=stages).fit(ordinary)


def score_fares(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """``record_id, total_amount, expected_total, excess``, each record once."""
    records = trips.dropDuplicates(["record_id"])
    return model.transform(_with_minutes(records)).select(
        "record_id", "total_amount", "expected_total", (F.col("total_amount") - F.col("expected_total")).alias("excess")
    )
