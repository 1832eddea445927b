"""Each monthly delivery compared with the one before, field by field.

A field's values are counted before they are compared, so what is put in order has one row for each
different value of a field, not for each record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewise.functions.time_parts import wall_micros
from zonewise.sources.tables import TRIP_FIELDS

DAY_MICROS = 86_400_000_000


def _value(name: str, dtype: T.DataType) -> Column:
    """The field as a number or a text, whichever it is compared as; timestamps by their time of day."""
    number = F.pmod(wall_micros(name), F.lit(DAY_MICROS)) if isinstance(dtype, T.TimestampNTZType) else F.col(name)
    text = isinstance(dtype, T.StringType)
    return F.struct(
        F.lit(name).alias("field"),
        (F.lit(None) if text else number).cast("double").alias("number"),
        (F.col(name) if text else F.lit(None)).cast("string").alias("text"),
    )


def month_feed_check(trips: DataFrame) -> DataFrame:
    """``month, field, missing, missing_before, shift`` for every month but the first, and every trip field.

    ``missing`` is the share of records without a value; ``shift`` the largest difference between the
    two months' shares of values up to any value: 0 for equal distributions, 1 for ranges that don't
    overlap. Records count once.
    """
    records = trips.dropDuplicates(["record_id"])
    values = records.select("month", F.inline(F.array(*[_value(name, dtype) for name, dtype in TRIP_FIELDS])))
    counted = values.groupBy("month", "field", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    months = counted.groupBy("month", "field").agg(F.sum("n").alias("records"), F.sum(F.when(present, F.col("n")).otherwise(0)).alias("values"))
    order = Window.partitionBy("field").orderBy("month")
    pairs = months.select(
        "month", "field",
        (1 - F.col("values") / F.col("records")).alias("missing"),
        (1 - F.lag("values").over(order) / F.lag("records").over(order)).alias("missing_before"),
        F.lag("month").over(order).alias("month_before"),
        F.col("values").alias("size"), F.lag("values").over(order).alias("size_before"),
    ).where("month_before IS NOT NULL")

    # Each count takes part in its own month's comparison and in that of the next.
    roles = pairs.select("field", "month", F.inline(F.array(
        F.struct(F.col("month").alias("source"), F.try_divide(F.lit(1.0), "size").alias("weight")),
        F.struct(F.col("month_before").alias("source"), F.try_divide(F.lit(-1.0), "size_before").alias("weight")),
    )))
    steps = counted.where(present).withColumnRenamed("month", "source").join(roles, ["field", "source"])
    steps = steps.groupBy("month", "field", "number", "text").agg(F.sum(F.col("n") * F.col("weight")).alias("step"))
    up_to = Window.partitionBy("month", "field").orderBy("number", "text")
    shifts = steps.withColumn("apart", F.abs(F.sum("step").over(up_to))).groupBy("month", "field").agg(F.max("apart").alias("shift"))
    both = (F.col("size") > 0) & (F.col("size_before") > 0)
    return pairs.join(shifts, ["month", "field"], "left").select("month", "field", "missing", "missing_before", F.when(both, F.col("shift")).alias("shift"))
