"""Per-group top-k and full rankings.

``top_k`` filters ``row_number()`` against a literal, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it: each
task forwards at most k rows per group. For row-level tables (every trip of a
month) ``top_k_by_value`` first drops, with a plain filter, every row below a
per-group floor taken from bucket maxima, so only about k rows per group are
ever sorted. Every ordering ends in explicit tie-breakers, so ranks are
reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewise.operators.enrich import ZoneLookup, label_names
from zonewise.session import work_root


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, numbered from 1."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= F.lit(int(k)))


def rank_all(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of each group from 1 in ``order_by`` order."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window))


# Buckets per group used to bound a top-k from below; more buckets give a
# tighter bound (about k rows pass it when values do not repeat).
BOUND_BUCKETS = 1024


def top_k_by_value(
    df: DataFrame,
    partition_by: Sequence[str],
    measure: str,
    tie_breakers: Sequence[Column],
    k: int,
    buckets: int = BOUND_BUCKETS,
    rank_col: str = "rank",
) -> DataFrame:
    """Exact top ``k`` rows per group by ``measure`` descending (NULL last), for row-level tables.

    Rows are hashed into ``buckets`` (at least k) buckets and each group's
    k-th largest bucket maximum is taken as a floor: k different rows reach
    it, so every top-k row does too. Rows below the floor are dropped by a
    plain filter, and only the survivors are sorted and ranked. A group with
    fewer than k non-NULL bucket maxima has no floor and keeps all its rows.
    The result, ties included, equals ``top_k`` over the whole table.
    """
    n = max(int(buckets), int(k))
    value = F.col(measure)
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    maxima = df.where(value.isNotNull()).groupBy(*partition_by, bucket.alias("_bucket")).agg(F.max(measure).alias("_max"))
    kth = top_k(maxima, partition_by, [F.col("_max").desc()], k, "_bucket_rank").where(F.col("_bucket_rank") == F.lit(int(k)))
    floors = kth.select(*partition_by, F.col("_max").alias("_floor"))
    # One row for each group, so the rows themselves stay where they are.
    kept = df.join(F.broadcast(floors), list(partition_by), "left").where(F.col("_floor").isNull() | (value >= F.col("_floor")))
    return top_k(kept.drop("_floor"), partition_by, [value.desc_nulls_last(), *tie_breakers], k, rank_col)


def _top_trips(trips: DataFrame, lookup: ZoneLookup, measure: str, alias: str, k: int) -> DataFrame:
    # Rank on ids and the measure only, then label the few survivors.
    narrow = trips.select("month", measure, "pu_location_id", "do_location_id")
    top = top_k_by_value(
        narrow, ["month"], measure, [F.col("pu_location_id").asc(), F.col("do_location_id").asc()], k
    )
    return label_names(top, lookup).select("month", "rank", "pu_zone", "do_zone", F.col(measure).alias(alias))


def _floors(df: DataFrame, measures: Sequence[str], k: int, buckets: int) -> DataFrame:
    """Per month, each measure's k-th largest bucket maximum (NULL when fewer than k exist)."""
    n = max(int(buckets), int(k))
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    maxima = df.groupBy("month", bucket.alias("_bucket")).agg(*[F.max(m).alias(f"_max_{m}") for m in measures])
    # A month has at most n maxima, so their sorted lists are small.
    lists = [F.sort_array(F.collect_list(f"_max_{m}"), asc=False) for m in measures]
    kth = [F.try_element_at(found, F.lit(int(k))).alias(f"_floor_{m}") for m, found in zip(measures, lists, strict=True)]
    return maxima.groupBy("month").agg(*kth)


def top_trip_lists(trips: DataFrame, lookup: ZoneLookup, k: int = 10, buckets: int = BOUND_BUCKETS) -> tuple[DataFrame, DataFrame]:
    """The longest and the priciest trips of each month from two narrow scans.

    One aggregate gives both floors, one filtered scan keeps every trip that
    reaches either floor, and that small survivor table is checkpointed and
    ranked twice. Results equal :func:`longest_trips` and :func:`priciest_trips`.
    """
    work_root(trips.sparkSession)
    narrow = trips.select("month", "trip_distance", "total_amount", "pu_location_id", "do_location_id")
    floors = _floors(narrow, ["trip_distance", "total_amount"], k, buckets)
    reach = [F.col(f"_floor_{m}").isNull() | (F.col(m) >= F.col(f"_floor_{m}")) for m in ("trip_distance", "total_amount")]
    survivors = narrow.join(F.broadcast(floors), "month", "left").where(reach[0] | reach[1]).select(*narrow.columns).checkpoint()
    ties = [F.col("pu_location_id").asc(), F.col("do_location_id").asc()]
    lists = []
    for measure, alias in (("trip_distance", "max_distance"), ("total_amount", "max_fare")):
        top = top_k(survivors, ["month"], [F.col(measure).desc_nulls_last(), *ties], k)
        lists.append(label_names(top, lookup).select("month", "rank", "pu_zone", "do_zone", F.col(measure).alias(alias)))
    return lists[0], lists[1]


def longest_trips(trips: DataFrame, lookup: ZoneLookup, k: int = 10) -> DataFrame:
    """The ``k`` longest individual trips of each month; repeated records rank separately."""
    return _top_trips(trips, lookup, "trip_distance", "max_distance", k)


def priciest_trips(trips: DataFrame, lookup: ZoneLookup, k: int = 10) -> DataFrame:
    """The ``k`` trips of each month with the highest total amount."""
    return _top_trips(trips, lookup, "total_amount", "max_fare", k)


def _top_trips_sql(measure: str, alias: str, k: int) -> str:
    return f"""
SELECT month, rank, p.zone AS pu_zone, d.zone AS do_zone, {measure} AS {alias}
FROM (
  SELECT source_month AS month, {measure}, pu_location_id, do_location_id,
         CAST(row_number() OVER (PARTITION BY source_month
              ORDER BY {measure} DESC NULLS LAST, pu_location_id, do_location_id) AS INTEGER) AS rank
  FROM taxi_trips) r
LEFT JOIN taxi_zones p ON p.location_id = r.pu_location_id
LEFT JOIN taxi_zones d ON d.location_id = r.do_location_id
WHERE rank <= {k}
"""


LONGEST_TRIPS_SQL = _top_trips_sql("trip_distance", "max_distance", 10)
PRICIEST_TRIPS_SQL = _top_trips_sql("total_amount", "max_fare", 10)
