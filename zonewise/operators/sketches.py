"""Bounded-memory estimates of graph sizes and heavy routes.

Both aggregates keep a fixed-size sketch per month instead of a table of
distinct keys: HyperLogLog sketches for distinct names, and a frequent-items
sketch (``approx_top_k``) for the heaviest routes. Sketches are built per task
and merged, so the shuffle carries one sketch per month per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.operators.enrich import ZoneLookup, label_names
from zonewise.operators.ranking import top_k
from zonewise.operators.routes import UNKNOWN_ZONES

# HyperLogLog precision: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14
# Items a frequent-items sketch tracks; its count error stays below 3.5 / 2^14
# of the month's trips (about 0.02%).
TRACKED_ROUTES = 10000
# Disjoint route slices per month, so sketches merge in many reducers, not one.
ROUTE_SLICES = 64
# KLL sketch size for fare quantiles; its normalized rank error is about 1%.
FARE_SKETCH_K = 400


def approx_endpoint_counts(trips: DataFrame, lookup: ZoneLookup, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct origin, destination and vertex names per month; NULL counts once."""
    named = label_names(trips.select("month", "pu_location_id", "do_location_id"), lookup)
    sketches = named.groupBy("month").agg(
        F.hll_sketch_agg("pu_zone", lg_k).alias("o"),
        F.hll_sketch_agg("do_zone", lg_k).alias("d"),
        F.max(F.col("pu_zone").isNull().cast("int")).alias("o_null"),
        F.max(F.col("do_zone").isNull().cast("int")).alias("d_null"),
    )
    return sketches.select(
        "month",
        (F.hll_sketch_estimate("o") + F.col("o_null")).alias("origins"),
        (F.hll_sketch_estimate("d") + F.col("d_null")).alias("destinations"),
        (F.hll_sketch_estimate(F.hll_union("o", "d")) + F.greatest("o_null", "d_null")).alias("vertices"),
    )


def approx_top_routes(
    trips: DataFrame,
    lookup: ZoneLookup,
    k: int = 50,
    tracked: int = TRACKED_ROUTES,
    unknown: Sequence[str] = UNKNOWN_ZONES,
    slices: int = ROUTE_SLICES,
) -> DataFrame:
    """Each month's ``k`` heaviest routes between known zones, with estimated trips.

    A route is keyed by the JSON text of its two names, which keeps any
    character in a name unambiguous. Routes are split by hash into
    ``slices`` disjoint slices; each (month, slice) keeps its own sketch, so
    the merge of per-task sketches is spread over many reducers. A slice's
    estimates err by at most its share of the month's trips times the sketch
    error, and a route among the month's heaviest is among its slice's
    heaviest, so the month's top ``k`` over all slices' lists keeps the bound.
    """
    named = label_names(trips.select("month", "pu_location_id", "do_location_id"), lookup)
    names = list(unknown)
    known = named.where(
        F.col("pu_zone").isNotNull() & F.col("do_zone").isNotNull()
        & ~F.col("pu_zone").isin(names) & ~F.col("do_zone").isin(names)
    ).select("month", F.to_json(F.array("pu_zone", "do_zone")).alias("route"))
    sliced = known.withColumn("slice", F.pmod(F.xxhash64("route"), F.lit(int(slices))))
    top = sliced.groupBy("month", "slice").agg(
        F.call_function("approx_top_k", F.col("route"), F.lit(int(k)), F.lit(int(tracked))).alias("top")
    )
    items = top.select("month", F.explode("top").alias("e")).select(
        "month", F.col("e.item").alias("route"), F.col("e.count").cast("bigint").alias("trips")
    )
    best = top_k(items, ["month"], [F.col("trips").desc(), F.col("route").asc()], k)
    pairs = best.select("month", F.from_json(F.col("route"), "array<string>").alias("pair"), "trips")
    return pairs.select("month", F.col("pair")[0].alias("src"), F.col("pair")[1].alias("dst"), "trips")


def route_fare_quantiles(
    trips: DataFrame, lookup: ZoneLookup, quantiles: Sequence[float] = (0.5, 0.9), k: int = FARE_SKETCH_K
) -> DataFrame:
    """Trips and approximate total-fare quantiles per month and pair of zone names.

    A KLL sketch of total fares is built per (month, id pair) in the partial
    aggregate, labelled, and merged by names, so ids sharing a name combine
    without any trip crossing the shuffle. Returns ``month, src, dst, trips``
    and one ``fare_pNN`` column per quantile (NULL when a route has no fare).
    """
    by_ids = trips.groupBy("month", "pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.kll_sketch_agg_double("total_amount", k).alias("sketch")
    )
    named = label_names(by_ids, lookup)
    merged = named.groupBy("month", F.col("pu_zone").alias("src"), F.col("do_zone").alias("dst")).agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("sketch", k).alias("sketch")
    )
    has_fares = F.kll_sketch_get_n_double("sketch") > 0
    return merged.select(
        "month", "src", "dst", "trips",
        *[
            F.when(has_fares, F.kll_sketch_get_quantile_double("sketch", F.lit(float(q)))).alias(f"fare_p{round(q * 100):02d}")
            for q in quantiles
        ],
    )
