"""Mixing sources to target weights: how many times each document enters a training run.

A source's target is its weight's share of all words, at most ``MAX_COPIES`` times its own words;
what it can't use goes to the others by weight. Whole copies of a source fill its target first. A
part of its documents, chosen by hash, fills the rest: the words of each source are summed by hash
bucket, running totals find the bucket in which the budget ends, and only that bucket is summed
again by finer hashes. Further passes give the room that remains to documents that still fit it.
All that is kept is a few thresholds for each source, so documents are chosen by a filter, without
sorting, and every run chooses the same.

A NULL source is a source of its own, the last. Empty and NULL texts have no words. Rows repeated
in all of doc_id and text are taken or left together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewise.llm.texts import read_table, stored

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
# Bits of the hash: in each histogram, and in all of its refinements.
BUCKET_BITS, LEVELS = 12, 4
HASH_BITS = BUCKET_BITS * LEVELS
PASSES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def measured(documents: DataFrame, carried: list[str]) -> DataFrame:
    """``document, source, size, place``: the carried columns, the words, and a hash that picks."""
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    size = word_count(F.col("text"))
    return documents.select(F.struct(*carried).alias("document"), "source", size.alias("size"), place.alias("place"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from one row for each source.

    With sources in the order in which they reach their limit, each gets its weight's share of
    what those before it leave; from the first whose share is within its limit on, all do.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(order) - 1) % len(WEIGHTS) + 1)
    by_limit = Window.orderBy("limit_per_weight", "weight", F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", MAX_COPIES * F.col("source_size"))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(onward))
    )
    within = F.when(F.col("level") <= F.col("limit_per_weight"), F.struct("limit_per_weight", "level"))
    level = F.min(within).over(everything)["level"]
    target = F.least(F.col("limit").cast("double"), F.coalesce(level * F.col("weight"), F.col("limit").cast("double")))
    return ranked.select("source", "source_size", target.alias("target"))


def _boundary(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add ``below`` to the budgets: documents placed below it fit the room; ``room`` shrinks by them."""
    found = budgets.withColumn("below", F.lit(0).cast("bigint"))
    for level in range(1, LEVELS + 1):
        rest = HASH_BITS - level * BUCKET_BITS
        inside = rows.join(found.select(F.col("source").alias("s"), "below"), F.col("source").eqNullSafe(F.col("s")))
        inside = inside.where(F.shiftright("place", rest + BUCKET_BITS) == F.col("below"))
        bucket = F.shiftright("place", rest) - F.shiftleft("below", BUCKET_BITS)
        sums = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        sums = sums.withColumn("running", running).join(
            found.select(F.col("source").alias("s"), "room"), F.col("source").eqNullSafe(F.col("s"))
        )
        fits = F.col("running") <= F.col("room")
        ends = sums.groupBy("source").agg(
            F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.lit(1 << BUCKET_BITS)).alias("end"),
            F.coalesce(F.max(F.when(fits, F.col("running"))), F.lit(0)).alias("used"),
        )
        ends = ends.withColumnRenamed("source", "s")
        found = stored(
            found.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").select(
                *(c for c in budgets.columns if c != "room"),
                (F.col("room") - F.coalesce("used", F.lit(0))).alias("room"),
                (F.shiftleft("below", BUCKET_BITS) + F.coalesce("end", F.lit(0))).alias("below"),
            ),
            "thresholds",
        )
    return found


def _chosen(bands: Column) -> Column:
    """Whether a document lies in one of its source's bands."""
    inside = lambda b: (F.col("place") >= b["above"]) & (F.col("place") < b["below"]) & (F.col("size") <= b["largest"])
    return F.exists(bands, inside)


def mixing_plan(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target, whole, bands`` for rows ``source, size, place``."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = source_targets(totals).withColumn("whole", whole.cast("int"))
    band = "array<struct<above:bigint,below:bigint,largest:double>>"
    plan = stored(
        plan.withColumns({
            "room": F.col("target") - F.col("whole") * F.col("source_size"),
            "bands": F.array().cast(band),
        }),
        "targets",
    )
    for number in range(PASSES):
        rows = sizes
        if number:
            # Only what lies past the last band and still fits can use the room that is left.
            last = plan.select(F.col("source").alias("s"), "room", F.element_at("bands", -1)["below"].alias("above"))
            rows = sizes.join(last, F.col("source").eqNullSafe(F.col("s")))
            rows = rows.where((F.col("place") >= F.col("above")) & (F.col("size") <= F.col("room"))).select(sizes.columns)
        largest = F.col("room") if number else F.lit(float("inf"))
        above = F.element_at("bands", -1)["below"] if number else F.lit(0).cast("bigint")
        found = _boundary(rows, plan.withColumns({"largest": largest, "above": above}))
        bands = F.concat("bands", F.array(F.struct("above", "below", "largest")).cast(band))
        plan = found.withColumn("bands", bands).drop("above", "below", "largest")
    return plan.drop("room")


def mixed_copies(documents: DataFrame, carried: list[str]) -> DataFrame:
    """``document, source, size, source_size, target, copies`` for every row.

    ``document`` holds the carried columns, ``copies`` says how many times it enters the mixture.
    """
    rows = measured(documents, carried)
    plan = mixing_plan(stored(rows.select("source", "size", "place"), "sizes")).withColumnRenamed("source", "s")
    extra = (_chosen(F.col("bands")) & (F.col("whole") < MAX_COPIES)).cast("int")
    chosen = rows.join(plan, F.col("source").eqNullSafe(F.col("s")))
    return chosen.select("document", "source", "size", "source_size", "target", (F.col("whole") + extra).alias("copies"))


def mixture(documents: DataFrame) -> DataFrame:
    """The documents, in all their columns, each as often as the mixture takes it."""
    taken = mixed_copies(documents, documents.columns).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mixture of all sources takes."""
    return mixed_copies(read_table(spark, data_dir, "documents"), ["doc_id"]).select(
        "document.doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
