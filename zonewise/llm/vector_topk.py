"""Exact top-k search by inner product, pruning whole blocks of vectors.

Vectors lie in ranges of their ids, cut into blocks. A block knows the largest and smallest value
of each component, which bound the score that any of its vectors can reach for a query. Each query
visits the blocks of a range in the order of their bounds, scores a block as a whole, and stops as
soon as the next bound falls below its k-th best score. The ranges' short lists then merge.

Components become integers, floor(scale * x), so scores are exact and equal everywhere; ties go to
the smaller id. Scores beyond 64 bits count as the greatest or least 64-bit number, and so do
components. Vectors that are NULL, empty or hold a NULL or non-finite component take no part,
nor do rows without an id. Vectors of different lengths never meet. Rows that repeat an id are
candidates of their own; a query never finds a row of its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewise.llm.texts import read_table, stored

SCALE = 256
NEIGHBOURS = 5
# Vectors in a block, in a range of ids, and queries that visit a range together.
BLOCK_ROWS, RANGE_ROWS, QUERY_ROWS = 256, 8192, 512
# The least and the greatest score that is told from others.
LIMITS = (-(2**63) + 1, 2**63 - 1)
PACKED = "size int, part bigint, ids binary, vectors binary"


def quantised(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, size, vector`` with integer components, for the rows that take part."""
    x = F.col(vector_column).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(x) > 0)
    rows = vectors.where(F.col(id_column).isNotNull() & x.isNotNull() & usable)
    whole = F.transform(x, lambda v: F.floor(v * SCALE).cast("bigint"))
    return rows.select(F.col(id_column).cast("bigint").alias("id"), F.size(x).alias("size"), whole.alias("vector"))


def _pack(table: pa.Table) -> pa.Table:
    """One row for a group of rows ``size, part, id, vector``, in id order."""
    table = table.sort_by("id")
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype("<i8")
    return pa.table({
        "size": pa.array([table.column("size")[0].as_py()], pa.int32()),
        "part": pa.array([table.column("part")[0].as_py()], pa.int64()),
        "ids": [table.column("id").to_numpy().astype("<i8").tobytes()],
        "vectors": [values.tobytes()],
    })


def packed(rows: DataFrame, limit: int) -> DataFrame:
    """Rows packed into parts of about ``limit`` vectors, by range of id.

    Ranges come from the ids' quantiles; many rows with one id are dealt out by hash.
    """
    n = rows.count()
    parts = max(1, -(-n // limit))
    cuts = rows.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    cuts = sorted({int(c) for c in cuts})
    number = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("id"))) if cuts else F.lit(0)
    numbered = rows.withColumn("part", number.cast("bigint"))
    sizes = numbered.groupBy("size", "part").agg(F.ceil(F.count("*") / (2 * limit)).alias("splits"))
    numbered = numbered.join(F.broadcast(sizes), ["size", "part"])
    split = F.pmod(F.xxhash64("id", "vector"), F.col("splits"))
    return numbered.withColumn("part", F.col("part") * 1_000_000 + split).groupBy("size", "part").applyInArrow(_pack, PACKED)


def _unpacked(row: dict, prefix: str) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{prefix}ids"], "<i8")
    return ids, np.frombuffer(row[f"{prefix}vectors"], "<i8").reshape(len(ids), row["size"])


def best_in_range(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The k best ``(query_id, id, score)`` of each query among these vectors.

    Sums of products stay below 2**53 for ordinary embeddings, where doubles are exact and fast.
    Larger ones are summed as 64-bit integers, and the largest as integers of any size.
    """
    largest = max(map(abs, (int(queries.min()), int(queries.max())))) * max(map(abs, (int(vectors.min()), int(vectors.max())))) * vectors.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64 if largest < 2**63 else object
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), np.iinfo(np.int64).min, np.int64)
    found = np.full((len(queries), k), np.iinfo(np.int64).max, np.int64)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        block = order[active, turn]
        # A block that can only tie still counts: the smaller id wins.
        going = bounds[active, block] >= scores[active, -1]
        active, block = active[going], block[going]
        for number in np.unique(block).tolist():
            mine = active[block == number]
            part = slice(starts[number], starts[number] + BLOCK_ROWS)
            new = np.clip(queries[mine] @ vectors[part].T, *LIMITS).astype(np.int64) if kind is object else (queries[mine] @ vectors[part].T).astype(np.int64)
            own = query_ids[mine][:, None] == ids[part]
            new[own] = np.iinfo(np.int64).min
            names = np.where(own, np.iinfo(np.int64).max, ids[part])
            new, names = np.hstack([scores[mine], new]), np.hstack([found[mine], names])
            top = np.lexsort((names, ~new), axis=1)[:, :k]
            scores[mine], found[mine] = np.take_along_axis(new, top, 1), np.take_along_axis(names, top, 1)
        if not len(active):
            break
    rows, ranks = np.nonzero(scores > np.iinfo(np.int64).min)
    return list(zip(query_ids[rows].tolist(), found[rows, ranks].tolist(), scores[rows, ranks].tolist(), strict=True))


def _searcher(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                (query_ids, queries), (ids, vectors) = _unpacked(row, "query_"), _unpacked(row, "")
                best = best_in_range(queries, query_ids, vectors, ids, k)
                columns = zip(*best, strict=True) if best else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    return search


def top_k(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best of ``vectors`` for each of ``queries``.

    Both hold ``id, size, vector`` as ``quantised`` gives them.
    """
    ranges = stored(packed(vectors, RANGE_ROWS), "ranges")
    groups = stored(packed(queries, QUERY_ROWS), "queries").select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    # Every block of queries visits every range of its vector length, each pair in a task's turn.
    visits = groups.join(ranges.select("size", "part"), "size").repartition("part", F.xxhash64("query_ids"))
    visits = visits.join(ranges, ["size", "part"])
    found = visits.select("size", "query_ids", "query_vectors", "ids", "vectors").mapInArrow(_searcher(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest of all embeddings for every embedding whose id is divisible by 50."""
    vectors = quantised(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_k(vectors.where("id % 50 = 0"), vectors)
