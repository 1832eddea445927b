"""Near copies among documents: a similarity join on their five-word shingles, and its groups.

Documents with the same set of shingles are copies and stand as one representative. A
representative keeps a min-hash sketch: for each of 64 hash functions, the smallest value over
its shingles. The chosen-path join then splits all sketches recursively: at each node a random few
of the 64 places are chosen, the same for all members, and the members are divided by their value
there. Similar sets keep meeting on some path. A bucket that is small is compared by brute force,
a larger one is split again, and many independent runs make up for pairs that parted in one.

Sketches that look similar put their owners in a common cluster; within clusters the whole shingle
sets decide. Large buckets and clusters are dealt out as pairs of blocks, so no task holds one
whole, and a block pair returns counts and a spanning forest, never all its pairs.

A text without words resembles nothing and stays alone. Rows that repeat a doc_id are documents of
their own; a NULL doc_id takes part and sorts last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.components import components
from zonewise.llm.texts import TokenCache, mixed, read_table, shingles, stored, word_hash, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Places in a sketch. An estimate from 64 places errs by 0.05 (one standard deviation), so pairs
# of similarity 0.8 pass a bound of 0.65 with probability 0.998.
PLACES = 64
SKETCH_SIMILARITY = 0.65
# A pair of similarity 0.8 meets in one run with probability 0.6 or more, in one of 12 runs with 0.99998.
RUNS = 12
MAX_SPLITS = 6
BUCKET_ROWS = 200
# Size of the blocks that a cluster is compared in: documents, and shingles in all.
BLOCK_ROWS, BLOCK_SHINGLES = 256, 1_000_000


def _shingle_set(text: str | None, cache: TokenCache) -> np.ndarray:
    return np.unique(shingles(word_hashes(text, cache), SHINGLE_WORDS))


def _signature(found: np.ndarray) -> int:
    """One 63-bit number for a whole set, from two independent sums."""
    if not len(found):
        return 0
    pair = np.array([found.sum(), mixed(found ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64)
    return int(mixed(pair[:1] * np.uint64(0x9E3779B97F4A7C15) + pair[1:])[0] >> np.uint64(1)) | 1


def _sketch(found: np.ndarray) -> bytes:
    coins = np.random.default_rng(5).integers(1, 2**63, PLACES).astype(np.uint64) | np.uint64(1)
    smallest = np.full(PLACES, 2**32 - 1, np.uint32)
    for at in range(0, len(found), 4096):
        part = found[at : at + 4096]
        smallest = np.minimum(smallest, ((part * coins[:, None]) >> np.uint64(32)).astype(np.uint32).min(axis=1))
    return smallest.tobytes()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = TokenCache(word_hash)
    for batch in batches:
        signatures, sizes, sketches = [], [], []
        for text in batch.column("text").to_pylist():
            found = _shingle_set(text, cache)
            signatures.append(_signature(found))
            sizes.append(len(found))
            sketches.append(_sketch(found) if len(found) else b"")
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(signatures, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches)],
            ["doc_id", "text_hash", "set_id", "n_shingles", "sketch"],
        )


def _children(levels: int):
    """Paths one split further down, for rows ``path, set_id, sketch``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.random.default_rng(levels).integers(1, 2**63, PLACES).astype(np.uint64)
        chance = np.uint64(int(2**64 / (SIMILARITY * PLACES)))
        for batch in batches:
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, PLACES)
            path = batch.column("path").to_numpy(zero_copy_only=False).view(np.uint64)
            # The path alone chooses the places, so all its members are split by the same ones.
            rows, places = np.nonzero(mixed(mixed(path[:, None] ^ salts)) < chance)
            below = mixed(mixed(path[rows] + salts[places]) ^ sketch[rows, places].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(below.view(np.int64)), batch.column("set_id").take(pa.array(rows))], ["path", "set_id"]
            )

    return split


def _forest(rows: np.ndarray, columns: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Links that connect what the given pairs of positions connect, fewer than ``n``."""
    root, kept = list(range(n)), []
    for a, b in zip(rows.tolist(), columns.tolist(), strict=True):
        x, y = a, b
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def dealt_in_blocks(rows: DataFrame, group: str, blocks) -> DataFrame:
    """Copy each row to the pairs of blocks of its group that it takes part in.

    ``blocks`` is the number of blocks of the row's group; a single block is paired with itself.
    Adds ``left`` and ``right``, the pair of blocks, and ``block``, the row's own.
    """
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    return (
        rows.withColumn("blocks", blocks.cast("int"))
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
        .drop("other", "blocks")
    )


def _grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups from sorted rows: tables that end where a group does."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[-1].as_py() for k in keys]
        same = np.ones(batch.num_rows, bool)
        for k, value in zip(keys, last, strict=True):
            same &= batch.column(k).to_numpy(zero_copy_only=False) == value
        start = int(np.argmax(same))
        if start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = [batch.slice(start)]
        else:
            if held and any(held[-1].column(k)[-1].as_py() != v for k, v in zip(keys, last, strict=True)):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each group of more than one row."""
    for table in _grouped(batches, keys):
        columns = [table.column(k).to_numpy() for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, end in zip([0, *change.tolist()], [*change.tolist(), table.num_rows], strict=True):
            if end - start > 1:
                yield table.slice(start, end - start)


def _links(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (zip(*pairs, strict=True) if pairs else ((), ())))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _alike_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each bucket by their sketches; yield links that connect the alike."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for group in _groups(batches, ["path", "left", "right"]):
        ids, block = group.column("set_id").to_numpy(), group.column("block").to_numpy()
        across = group.column("left")[0].as_py() != group.column("right")[0].as_py()
        sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint32).reshape(-1, PLACES)
        rows, columns = [], []
        for i in range(len(ids) - 1):
            alike = np.count_nonzero(sketch[i + 1 :] == sketch[i], axis=1) >= SKETCH_SIMILARITY * PLACES
            if across:
                alike &= block[i + 1 :] != block[i]
            hits = np.flatnonzero(alike) + i + 1
            rows.append(np.full(len(hits), i))
            columns.append(hits)
        kept = _forest(np.concatenate(rows), np.concatenate(columns), len(ids))
        if kept:
            found.append((ids[[a for a, _ in kept]], ids[[b for _, b in kept]]))
        if len(found) >= 1000:
            yield _links(found)
            found = []
    yield _links(found)


def candidate_links(sketches: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect sets with similar sketches. sketches: set_id, sketch."""
    level = sketches.select(F.explode(F.expr(f"sequence(1L, {RUNS}L)")).alias("path"), "set_id", "sketch")
    links = None
    for depth in range(1, MAX_SPLITS + 1):
        split = level.mapInArrow(_children(depth), "path bigint, set_id bigint").distinct()
        sizes = split.groupBy("path").agg(F.count("*").alias("members")).where("members > 1")
        split = stored(split.join(sizes, "path"), "paths")
        last = depth == MAX_SPLITS
        small = split if last else split.where(F.col("members") <= BUCKET_ROWS)
        dealt = dealt_in_blocks(small.join(sketches, "set_id"), "path", F.ceil(F.col("members") / BUCKET_ROWS))
        keys = ["path", "left", "right"]
        found = dealt.select(*keys, "block", "set_id", "sketch").repartition(*keys).sortWithinPartitions(*keys)
        found = found.mapInArrow(_alike_sketches, "a bigint, b bigint").distinct()
        links = found if links is None else links.unionByName(found)
        large = split.where(F.col("members") > BUCKET_ROWS)
        if last or large.isEmpty():
            return links
        level = large.join(sketches, "set_id").select("path", "set_id", "sketch")
    return links


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = TokenCache(word_hash)
    for batch in batches:
        sets = [_shingle_set(text, cache) for text in batch.column("text").to_pylist()]
        # Other texts may carry the same doc_id as the one meant.
        meant = [i for i, (s, set_id) in enumerate(zip(sets, batch.column("set_id").to_pylist(), strict=True)) if _signature(s) == set_id]
        columns = [batch.column(i).take(pa.array(meant, pa.int64())) for i in range(batch.num_columns - 1)]
        sets = [sets[i].tobytes() for i in meant]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sets, pa.binary())], [*batch.schema.names[:-1], "shingles"])


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections: products of the incidence matrix, taken in slices of columns."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle that only one set has is in no intersection but its own.
    common = times > 1
    place = np.cumsum(common) - 1
    kept = common[column]
    owner, column = owner[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 8192
    for start in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    return shared


def _alike_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the whole shingle sets of each pair of blocks.

    Yields for each set the copies of the sets it resembles, and links that connect the alike.
    """
    for group in _groups(batches, ["cluster", "left", "right"]):
        ids, first = np.unique(group.column("set_id").to_numpy(), return_index=True)
        group = group.take(pa.array(first))
        block, copies = group.column("block").to_numpy(), group.column("copies").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        shared = _shared_counts(sets)
        alike = shared >= SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-3
        np.fill_diagonal(alike, False)
        if group.column("left")[0].as_py() != group.column("right")[0].as_py():
            alike &= block[:, None] != block
        links = alike @ copies
        kept = _forest(*np.nonzero(np.triu(alike)), len(ids))
        linked = np.flatnonzero(links)
        partner = [ids[b] for _, b in kept] + [None] * len(linked)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([ids[a] for a, _ in kept] + ids[linked].tolist(), pa.int64()),
                pa.array(partner, pa.int64()),
                pa.array([0] * len(kept) + links[linked].tolist(), pa.int64()),
            ],
            ["a", "b", "links"],
        )


def near_copies(documents: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id, text_hash, class_id, n_links, class_key``.

    ``class_id`` is the smallest doc_id that links of similarity 0.8 or more lead to, ``n_links``
    the number of other documents this similar. Where rows repeat a doc_id, ``text_hash`` tells them
    and ``class_key`` their classes apart; the key is NULL for texts without words.
    """
    text = F.col("text").cast("string")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    rows = stored(texts.mapInArrow(_sketches, "doc_id bigint, text_hash bigint, set_id bigint, n_shingles bigint, sketch binary"), "sketches")
    sets = stored(
        rows.where("set_id != 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "sets",
    )
    clusters = components(candidate_links(sets.select("set_id", "sketch")))

    # The clusters' sets come from the texts again; one document of each set is enough.
    members = clusters.join(sets.drop("sketch"), clusters["node"] == sets["set_id"]).drop("node").withColumnRenamed("root", "cluster")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
    members = members.join(sizes, "cluster")
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_ROWS), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    whole = members.join(texts, members["first_doc"].eqNullSafe(texts["doc_id"]))
    keys = ["cluster", "left", "right"]
    whole = whole.select("cluster", "set_id", "copies", blocks.alias("n_blocks"), "text")
    whole = whole.mapInArrow(_shingle_sets, "cluster bigint, set_id bigint, copies bigint, n_blocks bigint, shingles binary")
    dealt = dealt_in_blocks(whole, "cluster", F.col("n_blocks")).select(*keys, "block", "set_id", "copies", "shingles")
    compared = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_alike_sets, "a bigint, b bigint, links bigint")
    compared = stored(compared, "links")

    linked = compared.where("b IS NULL").groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    classes = components(compared.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "set_id")
    named = sets.drop("sketch", "n_shingles").join(classes, "set_id", "left").join(linked, "set_id", "left")
    named = named.withColumn("root", F.coalesce("root", "set_id"))
    smallest = named.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    named = named.join(smallest, "root").select("set_id", "class_id", F.col("root").alias("class_key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("doc_id", "text_hash", "set_id").join(named, "set_id", "left").select(
        "doc_id", "text_hash", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "class_key"
    )


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The documents, in all their columns, with one of each class of near copies.

    The smallest doc_id of a class stays; of rows that agree in doc_id and text, any one.
    """
    found = near_copies(documents)
    # Only links make a class; rows without any may share its smallest doc_id.
    alone = found.where("n_links = 0").select("doc_id", "text_hash")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    first = found.where("n_links > 0").groupBy("class_key").agg(smallest.alias("first")).select("first.doc_id", "first.text_hash")
    text_hash = F.xxhash64(F.col("text").cast("string"))

    def named(keys: DataFrame):
        return documents["doc_id"].eqNullSafe(keys["doc_id"]) & (text_hash == keys["text_hash"])

    single = documents.join(alone, named(alone), "left_semi")
    return single.unionByName(documents.join(first, named(first), "left_semi").dropDuplicates(["doc_id", "text"]))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document and the number of its near copies."""
    return near_copies(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")
