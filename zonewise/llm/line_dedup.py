"""Lines that many documents repeat, dropped everywhere but in one document.

The keys of all lines are counted once. Those found in enough documents go into a sharded index:
a minimal perfect hash gives each key of a shard its own place in dense arrays of fingerprints,
document counts and keepers, at a few bits a key for the hash itself. The documents then probe the
arrays where they are; no line is joined or shuffled a second time. Shards are files in the shared
work folder. A task looks up the lines of many documents together, shard by shard, so it loads each
shard once for all of them and holds a bounded number at a time.

A line's key is the line without white space at its ends, with A-Z in lower case. Keys shorter
than ``min_length`` always stay. The document with the largest doc_id keeps its lines; NULL is
smaller than any doc_id. Each row counts as a document, and rows that share the largest doc_id all
keep theirs. A NULL text is one empty line.
"""

from __future__ import annotations

import io
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.files import open_file, write_new
from zonewise.llm.texts import mixed, read_table, stored
from zonewise.session import fresh_dir

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
SPACES = " \t\n\x0b\x0c\r"
# Keys in a shard on average, and shards that a task keeps loaded: 64 MB or so together.
SHARD_KEYS = 500_000
LOADED_SHARDS = 6
# Bytes of documents whose lines are looked up together, so that each shard is loaded once for them.
HELD_TEXT = 128 * 2**20
NO_DOCUMENT = -(2**63)


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: n keys take the places 0 to n - 1.

    Each level is a bit array with twice as many bits as keys are left. A key that has a bit for
    itself sets it and is done, the others go on to the next level. A key's place is the number of
    bits set before its own.
    """

    MAX_LEVELS = 64

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.level_at = np.concatenate([[0], np.cumsum(sizes)])
        # Bits set before each group of eight.
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level * 2 + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mixed(keys + salt) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            if len(levels) == cls.MAX_LEVELS:
                raise ValueError("keys must be distinct")
            size = -(-2 * len(left) // 8) * 8
            slots = cls._slot(left, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            left = left[~alone[slots]]
        sizes = np.array([8 * len(x) for x in levels], np.int64)
        return cls(np.concatenate([*levels, np.zeros(0, np.uint8)]), sizes)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; -1 or any other key's place for a key that was not built in."""
        found = np.full(len(keys), -1, np.int64)
        rows = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            if not len(rows):
                break
            at = self.level_at[level] + self._slot(keys[rows], level, size)
            byte, bit = self.bits[at >> 3], (at & 7).astype(np.uint8)
            hit = (byte >> bit) & 1 == 1
            lower = np.bitwise_count(byte & ((1 << bit.astype(np.uint16)) - 1).astype(np.uint8))
            found[rows[hit]] = (self.before[at >> 3] + lower)[hit]
            rows = rows[~hit]
        return found


class Shard:
    """The keys of one part of the hash range with what is known about each.

    Different lines may share a 64-bit key. The first of them takes the key's place in the arrays;
    the few others lie behind the arrays, in the order of their fingerprints.
    """

    FIELDS = ("bits", "sizes", "fingerprints", "counts", "keepers")

    def __init__(self, index: PerfectHash, fingerprints: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        self.index, self.fingerprints, self.counts, self.keepers = index, fingerprints, counts, keepers
        self.size = int(np.bitwise_count(index.bits).sum())

    @classmethod
    def build(cls, keys, fingerprints, counts, keepers) -> Shard:
        distinct, first = np.unique(keys, return_index=True)
        index = PerfectHash.build(distinct)
        others = np.setdiff1d(np.arange(len(keys)), first)
        order = np.concatenate([first[np.argsort(index.places(distinct))], others[np.argsort(fingerprints[others])]])
        return cls(index, fingerprints[order], np.minimum(counts[order], 2**32 - 1).astype(np.uint32), keepers[order])

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **dict(zip(self.FIELDS, (self.index.bits, self.index.sizes, self.fingerprints, self.counts, self.keepers), strict=True)))
        return out.getvalue()

    @classmethod
    def load(cls, file) -> Shard:
        with np.load(io.BytesIO(file.read())) as x:
            bits, sizes, *arrays = (x[name] for name in cls.FIELDS)
            return cls(PerfectHash(bits, sizes), *arrays)

    def lookup(self, keys: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many documents hold each key (0 if unknown), and which of them keeps it."""
        places = self.index.places(keys)
        known = (places >= 0) & (self.fingerprints[places] == fingerprints)
        if self.size < len(self.fingerprints):
            among = np.minimum(self.size + np.searchsorted(self.fingerprints[self.size :], fingerprints), len(self.fingerprints) - 1)
            behind = ~known & (self.fingerprints[among] == fingerprints)
            places, known = np.where(behind, among, places), known | behind
        return np.where(known, self.counts[places], 0), self.keepers[places]


def line_key(line: str) -> str:
    stripped = line.strip(SPACES)
    return stripped.lower() if stripped.isascii() else stripped.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def key_hashes(lines: list[str], min_length: int) -> tuple[list[int], list[int], list[int]]:
    """Positions of the lines whose keys are long enough, with two 64-bit hashes of each key."""
    rows, keys, fingerprints = [], [], []
    for row, line in enumerate(lines):
        if len(line) >= min_length and len(key := line_key(line)) >= min_length:
            digest = xxhash.xxh3_128_intdigest(key.encode("utf-8", "surrogatepass"))
            rows.append(row)
            keys.append(digest >> 64)
            fingerprints.append(digest & 0xFFFFFFFFFFFFFFFF)
    return rows, keys, fingerprints


def _key_rows(min_length: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, fingerprints, owners = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                _, own_keys, own_prints = key_hashes((text or "").split("\n"), min_length)
                distinct = dict(zip(own_keys, own_prints, strict=True))
                keys += distinct.keys()
                fingerprints += distinct.values()
                owners += [row] * len(distinct)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(keys, np.uint64).view(np.int64)),
                    pa.array(np.array(fingerprints, np.uint64).view(np.int64)),
                    batch.column("doc_id").take(pa.array(owners, pa.int64())),
                ],
                ["key", "fingerprint", "doc_id"],
            )

    return hashed


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.int64) % shards


def _shard_writer(folder: str):
    def build(table: pa.Table) -> pa.Table:
        keys, prints = (table.column(c).to_numpy().view(np.uint64) for c in ("key", "fingerprint"))
        shard = Shard.build(keys, prints, table.column("documents").to_numpy(), table.column("keeper").to_numpy())
        number = table.column("shard")[0].as_py()
        return pa.table({"shard": [number], "file": [write_new(folder, f"lines-{number:06d}", shard.dump())]})

    return build


def repeated_lines(documents: DataFrame, min_length: int, min_documents: int) -> dict[int, str]:
    """Index all keys found in ``min_documents`` or more; returns each shard's file, and under -1
    the number of shards as text."""
    spark = documents.sparkSession
    keys = documents.mapInArrow(_key_rows(min_length), "key bigint, fingerprint bigint, doc_id bigint")
    counted = keys.groupBy("key", "fingerprint").agg(
        F.count("*").alias("documents"), F.coalesce(F.max("doc_id"), F.lit(NO_DOCUMENT)).alias("keeper")
    )
    counted = stored(counted.where(F.col("documents") >= min_documents), "lines")
    shards = max(1, -(-counted.count() // SHARD_KEYS))
    number = F.pmod(F.shiftrightunsigned("key", 32), F.lit(shards))
    built = counted.withColumn("shard", number).groupBy("shard").applyInArrow(
        _shard_writer(fresh_dir(spark, "llm", "line-index")), "shard bigint, file string"
    )
    return {r["shard"]: r["file"] for r in stored(built, "shards").collect()} | {-1: str(shards)}


class ShardCache:
    """The shards of an index as a task needs them, a few loaded at a time."""

    def __init__(self, files: dict[int, str]):
        self.files, self.loaded = files, OrderedDict()

    def __getitem__(self, number: int) -> Shard:
        if number not in self.loaded:
            while len(self.loaded) >= LOADED_SHARDS:
                self.loaded.popitem(last=False)
            with open_file(self.files[number]) as file:
                self.loaded[number] = Shard.load(file)
        self.loaded.move_to_end(number)
        return self.loaded[number]


def held_together(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches in lists of ``size`` bytes or a little more."""
    held: list[pa.RecordBatch] = []
    left = size
    for batch in batches:
        held.append(batch)
        left -= batch.nbytes
        if left <= 0:
            yield held
            held, left = [], size
    if held:
        yield held


def _lines(batch: pa.RecordBatch) -> Iterator[list[str]]:
    return ((text or "").split("\n") for text in batch.column("text").to_pylist())


def _batch_keys(batch: pa.RecordBatch, min_length: int) -> tuple[np.ndarray, ...]:
    """For each long enough line of a batch: its document, its place there, two hashes, the doc_id."""
    hashed = [key_hashes(lines, min_length) for lines in _lines(batch)]
    owners = np.repeat(np.arange(len(hashed)), [len(rows) for rows, *_ in hashed])
    rows, keys, prints = (np.array([x for h in hashed for x in h[i]], np.uint64) for i in range(3))
    doc_ids = np.array([NO_DOCUMENT if d is None else d for d in batch.column("doc_id").to_pylist()], np.int64)
    return owners, rows, keys, prints, doc_ids[owners]


def repeats(shards: ShardCache, n_shards: int, keys: np.ndarray, prints: np.ndarray, doc_ids: np.ndarray, min_documents: int) -> np.ndarray:
    """Which of the lines go, asking each shard once for all of its keys."""
    drop = np.zeros(len(keys), bool)
    numbers = _shard_of(keys, n_shards)
    order = np.argsort(numbers, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1):
        if len(at) and int(numbers[at[0]]) in shards.files:
            counts, keepers = shards[int(numbers[at[0]])].lookup(keys[at], prints[at])
            drop[at] = (counts >= min_documents) & (keepers != doc_ids[at])
    return drop


def _cleaner(files: dict[int, str], min_length: int, min_documents: int):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = ShardCache(files)
        for held in held_together(batches, HELD_TEXT):
            found = [_batch_keys(batch, min_length) for batch in held]
            drop = repeats(shards, int(files[-1]), *(np.concatenate([f[i] for f in found]) for i in (2, 3, 4)), min_documents)
            ends = np.cumsum([len(owners) for owners, *_ in found])
            for batch, (owners, rows, *_), gone in zip(held, found, np.split(drop, ends[:-1]), strict=True):
                dropped = [set() for _ in range(batch.num_rows)]
                for owner, row in zip(owners[gone].tolist(), rows[gone].tolist(), strict=True):
                    dropped[owner].add(row)
                sizes, kept = [], []
                for lines, out in zip(_lines(batch), dropped, strict=True):
                    sizes.append(len(lines))
                    kept.append("\n".join(line for i, line in enumerate(lines) if i not in out))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([len(x) for x in dropped], pa.int64()), pa.array(kept, pa.string())],
                    ["doc_id", "n_lines", "n_dropped", "text"],
                )

    return clean


def drop_repeated_lines(documents: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` for every row, the text without its repeated lines."""
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    files = repeated_lines(rows, min_length, min_documents)
    return rows.mapInArrow(_cleaner(files, min_length, min_documents), "doc_id bigint, n_lines bigint, n_dropped bigint, text string")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line dedup leaves of every document, as a checksum."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
