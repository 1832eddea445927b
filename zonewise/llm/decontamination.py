"""Benchmark passages inside training documents, found despite changed, lost or added words.

Edit distance turns into plain differences by random walks: a walk reads a text word by word, and at
each step a hash of the word, the step and the walk says whether it goes on to the next word or stays.
Two texts that differ fall out of step at an edit and soon back into it, so similar texts agree at many
steps. Hashes of a few sampled steps then lead from a window of a text to the items that agree with it
there. Many samples of many independent walks find nearly every passage within the allowed edits;
the exact edit distance decides.

One edit touches at most three of an item's three-word runs, so a window can hold no item if it has
fewer runs of items of that length than the most edits leave. All other windows are walked, whatever
word they start at.

Words count without case and punctuation. Items of fewer than ``MIN_WORDS`` words are found only
word for word; as they may stand in a text by chance, a document goes for them only on request.
NULL and empty texts match nothing. Repeated items and documents are all reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.texts import TokenCache, mixed, read_table, rows_where, shingles, word_hash, word_hashes

# Shorter items allow no edits.
MIN_WORDS = 8
RUN = 3
# Share of an item's words that may be changed.
MAX_EDITS = 0.2
# Independent walks for each window, samples of each walk, and steps in a sample. A 20-word item with
# four changed words shares about 50 of these 256 samples with its passage, one of 150 words about 10.
WALKS, SAMPLES, SAMPLE_STEPS = 32, 8, 3
# A sample that more items than this share takes more steps, which tells them apart.
COMMON, MORE_STEPS = 50, 6
# Steps for each word of an item: a walk takes two for a word on average, so it ends within the item.
STEPS_PER_WORD = 1.5
# Lengths that share their walks, as a ratio.
LENGTH_RATIO = 1.2
# Numbers that the walks of one set of windows may take, and items that are looked at together, each
# item once for every sample it shares.
WALKED_AT_ONCE = 4_000_000
ITEMS_AT_ONCE = 500_000
# Benchmark items that one pass over the documents looks for.
ITEMS_PER_PASS = 10_000
MATCH_FIELDS = "item_id bigint, first_word bigint, last_word bigint, edits bigint, similarity double"


def closest_part(item: list[int], text: list[int]) -> tuple[int, int]:
    """The least edits that turn the item into a part of the text, and where that part ends.

    Myers' bit-parallel scan: one bit for each word of the item, one step for each of the text.
    """
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best, end = edits, 0
    for at, word in enumerate(text):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        higher, lower = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(higher & top) - bool(lower & top)
        higher, lower = (higher << 1) & full, (lower << 1) & full
        up, down = lower | ~(diagonal | higher) & full, higher & diagonal
        if edits < best:
            best, end = edits, at + 1
    return best, end


def holders(samples: np.ndarray) -> np.ndarray:
    """How often each value occurs in the table, in its own place."""
    _, same, times = np.unique(samples, return_inverse=True, return_counts=True)
    return times[same.reshape(samples.shape)]


class WalkIndex:
    """Items of about one length by the samples of their walks."""

    def __init__(self, numbers: list[int], items: list[np.ndarray]):
        lengths = [len(words) for words in items]
        self.run_size = min(RUN, *lengths)
        self.needed = min(map(needed_runs, lengths))
        # Words in the longest passage that can still be one of the items.
        self.reach = max(n + allowed_edits(n) for n in lengths)
        self.steps = max(1, int(STEPS_PER_WORD * min(lengths)))
        random = np.random.default_rng(self.steps)
        self.salts = random.integers(1, 2**63, (WALKS, self.steps)).astype(np.uint64)
        self.table = random.integers(1, 2**63, (WALKS, SAMPLES, 1)).astype(np.uint64)
        # A sample has a step from each part of the walk, so a common phrase seldom fills it.
        parts = [(random.random((WALKS, SAMPLES)) + k) / n for n in (SAMPLE_STEPS, MORE_STEPS) for k in range(n)]
        self.sampled = (np.array(parts) * self.steps).astype(np.int64)
        begins = np.cumsum([0, *(n + self.steps for n in lengths[:-1])])
        joined = np.concatenate([np.append(words, np.zeros(self.steps, np.uint64)) for words in items])
        short, long = np.split(np.concatenate([self.samples(joined, part) for part in self.blocks(begins)], axis=1), 2)
        every = np.where(holders(short) > COMMON, long, short)
        # A slow walk may see no more than a common phrase. Items with enough other samples do without.
        common = holders(every) > COMMON
        useful = ~common | (2 * common.sum(axis=0) > len(common))
        every, owners = every[useful], np.tile(np.array(numbers, np.int32), (len(every), 1))[useful]
        order = np.argsort(every, kind="stable")
        # The items with sample k are owners[first[k]:first[k + 1]].
        self.owners = owners[order]
        self.keys, first = np.unique(every[order], return_index=True)
        self.first = np.append(first, len(every))

    def blocks(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Windows in parts that can be walked in bounded memory."""
        size = max(1, WALKED_AT_ONCE // (WALKS * max(self.steps, SAMPLES)))
        return (starts[at : at + size] for at in range(0, len(starts), size))

    def samples(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A hash for each sample (row) and window (column): all short samples, then all long ones.

        ``words`` go on for all steps of a walk.
        """
        at = np.repeat(starts[:, None], WALKS, axis=1)
        seen = np.empty((self.steps, len(starts), WALKS), np.uint64)
        for step in range(self.steps):
            seen[step] = words[at]
            # The top bit of the product depends on the whole word.
            at += (((seen[step] ^ self.salts[:, step]) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(63)).view(np.int64)
        walk, total = np.arange(WALKS)[:, None], self.table
        hashes = []
        for taken, steps in enumerate(self.sampled, 1):
            total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + seen[steps, :, walk])
            if taken in (SAMPLE_STEPS, len(self.sampled)):
                hashes.append(total.reshape(-1, len(starts)))
        return np.concatenate(hashes)

    def windows(self, runs_at: np.ndarray, n_words: int) -> np.ndarray:
        """Places where a passage could start, given where the benchmark's runs do."""
        first, last = runs_at[: len(runs_at) - self.needed + 1], runs_at[self.needed - 1 :]
        close = last + self.run_size - first <= self.reach
        change = np.zeros(n_words + 1, np.int64)
        np.add.at(change, np.maximum(last[close] + self.run_size - self.reach, 0), 1)
        np.add.at(change, first[close] + 1, -1)
        return np.flatnonzero(np.cumsum(change) > 0)

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Rows ``item, start`` in order, for windows that share a sample with an item."""
        words = np.append(words, np.zeros(self.steps, np.uint64))
        found = [np.zeros((0, 2), np.int64)]
        for part in self.blocks(starts):
            samples = self.samples(words, part).ravel()
            place = np.minimum(np.searchsorted(self.keys, samples), len(self.keys) - 1)
            known = np.flatnonzero(self.keys[place] == samples)
            place, window = place[known], known % len(part)
            # A sample may be common to very many items, so they are looked at in parts.
            sharing = self.first[place + 1] - self.first[place]
            cuts = np.flatnonzero(np.diff(np.cumsum(sharing) // ITEMS_AT_ONCE)) + 1
            for some in np.split(np.arange(len(place)), cuts):
                row = np.repeat(some, sharing[some])
                offset = np.arange(len(row)) - np.repeat(np.cumsum(sharing[some]) - sharing[some], sharing[some])
                pairs = np.unique(self.owners[self.first[place[row]] + offset] * np.int64(len(part)) + window[row])
                found.append(np.stack([pairs // len(part), part[pairs % len(part)]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


class BenchmarkIndex:
    """Benchmark items by their runs and walks; plain arrays, so tasks can share it."""

    def __init__(self, items: list[tuple[int, np.ndarray]], min_words: int = 1):
        self.items = [(item_id, words) for item_id, words in items if len(words) >= max(1, min_words)]
        alike: dict[int, list[int]] = defaultdict(list)
        for i, (_, words) in enumerate(self.items):
            alike[length_group(len(words))].append(i)
        self.groups = {group: WalkIndex(numbers, [self.items[i][1] for i in numbers]) for group, numbers in sorted(alike.items())}
        runs = [shingles(words, RUN) for _, words in self.items]
        every = np.concatenate([*runs, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.runs, first = np.unique(every[order], return_index=True)
        # For each run, a bit for every group that has an item with it.
        bits = np.repeat(np.array([1 << length_group(len(words)) for _, words in self.items], np.uint64), [len(x) for x in runs])
        self.run_groups = np.bitwise_or.reduceat(bits[order], first) if len(first) else bits
        # A small table of the runs' low bits answers for nearly all runs that are not there.
        self.bits = max(16, int(np.ceil(np.log2(len(self.runs) + 1))) + 5)
        self.maybe = np.zeros(1 << self.bits, bool)
        self.maybe[self.runs & np.uint64((1 << self.bits) - 1)] = True

    def known_runs(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which a run of the benchmark starts, and the groups that have it."""
        if len(words) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        runs = shingles(words, size)
        at = np.flatnonzero(self.maybe[runs & np.uint64((1 << self.bits) - 1)])
        place = np.minimum(np.searchsorted(self.runs, runs[at]), len(self.runs) - 1)
        known = self.runs[place] == runs[at]
        return at[known], self.run_groups[place[known]]

    def places(self, words: np.ndarray) -> dict[int, list[list[int]]]:
        """For each item that a text could hold, the parts ``[begin, end]`` where it could be."""
        found: dict[int, list[list[int]]] = defaultdict(list)
        runs = {size: self.known_runs(words, size) for size in {group.run_size for group in self.groups.values()}}
        for number, group in self.groups.items():
            runs_at, groups = runs[group.run_size]
            if len(runs_at) < group.needed:
                continue
            runs_at = runs_at[(groups >> np.uint64(number)) & np.uint64(1) == 1]
            if len(runs_at) < group.needed:
                continue
            starts = group.windows(runs_at, len(words))
            for i, start in group.candidates(words, starts).tolist() if len(starts) else ():
                # The window may be a few words beside the passage.
                length = len(self.items[i][1])
                spare = 2 * allowed_edits(length) + RUN
                begin, end = max(start - spare, 0), start + length + spare
                if found[i] and begin <= found[i][-1][1]:
                    found[i][-1][1] = end
                else:
                    found[i].append([begin, end])
        return found

    def matches(self, words: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        """Items in a text as (item_id, first_word, last_word, edits, similarity), best place each."""
        found = []
        for i, places in sorted(self.places(words).items()):
            item_id, item = self.items[i][0], self.items[i][1].tolist()
            best = (allowed_edits(len(item)) + 1, 0, 0)
            for begin, end in places:
                part = words[begin:end].tolist()
                edits, stop = closest_part(item, part)
                if edits < best[0]:
                    size = closest_part(item[::-1], part[:stop][::-1])[1]
                    best = (edits, begin + stop - size, begin + stop - 1)
                if not edits:
                    break
            if best[0] <= allowed_edits(len(item)):
                found.append((item_id, best[1], best[2], best[0], 1 - best[0] / len(item)))
        return found


def allowed_edits(length: int) -> int:
    return int(MAX_EDITS * length) if length >= MIN_WORDS else 0


def length_group(length: int) -> int:
    """Items whose lengths differ little share their walks; those without edits, only with their like."""
    return length if length < MIN_WORDS else min(63, MIN_WORDS + int(np.log(length / MIN_WORDS) / np.log(LENGTH_RATIO)))


def needed_runs(length: int) -> int:
    """Three-word runs that an item keeps at least after the most edits allowed."""
    return max(1, length - RUN + 1 - RUN * allowed_edits(length))


def _finder(index: BenchmarkIndex):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = TokenCache(word_hash)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                matches = index.matches(word_hashes(text, cache))
                rows += [row] * len(matches)
                found += matches
            if found:
                doc_ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                names = ["doc_id", *(f.split()[0] for f in MATCH_FIELDS.split(", "))]
                yield pa.RecordBatch.from_arrays([doc_ids, *columns], names)

    return find


def benchmark_indexes(benchmark: DataFrame, min_words: int = 1) -> Iterator[BenchmarkIndex]:
    """The benchmark as indexes of ``ITEMS_PER_PASS`` items at most, which is what a task holds."""
    cache, part = TokenCache(word_hash), []
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    for item in items.toLocalIterator():
        part.append((item["item_id"], word_hashes(item["text"], cache)))
        if len(part) == ITEMS_PER_PASS:
            yield BenchmarkIndex(part, min_words)
            part = []
    yield BenchmarkIndex(part, min_words)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains, with the place and edits.

    A benchmark of several indexes takes as many passes over the documents.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    passes = [texts.mapInArrow(_finder(index), f"doc_id bigint, {MATCH_FIELDS}") for index in benchmark_indexes(benchmark)]
    return reduce(DataFrame.unionByName, passes)


def drop_leaks(documents: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents, in all their columns, that contain no benchmark item of ``min_words`` words or more."""

    def decider_of(index: BenchmarkIndex):
        def decider():
            cache = TokenCache(word_hash)
            return lambda texts: [not index.matches(word_hashes(text, cache)) for text in texts]

        return decider

    return reduce(lambda kept, index: rows_where(kept, decider_of(index)), benchmark_indexes(benchmark, min_words), documents)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark passages in all documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
