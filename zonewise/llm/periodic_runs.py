r"""Stretches of text that repeat themselves: the same words over and over, four times or more.

A run is a stretch of consecutive words in which words ``period`` apart are identical, for the
smallest such period, and which can't grow on either side. Its length is at least four periods and
at least ``MIN_LENGTH`` words.

Periods below 4 come from comparing each word with the one 1, 2 or 3 places on. Longer ones come
from string synchronising sets, one for each power of two from 4 on: a position belongs to the set of
``size`` if, of the windows of ``size`` words that begin up to ``size`` places after it, the first or
the last has the smallest hash. Equal surroundings are thus chosen alike, wherever they stand, and
any ``size`` places in a row hold a member. Two successive members with equal surroundings propose
their distance as a period, and the stretch is measured from there. Windows inside a stretch of much
shorter period would all tie; they are left out, as smaller sizes have found that stretch already.
At each size the members are about two in ``size`` positions, so time and memory are in proportion
to the words, times the number of sizes.

Many documents are searched as one sequence, with a word of its own between them. Words are told
apart exactly; equal windows and lengths of agreement are found by 62-bit and 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.llm.texts import mixed

REPEATS = 4
MIN_LENGTH = 6
SMALL_PERIODS = (1, 2, 3)
# Words that are searched together; a longer document is searched on its own.
WORDS_AT_ONCE = 400_000
PRIMES = (2_147_483_629, 2_147_483_587)
BASES = (1_103_515_245, 69_621_013)


class Agreement:
    """How far two places of a sequence agree, forwards and backwards, by sums of hashed powers."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        self.sums, self.powers = [], []
        for prime, base in zip(PRIMES, BASES, strict=True):
            powers = np.ones(1, np.int64)
            step = base
            while len(powers) < self.size:
                powers = np.concatenate([powers, powers * step % prime])
                step = step * step % prime
            powers = powers[: self.size]
            terms = (mixed(codes.astype(np.uint64) + np.uint64(prime)) % np.uint64(prime)).astype(np.int64)
            # Terms are below 2**31, so sums of up to 2**32 of them are exact.
            self.sums.append(np.concatenate([[0], np.cumsum(terms * powers % prime)]))
            self.powers.append(powers)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` equal those from ``b``, where ``a < b``."""
        same = np.ones(len(a), bool)
        for prime, sums, powers in zip(PRIMES, self.sums, self.powers, strict=True):
            first, second = (sums[a + length] - sums[a]) % prime, (sums[b + length] - sums[b]) % prime
            same &= first * powers[b - a] % prime == second
        return same

    def _longest(self, limit: np.ndarray, holds) -> np.ndarray:
        low, high = np.zeros_like(limit), limit.copy()
        while np.any(low < high):
            middle = (low + high + 1) // 2
            good = holds(middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._longest(self.size - b, lambda n: self.equal(a, b, n))

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._longest(a.copy(), lambda n: self.equal(a - n, b - n, n))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row, from block-wise minima in both directions."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _small_periods(codes: np.ndarray) -> np.ndarray:
    """``start, end, period`` of the stretches of periods 1 to 3, four periods long or more."""
    found = []
    for period in SMALL_PERIODS:
        same = np.concatenate([[False], codes[:-period] == codes[period:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= REPEATS * period
        found.append(np.stack([start[long], end[long], np.full(long.sum(), period)], axis=1))
    return np.concatenate(found)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, by start, then period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = np.any(runs[1:, :2] != runs[:-1, :2], axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def members(windows: np.ndarray, size: int, left_out: np.ndarray) -> np.ndarray:
    """The synchronising set: the positions chosen by the hashes of windows of ``size`` words."""
    hashes = np.where(left_out, np.iinfo(np.uint64).max, windows)
    smallest = _window_minimum(hashes, size + 1)
    last = len(smallest)
    chosen = ((hashes[:last] == smallest) & ~left_out[:last]) | ((hashes[size:] == smallest) & ~left_out[size:])
    return np.flatnonzero(chosen)


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """``start, end, period`` of every run among ``codes``, by start, then period.

    ``longest`` is the length of the longest part in which a run can lie.
    """
    if len(codes) < MIN_LENGTH:
        return np.zeros((0, 3), np.int64)
    runs = _smallest_periods(_small_periods(codes))
    agreement = None
    size, windows = 1, mixed(codes.astype(np.uint64) + np.uint64(1))
    while REPEATS * 2 * size <= longest:
        # Windows of twice the size, each from two halves.
        windows = mixed(windows[:-size] * np.uint64(0x9E3779B97F4A7C15) + windows[size:])
        size *= 2
        if size < 4:
            continue
        inside = np.zeros(len(codes) + 1, np.int64)
        dense = runs[(runs[:, 2] * REPEATS <= size) & (runs[:, 1] - runs[:, 0] >= size)]
        np.add.at(inside, dense[:, 0], 1)
        np.add.at(inside, dense[:, 1] - size + 1, -1)
        chosen = members(windows, size, np.cumsum(inside)[: len(windows)] > 0)
        around = windows[chosen] * np.uint64(0xD6E8FEB86659FD93) + windows[chosen + size]
        order = np.argsort(around, kind="stable")
        at, around = chosen[order], around[order]
        apart = at[1:] - at[:-1]
        pair = np.flatnonzero((around[1:] == around[:-1]) & (apart >= size) & (apart < 2 * size))
        if not len(pair):
            continue
        agreement = agreement or Agreement(codes)
        a, b = at[pair], at[pair + 1]
        start, end = a - agreement.backwards(a, b), b + agreement.forwards(a, b)
        long = end - start >= REPEATS * (b - a)
        runs = _smallest_periods(np.concatenate([runs, np.stack([start, end, b - a], axis=1)[long]]))
    return runs[runs[:, 1] - runs[:, 0] >= MIN_LENGTH]


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """``start, length, period`` of the runs of each text, given as lists of words."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts], np.int64)
    codes = np.empty(int(sizes.sum()) + len(texts), np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    for number, (at, words) in enumerate(zip(starts.tolist(), texts, strict=True)):
        codes[at : at + len(words)] = [numbers.setdefault(word, len(numbers)) for word in words]
        codes[at + len(words)] = -1 - number
    runs = find_runs(codes, int(sizes.max(initial=0)))
    runs[:, 1] -= runs[:, 0]
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run repeats: each run keeps its first ``period`` words only."""
    if not len(runs):
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # bytes.split() cuts at ASCII white space only.
        texts = [(text or b"").split() for text in batch.column("text").to_pylist()]
        start = size = 0
        for end, words in enumerate([*texts, None]):
            if end > start and (words is None or size + len(words) > WORDS_AT_ONCE):
                part = texts[start:end]
                found = runs_of_texts(part)
                runs = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in x.tolist()] for x in found]
                kept = [b" ".join(without_repeats(words, x)) for words, x in zip(part, found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(runs, pa.list_(RUN)), pa.array(kept, pa.binary())],
                    ["doc_id", "runs", "collapsed"],
                )
                start, size = end, 0
            size += len(words or ())


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row.

    ``runs`` lists start (word number from 0), length and period, by start, then period;
    ``collapsed`` is the text with one period left of each run, its words joined by single spaces.
    Words end at ASCII white space only. NULL and empty texts have no words. Each row is searched on
    its own, so repeated rows and ids all stay.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    schema = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"
    return rows.mapInArrow(_search, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(documents: DataFrame) -> DataFrame:
    """For every row the number of runs, the one repeated most, and checksums of runs and collapsed text.

    The run repeated most has the greatest length / period; of equal ones the first counts, then
    the one with the shorter period.
    """
    found = periodic_runs(documents)

    def better(best, run):
        # Products of word counts are exact, quotients aren't.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    nothing = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("top", F.aggregate("runs", nothing, better))
    return top.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(F.try_divide(F.lit(1000) * F.col("top.length"), F.col("top.period"))).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
