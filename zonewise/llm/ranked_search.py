r"""Ranked search: the documents that match each query text best, by weighted terms.

A term is a run of ASCII letters and digits and all signs beyond ASCII, with A-Z in lower case. Rare
terms weigh more, and a term counts more in a short document than in a long one. All scores are
whole numbers, so they are exact and equal on every machine.

The documents are read twice and never moved. The first pass counts documents, words and how many
documents hold each query term. In the second, a task indexes some documents at a time in memory
and answers every query from that index term by term, the rarest first. Each document met gets an
accumulator, until the terms that are left can't lift a new one to the k-th best partial score; from
then on only the accumulators at hand are updated. The k-th score carries over to the task's next
documents. What remains is a short list for each query and task, which a last step merges.

Queries lie in the shared work folder in blocks, which a task reads in turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewise.llm.files import open_file, write_new
from zonewise.llm.texts import MAX_CACHED_LENGTH, MAX_CACHED_WORDS, read_table, stored
from zonewise.session import fresh_dir

BEST = 10
# Words that are indexed together, and queries in a block.
WORDS_AT_ONCE, BLOCK_QUERIES = 2_000_000, 512
# In UTF-8, every byte of a sign beyond ASCII is 0x80 or more.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class TermHashes(dict):
    """64-bit hashes of terms, kept for those seen lately.

    Two of a billion terms share one with a chance of about one in forty; a query is only touched
    if one of them is its own.
    """

    def __missing__(self, term: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(term)
        if len(term) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[term] = value
        return value


def terms_of(text: bytes | None, hashes: TermHashes) -> np.ndarray:
    terms = (text or b"").translate(TERM_BYTES).split()
    return np.fromiter(map(hashes.__getitem__, terms), np.uint64, len(terms)).view(np.int64)


class Index:
    """The terms of some documents: for each, which documents hold it and how often."""

    def __init__(self, documents: list[np.ndarray]):
        self.sizes = np.array([len(terms) for terms in documents], np.int64)
        words = np.concatenate(documents)
        order = np.argsort(words, kind="stable")
        words, owners = words[order], np.repeat(np.arange(len(documents)), self.sizes)[order]
        new_term = np.ones(len(words), bool)
        new_term[1:] = words[1:] != words[:-1]
        new = new_term.copy()
        new[1:] |= owners[1:] != owners[:-1]
        at = np.flatnonzero(new)
        self.owners, self.times = owners[at], np.diff(at, append=len(words))
        self.starts = np.flatnonzero(new_term[at])
        self.terms = words[at[self.starts]]
        self.ends = np.append(self.starts[1:], len(at))

    def weigh(self, documents: int, words: int) -> None:
        """Set what each posting adds to a score, by the lengths of the documents, and the most a term can add."""
        lengths = np.array([25 + 75 * n * documents // words for n in self.sizes.tolist()], np.int64)
        self.gains = 1_000_000_000 * self.times // (1000 * self.times + 8 * lengths[self.owners])
        self.most = np.maximum.reduceat(self.gains, self.starts)

    def find(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term in this index, -1 if no document holds it."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def search(self, terms: list[int], weights: list[int], floor: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best for one query, among them all that reach ``floor``.

        ``terms`` are numbers of this index, the rarest first.
        """
        scores = np.zeros(len(self.sizes), np.int64)
        left = sum(weight * int(self.most[term]) for term, weight in zip(terms, weights, strict=True))
        creating = True
        for term, weight in zip(terms, weights, strict=True):
            if creating:
                reached = int(np.partition(scores, -k)[-k]) if len(scores) > k else 0
                # A document that could only tie still counts: it may have the smaller id.
                creating = left >= max(floor, reached)
            at = slice(self.starts[term], self.ends[term])
            owners, gains = self.owners[at], self.gains[at]
            if not creating:
                known = scores[owners] > 0
                owners, gains = owners[known], gains[known]
            scores[owners] += weight * gains
            left -= weight * int(self.most[term])
        least = max(floor, int(np.partition(scores, -k)[-k]) if len(scores) > k else 0, 1)
        found = np.flatnonzero(scores >= least)
        return found, scores[found]


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Index, pa.Array]]:
    """Indexes of the documents that have terms, with their ids, about ``WORDS_AT_ONCE`` words each."""
    hashes = TermHashes()
    for batch in batches:
        rows, documents, size = [], [], 0
        for row, text in enumerate([*batch.column("text"), None]):
            terms = terms_of(text and text.as_py(), hashes)
            if documents and (row == batch.num_rows or size + len(terms) > WORDS_AT_ONCE):
                yield Index(documents), batch.column("doc_id").take(pa.array(rows))
                rows, documents, size = [], [], 0
            if len(terms):
                rows.append(row)
                documents.append(terms)
                size += len(terms)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term, and a row without a term for documents and words in all."""
    for index, _ in _indexes(batches):
        terms, holders = pa.array(index.terms), pa.array(index.ends - index.starts)
        yield pa.RecordBatch.from_arrays([terms, holders, pa.nulls(len(terms), pa.int64())], ["term", "documents", "words"])
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([len(index.sizes)]), pa.array([int(index.sizes.sum())])], ["term", "documents", "words"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = TermHashes()
    for batch in batches:
        terms = [terms_of(text, hashes) for text in batch.column("text").to_pylist()]
        owners = np.repeat(np.arange(len(terms)), [len(x) for x in terms])
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owners)), pa.array(np.concatenate([*terms, np.zeros(0, np.int64)]))], ["item_id", "term"])


def _block_writer(folder: str, documents: int):
    def write(block: pa.Table) -> pa.Table:
        weights = [int(n * math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))) for n, df in zip(block["times"].to_pylist(), block["documents"].to_pylist(), strict=True)]
        table = block.append_column("weight", pa.array(weights, pa.int64())).sort_by([("item_id", "ascending"), ("documents", "ascending"), ("term", "ascending")])
        out = pa.BufferOutputStream()
        with pa.ipc.new_file(out, table.schema) as writer:
            writer.write_table(table)
        return pa.table({"file": [write_new(folder, "queries", out.getvalue().to_pybytes())]})

    return write


@lru_cache(maxsize=32)
def _block(file: str) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The block's items, where each begins among its terms, and the terms with their weights."""
    with open_file(file) as source:
        table = pa.ipc.open_file(source).read_all().combine_chunks()
    items = table["item_id"].combine_chunks()
    codes = items.dictionary_encode()
    starts = np.flatnonzero(np.diff(codes.indices.to_numpy(), prepend=-1))
    return items.take(pa.array(starts)), np.append(starts, len(items)), table["term"].to_numpy(), table["weight"].to_numpy()


def _searcher(files: list[str], documents: int, words: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The best scores so far of each query, in ascending order.
        best: dict[str, np.ndarray] = {}
        for index, doc_ids in _indexes(batches):
            index.weigh(documents, words)
            for file in files:
                items, starts, terms, weights = _block(file)
                top = best.setdefault(file, np.zeros((len(items), k), np.int64))
                places = index.find(terms)
                queries, found, scores = [], [], []
                for query in range(len(items)):
                    at = np.arange(starts[query], starts[query + 1])
                    at = at[places[at] >= 0]
                    rows, totals = index.search(places[at].tolist(), weights[at].tolist(), int(top[query, 0]), k)
                    if len(rows):
                        top[query] = np.sort(np.concatenate([top[query], totals]))[-k:]
                        queries.append(np.full(len(rows), query))
                        found.append(rows)
                        scores.append(totals)
                if found:
                    columns = [items.take(pa.array(np.concatenate(queries))), doc_ids.take(pa.array(np.concatenate(found))), pa.array(np.concatenate(scores))]
                    yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return search


def best_documents(documents: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for every query text.

    ``queries`` holds ``item_id, text``. Documents that share no weighted term with a query aren't
    listed for it; equal scores rank by ``doc_id``. Texts that are NULL, empty or without letters and
    digits have no terms. Rows without an id take no part. Rows that repeat a ``doc_id`` are documents
    of their own; those that repeat an ``item_id`` are one query with the terms of all its different texts.
    """
    spark = documents.sparkSession
    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    items = queries.where("item_id IS NOT NULL").select("item_id", F.col("text").cast("string").cast("binary").alias("text")).distinct()
    item_type = items.schema["item_id"].dataType.simpleString()
    terms = items.mapInArrow(_query_terms, f"item_id {item_type}, term bigint").groupBy("item_id", "term").agg(F.count("*").alias("times"))
    terms = stored(terms, "query-terms")

    wanted = terms.select("term").distinct().withColumn("wanted", F.lit(True))
    counted = rows.mapInArrow(_count, "term bigint, documents bigint, words bigint").join(wanted, "term", "left")
    counted = counted.where("wanted OR term IS NULL").groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    counted = stored(counted, "term-counts")
    total = counted.where("term IS NULL").first()
    if total is None:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")

    blocks = max(1, -(-terms.select("item_id").distinct().count() // BLOCK_QUERIES))
    weighted = terms.join(counted.select("term", "documents"), "term").withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    writer = _block_writer(fresh_dir(spark, "llm", "queries"), total["documents"])
    files = [row["file"] for row in stored(weighted.groupBy("block").applyInArrow(writer, "file string"), "query-files").collect()]

    searcher = _searcher(files, total["documents"], total["words"], k)
    found = rows.mapInArrow(searcher, f"item_id {item_type}, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
