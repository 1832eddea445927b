"""Reading text tables, and words and shingles as arrays of 64-bit hashes.

A word is a run of non-space characters, lower-cased, without its punctuation. Hashes are equal
on every machine and in every run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from zonewise.session import fresh_dir
from zonewise.sources.tables import table_path

NOT_WORD = re.compile(r"[\W_]+")
EDGES = " .,;:!?\"'()[]{}*#$%&|-_/\\<>"
MAX_CACHED_WORDS = 600_000
MAX_CACHED_LENGTH = 64


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared work folder and read back, which cuts their lineage."""
    spark = df.sparkSession
    path = fresh_dir(spark, "llm", label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_where(documents: DataFrame, decider) -> DataFrame:
    """The rows, in all their columns, whose text passes.

    ``decider()`` runs once in each task and gives a function from a list of texts to booleans.
    """
    at = documents.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decide = decider()
        for batch in batches:
            yield batch.filter(pa.array(decide(batch.column(at).to_pylist()), pa.bool_()))

    return documents.mapInArrow(kept, documents.schema)


def plain_word(token: str) -> str:
    word = token.strip(EDGES)
    return (word if word.isalpha() else NOT_WORD.sub("", word)).lower()


class TokenCache(dict):
    """What ``of_word`` gives for a token's plain word, kept for the tokens seen lately."""

    def __init__(self, of_word):
        super().__init__()
        self.of_word = of_word

    def __missing__(self, token: str):
        value = self.of_word(plain_word(token))
        if len(token) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[token] = value
        return value


def word_hash(word: str) -> int:
    """A positive 63-bit hash; 0 stands for a token without letters or digits."""
    return (xxhash.xxh3_64_intdigest(word) >> 1) | 1 if word else 0


def word_hashes(text: str | None, cache: TokenCache) -> np.ndarray:
    """The hashes of a text's words in order. ``cache`` is a TokenCache of ``word_hash``."""
    tokens = (text or "").split()
    hashes = np.fromiter(map(cache.__getitem__, tokens), np.int64, len(tokens)).view(np.uint64)
    return hashes[hashes != 0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - size + 1 + k]
    return mixed(total)
