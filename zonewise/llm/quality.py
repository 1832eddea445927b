"""A quality score for documents from a factorisation machine.

The features of a text are the hashes of its words and its structure: how long it is, how much it
repeats words and lines, how many capitals, digits and symbols it has. The machine gives every
feature a weight and a short vector; two features that occur together add the product of their
vectors. Half the difference between the squared sum and the sum of squares gives all pairs at
once, so a text is scored in time proportional to its distinct words.

NULL and empty texts have only their structure and are scored by it. A NULL label trains nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.texts import TokenCache, read_table, word_hash
from zonewise.llm.toxicity import in_fold, labelled_documents

WORD_FEATURES = 4096
# Each measure of structure falls into one of so many steps, and each step is a feature.
STEPS = 10
MEASURES = 10
FEATURES = WORD_FEATURES + MEASURES * STEPS
FACTORS = 8
# Learning reads about this many labelled documents at most; scoring reads all documents.
TRAINING_DOCUMENTS = 12_000
EPOCHS, BATCH, RATE, SHRINK = 6, 128, 0.08, 1e-5
# A small table is gone through more often, until the weights have moved this many times.
MIN_UPDATES = 400


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, features: np.ndarray, values: np.ndarray) -> float:
        """The score before the logistic curve."""
        scaled = self.factors[features] * values[:, None]
        pairs = (scaled.sum(axis=0) ** 2 - (scaled**2).sum(axis=0)).sum() / 2
        return float(self.bias + self.weights[features] @ values + pairs)


def _measures(text: str, words: list[str], distinct: int) -> list[float]:
    """Structure of a text as numbers from 0 to 1."""
    lines = text.split("\n")
    size, n = max(len(text), 1), max(len(words), 1)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(raw, minlength=256)
    letters = max(int(kinds[97:123].sum() + kinds[65:91].sum() + kinds[128:].sum() // 2), 1)
    repeated = sum(map(str.__eq__, words, words[1:])) / n
    return [
        min(math.log10(size) / 5, 1.0),
        min(n / size * 4, 1.0),
        1 - distinct / n,
        min(repeated * 2, 1.0),
        1 - len(set(lines)) / len(lines),
        min(len(lines) / n * 5, 1.0),
        kinds[65:91].sum() / letters,
        min(kinds[48:58].sum() / size * 5, 1.0),
        min((kinds[33:44].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()) / size * 10, 1.0),
        min((kinds[44] + kinds[46]) / n * 2, 1.0),
    ]


def features_of(text: str | None, cache: TokenCache) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features and their values; words share one unit of length, as measures do."""
    text = text or ""
    words = text.split()
    distinct = set(words)
    hashed = np.unique(np.fromiter(map(cache.__getitem__, distinct), np.int64, len(distinct)))
    hashed = hashed[hashed >= 0]
    steps = [WORD_FEATURES + i * STEPS + min(int(x * STEPS), STEPS - 1) for i, x in enumerate(_measures(text, words, len(distinct)))]
    values = np.concatenate([np.full(len(hashed), 1 / math.sqrt(max(len(hashed), 1))), np.full(MEASURES, 1 / math.sqrt(MEASURES))])
    return np.concatenate([hashed, steps]).astype(np.int64), values


def word_feature(word: str) -> int:
    return word_hash(word) // 2 % WORD_FEATURES if word else -1


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = TokenCache(word_feature)
    for batch in batches:
        found = [features_of(text, cache)[0].astype(np.int16).tobytes() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("quality")], ["features", "quality"])


def fit_quality(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> FactorisationMachine:
    """Learn from rows ``text, quality``; a larger table is sampled down to about ``max_documents``.

    Training takes small batches in a fixed order with steps that shrink for often-used features
    (AdaGrad). Without labels every document scores 0.5.
    """
    labelled = labelled.where(F.col("quality").isin(0, 1)).select(F.col("text").cast("string").alias("text"), F.col("quality").cast("int").alias("quality"))
    n = labelled.count()
    if n > max_documents:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1e6 * max_documents / n))
    rows = labelled.mapInArrow(_featured, "features binary, quality int").toPandas().sort_values(["features", "quality"])
    sets = [np.frombuffer(f, np.int16).astype(np.int64) for f in rows["features"]]
    return _trained(sets, rows["quality"].to_numpy(np.float32))


def _trained(sets: list[np.ndarray], labels: np.ndarray) -> FactorisationMachine:
    random = np.random.default_rng(11)
    weights, factors = np.zeros(FEATURES + 1, np.float32), random.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32)
    seen_w, seen_f = np.full(FEATURES + 1, 1e-2, np.float32), np.full((FEATURES, FACTORS), 1e-2, np.float32)
    updates = -(-len(sets) // BATCH)
    for _ in range(max(EPOCHS, -(-MIN_UPDATES // max(updates, 1)))):
        order = random.permutation(len(sets))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            x = np.zeros((len(chosen), FEATURES + 1), np.float32)
            x[:, -1] = 1
            for row, i in enumerate(chosen):
                words = len(sets[i]) - MEASURES
                x[row, sets[i][:words]] = 1 / math.sqrt(max(words, 1))
                x[row, sets[i][words:]] = 1 / math.sqrt(MEASURES)
            inputs = x[:, :-1]
            sums, squares = inputs @ factors, inputs**2
            margin = x @ weights + ((sums**2).sum(1) - (squares @ factors**2).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
            step_w = x.T @ error + SHRINK * weights
            step_f = inputs.T @ (error[:, None] * sums) - factors * (squares.T @ error)[:, None] + SHRINK * factors
            seen_w += step_w**2
            seen_f += step_f**2
            weights -= RATE * step_w / np.sqrt(seen_w)
            factors -= RATE * step_f / np.sqrt(seen_f)
    return FactorisationMachine(float(weights[-1]), weights[:-1].astype(np.float64), factors.astype(np.float64))


def score_quality(documents: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``doc_id, score`` for every row; a higher score means that a good label is likelier."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = TokenCache(word_feature)
        for batch in batches:
            margins = np.array([machine.margin(*features_of(text, cache)) for text in batch.column("text").to_pylist()], np.float64)
            scores = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id bigint, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a quarter of them, by id, never trains and serves to judge the scores."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    machine = fit_quality(labelled_documents(documents, labels, "quality", 4, 2, TRAINING_DOCUMENTS))
    return score_quality(documents, machine).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
