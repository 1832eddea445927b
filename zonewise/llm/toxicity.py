"""Toxic passages of documents, found as maximum-scoring segments of their words.

Every word scores the log-odds of appearing in toxic against clean documents, smoothed by a
Dirichlet prior taken from both together; a rare word falls back on its first letters. All words
then pay a small charge, so that ordinary text scores below zero and a toxic passage stands out
as a segment of positive sum. One linear scan finds all maximal segments. The sum that chance
alone reaches grows with the logarithm of a text's length, as the extreme-value law of segment
scores says; a segment counts by how far it exceeds that. A logistic curve fitted on the
training documents turns a document's evidence into a probability.

NULL and empty texts hold no passage and score as clean text does. A NULL label trains nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.texts import TokenCache, read_table, rows_where

STEM_LETTERS = 4
# Learning reads about this many labelled documents at most; scoring reads all documents.
TRAINING_DOCUMENTS = 40_000
# Pseudo-documents that the prior adds to either class, and the z-score that a word must reach.
PRIOR_WEIGHT = 20.0
MIN_Z = 4.0
# What each word pays; it keeps the expected score of clean text below zero.
WORD_CHARGE = 0.5
SCAN_SCHEMA = "row bigint, evidence double, passages array<struct<first_word:bigint,last_word:bigint,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of words and stems, the segment-score law of clean text, the final curve."""

    words: dict[str, float]
    stems: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def word_score(self, word: str) -> float:
        if not word:
            return 0.0
        known = self.words.get(word)
        return (self.stems.get(word[:STEM_LETTERS], 0.0) if known is None else known) - WORD_CHARGE

    def chance_level(self, n_words: int) -> float:
        """Log of the number of segments that clean text of this length has by chance."""
        return math.log(max(self.scale * n_words, 1.0))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-sum segments as (first, last, sum), by the linear scan of Ruzzo and Tompa.

    Only positive scores can start or end a segment, so the scan steps from one to the next and
    takes the sum of what lies between from running totals.
    """
    total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    done: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    open_: list[tuple[int, int, float, float]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        first, before, after = at, float(total[at]), float(total[at + 1])
        while True:
            # What begins at no lower total than this segment can't grow any more.
            while open_ and open_[-1][2] >= before:
                if open_[-1][0] < first:
                    done.append(open_[-1])
                open_.pop()
            if not open_ or open_[-1][3] >= after:
                break
            first, _, before, _ = open_.pop()
            while done and done[-1][0] > first:
                done.pop()
        open_.append((first, at, before, after))
    return [(first, last, after - before) for first, last, before, after in sorted(done + open_)]


def toxic_passages(text: str | None, cache: TokenCache, model: ToxicityModel) -> tuple[list[tuple[int, int, float]], float]:
    """Passages as (first_word, last_word, score above chance), and the evidence they add up to."""
    tokens = (text or "").split()
    scores = np.fromiter(map(cache.__getitem__, tokens), np.float32, len(tokens))
    chance = model.chance_level(len(tokens))
    found = [(a, b, excess) for a, b, s in maximal_segments(scores) if (excess := model.decay * s - chance) > 0]
    return found, math.log1p(sum(excess for *_, excess in found))


def find_passages(documents: DataFrame, model: ToxicityModel, row: str) -> DataFrame:
    """``row, evidence, passages`` for every row, where ``row`` names the column that identifies it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = TokenCache(model.word_score)
        kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            found = [toxic_passages(text, cache, model) for text in batch.column("text").to_pylist()]
            passages = [[dict(zip(("first_word", "last_word", "score"), p, strict=True)) for p in x] for x, _ in found]
            columns = [batch.column("row"), pa.array([e for _, e in found], pa.float64()), pa.array(passages, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "evidence", "passages"])

    rows = documents.select(F.col(row).cast("bigint").alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, SCAN_SCHEMA)


def _log_odds(counts: DataFrame, toxic_docs: int, clean_docs: int) -> DataFrame:
    """Terms whose smoothed log-odds differ clearly from zero. counts: term, stem, toxic, clean."""
    share = (F.col("toxic") + F.col("clean")) / F.lit(float(toxic_docs + clean_docs))
    prior = share * PRIOR_WEIGHT
    with_prior = {"a": (F.col("toxic") + prior, toxic_docs), "b": (F.col("clean") + prior, clean_docs)}
    odds = {k: F.log(x / (F.lit(n + PRIOR_WEIGHT + 1.0) - x)) for k, (x, n) in with_prior.items()}
    spread = F.sqrt(1 / with_prior["a"][0] + 1 / with_prior["b"][0])
    return (
        counts.withColumn("score", odds["a"] - odds["b"])
        .where(F.abs(F.col("score")) > MIN_Z * spread)
        .select("term", "stem", "score")
    )


def _clean_scores(labelled: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """From all clean documents: rows ``score, words`` and rows ``best segment, length, documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = TokenCache(model.word_score)
        for batch in batches:
            found: Counter[tuple[float, int]] = Counter()
            for text in batch.column("text").to_pylist():
                tokens = text.split()
                scores = np.fromiter(map(cache.__getitem__, tokens), np.float64, len(tokens))
                if len(tokens):
                    found[max((s for *_, s in maximal_segments(scores)), default=0.0), len(tokens)] += 1
                # Length 0 marks the words' own scores.
                for score, n in zip(*(x.tolist() for x in np.unique(scores, return_counts=True)), strict=True):
                    found[score, 0] += n
            columns = [pa.array([x for x, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int64()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["score", "length", "n"])

    rows = labelled.where("toxic = 0").select("text").mapInArrow(count, "score double, length bigint, n bigint")
    found = rows.groupBy("score", "length").agg(F.sum("n").alias("n")).toPandas().sort_values(["length", "score"])
    words, texts = found[found["length"] == 0], found[found["length"] > 0]
    return words[["score", "n"]].to_numpy(float), texts[["score", "length", "n"]].to_numpy(float)


def _segment_decay(scores: np.ndarray, counts: np.ndarray) -> float:
    """The positive root x of mean(exp(x * score)) = 1, by bisection."""
    if not (scores > 0).any():
        return 1.0
    low, high = 1e-6, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if np.average(np.exp(np.minimum(middle * scores, 500)), weights=counts) > 1 else (middle, high)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of y over x, by damped Newton steps."""
    design = np.column_stack([x, np.ones_like(x)])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + 1e-2 * weights
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        weights -= np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return float(weights[0]), float(weights[1])


def fit_toxicity(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from rows ``text, toxic``; a larger table is sampled down to about ``max_documents``.

    Without documents of both classes nothing is learnt and every document scores 0.5 or less.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1)).select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")
    )
    n = labelled.count()
    if n > max_documents:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1e6 * max_documents / n))
    labelled = labelled.persist()
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        labelled.unpersist()
        return ToxicityModel({}, {}, offset=-3.0)

    tokens = F.split(F.lower("text"), r"\s+")
    words = labelled.select("toxic", F.explode(F.array_distinct(F.transform(tokens, lambda t: F.regexp_replace(t, r"[^\p{L}\p{N}]+", "")))).alias("term"))
    stems = words.where(F.length("term") > STEM_LETTERS).select("toxic", F.substring("term", 1, STEM_LETTERS).alias("term"))
    # A stem counts once for each of its words in a document, which is close enough for its odds.
    counts = (
        words.withColumn("stem", F.lit(False)).unionByName(stems.withColumn("stem", F.lit(True)))
        .where(F.col("term") != "")
        .groupBy("term", "stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= 5)
    )
    found = _log_odds(counts, sizes[1], sizes[0]).collect()
    model = ToxicityModel(
        {r["term"]: r["score"] for r in found if not r["stem"]}, {r["term"]: r["score"] for r in found if r["stem"]}
    )
    try:
        return _calibrated(labelled, model)
    finally:
        labelled.unpersist()


def _calibrated(labelled: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the law of segment scores on clean text, then the curve from evidence to probability."""
    words, texts = _clean_scores(labelled, model)
    decay = _segment_decay(*np.vstack([words, [-WORD_CHARGE, 1]]).T)
    best, length, n = texts.T
    # The mean of a Gumbel law lies Euler's constant above its mode, log(scale * length).
    level = np.average(decay * best - np.log(length), weights=n) - np.euler_gamma if len(texts) else 0.0
    model = ToxicityModel(model.words, model.stems, decay, float(np.exp(level)))
    seen = find_passages(labelled, model, "toxic").select("row", "evidence").toPandas()
    slope, offset = _logistic(seen["evidence"].to_numpy(float), seen["row"].to_numpy(float))
    return ToxicityModel(model.words, model.stems, decay, model.scale, slope, offset)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, passages`` for every row; the score runs from 0 to 1, higher is worse."""
    score = 1 / (1 + F.exp(-(F.col("evidence") * model.slope + model.offset)))
    return find_passages(documents, model, "doc_id").select(F.col("row").alias("doc_id"), score.alias("score"), "passages")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, in all their columns, that score below 0.5."""

    def decider():
        cache = TokenCache(model.word_score)
        return lambda texts: [toxic_passages(t, cache, model)[1] * model.slope + model.offset < 0 for t in texts]

    return rows_where(documents, decider)


def in_fold(doc_id: str, folds: int, fold: int):
    """Whether a row belongs to the held-out fold; rows without an id do."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(True))


def labelled_documents(
    documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, max_documents: int
) -> DataFrame:
    """Rows ``text, <label>`` of the documents outside the held-out fold.

    More than ``max_documents`` labelled ids are sampled down to about that many by their hash. So
    few are sent to the documents, whose texts stay where they are. Of repeated labels the highest
    counts.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~in_fold("doc_id", folds, held_out)).select("doc_id", label)
    n = known.agg(F.approx_count_distinct("doc_id")).first()[0]
    if n > max_documents:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * max_documents / n))
    known = known.groupBy("doc_id").agg(F.max(label).alias(label))
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", label)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a fifth of them, by id, never trains and serves to judge the scores."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = fit_toxicity(labelled_documents(documents, labels, "toxic", 5, 0, TRAINING_DOCUMENTS))
    return score_toxicity(documents, model).select(
        "doc_id",
        in_fold("doc_id", 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )
