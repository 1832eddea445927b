"""From raw documents to token files for training, in five stages.

Each stage works on all documents that the one before kept. Its result is written as Parquet to
the shared work folder and read again, so a run that loses machines repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewise.llm import decontamination, jaccard_join, source_mix, token_files, toxicity
from zonewise.llm.texts import read_table, stored


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learnt from the labels finds toxic go."""
    labels = read_table(spark, sf_dir, "labels")
    labelled = toxicity.labelled_documents(docs, labels, "toxic", 5, 0, toxicity.TRAINING_DOCUMENTS)
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(labelled))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document stays of each group with a word 5-gram similarity of 0.8 or more."""
    return jaccard_join.drop_near_copies(docs)


def reject_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark passage, also a slightly changed one, go."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources enter by weight; documents repeat or stay out to meet the targets."""
    return source_mix.mixture(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token files' contents: every document's place, length and checksum."""
    return token_files.read_digests(token_files.write_token_files(docs, token_files.tokenizer_file()))


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", reject_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
