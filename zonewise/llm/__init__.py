"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames and the job ``(spark, data_dir) -> DataFrame``
that applies it to a whole table.
"""
