"""Ranked search against SQL that scores every document, and its pruning against plain sums."""

from importlib.resources import files

import duckdb
import numpy as np
import pandas as pd

from zonewise.llm import ranked_search

SQL = files("zonewise.llm").joinpath("ranked_search.sql").read_text()
SCHEMA = "doc_id bigint, text string, term string, score string, rank string"


def by_sql(documents, benchmark):
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("benchmark", benchmark)
    return sorted(con.sql(SQL).fetchall())


def by_search(documents, queries, **options):
    return sorted(tuple(row) for row in ranked_search.best_documents(documents, queries, **options).collect())


def test_all_tables_equal_the_sql(spark, sf001):
    tables = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark")]
    got = by_search(*tables)
    assert got == by_sql(*(table.toPandas() for table in tables))
    assert len(got) == 10 * tables[1].count()


def test_small_indexes_and_blocks_give_the_same(spark, sf0001, monkeypatch):
    monkeypatch.setattr(ranked_search, "WORDS_AT_ONCE", 3000)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 7)
    documents, queries = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "benchmark"))
    # Closures are pickled by name, so the smaller limits reach the search through this process only.
    found = list(ranked_search._indexes(iter(documents.selectExpr("doc_id", "cast(text as binary) as text").toArrow().to_batches())))
    assert len(found) > 10 and sum(len(ids) for _, ids in found) == documents.where("text rlike '[A-Za-z0-9]'").count()
    assert by_search(documents, queries) == by_sql(documents.toPandas(), queries.toPandas())


def test_odd_rows(spark):
    texts = [None, "", " .,;\n", "Straße STRASSE straße", "Ärger ärger", "rare", "rare", "a b c d e f g", "a " * 100_000, "x" * 300_000]
    rows = [*enumerate(texts), (30, "common a b"), (31, "common a b"), (32, "common a b")]
    items = [(1, "rare rare a"), (2, "STRAßE Ärger"), (3, None), (4, "nowhere"), (5, ""), (6, "common"), (7, "x" * 300_000)]
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    documents = spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA)
    want = by_sql(pd.DataFrame(rows, columns=["doc_id", "text"]), pd.DataFrame(items, columns=["item_id", "text"]))
    assert by_search(documents, queries) == want
    assert {row[0] for row in want} == {1, 2, 6, 7}

    # Repeated rows are documents of their own; rows without an id take no part.
    repeated = spark.createDataFrame([(5, "rare"), (5, "rare"), (None, "rare"), (6, "other words")], "doc_id bigint, text string")
    got = by_search(repeated, spark.createDataFrame([(1, "rare"), (1, "rare"), (None, "rare")], "item_id bigint, text string"))
    assert [row[:3] for row in got] == [(1, 1, 5), (1, 2, 5)]
    assert by_search(documents.limit(0), queries) == [] == by_search(documents, queries.limit(0))


def test_pruned_accumulators_lose_none_of_the_best():
    for seed in range(300):
        rng = np.random.default_rng(seed)
        documents = [rng.zipf(1.6, rng.integers(1, 60)) % 40 for _ in range(200)]
        index = ranked_search.Index([d.astype(np.int64) for d in documents])
        index.weigh(1000, 30_000)
        terms = sorted(rng.choice(len(index.terms), 6, replace=False).tolist(), key=lambda t: index.ends[t] - index.starts[t])
        weights = sorted(rng.integers(0, 6000, 6).tolist(), reverse=True)
        full = np.zeros(200, np.int64)
        for term, weight in zip(terms, weights, strict=True):
            at = slice(index.starts[term], index.ends[term])
            full[index.owners[at]] += weight * index.gains[at]
        floor = int(np.sort(full)[-rng.integers(1, 30)]) if seed % 2 else 0
        least = max(floor, np.sort(full)[-5], 1)
        found, scores = index.search(terms, weights, floor, 5)
        assert found.tolist() == np.flatnonzero(full >= least).tolist()
        assert scores.tolist() == full[full >= least].tolist()
