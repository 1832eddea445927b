"""Periodic runs against their definition, tried for every period and place."""

import hashlib

import numpy as np
import pytest

from zonewise.llm import periodic_runs

SCHEMA = "doc_id bigint, text string, runs string, start string, n_runs string"


def runs_by_definition(words):
    """``start, length, period`` of every run, by trying each period from the smallest on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(seed):
    """Random words of a small alphabet with repeated stretches of any period among them."""
    rng = np.random.default_rng(seed)
    words = []
    for _ in range(rng.integers(1, 6)):
        words += rng.integers(0, rng.choice([1, 2, 3, 50]) + 1, rng.integers(0, 25)).tolist()
        unit = rng.integers(0, rng.choice([1, 2, 50]) + 1, rng.integers(1, rng.choice([4, 12, 70]) + 1)).tolist()
        words += (unit * 8)[: int(len(unit) * rng.uniform(2, 7))]
    return [str(x).encode() for x in words]


def test_runs_are_those_of_the_definition():
    texts = [made_up_words(seed) for seed in range(1500)]
    texts[7], texts[8] = [], [b"a"] * 5
    wanted = [runs_by_definition(words) for words in texts]
    for together in (1, 100):
        got = []
        for at in range(0, len(texts), together):
            got += [sorted(map(tuple, runs.tolist())) for runs in periodic_runs.runs_of_texts(texts[at : at + together])]
        assert got == wanted
    periods = {period for runs in wanted for *_, period in runs}
    assert len(periods) > 50 and max(periods) > 64


def test_synchronising_sets_are_sparse_and_leave_no_gap():
    codes = np.random.default_rng(5).integers(0, 1000, 20_000)
    windows = periodic_runs.mixed(codes.astype(np.uint64))
    for size in (4, 16, 64):
        chosen = periodic_runs.members(windows, size, np.zeros(len(windows), bool))
        assert np.diff(chosen).max() <= size
        assert len(chosen) < 3 * len(codes) / size


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_of_odd_and_ordinary_rows(spark):
    texts = [None, "", " \n", "a a a a a", "x a b a b a b a b y", "a\xa0a " * 6, "c c c c c c a b a b a b a b a b a b", "w " * 60_000, "one two\tthree"]
    rows = [(i, text, "x", "x", "x") for i, text in enumerate(texts)] + [(4, texts[4], "x", "x", "x")]
    got = periodic_runs.run_report(spark.createDataFrame(rows, SCHEMA)).toPandas().sort_values("doc_id").astype(object)
    got = got.where(got.notna(), None)
    assert got.doc_id.tolist() == [0, 1, 2, 3, 4, 4, 5, 6, 7, 8]
    assert got.n_runs.tolist() == [0, 0, 0, 0, 1, 1, 1, 2, 1, 0]
    top = got[["start", "length", "period", "exponent_milli"]].values.tolist()
    assert top == [[None] * 4] * 4 + [[1, 8, 2, 4000]] * 2 + [[0, 6, 1, 6000], [0, 6, 1, 6000], [0, 60_000, 1, 60_000_000], [None] * 4]
    kept = ["", "", "", "a a a a a", "x a b y", "x a b y", "a a", "c a b", "w", "one two three"]
    assert got.collapsed_sha256.tolist() == list(map(digest, kept))
    assert got.runs_sha256.tolist()[3:5] == [digest(""), digest("1,8,2\n")]
    assert periodic_runs.run_report(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("unit", [5, 700])
def test_a_long_document_is_searched_whole(unit):
    rng = np.random.default_rng(unit)
    words = [str(x).encode() for x in [*range(200_000), *rng.permutation(unit).tolist() * 5, *range(200_000, 300_000)]]
    (runs,) = periodic_runs.runs_of_texts([words])
    assert runs.tolist() == [[200_000, 5 * unit, unit]]
