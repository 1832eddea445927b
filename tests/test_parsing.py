"""Strict field parsers and time parts against plain-Python rules on
generated input."""

import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from zonewise.functions import daypart, parse_double, parse_int, parse_timestamp
from zonewise.functions.time_parts import clock_text

FIELD_TEXT = st.one_of(
    st.from_regex(r"\A[+-]?[0-9]{1,12}\Z"),
    st.from_regex(r"\A[+-]?[0-9]{0,6}\.?[0-9]{0,4}\Z"),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z"),
    st.sampled_from(["n/a", "?", "--", "NaN", "1e5", "Infinity", "2025-01-01T10:00:00", "01/02/2025 10:00", ""]),
    st.text(alphabet="0123456789+-.:e ", max_size=12),
)


def py_int(s):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def py_double(s):
    return float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None


def py_timestamp(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(FIELD_TEXT, min_size=1, max_size=200))
def test_parsers_match_python_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_int("t").alias("i"), parse_double("t").alias("d"), parse_timestamp("t").alias("ts")).collect()
    for r in rows:
        assert r["i"] == py_int(r["t"])
        assert r["d"] == py_double(r["t"])
        assert r["ts"] == py_timestamp(r["t"])


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=27)), min_size=1, max_size=60))
def test_daypart_matches_hour_ranges(spark, hours):
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    names = {range(0, 6): "midnight", range(6, 12): "morning", range(12, 18): "afternoon", range(18, 24): "evening"}
    for r in df.select("h", daypart("h").alias("p")).collect():
        expected = next((n for rng, n in names.items() if r["h"] is not None and r["h"] in rng), None)
        assert r["p"] == expected


def test_clock_text(spark):
    df = spark.createDataFrame([(datetime(2025, 1, 2, 3, 4, 5, 678),), (None,)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(clock_text("ts")).collect()] == ["03:04:05", None]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0, 7.0, -3.0]), st.floats(-5, 50)), st.integers(1, 4)),
        min_size=1, max_size=150,
    ),
    st.integers(1, 12),
    st.integers(1, 40),
)
def test_bounded_top_k_equals_plain_top_k(spark, rows, k, buckets):
    from pyspark.sql import functions as F

    from zonewise.operators.ranking import top_k, top_k_by_value

    df = spark.createDataFrame(rows, "month int, v double, id int")
    ties = [F.col("id").asc()]
    plain = top_k(df, ["month"], [F.col("v").desc_nulls_last(), *ties], k)
    bounded = top_k_by_value(df, ["month"], "v", ties, k, buckets=buckets)
    assert sorted(plain.collect(), key=repr) == sorted(bounded.collect(), key=repr)
