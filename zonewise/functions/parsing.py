"""Strict parsing of text fields.

Each parser returns the typed value, or NULL when the text does not have the
expected shape; callers tell an empty field (NULL by design) from a bad one by
checking the text as well. Shapes are checked with regular expressions before
casting, so ANSI casts never raise and lenient casts never accept things like
'NaN', '1e5' or '2025-01-01T10:00'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes: optional sign and digits; a plain decimal number;
# 'yyyy-MM-dd HH:mm:ss'.
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text: str | Column) -> Column:
    """Integer value of '[+-]digits' that fits an int, else NULL."""
    t = _col(text)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_double(text: str | Column) -> Column:
    """Double value of a plain decimal number, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_timestamp(text: str | Column) -> Column:
    """Wall-clock timestamp of 'yyyy-MM-dd HH:mm:ss' naming a real instant, else NULL."""
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def to_number(text: str | Column, dtype: str = "double") -> Column:
    """Lenient cast of report text to a number; text that is no number gives NULL."""
    return _col(text).try_cast(dtype)
