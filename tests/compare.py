"""Order-free comparison of a Spark result with a DuckDB checking query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("taxi_trips", "taxi_zones", "trip_csv_lines")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the scale folders")
    return root


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple):
    return tuple((v is None, str(type(v)) if v is not None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def diff(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when both frames hold the same multiset of rows, else a short description."""
    cols = list(spark_pdf.columns)
    if sorted(cols) != sorted(ref_pdf.columns):
        return f"columns differ: {cols} vs {list(ref_pdf.columns)}"
    if len(spark_pdf) != len(ref_pdf):
        return f"row counts differ: {len(spark_pdf)} vs {len(ref_pdf)}"
    float_cols = [c for c in cols if spark_pdf[c].dtype.kind == "f" or ref_pdf[c].dtype.kind == "f"]
    exact_cols = [c for c in cols if c not in float_cols]
    a = _rows(spark_pdf, exact_cols + float_cols)
    b = _rows(ref_pdf, exact_cols + float_cols)
    n = len(exact_cols)
    a.sort(key=lambda r: _key(r[:n]) + tuple(_key((x,)) for x in r[n:]))
    b.sort(key=lambda r: _key(r[:n]) + tuple(_key((x,)) for x in r[n:]))
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            return f"first differing row: {ra} vs {rb}"
    return None
