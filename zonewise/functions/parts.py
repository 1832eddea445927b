"""How finely to deal rows out, so that a task's memory doesn't grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PART = 250_000


def parts_for(rows: DataFrame, rows_per_part: int = ROWS_PER_PART) -> int:
    """The number of parts that hold about ``rows_per_part`` of ``rows`` each; counts the rows."""
    return max(1, -(-rows.count() // rows_per_part))
