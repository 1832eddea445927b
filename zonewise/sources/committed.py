"""Tables that accept re-runnable loads.

A load appends its rows under a fresh attempt id and afterwards records
(scope, attempt) in a small commit log next to the data. Readers keep, for each
scope (a month, a stream batch), only the newest committed attempt. So:

* reloading a scope replaces its rows for every reader, at once;
* a load stopped midway never reaches the commit log and is ignored, and
  running it again simply commits a newer attempt;
* nothing is deleted or overwritten, so a failed load cannot damage rows
  that were already committed.

Superseded attempts stay on disk until an operator removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATA = "data"
COMMITS = "commits"
ATTEMPT = "attempt"
# Up to this many current attempts are named in the scan's filter; more are joined.
MAX_LITERAL_ATTEMPTS = 1000


def new_attempt(order: int | None = None) -> str:
    """An attempt id that sorts after earlier ones (by ``order`` when given, else by time)."""
    lead = order if order is not None else time.time_ns()
    return f"{lead:020d}-{uuid.uuid4().hex[:12]}"


def _scope_type(value) -> T.DataType:
    return T.LongType() if isinstance(value, int) else T.StringType()


def append_attempt(
    df: DataFrame,
    root: str,
    scope: Mapping[str, int | str],
    partition_by: Sequence[str] = (),
    attempt: str | None = None,
) -> str:
    """Append ``df`` as one attempt of ``scope`` under ``root`` and commit it.

    ``scope`` values become partition columns after ``partition_by``; columns
    of ``df`` with the same names are replaced.
    """
    attempt = attempt or new_attempt()
    rows = df.drop(*scope.keys())
    for key, value in scope.items():
        rows = rows.withColumn(key, F.lit(value).cast(_scope_type(value)))
    rows = rows.withColumn(ATTEMPT, F.lit(attempt))
    rows.write.mode("append").partitionBy(*partition_by, *scope.keys(), ATTEMPT).parquet(f"{root}/{DATA}")
    schema = T.StructType(
        [T.StructField(k, _scope_type(v)) for k, v in scope.items()] + [T.StructField(ATTEMPT, T.StringType())]
    )
    log = df.sparkSession.createDataFrame([(*scope.values(), attempt)], schema)
    log.coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}")
    return attempt


def read_committed(spark: SparkSession, root: str, schema: T.StructType, scope_cols: Sequence[str]) -> DataFrame:
    """Rows of the newest committed attempt of every scope.

    ``schema`` lists the data columns and the partition columns, scope and
    ``attempt`` included, so an empty table still reads.
    """
    commits = spark.read.parquet(f"{root}/{COMMITS}")
    chosen = commits.groupBy(*scope_cols).agg(F.max(ATTEMPT).alias(ATTEMPT))
    data = spark.read.schema(schema).parquet(f"{root}/{DATA}")
    newest = [row[ATTEMPT] for row in chosen.select(ATTEMPT).limit(MAX_LITERAL_ATTEMPTS + 1).collect()]
    if len(newest) <= MAX_LITERAL_ATTEMPTS:
        # Attempt ids are unique, and as literals they keep superseded folders out of the scan.
        return data.where(F.col(ATTEMPT).isin(newest)).drop(ATTEMPT)
    return data.join(chosen, [*scope_cols, ATTEMPT], "left_semi").drop(ATTEMPT)
