"""Parsing raw lines of monthly trip CSV files into typed trip rows.

Each incoming file has its own column order and header spelling, so columns
are bound by header name: the header (line 1) of every file is reduced to the
position of each trip field, and every data line reads its fields through the
positions of its own file. All of it is built-in Spark expressions.

Headers are joined to lines by file name. Their number grows with the number
of files, so they are broadcast only after counting them; beyond the bound
the join shuffles, and adaptive execution splits a file that holds a large
share of all lines.

A line is valid when it has exactly its header's number of fields and every
non-empty field parses as its type. Blank lines are skipped; every other
invalid line, a repeated header included, is quarantined with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewise.functions.parsing import parse_double, parse_int, parse_timestamp
from zonewise.sources.tables import TRIP_FIELDS

# Header spellings (lower-cased) that differ from the trip column names.
HEADER_ALIASES = {
    "vendorid": "vendor_id",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}

# Most headers (one per file) that are shipped to every task.
MAX_BROADCAST_HEADERS = 50_000

TRIPS_KIND = "trips"
QUARANTINE_KIND = "quarantine"

# Output columns of a parsed trip row, in order.
TRIP_ROW_COLUMNS = ("file_name", "line_number", "month") + tuple(name for name, _ in TRIP_FIELDS)
QUARANTINE_COLUMNS = ("file_name", "line_number", "month", "line", "reason")


def _text(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def canonical_name(name: Column) -> Column:
    """A header name lower-cased, trimmed and mapped to its trip column name."""
    low = F.lower(F.trim(name))
    mapped = low
    for alias, column in HEADER_ALIASES.items():
        mapped = F.when(low == F.lit(alias), F.lit(column)).otherwise(mapped)
    return mapped


def _compact(text: Column) -> Column:
    """Text lower-cased without spaces, to recognise a header line repeated in a file."""
    return F.lower(F.regexp_replace(text, " ", ""))


def file_month(file_name: Column) -> Column:
    """The MM of the first 'YYYY-MM' in a file path."""
    return F.regexp_extract(file_name, r"([0-9]{4})-([0-9]{2})", 2).try_cast("int")


def header_fields(first: DataFrame) -> DataFrame:
    """For ``header`` lines: field count, canonical names, compact text, and each trip field's 1-based position (0 if absent).

    Other columns stay.
    """
    names = first.withColumns({
        "names": F.transform(F.split("header", ",", -1), canonical_name),
        "header_compact": _compact(F.col("header")),
    })
    return names.drop("header").withColumns({
        "header_fields": F.size("names"),
        "distinct_names": F.size(F.array_distinct("names")) == F.size("names"),
        **{f"pos_{name}": F.array_position("names", F.lit(name)).cast("int") for name, _ in TRIP_FIELDS},
    })


def headers(lines: DataFrame) -> DataFrame:
    """What ``header_fields`` tells about line 1 of every file."""
    return header_fields(lines.where(F.col("line_number") == 1).select("file_name", _text(F.col("line")).alias("header")))


def complete_header() -> Column:
    """Whether a header names every trip field once."""
    return F.col("distinct_names") & (F.least(*[F.col(f"pos_{name}") for name, _ in TRIP_FIELDS]) > 0)


def typed_value(raw: Column, dtype: T.DataType) -> Column:
    """The typed value of trimmed field text, or NULL when it does not parse."""
    if isinstance(dtype, T.IntegerType):
        return parse_int(raw)
    if isinstance(dtype, T.DoubleType):
        return parse_double(raw)
    if isinstance(dtype, T.TimestampNTZType):
        return parse_timestamp(raw)
    return raw


def parse_lines(lines: DataFrame, max_broadcast_headers: int = MAX_BROADCAST_HEADERS) -> DataFrame:
    """Every non-blank line after a header, parsed.

    Returns ``kind`` ('trips' or 'quarantine'), ``reason`` (NULL for trips),
    the key, ``month`` from the file name, the original ``line`` (NULL on trips) and the typed
    trip fields (NULL on quarantined lines).
    """
    body = lines.where(F.col("line_number") != 1).withColumn("month", file_month(F.col("file_name")))
    return parse_body(body, headers(lines), ("file_name", "line_number", "month"), max_broadcast_headers)


def parse_body(
    body: DataFrame, head: DataFrame, keys: Sequence[str], max_broadcast_headers: int = MAX_BROADCAST_HEADERS
) -> DataFrame:
    """The lines after the headers, parsed by the header of their file.

    ``body`` holds ``file_name, line``; ``head`` holds ``header_fields`` by ``file_name``. The
    result has the columns of ``parse_lines``, with ``keys`` of either side as the key.
    """
    if head.limit(max_broadcast_headers + 1).count() <= max_broadcast_headers:
        head = F.broadcast(head)
    body = body.withColumn("text", _text(F.col("line")))
    body = body.where(F.trim(F.col("text")) != F.lit(""))
    joined = body.join(head, "file_name", "left").withColumn("fields", F.split("text", ",", -1))

    # Stage the work in projections that each reference the previous one by
    # name, so every field is cut, trimmed and parsed exactly once per line.
    keep = [*keys, "line", "text", "fields", "header_fields", "header_compact"]
    cut = joined.select(
        *keep,
        complete_header().alias("complete_header"),
        *[
            F.nullif(F.trim(F.try_element_at(F.col("fields"), F.when(F.col(f"pos_{name}") > 0, F.col(f"pos_{name}")))), F.lit("")).alias(f"raw_{name}")
            for name, _ in TRIP_FIELDS
        ],
    )
    typed = cut.select("*", *[typed_value(F.col(f"raw_{name}"), dtype).alias(f"val_{name}") for name, dtype in TRIP_FIELDS])
    bad_fields = F.concat_ws(
        ",", *[F.when(F.col(f"raw_{n}").isNotNull() & F.col(f"val_{n}").isNull(), F.lit(n)) for n, _ in TRIP_FIELDS]
    )
    field_count = F.size("fields")
    reason = (
        F.when(F.col("header_fields").isNull(), F.lit("file has no header line"))
        .when(~F.col("complete_header"), F.lit("header does not name every trip field once"))
        .when(field_count != F.col("header_fields"),
              F.format_string("expected %d fields, found %d", F.col("header_fields"), field_count))
        .when(_compact(F.col("text")) == F.col("header_compact"), F.lit("repeated header"))
        .when(bad_fields != F.lit(""), F.concat(F.lit("unparseable: "), bad_fields))
    )
    checked = typed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return checked.select(
        F.when(valid, F.lit(TRIPS_KIND)).otherwise(F.lit(QUARANTINE_KIND)).alias("kind"),
        "reason",
        *keys,
        F.when(~valid, F.col("line")).alias("line"),
        *[F.when(valid, F.col(f"val_{name}")).cast(dtype).alias(name) for name, dtype in TRIP_FIELDS],
    )


def trip_rows(parsed: DataFrame) -> DataFrame:
    """The valid lines as typed trip rows."""
    return parsed.where(F.col("kind") == TRIPS_KIND).select(*TRIP_ROW_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """The invalid lines with their reason."""
    return parsed.where(F.col("kind") == QUARANTINE_KIND).select(*QUARANTINE_COLUMNS)


def write_parsed(parsed: DataFrame, path: str) -> str:
    """Write trips and quarantine in one pass: ``path/kind=trips/month=M`` and ``path/kind=quarantine/month=M``.

    ``path/kind=trips`` read on its own is the trips table partitioned by month.
    """
    parsed.write.partitionBy("kind", "month").parquet(path)
    return path


PARSED_SCHEMA = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
    + [T.StructField(name, dtype) for name, dtype in TRIP_FIELDS]
    + [T.StructField("kind", T.StringType()), T.StructField("month", T.IntegerType())]
)
