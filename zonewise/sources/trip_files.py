"""Reading monthly trip CSV files and the zone lookup CSV directly.

All trip files are read together, however many there are. One scan picks each file's first line; a
second reads all other lines, and every line is cut and parsed by the header of its own file, the
same way as in the line-level ingest. So columns bind by name whatever their order or spelling. A
record's month comes from the caller, as the file it arrived in decides its month. Lines that don't
parse are returned as quarantined rows with their original text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewise.session import work_root
from zonewise.sources.tables import TRIP_FIELDS, ZONES_SCHEMA
from zonewise.sources.trip_csv import MAX_BROADCAST_HEADERS, complete_header, header_fields, parse_body

# A CSV reader with a header skips the first line of each file. These options keep it from doing
# anything else: the separator ends no field in practice, and a line that holds it is kept as corrupt.
_WHOLE_LINES = {"header": "true", "sep": "\u0001", "quote": "\u0000", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "corrupt"}

# Columns of a parsed trip file row, in order.
TRIP_FILE_COLUMNS = ("kind", "reason", "file_name", "month", "line") + tuple(name for name, _ in TRIP_FIELDS)


def _file_name() -> Column:
    """The file a row was read from; local paths are written with one or three slashes, here with one."""
    return F.replace(F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/")).alias("file_name")


def first_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``file_name, header``: the first line of every text file that isn't blank."""
    lines = spark.read.text(list(paths)).select(
        _file_name(),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
        # Rises from line to line within a block.
        F.monotonically_increasing_id().alias("position"),
    )
    first = lines.where((F.col("block_start") == 0) & (F.trim("line") != ""))
    return first.groupBy("file_name").agg(F.min_by("line", "position").alias("header"))


def later_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``file_name, line``: all lines but the first of every text file, blank ones left out."""
    raw = spark.read.options(**_WHOLE_LINES).schema("line string, corrupt string").csv(list(paths))
    return raw.select(_file_name(), F.coalesce("corrupt", "line").alias("line"))


def read_trip_files(
    spark: SparkSession, paths_by_month: Mapping[int, str | Sequence[str]], max_broadcast_headers: int = MAX_BROADCAST_HEADERS
) -> DataFrame:
    """Every monthly file, parsed: ``kind, reason, file_name, month, line`` and the trip fields.

    ``line`` is the original text of a quarantined row and NULL on trips. Paths may be files,
    folders or patterns. Raises ``ValueError`` when a file's header does not name every trip field once.
    """
    by_month = {int(month): [paths] if isinstance(paths, str) else list(paths) for month, paths in paths_by_month.items()}
    everything = [path for paths in by_month.values() for path in paths]
    months = spark.createDataFrame(
        [(name.replace(":///", ":/"), month) for month, paths in by_month.items() for name in spark.read.text(paths).inputFiles()],
        "file_name string, month int",
    )
    work_root(spark)
    head = header_fields(first_lines(spark, everything)).join(months, "file_name").checkpoint()
    if bad := head.where(~complete_header()).select("file_name").first():
        raise ValueError(f"{bad['file_name']}: header does not name every trip field exactly once")
    return parse_body(later_lines(spark, everything), head, ("file_name", "month"), max_broadcast_headers)


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from a quoted CSV file with a header, bound by name.

    Text is kept as written, so 'NV', 'NA' and 'N/A' stay text; ``location_id``
    must parse as an integer.
    """
    names = spark.read.csv(path, header=True).columns
    wanted = {"locationid": "location_id", "location_id": "location_id", "borough": "borough",
              "zone": "zone", "service_zone": "service_zone"}
    by_field = {wanted[n.strip().lower()]: n for n in names if n.strip().lower() in wanted}
    missing = [f.name for f in ZONES_SCHEMA.fields if f.name not in by_field]
    if missing:
        raise ValueError(f"{path}: zone header lacks {', '.join(missing)}")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = spark.read.options(header="true", mode="FAILFAST").schema(schema).csv(path)
    return raw.select(
        F.col(f"`{by_field['location_id']}`").cast("int").alias("location_id"),
        *[F.col(f"`{by_field[c]}`").alias(c) for c in ("borough", "zone", "service_zone")],
    )
