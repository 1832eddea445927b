"""Beyond their size bounds, the zone lookup and the CSV headers are joined by
shuffle instead of broadcast, with the same results."""

import contextlib
import io

from tests.compare import diff, duckdb_rows
from zonewise.operators import routes
from zonewise.operators.enrich import check_zones
from zonewise.sources import trip_csv
from zonewise.sources.tables import load, read_csv_lines, table_path


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_large_lookup_is_not_broadcast(spark, odd):
    trips, zones = load(spark, odd)
    lookup = check_zones(zones, max_broadcast_rows=10)
    assert not lookup.broadcast
    df = routes.route_stats(trips, lookup)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(df)
        assert diff(df.toPandas(), duckdb_rows(routes.ROUTE_GRAPH_SQL, odd)) is None
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_many_headers_join_by_shuffle(spark, sf001):
    lines = read_csv_lines(spark, table_path(sf001, "trip_csv_lines"))
    small = trip_csv.parse_lines(lines)
    large = trip_csv.parse_lines(lines, max_broadcast_headers=1)
    key = ["file_name", "line_number"]
    a = small.select(*key, "kind", "total_amount")
    b = large.select(*key, "kind", "total_amount")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
