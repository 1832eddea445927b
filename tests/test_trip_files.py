"""Reading trip CSV files and the zone CSV directly, and the small report helpers."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import data_root
from zonewise.plans.ingest import ingest_lines
from zonewise.plans.reports import route_graph_from_files
from zonewise.sources import reports
from zonewise.sources.tables import CSV_LINES_SCHEMA, TRIP_FIELDS, append_months
from zonewise.sources.trip_files import read_trip_files, read_zones_csv

FIELDS = [name for name, _ in TRIP_FIELDS]


def _write_files(lines, folder):
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append((r["line_number"], r["line"]))
    paths = {}
    for i, (name, rows) in enumerate(sorted(by_file.items())):
        path = folder / f"file-{i}.csv"
        path.write_text("\n".join(line for _, line in sorted(rows)) + "\n", encoding="utf-8")
        month = int(name.split("/")[1].split("-")[1])
        paths.setdefault(month, []).append(str(path))
    return paths


def test_files_bind_by_header_like_the_line_ingest(spark, tmp_path):
    table = pq.read_table(f"{data_root()}/sf0.01/trip_csv_lines.parquet").to_pylist()
    paths = _write_files(table, tmp_path)
    parsed = read_trip_files(spark, paths)
    got = Counter(tuple(r[c] for c in ["month", *FIELDS]) for r in parsed.where("kind = 'trips'").collect())
    lines = spark.createDataFrame([(r["file_name"], r["line_number"], r["line"]) for r in table], CSV_LINES_SCHEMA)
    trips, quarantine = ingest_lines(spark, lines, str(tmp_path / "ingest"))
    expected = Counter(tuple(r[c] for c in ["month", *FIELDS]) for r in trips.collect())
    assert got == expected
    bad = parsed.where("kind = 'quarantine'").select("month", "line", "reason").collect()
    # A carriage return at a line's end is part of the line break.
    assert Counter(map(tuple, bad)) == Counter((r["month"], r["line"].removesuffix("\r"), r["reason"]) for r in quarantine.collect())


def test_plan_does_not_grow_with_the_number_of_files(spark, tmp_path):
    # Made-up files, each with its own order of columns, and one with odd lines.
    for i in range(40):
        fields = FIELDS[i % 17 :] + FIELDS[: i % 17]
        (tmp_path / f"a b{i}.csv").write_text(",".join(fields) + "\n" + ",".join(str(i) if f == "vendor_id" else "" for f in fields) + "\n")
    odd = ["", ",".join(FIELDS), ",".join(FIELDS), 'a "quoted, line', "x\x01y", "   ", "9" + "," * 16, "long " * 9000]
    (tmp_path / "odd.csv").write_text("\n".join(odd) + "\n")
    parsed = read_trip_files(spark, {1: [str(tmp_path / f"a b{i}.csv") for i in range(40)], 2: str(tmp_path / "odd.csv")})
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Union" not in plan
    rows = parsed.select("month", "vendor_id", "line").collect()
    assert sorted(r.vendor_id for r in rows if r.month == 1) == list(range(40))
    assert Counter((r.vendor_id, r.line) for r in rows if r.month == 2) == Counter([(9, None), *((None, odd[i]) for i in (2, 3, 4, 7))])


def test_header_without_every_field_is_rejected(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("VendorID,trip_distance\n1,2.0\n", encoding="utf-8")
    with pytest.raises(ValueError):
        read_trip_files(spark, {1: str(path)})


def test_zone_csv_keeps_text(spark, tmp_path):
    # Made-up lookup rows, quoted as the published lookup file is.
    path = tmp_path / "zones.csv"
    path.write_text(
        '"LocationID","Borough","Zone","service_zone"\n'
        '1,"North","Alpha, Upper","Core Zone"\n'
        '264,"Unknown","NV","N/A"\n'
        '265,"Unknown","NA","N/A"\n',
        encoding="utf-8",
    )
    rows = sorted(tuple(r) for r in read_zones_csv(spark, str(path)).collect())
    assert rows == [(1, "North", "Alpha, Upper", "Core Zone"), (264, "Unknown", "NV", "N/A"), (265, "Unknown", "NA", "N/A")]


def test_relabel_and_append(spark):
    a = spark.createDataFrame([(1, 2.0)], "month int, max_fare double")
    b = spark.createDataFrame([(2.0, 1)], "max_fare double, month int")
    both = append_months(a, b, a)
    assert both.count() == 3
    assert reports.relabel(both, {"max_fare": "Highest fare"}).columns == ["month", "Highest fare"]


def test_route_graph_from_csv_files(spark, tmp_path):
    # Made-up trips between made-up zones; zones 1 and 2 share a name.
    def trip_file(name, fields, trips):
        rows = [",".join(str(t.get(f, "")) for f in fields) for t in trips]
        (tmp_path / name).write_text("\n".join([",".join(fields), *rows, "not,a,trip"]) + "\n", encoding="utf-8")
        return str(tmp_path / name)

    def trip(src, dst, total):
        return {"pu_location_id": src, "do_location_id": dst, "total_amount": total}

    files = {
        1: trip_file("jan.csv", FIELDS, [trip(1, 3, 10.0), trip(2, 3, 20.0), trip(3, 1, "?")]),
        2: trip_file("feb.csv", FIELDS[::-1], [trip(3, 3, 4.5), trip(9, 1, 6.0)]),
    }
    zones = tmp_path / "zones.csv"
    zones.write_text('"LocationID","Borough","Zone","service_zone"\n1,"N","Alpha","x"\n2,"N","Alpha","x"\n3,"S","NA","x"\n', encoding="utf-8")
    got = {tuple(r) for r in route_graph_from_files(spark, files, str(zones), str(tmp_path / "out")).collect()}
    assert got == {("Alpha", "NA", 2, 1, 15.0), ("NA", "NA", 1, 2, 4.5), (None, "Alpha", 1, 2, 6.0)}
