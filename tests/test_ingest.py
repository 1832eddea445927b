"""CSV-line ingest against a plain-Python parser that follows the same rules
line by line, on the given lines and on made-up lines with every kind of
damage."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from zonewise.plans.ingest import ingest_lines
from zonewise.sources.tables import CSV_LINES_SCHEMA, TRIP_FIELDS

ALIASES = {"vendorid": "vendor_id", "ratecodeid": "ratecode_id", "pulocationid": "pu_location_id", "dolocationid": "do_location_id"}
TYPES = {name: type(dtype).__name__ for name, dtype in TRIP_FIELDS}


def _value(text, kind):
    if kind == "IntegerType":
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            raise ValueError
        v = int(text)
        if not -(2**31) <= v < 2**31:
            raise ValueError
        return v
    if kind == "DoubleType":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
            raise ValueError
        return float(text)
    if kind == "TimestampNTZType":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            raise ValueError
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    return text


def brute_force(lines):
    """Valid rows keyed by (file, line number), and the keys of quarantined lines."""
    files = {}
    for f, n, line in lines:
        files.setdefault(f, {})[n] = line
    valid, bad = {}, set()
    for f, by_number in files.items():
        header = by_number.get(1)
        names = None
        if header is not None:
            names = [ALIASES.get(h.strip().lower(), h.strip().lower()) for h in re.sub("\r$", "", header).split(",")]
        m = re.search(r"([0-9]{4})-([0-9]{2})", f)
        month = int(m.group(2)) if m else None
        for n, line in by_number.items():
            if n == 1:
                continue
            text = re.sub("\r$", "", line)
            if text.strip(" ") == "":
                continue
            fields = text.split(",")
            ok = names is not None and len(set(names)) == len(names) and all(k in names for k in TYPES)
            ok = ok and len(fields) == len(names)
            if ok and text.replace(" ", "").lower() == re.sub("\r$", "", header).replace(" ", "").lower():
                ok = False
            row = {}
            if ok:
                for name, kind in TYPES.items():
                    raw = fields[names.index(name)].strip(" ")
                    if raw == "":
                        row[name] = None
                        continue
                    try:
                        row[name] = _value(raw, kind)
                    except ValueError:
                        ok = False
                        break
            if ok:
                valid[(f, n)] = {"month": month, **row}
            else:
                bad.add((f, n))
    return valid, bad


def check(spark, lines, tmp_path):
    df = spark.createDataFrame(lines, CSV_LINES_SCHEMA)
    trips, quarantine = ingest_lines(spark, df, str(tmp_path / "out"))
    expected, expected_bad = brute_force(lines)
    got = {(r["file_name"], r["line_number"]): r.asDict() for r in trips.collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        for name, value in row.items():
            assert got[key][name] == value, (key, name)
    assert {(r["file_name"], r["line_number"]) for r in quarantine.collect()} == expected_bad
    assert all(r["reason"] for r in quarantine.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_lines(spark, tmp_path, folder):
    from tests.compare import data_root

    table = pq.read_table(f"{data_root()}/{folder}/trip_csv_lines.parquet").to_pylist()
    lines = [(r["file_name"], r["line_number"], r["line"]) for r in table]
    check(spark, lines, tmp_path)


def test_made_up_damage(spark, tmp_path):
    # Made up for the test: two small files with shuffled headers and damaged lines.
    header_a = " PULocationID,DOLocationID ,tpep_pickup_datetime,tpep_dropoff_datetime,VendorID,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount\r"
    good = "10,20,2025-03-01 10:00:00,2025-03-01 10:09:00,1,1,1.50,1,N,1,7.00,0.50,0.50,1.00,0.00,0.30,9.30"
    a = "incoming/2025-03/yellow_trips_2025-03_a.csv"
    b = "incoming/2025-04/yellow_trips_2025-04_b.csv"
    lines = [
        (a, 1, header_a),
        (a, 2, good),
        (a, 3, good + "\r"),
        (a, 4, " 10 , 20,2025-03-01 10:00:00,2025-03-01 10:09:00,,1,1.50,1,N,1,7.00,0.50,0.50,1.00,0.00,0.30,9.30"),
        (a, 5, ""),
        (a, 6, "   \r"),
        (a, 7, good.replace("7.00", "n/a")),
        (a, 8, good.replace("2025-03-01 10:00:00", "03/01/2025 10:00")),
        (a, 9, good + ",extra"),
        (a, 10, good.rsplit(",", 1)[0]),
        (a, 11, header_a),  # the header repeated inside the file
        (a, 12, good.replace("1.50", "1e5")),
        (a, 13, good.replace(",1,1.50", ",99999999999,1.50")),
        (a, 14, good.replace("2025-03-01 10:09:00", "2025-02-30 10:09:00")),
        (a, 15, "x" * 5000),
        (a, 16, good),
        (b, 2, good),
        (b, 3, "+5,-3" + good[5:]),
    ]
    check(spark, lines, tmp_path)
