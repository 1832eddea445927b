"""Small hand-built trip and zone tables with worked answers.

Zones: 1 Alpha, 2 Beta, 3 Beta (a shared name), 4 Gamma (never used),
8 'NV' and 9 'NA' (the unknown zones). Id 7 is absent from the lookup.
"""

from __future__ import annotations

from datetime import datetime

from zonewise.sources.tables import TRIPS_SCHEMA, ZONES_SCHEMA, with_month

ZONES = [
    (1, "North", "Alpha", "Core Zone"),
    (2, "North", "Beta", "Core Zone"),
    (3, "South", "Beta", "Boro Zone"),
    (4, "South", "Gamma", "Boro Zone"),
    (8, "Unknown", "NV", "N/A"),
    (9, "Unknown", "NA", "N/A"),
]

# (row, month, pickup, pu, do, distance, total) — the rest of each record is filler.
TRIPS = [
    (1, 1, datetime(2017, 1, 5, 0, 0, 0), 1, 2, 1.00, 10.00),
    (2, 1, datetime(2017, 1, 5, 5, 59, 59), 1, 3, 2.00, 20.00),
    (3, 1, datetime(2017, 1, 5, 6, 0, 0), 2, 1, 2.00, 20.00),
    (4, 1, datetime(2017, 1, 5, 11, 59, 59), 8, 8, 0.00, 5.00),
    (5, 1, datetime(2017, 1, 5, 12, 0, 0), 8, 8, 0.00, 5.00),
    (6, 1, datetime(2017, 1, 5, 17, 59, 59), 1, 9, 90.00, 300.00),
    (7, 1, datetime(2017, 1, 5, 18, 0, 0), 7, 1, 3.00, 12.00),
    (8, 1, datetime(2016, 12, 31, 23, 59, 59), 1, 1, None, None),
    (9, 2, None, 2, 1, 4.00, -4.00),
]

EXPECTED_DAYPART = {1: "midnight", 2: "midnight", 3: "morning", 4: "morning", 5: "afternoon",
                    6: "afternoon", 7: "evening", 8: "evening", 9: None}


def trip_rows():
    out = []
    for rid, month, pickup, pu, do, dist, total in TRIPS:
        dropoff = None if pickup is None else pickup.replace(minute=min(pickup.minute + 1, 59))
        out.append((rid, month, 1, pickup, dropoff, 1, dist, 1, "N", pu, do, 1,
                    total, 0.0, 0.5, 0.0, 0.0, 0.3, total))
    return out


def trips_df(spark):
    return with_month(spark.createDataFrame(trip_rows(), TRIPS_SCHEMA))


def zones_df(spark):
    return spark.createDataFrame(ZONES, ZONES_SCHEMA)
