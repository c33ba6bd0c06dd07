"""Builders for small hand-made trip and zone tables."""

from __future__ import annotations

import datetime as dt

from fareline.sources.schema import TRIP_COLUMNS, TRIP_SCHEMA, ZONE_SCHEMA

BASE_TRIP = {
    "VendorID": 2,
    "tpep_pickup_datetime": dt.datetime(2022, 3, 10, 12, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2022, 3, 10, 12, 20, 0),
    "passenger_count": 1.0,
    "trip_distance": 3.0,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 4,
    "DOLocationID": 1,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 12.8,
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
}


def trip(**changes) -> tuple:
    row = dict(BASE_TRIP)
    for key, value in changes.items():
        if key in ("pickup", "dropoff"):
            key = f"tpep_{key}_datetime"
        if isinstance(value, str) and key.endswith("datetime"):
            value = dt.datetime.fromisoformat(value)
        assert key in row, key
        row[key] = value
    if "tpep_dropoff_datetime" not in changes and "dropoff" not in changes:
        row["tpep_dropoff_datetime"] = row["tpep_pickup_datetime"] + dt.timedelta(minutes=20)
    return tuple(row[c] for c in TRIP_COLUMNS)


def trips_df(spark, rows):
    return spark.createDataFrame(list(rows), TRIP_SCHEMA)


# Zones made up for the tests: a target name, look-alikes of it, a name two IDs
# share, the text NA and a zone without a name.
ZONES = [
    (1, "Northbank", "Harbor Flats", "Core Zone"),
    (2, "Northbank", "Harbor Flats West", "Core Zone"),
    (3, "Southmarsh", "harbor flats", "Outer Zone"),
    (4, "Southmarsh", "Alder Row", "Outer Zone"),
    (5, "Eastreach", "Twin Gate", "Outer Zone"),
    (6, "Westhollow", "Twin Gate", "Outer Zone"),
    (7, "Fieldport", "Gull Airfield", "Airports"),
    (8, None, "NA", None),
    (9, "Unknown", None, None),
]


def zones_df(spark, rows=ZONES):
    return spark.createDataFrame(list(rows), ZONE_SCHEMA)
