"""A small case with a known answer: seven trips where the best-tip report to
Battery Park must return only the first and the monthly highest-toll report
the other six (a March trip with a higher tip ends elsewhere)."""

import datetime as dt

from fareline.plans import reports
from tests.rows import trip, trips_df

ZONES = [
    (12, "Manhattan", "Battery Park", "Yellow Zone"),
    (70, "Queens", "East Elmhurst", "Boro Zone"),
    (132, "Queens", "JFK Airport", "Airports"),
    (142, "Manhattan", "Lincoln Square East", "Yellow Zone"),
    (239, "Manhattan", "Upper West Side South", "Yellow Zone"),
    (246, "Manhattan", "West Chelsea/Hudson Yards", "Yellow Zone"),
    (249, "Manhattan", "West Village", "Yellow Zone"),
    (265, None, "NA", None),
]

TRIPS = [
    ("2022-03-17 10:27:47", 12, 12, 40.0, 0.0),
    ("2022-01-22 09:39:07", 70, 265, 0.0, 193.3),
    ("2022-02-18 00:33:30", 265, 265, 19.85, 95.0),
    ("2022-03-11 18:08:32", 265, 265, 48.0, 235.7),
    ("2022-04-29 01:31:21", 249, 249, 0.0, 911.87),
    ("2022-05-21 13:47:48", 239, 246, 0.0, 813.75),
    ("2022-06-12 13:51:46", 142, 132, 0.0, 800.09),
]


def _inputs(spark):
    from fareline.sources.schema import ZONE_SCHEMA

    rows = [trip(pickup=p, PULocationID=pu, DOLocationID=do, tip_amount=tip, tolls_amount=toll)
            for p, pu, do, tip, toll in TRIPS]
    return trips_df(spark, rows), spark.createDataFrame(ZONES, ZONE_SCHEMA)


def test_best_tip_to_battery_park(spark):
    t, z = _inputs(spark)
    rows = reports.max_tip_trips(t, z, destination="Battery Park").collect()
    assert [(r.tpep_pickup_datetime, r.tip_amount, r.Start, r.Destination) for r in rows] == [
        (dt.datetime(2022, 3, 17, 10, 27, 47), 40.0, "Battery Park", "Battery Park")
    ]


def test_monthly_highest_tolls(spark):
    t, z = _inputs(spark)
    rows = sorted(reports.monthly_max_toll_trips(t, z).collect(), key=lambda r: r.tpep_pickup_datetime)
    assert [(r.tolls_amount, r.Start, r.Destination) for r in rows] == [
        (193.3, "East Elmhurst", "NA"),
        (95.0, "NA", "NA"),
        (235.7, "NA", "NA"),
        (911.87, "West Village", "West Village"),
        (813.75, "Upper West Side South", "West Chelsea/Hudson Yards"),
        (800.09, "Lincoln Square East", "JFK Airport"),
    ]
