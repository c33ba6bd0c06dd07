"""The report rules on small hand-made inputs with awkward rows."""

import datetime as dt

from fareline.plans import reports
from tests.rows import trip, trips_df, zones_df

T = dt.datetime


def tips_of(df):
    return sorted(r.tip_amount for r in df.collect())


def test_range_is_half_open(spark):
    t = trips_df(spark, [trip(pickup="2022-03-01 00:00:00", tip_amount=5.0),
                         trip(pickup="2022-04-01 00:00:00", tip_amount=9.0)])
    assert tips_of(reports.max_tip_trips(t, zones_df(spark))) == [5.0]


def test_destination_must_match_exactly(spark):
    t = trips_df(spark, [trip(DOLocationID=1, tip_amount=3.0), trip(DOLocationID=2, tip_amount=50.0),
                         trip(DOLocationID=3, tip_amount=60.0)])
    rows = reports.max_tip_trips(t, zones_df(spark)).collect()
    assert [(r.tip_amount, r.Destination) for r in rows] == [(3.0, "Harbor Flats")]


def test_ties_and_repeats_all_kept(spark):
    same = trip(tip_amount=7.0)
    t = trips_df(spark, [same, same, trip(tip_amount=7.0, PULocationID=5), trip(tip_amount=1.0)])
    assert tips_of(reports.max_tip_trips(t, zones_df(spark))) == [7.0, 7.0, 7.0]


def test_only_null_tips_give_nothing(spark):
    t = trips_df(spark, [trip(tip_amount=None), trip(tip_amount=None)])
    assert reports.max_tip_trips(t, zones_df(spark)).count() == 0


def test_unknown_pickup_zone_cannot_win(spark):
    t = trips_df(spark, [trip(PULocationID=99, tip_amount=80.0), trip(PULocationID=None, tip_amount=90.0),
                         trip(tip_amount=4.0)])
    assert tips_of(reports.max_tip_trips(t, zones_df(spark))) == [4.0]


def test_winner_with_unknown_zone_removes_its_month(spark):
    t = trips_df(spark, [
        trip(pickup="2022-01-05 10:00:00", tolls_amount=50.0, PULocationID=99),
        trip(pickup="2022-01-06 10:00:00", tolls_amount=20.0),
        trip(pickup="2022-02-06 10:00:00", tolls_amount=30.0),
    ])
    rows = reports.monthly_max_toll_trips(t, zones_df(spark)).collect()
    assert [(r.tpep_pickup_datetime.month, r.tolls_amount) for r in rows] == [(2, 30.0)]


def test_tied_tolls_go_to_the_earlier_pickup(spark):
    t = trips_df(spark, [trip(pickup="2022-01-09 10:00:00", tolls_amount=12.0),
                         trip(pickup="2022-01-03 10:00:00", tolls_amount=12.0)])
    rows = reports.monthly_max_toll_trips(t, zones_df(spark)).collect()
    assert [r.tpep_pickup_datetime for r in rows] == [T(2022, 1, 3, 10)]


def test_toll_signs(spark):
    t = trips_df(spark, [
        trip(pickup="2022-03-02 10:00:00", tolls_amount=0.0),
        trip(pickup="2022-03-03 10:00:00", tolls_amount=-2.0),
        trip(pickup="2022-04-02 10:00:00", tolls_amount=0.0),
        trip(pickup="2022-04-03 10:00:00", tolls_amount=None),
    ])
    rows = reports.monthly_max_toll_trips(t, zones_df(spark)).collect()
    assert [(r.tpep_pickup_datetime.month, r.tolls_amount) for r in rows] == [(3, -2.0)]


def test_period_edges(spark):
    t = trips_df(spark, [trip(pickup="2022-01-15 23:59:59"), trip(pickup="2022-01-16 00:00:00"),
                         trip(pickup="2022-07-20 08:00:00")])
    by_zone = [r.Interval_Start for r in reports.period_averages_by_zone(t, zones_df(spark)).collect()]
    assert by_zone == [T(2022, 1, 1), T(2022, 1, 16), T(2022, 7, 15)]
    by_id = [r.Interval_Start for r in reports.period_averages_by_location(t).collect()]
    assert by_id == ["2022-01-01 00:00:00", "2022-01-16 00:00:00", "2022-06-30 00:00:00"]


def test_shared_names_and_null_ids(spark):
    t = trips_df(spark, [
        trip(PULocationID=5, DOLocationID=6, trip_distance=1.0),
        trip(PULocationID=None, DOLocationID=6, trip_distance=2.0),
        trip(PULocationID=None, DOLocationID=None, trip_distance=4.0),
    ])
    assert reports.period_averages_by_zone(t, zones_df(spark)).count() == 0
    rows = reports.period_averages_by_location(t).collect()
    assert [r.Average_Trip_Distance for r in rows] == [1.5]


def test_each_measure_skips_its_own_nulls(spark):
    t = trips_df(spark, [trip(trip_distance=2.0, total_amount=10.0), trip(trip_distance=None, total_amount=20.0)])
    (row,) = reports.period_averages_by_zone(t, zones_df(spark)).collect()
    assert (row.Average_Trip_Distance, row.Average_Total_Amount) == (2.0, 15.0)


def test_stray_years_ignored(spark):
    t = trips_df(spark, [trip(pickup="2002-12-31 23:00:00", tolls_amount=5.0, passenger_count=6.0),
                         trip(pickup="2009-01-01 01:00:00", tolls_amount=5.0),
                         trip(pickup="2023-01-01 00:00:00", tolls_amount=5.0)])
    z = zones_df(spark)
    assert reports.monthly_max_toll_trips(t, z).count() == 0
    assert reports.period_averages_by_zone(t, z).count() == 0
    assert reports.period_averages_by_location(t).count() == 0
    assert reports.peak_passenger_hours(t).count() == 0
    assert reports.top_tip_days(t).count() == 0


def test_peak_is_a_mean_not_a_volume(spark):
    sunday = "2022-05-01"
    rows = [trip(pickup=f"{sunday} 23:00:00", passenger_count=4.0)] + [
        trip(pickup=f"{sunday} 08:{m:02d}:00", passenger_count=1.0) for m in range(5)
    ]
    (row,) = reports.peak_passenger_hours(trips_df(spark, rows)).collect()
    assert tuple(row) == (1, "23-0", "8-9", None)


def test_tip_days_mean_of_ratios_and_zero_fares(spark):
    rows = [
        trip(pickup="2022-02-01 10:00:00", tip_amount=1.0, fare_amount=1.0),
        trip(pickup="2022-02-01 11:00:00", tip_amount=0.0, fare_amount=99.0),
        trip(pickup="2022-02-02 10:00:00", tip_amount=20.0, fare_amount=100.0),
        trip(pickup="2022-02-03 10:00:00", tip_amount=5.0, fare_amount=0.0),
        trip(pickup="2022-02-03 11:00:00", tip_amount=1.0, fare_amount=10.0),
        trip(pickup="2022-02-04 10:00:00", tip_amount=3.0, fare_amount=0.0),
        trip(pickup="2022-07-04 10:00:00", tip_amount=3.0, fare_amount=5.0),
    ]
    (row,) = reports.top_tip_days(trips_df(spark, rows)).collect()
    assert tuple(row) == (2, 1, 2, 3, 4, None)


def test_empty_input_keeps_schemas(spark):
    t = trips_df(spark, [])
    z = zones_df(spark)
    for df in [reports.max_tip_trips(t, z), reports.monthly_max_toll_trips(t, z),
               reports.period_averages_by_zone(t, z), reports.period_averages_by_location(t),
               reports.peak_passenger_hours(t), reports.top_tip_days(t)]:
        assert df.count() == 0
    assert reports.monthly_max_toll_trips(t, z).columns[-2:] == ["Start", "Destination"]
    assert reports.top_tip_days(t).columns == ["Month", "Top1", "Top2", "Top3", "Top4", "Top5"]


def test_names_copied_byte_for_byte(spark):
    t = trips_df(spark, [trip(PULocationID=8, DOLocationID=9)])
    (row,) = reports.with_zone_names(t, zones_df(spark)).collect()
    assert (row.Start, row.Destination) == ("NA", None)


def test_top_tip_days_refuses_two_years(spark):
    import pytest

    with pytest.raises(ValueError):
        reports.top_tip_days(trips_df(spark, []), start="2022-06-01", end="2023-02-01")


def test_pickup_gaps_with_copies_and_hour_slices(spark):
    from fareline.plans import timeseries

    rows = [
        trip(PULocationID=4, pickup="2022-02-01 10:00:00"),
        trip(PULocationID=4, pickup="2022-02-01 10:00:00"),
        trip(PULocationID=5, pickup="2022-02-01 10:00:00"),
        trip(PULocationID=6, pickup="2022-02-01 10:59:00"),
        trip(PULocationID=6, pickup="2022-02-01 13:00:30"),
        trip(PULocationID=6, pickup="2022-02-01 13:10:00"),
        trip(PULocationID=7, pickup="2022-02-01 08:00:00"),
        trip(PULocationID=7, pickup="2022-02-01 08:30:00"),
        trip(PULocationID=7, pickup="2022-02-01 09:00:00"),
    ]
    got = {r.PULocationID: (r.Gap_Seconds, r.Gap_Start)
           for r in timeseries.longest_pickup_gap_per_zone(trips_df(spark, rows)).collect()}
    assert got == {
        4: (0, T(2022, 2, 1, 10, 0, 0)),
        6: (7290, T(2022, 2, 1, 10, 59, 0)),
        7: (1800, T(2022, 2, 1, 8, 0, 0)),
    }
