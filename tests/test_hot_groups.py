"""One record repeated so often that it holds a third of all rows, next to
ordinary rows (all made up for the test): results stay whole and exact, and
copies are combined before any shuffle."""

import datetime as dt

from fareline.plans import quality, reports, timeseries
from tests.rows import trip, trips_df, zones_df


def _table(spark):
    hot = trip(pickup="2022-03-05 08:00:00", PULocationID=4, DOLocationID=1, tip_amount=9.0)
    others = [
        trip(pickup=dt.datetime(2022, 3, 5, 8, 0) + dt.timedelta(minutes=7 * i), PULocationID=4 + i % 3,
             DOLocationID=1 + i % 2, tip_amount=float(i % 9))
        for i in range(1, 1201)
    ]
    return trips_df(spark, [hot] * 600 + others).repartition(6)


def test_hot_copies_stay_exact(spark):
    t = _table(spark)
    assert quality.dedupe_trips(t).count() == 1201
    groups = quality.duplicate_trip_groups(t).collect()
    assert [g.Copies for g in groups] == [600]
    best = reports.max_tip_trips(t, zones_df(spark)).collect()
    assert len(best) == 600 and all(r.tip_amount == 9.0 for r in best)
    gaps = {r.PULocationID: r.Gap_Seconds for r in timeseries.longest_pickup_gap_per_zone(t).collect()}
    assert gaps[4] == 21 * 60 and gaps[5] == 21 * 60 and gaps[6] == 21 * 60


def test_copies_combine_before_the_shuffle(spark):
    plan = quality.dedupe_trips(_table(spark))._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning")
    assert "HashAggregate" in plan[exchange:]
